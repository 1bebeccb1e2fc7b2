"""Helpers for running Arrow and NumPy code in Spark tasks with low, stable memory usage."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few MB, unless the session already configures a size.

    Intermediate arrays take about 20 times the size of a batch's text, all of it off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` on small batches, using one core per task and releasing unused memory."""

    def run_with_resource_limits(batches: Batches) -> Batches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return func(_release_memory_between_batches(batches))

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run_with_resource_limits, schema)


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI (unescaped, with `s3a` for S3)."""
    if not location.startswith("/"):
        location = quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    return FileSystem.from_uri(location)


def _release_memory_between_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
