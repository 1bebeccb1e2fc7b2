"""Intermediate results materialized to shared storage for the duration of one step."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starkeep.session import new_scratch_path
from starkeep.sources.files import HadoopFileSystem

Materializer = Callable[[DataFrame], DataFrame]
"""Computes a DataFrame once and reads it back from storage that survives executor loss."""


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as Parquet, and delete the files on exit.

    Unlike a checkpoint, a Parquet table supports column pruning and has a known size, which
    Spark uses to decide whether to broadcast it.
    """
    folder = new_scratch_path(spark, "scratch")

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        HadoopFileSystem(spark, folder).remove_own(folder)
