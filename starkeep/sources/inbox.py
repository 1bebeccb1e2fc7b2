"""A landing folder where producers write Parquet batches for streaming queries to read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starkeep.sources.files import HadoopFileSystem
from starkeep.spec import Columns, to_ddl


class Inbox:
    """A folder of deliveries with the schema `columns`. Each delivery is committed atomically."""

    def __init__(self, spark: SparkSession, folder: str, columns: Columns) -> None:
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._files = HadoopFileSystem(spark, folder)
        self._files.make_folder(f"{folder}/delivered")

    def deliver(self, df: DataFrame, name: str | None = None) -> None:
        """Write `df` as one delivery. Passing a `name` makes retries idempotent."""
        attempt_id = uuid.uuid4().hex
        target_path = f"{self._folder}/delivered/{name or attempt_id}"
        if not self._files.exists(target_path):
            df.select(*self._columns).write.parquet(
                f"{self._folder}/writing/{attempt_id}"
            )
            self._files.move(f"{self._folder}/writing/{attempt_id}", target_path)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame whose micro-batches contain only complete deliveries."""
        reader = self._spark.readStream.schema(to_ddl(self._columns))
        return reader.option("recursiveFileLookup", True).parquet(
            f"{self._folder}/delivered"
        )
