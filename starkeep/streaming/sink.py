"""The exactly-once sink shared by all streaming loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from starkeep.operators.relational import union_all
from starkeep.sources.warehouse import Load, Warehouse


def start_load(
    stream: DataFrame,
    name: str,
    location: str,
    process_batch: Callable[[Load, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, as one transaction on the warehouse at `location`.

    With a trigger interval in `every`, such as "5 minutes", the query runs until stopped; otherwise
    it processes the available data and ends. It is checkpointed in the warehouse under `name`.

    Spark may replay a micro-batch after a restart. The batch ID is committed together with the
    data, so replays are detected and skipped.
    """
    batch_id_key = f"stream.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Warehouse(batch_df.sparkSession, location).begin() as load:
            if load.mark(batch_id_key) is None or batch_id > load.mark(batch_id_key):
                process_batch(load, batch_df)
                load.set_mark(batch_id_key, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{location}/_streams/{name}").start()


def union_streams(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams, one struct column each, so a single query and writer can serve them all."""
    return union_all(df.select(struct("*").alias(name)) for name, df in streams.items())


def part(combined_df: DataFrame, name: str) -> DataFrame:
    """Extract the rows of the named stream from the output of `union_streams`."""
    return combined_df.where(col(name).isNotNull()).select(f"{name}.*")
