"""Skew-resistant DataFrame operations for when one source or text accounts for most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from starkeep.operators.relational import lookup_join
from starkeep.session import checkpointed

# Maximum number of copies of a row that a task generates per chunk.
_COPY_CHUNK_SIZE = 4096


def text_hash() -> Column:
    """Return `text_hash`, which distinguishes rows sharing a `doc_id` without carrying the text."""
    return xxhash64("text").alias("text_hash")


def replicate_documents(
    docs: DataFrame, copy_counts: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replicate the rows of `docs` according to `copy_counts`, shuffling the texts at most once.

    `copy_counts` has the `keys` columns, `text_hash`, `rows` and `copies`; the join is null-safe.
    `rows` and `copies` are summed per key and text. The copies are divided evenly among the
    matching rows of `docs`, however many there are, and one of those rows supplies the remainder.
    """
    join_keys = [*keys, "text_hash"]
    totals = copy_counts.groupBy(*join_keys).agg(
        F.sum("rows").alias("rows"), F.sum("copies").alias("copies")
    )
    allocations = totals.selectExpr(
        *join_keys, "copies div rows AS each", "copies % rows AS over"
    )
    allocations = checkpointed(allocations.where("each + over > 0"))
    keyed_df = docs.select(*keys, text_hash(), struct("*").alias("row"))

    def join_allocations(condition: str) -> DataFrame:
        return lookup_join(
            keyed_df, allocations.where(condition), join_keys, "inner", nulls_match=True
        )

    replicated_df = _repeat_rows(join_allocations("each > 0"), "each")
    if allocations.where("over > 0").isEmpty():
        return replicated_df
    first_row = min_by("row", to_json("row")).alias("row")
    remainder_df = (
        join_allocations("over > 0").groupBy(*join_keys, "over").agg(first_row)
    )
    chunks_df = remainder_df.withColumn(
        "done", expr(f"explode(sequence(0, over - 1, {_COPY_CHUNK_SIZE}))")
    )
    repartitioned_df = chunks_df.repartition(*join_keys, "done")
    return replicated_df.union(
        _repeat_rows(repartitioned_df, f"least(over - done, {_COPY_CHUNK_SIZE})")
    )


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of the integer `value_col` over preceding rows in the same group.

    Groups are defined by `partition_by`. Rows are range-partitioned so that a large group spans
    many tasks. Each partition computes a local running sum, offset by the totals of the preceding
    partitions. Computing the offsets takes only one row per group and partition.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    partitioned_df = checkpointed(
        partitioned_df.withColumn("_part", struct(*partition_by, _range_partition_id()))
    )
    offset_window = Window.partitionBy(col("_part").withField("range", lit(0)))
    offset_window = offset_window.orderBy("_part")
    offsets = (
        partitioned_df.groupBy("_part")
        .agg(F.sum(value_col).alias("total"))
        .select(
            "_part", (F.sum("total").over(offset_window) - col("total")).alias("_start")
        )
    )
    local_window = Window.partitionBy("_part").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned_df.join(offsets, "_part")
        .withColumn(
            output_col,
            col("_start") + F.sum(value_col).over(running_window) - col(value_col),
        )
        .drop("_part", "_start")
    )


def _range_partition_id() -> Column:
    return spark_partition_id().alias("range")


def _repeat_rows(df: DataFrame, count_expr: str) -> DataFrame:
    return df.selectExpr("row", f"explode(sequence(1, {count_expr}))").select("row.*")
