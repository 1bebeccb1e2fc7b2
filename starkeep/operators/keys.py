"""Surrogate key generation without a shared counter or a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from starkeep.session import checkpointed
from starkeep.sources.scratch import Materializer

# `monotonically_increasing_id` stores the partition ID in the upper bits and the row number in the lower 33.
_PARTITION_ID_EXPR = "int(shiftright(_place, 33))"
_ROW_IN_PARTITION_EXPR = f"_place % {2**33}"
_MAX_PARTITIONS = 2**20


class KeyedRows(NamedTuple):
    rows: DataFrame
    last_key: int


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of `key_col`, or 0 for an empty table."""
    return df.agg(F.max(key_col)).first()[0] or 0


def assign_sparse_keys(df: DataFrame, key_col: str, after: int) -> DataFrame:
    """Assign unique, non-consecutive keys greater than `after`, without a sort or a second pass.

    Each partition generates a disjoint key sequence, offset by its partition ID. Write the result
    immediately: exactly one attempt per partition is committed, so the stored keys are unique
    even if tasks are retried.
    """
    offset_sql = f"IF({_PARTITION_ID_EXPR} < {_MAX_PARTITIONS}, {_PARTITION_ID_EXPR}, raise_error('Too many partitions to number'))"
    key = expr(
        f"{after + 1}L + {_ROW_IN_PARTITION_EXPR} * {_MAX_PARTITIONS} + {offset_sql}"
    )
    indexed_df = df.withColumn("_place", monotonically_increasing_id())
    return indexed_df.withColumn(key_col, key).drop("_place")


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    after: int = 0,
    where: str = "true",
    keep: Materializer = checkpointed,
) -> KeyedRows:
    """Assign consecutive keys from `after + 1`, in ascending `order_by` order with nulls first.

    Rows that fail the SQL condition `where` retain their existing key, if any. The sorted rows are
    materialized with `keep`; when checkpointed, they are returned in the order of the new keys.

    The sort range-partitions the rows and each partition is numbered independently; only the row
    count per partition is collected, to compute the starting offsets. The source partition ID is
    used as a tiebreaker, so that a large set of duplicates is also spread across partitions.
    """
    sorted_df = keep(
        df.selectExpr(
            "*", f"({where}) IS NOT TRUE AS _skip", "spark_partition_id() AS _origin"
        )
        .orderBy("_skip", *order_by, "_origin")
        .selectExpr("*", "IF(_skip, NULL, monotonically_increasing_id()) AS _place")
        .drop("_skip", "_origin")
    )
    partition_sizes = dict(
        sorted_df.where("_place IS NOT NULL")
        .groupBy(expr(_PARTITION_ID_EXPR))
        .count()
        .collect()
    )
    ordered_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets_sql = f"from_json('{list(accumulate(ordered_sizes, initial=after + 1))}', 'array<bigint>')"
    key = expr(f"{offsets_sql}[{_PARTITION_ID_EXPR}] + {_ROW_IN_PARTITION_EXPR}")
    keyed_df = sorted_df.withColumn(
        key_col, coalesce(key, key_col) if key_col in df.columns else key
    )
    return KeyedRows(keyed_df.drop("_place"), after + sum(partition_sizes.values()))
