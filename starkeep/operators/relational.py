"""Skew-resistant joins and per-key aggregations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from starkeep.functions.compare import all_not_null
from starkeep.spec import quoted

BROADCAST_BYTES = 16 * 2**20

TASK_ROWS_SETTING = "spark.starkeep.taskRows"
TASK_ROWS = 500_000

_SAMPLES_PER_TASK = 50
# Number of 64-bit words in the Bloom filter. Including their indexes, they take at most 8 MB.
_BLOOM_FILTER_WORDS = 2**19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Apply `union_all`, prepending a `label` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in dfs_by_name.items()
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup `table` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. An aggregation on the same
    key before or after a plain join silently disables the split. A null-safe condition is
    partitioned by different expressions, so the split remains possible. The exception is two
    consecutive lookups on the same key, which share a partitioning and should be combined into
    one. Spark still broadcasts `table` if it is small enough.
    """
    if not nulls_match:
        table = table.where(all_not_null(on))
        if how in ("inner", "left_semi"):
            df = df.where(all_not_null(on))
    key_aliases = {name: f"_lookup_{name}" for name in on}
    condition = expr(
        " AND ".join(f"{quoted(name)} <=> {quoted(key_aliases[name])}" for name in on)
    )
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a flat-schema DataFrame and hint a broadcast join if it is small, else a sort-merge join.

    Spark cannot estimate the size of a derived table up front. It would shuffle the large side of
    the join before discovering that this side is small, or broadcast the large side after an explode.
    """
    variable_width_cols = (
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    )
    byte_lengths = (zeroifnull(octet_length(name)) for name in variable_width_cols)
    (size_bytes,) = df.agg(F.sum(sum(byte_lengths, lit(8 * len(df.columns))))).first()
    return broadcast(df) if (size_bytes or 0) <= BROADCAST_BYTES else df.hint("merge")


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `table` and all other rows.

    Uses a fixed-size, single-hash Bloom filter, so the broadcast is bounded for any size of `table`.
    The false positive rate grows with the number of keys; use an exact join to remove false positives.
    """
    data_types = dict(df.dtypes)
    hash_sql = f"xxhash64({', '.join(f'TRY_CAST({quoted(name)} AS {data_types[name]})' for name in on)})"
    word_index_sql = f"pmod(shiftright({hash_sql}, 6), {_BLOOM_FILTER_WORDS})"
    bit_mask_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    bloom_df = table.groupBy(expr(f"{word_index_sql} AS _word")).agg(
        expr(f"bit_or({bit_mask_sql}) AS _bits")
    )
    joined_df = df.join(broadcast(bloom_df), expr(f"{word_index_sql} = _word"), "left")
    might_match = expr(f"(coalesce(_bits, 0) & {bit_mask_sql}) != 0")
    return joined_df.where(might_match).drop(*bloom_df.columns), joined_df.where(
        ~might_match
    ).drop(*bloom_df.columns)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order`, with nulls lowest and other columns breaking ties.

    Unlike a ranking window, this aggregates each key map-side, before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    max_rows_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_row")
    )
    return max_rows_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def compute_partition_count(spark: SparkSession, size: int) -> int:
    """How many tasks should hold `size` rows: at most `spark.starkeep.taskRows` in each.

    While cores would be idle, a task may have as little as a tenth of that.
    """
    full_partitions = size / _get_max_rows_per_task(spark)
    return max(
        1,
        ceil(full_partitions),
        min(spark.sparkContext.defaultParallelism, int(10 * full_partitions)),
    )


def reduce_in_balanced_partitions(
    df: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    *,
    weight: int = 1,
    like: DataFrame | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Apply `reduce_fn`, which must process each key independently, in partitions of bounded size.

    When keys rarely repeat, map-side aggregation only consumes memory. AQE then sizes partitions
    by compressed bytes, a small fraction of the space the keys take in a hash table. Rows are
    therefore repartitioned by row count, each counting `weight` times, before they are reduced.
    Hot keys that would fill a partition on their own skip this step and are aggregated map-side.
    With `in_ranges`, rows are range-partitioned instead of hash-partitioned.

    `df` is counted and sampled first; pass `like` to use a similar table that is cheaper to read.
    These statistics affect only the query plan, never the results.
    """
    spark = df.sparkSession
    probe_df = df if like is None else like
    weighted_count = weight * probe_df.count()
    key_hash = xxhash64(*keys)
    if weighted_count <= _get_max_rows_per_task(spark) and not in_ranges:
        return reduce_fn(df)
    sample_fraction = min(
        1.0, weight * _SAMPLES_PER_TASK / _get_max_rows_per_task(spark)
    )
    sample_counts_df = (
        probe_df.select(*keys).sample(sample_fraction, seed=0).groupBy(key_hash).count()
    )
    hot_hashes = [
        hash_value
        for hash_value, _ in sample_counts_df.where(
            col("count") > _SAMPLES_PER_TASK
        ).collect()
    ]
    non_hot_df = df.where(~key_hash.isin(hot_hashes)) if hot_hashes else df
    repartition = non_hot_df.repartitionByRange if in_ranges else non_hot_df.repartition
    reduced_df = reduce_fn(
        repartition(compute_partition_count(spark, weighted_count), *keys)
    )
    return (
        reduced_df.unionByName(reduce_fn(df.where(key_hash.isin(hot_hashes))))
        if hot_hashes
        else reduced_df
    )


def _get_max_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
