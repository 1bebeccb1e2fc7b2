"""Skew-resistant window functions over each key's ordered rows.

A window partitioned by key sorts all rows of a key in one task. To avoid this, the rows of a hot
key are first range-partitioned into consecutive slices. The window runs within each slice, and one
summary row per slice propagates values across slice boundaries. If there are no hot keys, a plain
window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from starkeep.operators.relational import broadcast_if_small, lookup_join
from starkeep.session import checkpointed

HOT_KEY_SETTING = "spark.starkeep.hotKeyRows"
HOT_KEY_ROWS = 20_000

_HOT_KEY_MIN_SAMPLES = 50
_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key and sorted ascending by `order_by`, nulls first.

    The ordering must have no ties within a key. Create an instance with `of`, or with `bounded`
    if no key can have many rows.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Sequences:
        """Skip hot key detection, for data already reduced to one row per key and day or batch."""
        return cls(df, keys, order_by, False)

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Sequences:
        """Detect keys with more than `spark.starkeep.hotKeyRows` rows and split them into slices."""
        hot_keys_df = _estimate_hot_keys(df, keys)
        if hot_keys_df.isEmpty():
            return cls.bounded(df, keys, order_by)
        hot_keys_df = broadcast_if_small(checkpointed(hot_keys_df))
        num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_df = lookup_join(df, hot_keys_df, keys, "left_semi").repartitionByRange(
            num_slices, *keys, *order_by
        )
        hot_df = checkpointed(hot_df.withColumn(_SLICE, spark_partition_id()))
        non_hot_df = lookup_join(df, hot_keys_df, keys, "left_anti").withColumn(
            _SLICE, lit(_UNSLICED)
        )
        return cls(non_hot_df.unionByName(hot_df), keys, order_by, True)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> Sequences:
        """Filter rows; subsequent window functions see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_previous(self, name: str, value: Column) -> Sequences:
        """Add the previous row's `value` (lag), or null for a key's first row."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> Sequences:
        """Add the next row's `value` (lead), or null for a key's last row."""
        return self._with_neighbour(name, value, lead, min_by)

    def with_carried(self, name: str, value: Column) -> Sequences:
        """Forward-fill `value`: add its last non-null value up to and including each row."""
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with(
            name,
            local=last(value, ignorenulls=True).over(running_window),
            summary=max_by(value, when(value.isNotNull(), struct(*self._order))),
            carry=last("_summary", ignorenulls=True).over(self._earlier_slices),
            combine=coalesce,
        )

    def with_number(self, name: str) -> Sequences:
        """Add a 1-based row number within each key."""
        return self._with(
            name,
            local=row_number().over(self._within_slice).cast("bigint"),
            summary=count("*"),
            carry=F.sum("_summary").over(self._earlier_slices),
            combine=lambda local, carry: local + coalesce(carry, lit(0)),
        )

    @property
    def _within_slice(self) -> WindowSpec:
        partition_cols = [*self._keys, _SLICE] if self._sliced else self._keys
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SLICE)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._across_slices.rowsBetween(Window.unboundedPreceding, -1)

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> Sequences:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        value_struct = struct(value.alias("value"))
        result = self._with(
            name,
            local=offset_fn(value_struct).over(self._within_slice),
            summary=boundary_fn(value_struct, struct(*self._order)),
            carry=offset_fn("_summary").over(self._across_slices),
            combine=coalesce,
        )
        return replace(self, _rows=result._rows.withColumn(name, col(f"{name}.value")))

    def _with(
        self,
        name: str,
        local: Column,
        summary: Column,
        carry: Column,
        combine: Callable[[Column, Column], Column],
    ) -> Sequences:
        """Add a window column that is computed per slice and then adjusted across slices.

        `local` is evaluated within each slice, `summary` aggregates each slice, and `carry` is a
        window expression over the key's summaries. `combine` merges `local` with `carry`.
        """
        df = self._rows.withColumn(name, local)
        if self._sliced:
            slice_keys = [*self._keys, _SLICE]
            carry_df = (
                self._rows.where(col(_SLICE) != _UNSLICED)
                .groupBy(*slice_keys)
                .agg(summary.alias("_summary"))
                .select(*slice_keys, carry.alias("_carry"))
            )
            df = df.join(carry_df, slice_keys, "left")
            df = df.withColumn(name, combine(col(name), col("_carry")))
            df = df.select(*self._rows.columns, name)
        return replace(self, _rows=df)


def _estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate hot keys from a sample. This affects only the query plan, never the results."""
    threshold = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    sample_fraction = min(1.0, _HOT_KEY_MIN_SAMPLES / threshold)
    sample_counts_df = (
        df.select(*keys).sample(sample_fraction, seed=0).groupBy(*keys).count()
    )
    return sample_counts_df.where(col("count") > threshold * sample_fraction).select(
        *keys
    )
