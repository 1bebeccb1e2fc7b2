"""Cube aggregation with exact distinct counts, without expanding the input per grouping set."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, get, lag, row_number

from starkeep.functions.compare import any_of
from starkeep.functions.money import total
from starkeep.operators.relational import reduce_in_balanced_partitions
from starkeep.session import checkpointed
from starkeep.sources.scratch import scratch_tables


def cube_with_distinct_count(
    df: DataFrame,
    cube_columns: tuple[str, str, str],
    measures: Mapping[str, tuple[Column, str]],
    distinct_column: str,
) -> DataFrame:
    """Sum `measures` and count distinct `distinct_column` values per subset of `cube_columns`.

    Each measure is an (expression, result type) pair. The distinct count is returned as `members`.

    A distinct count in Spark's built-in cube shuffles every row eight times. Instead, this flags
    the first row of each distinct value in every grouping set and sums the flags. Three rotations
    of the cube columns are enough, since every subset is a prefix of one of them. Pre-aggregation
    leaves at most one row per distinct value and cell, regardless of the input row count.

    `df` is materialized for the duration of the call, so partitions can be balanced by key size.
    """
    first_row_flags = {}
    for rotation in range(len(cube_columns)):
        order_by = cube_columns[rotation:] + cube_columns[:rotation]
        window = Window.partitionBy(distinct_column).orderBy(*order_by)
        change_flags = [
            ~lag(column).over(window).eqNullSafe(col(column)) for column in order_by
        ]
        is_first = row_number().over(window) == 1
        for prefix_length in range(len(cube_columns) + 1):
            grouping_id = sum(
                2**bit
                for bit, column in enumerate(cube_columns[::-1])
                if column in order_by[prefix_length:]
            )
            first_row_flags.setdefault(
                f"_first_{grouping_id}",
                any_of([is_first, *change_flags[:prefix_length]]),
            )

    def aggregate_cells(subset_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in measures]
        flagged = (
            subset_df.groupBy(distinct_column, *cube_columns)
            .agg(*sum_exprs)
            .withColumns(first_row_flags)
        )
        return flagged.groupBy(*cube_columns).agg(
            *sum_exprs, *(count_if(flag).alias(flag) for flag in first_row_flags)
        )

    with scratch_tables(df.sparkSession) as materialize:
        materialized = materialize(
            df.select(
                distinct_column,
                *cube_columns,
                *(measures[name][0].alias(name) for name in measures),
            )
        )
        cells = checkpointed(
            reduce_in_balanced_partitions(
                materialized,
                [distinct_column],
                aggregate_cells,
                weight=len(cube_columns),
            )
        )
    distinct_count = get(
        array(*map(F.sum, sorted(first_row_flags))), F.grouping_id().cast("int")
    )
    return cells.cube(*cube_columns).agg(
        *(total(name, measures[name][1]).alias(name) for name in measures),
        distinct_count.alias("members"),
    )
