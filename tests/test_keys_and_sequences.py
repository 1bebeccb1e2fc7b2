from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starkeep.operators.keys import assign_keys
from starkeep.operators.sequences import HOT_KEY_SETTING, Sequences
from starkeep.plans.dimensions.views import customer_version_history
from tests.support import configured, sort_rows, table, collect_tuples


@pytest.mark.parametrize("partitions", [1, 7])
def test_keys_are_dense_and_ordered_regardless_of_partitioning(
    spark, strained, partitions
):
    values = [(random.Random(i).choice([None, 5, 5, 5, i]),) for i in range(300)]
    df = table(spark, {"value": "int"}, values).repartition(partitions)
    keyed = assign_keys(df, "key", ["value"], after=2**40)

    expected = [(2**40 + i, *row) for i, row in enumerate(sort_rows(values), start=1)]
    assert [
        tuple(row) for row in keyed.rows.select("key", "value").collect()
    ] == expected
    assert keyed.last_key == 2**40 + 300


def test_key_assignment_spreads_duplicate_rows_across_partitions(spark, strained):
    duplicates = spark.range(0, 6000, numPartitions=12).select(
        (col("id") * 0).alias("value")
    )
    keyed = assign_keys(duplicates, "key", ["value"]).rows

    assert collect_tuples(keyed, "key") == [(key,) for key in range(1, 6001)]
    partition_sizes = [
        size for _, size in keyed.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 3000


def test_rows_not_matching_filter_keep_existing_keys(spark):
    df = table(
        spark, {"name": "string", "key": "bigint"}, [("c", None), ("b", 4), ("a", None)]
    )
    keyed = assign_keys(df, "key", ["name"], after=9, where="key IS NULL")

    assert (collect_tuples(keyed.rows), keyed.last_key) == (
        [("a", 10), ("b", 4), ("c", 11)],
        11,
    )


def test_version_history_is_ordered_by_listing_position(spark, strained, awkward_dir):
    rows = customer_version_history(spark, awkward_dir).collect()
    assert [row.listing_position for row in rows] == list(range(1, 121))


@pytest.mark.parametrize("hot_key_rows", [10, 10_000], ids=["sliced", "plain"])
def test_sequences_match_reference_implementation(spark, hot_key_rows):
    rng = random.Random(0)
    rows = [
        (
            rng.choice([0, 0, 1, rng.randrange(60)]),
            position,
            rng.choice([position, *[None] * 40]),
        )
        for position in range(600)
    ]
    # The filter empties entire hot-key slices, so the forward fill must span several of them.
    filtered_rows = [row for row in rows if not 100 <= row[1] < 450]

    expected = []
    for key in {row[0] for row in filtered_rows}:
        key_rows = [row for row in filtered_rows if row[0] == key]
        last_non_null = None
        for i, row in enumerate(key_rows):
            last_non_null = last_non_null if row[2] is None else row[2]
            prev_value = key_rows[i - 1][2] if i else None
            next_position = key_rows[i + 1][1] if i + 1 < len(key_rows) else None
            expected.append((*row, prev_value, next_position, last_non_null, i + 1))

    with configured(spark, {HOT_KEY_SETTING: hot_key_rows}):
        source = table(spark, {"key": "int", "place": "int", "value": "int"}, rows)
        result = (
            Sequences.of(source, ["key"], ["place"])
            .where(~col("place").between(100, 449))
            .with_previous("previous", col("value"))
            .with_next("following", col("place"))
            .with_carried("carried", col("value"))
            .with_number("number")
        )
        assert collect_tuples(result.rows) == sort_rows(expected)
