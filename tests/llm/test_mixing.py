from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from starkeep.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from starkeep.llm.rows import replicate_documents, text_hash, with_exclusive_running_sum
from tests.llm.corpus import add_conflicting_columns, documents
from tests.support import STRESS_SETTINGS, configured, table, collect_tuples

WEIGHT_COLUMNS = {"source": "string", "weight": "double"}
SIZE_COLUMNS = {"source": "string", "size": "bigint"}


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(3)
    sources = rng.choices(["hot", "b", "c", "é", None], [10, 4, 2, 1, 3], k=400)
    return [
        (i, "w " * int(rng.lognormvariate(3, 1)), "en", source)
        for i, source in enumerate(sources)
    ]


def test_weights_are_assigned_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "～", "😀", None]
    docs = documents(
        spark, [(1, "x", None, source) for source in reversed(sources * 2)]
    )
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(sources, [3, 1, 2] * 3)
    )


@pytest.mark.parametrize(
    ("weights", "targets"),
    [
        ([("a", 1.0), ("b", 1.0), (None, 4.0)], [1304, 20, 326]),
        ([("a", 1.0), ("b", 0.0), ("other", 5.0)], [0, 20, 0]),
        ([("a", 4.0), ("b", 2.0), ("b", 1.0), (None, 1.0)], [830, 20, 800]),
    ],
)
def test_shortfall_of_capped_source_is_redistributed(spark, weights, targets):
    sizes_df = table(
        spark, SIZE_COLUMNS, [("a", 10), ("b", 150), ("b", 250), (None, 690)]
    )
    results = collect_tuples(
        compute_source_targets(sizes_df, table(spark, WEIGHT_COLUMNS, weights))
    )
    assert [target for *_, target in results] == pytest.approx(targets)


def test_each_source_approximates_its_target_regardless_of_partitioning(spark):
    docs = documents(spark, generate_skewed_rows())
    weights_df = assign_cyclic_weights(docs, (3, 1, 2))
    plan = plan_mix(docs, weights_df).collect()
    assert len(plan) == 400
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in plan)
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row["source"] == source and row["size"]]
        rate = target / source_rows[0]["source_size"]
        assert rate <= 2 and {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - target) < max(row["size"] for row in source_rows)

    with configured(spark, STRESS_SETTINGS):
        assert Counter(plan_mix(docs.repartition(7), weights_df).collect()) == Counter(
            plan
        )
    assert Counter(plan_mix(docs, weights_df, MixConfig(seed=1)).collect()) != Counter(
        plan
    )


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    rows = [
        *generate_skewed_rows(),
        *[(7, "a repeated row", "en", "hot")] * 9,
        (None, "no id", None, None),
    ]
    rows += [
        (500, None, None, "silent"),
        (501, "", None, "b"),
        (502, "long " * 50_000, "en", "hot"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    weights_df = assign_cyclic_weights(docs, (3, 1, 2))
    planned_copies = Counter()
    for row in plan_mix(docs, weights_df).collect():
        planned_copies[row["doc_id"]] += row["copies"]

    mixed_df = mix_sources(docs, weights_df)
    assert mixed_df.columns == docs.columns
    mixed_rows = mixed_df.collect()
    assert Counter(row["doc_id"] for row in mixed_rows) == +planned_copies
    assert planned_copies[500] == planned_copies[501] == 0
    assert set(mixed_rows) <= set(docs.collect())


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).collect() == []


def test_running_sum_carries_across_range_partitions(spark, strained):
    sizes_df = table(
        spark,
        SIZE_COLUMNS,
        [(source, size) for source in ("a", None) for size in range(100)],
    )
    results = collect_tuples(
        with_exclusive_running_sum(sizes_df, "before", "size", ["size"], ["source"])
    )
    assert [running_sum for *_, running_sum in results] == list(
        accumulate(range(99), initial=0)
    ) * 2


def test_replication_distributes_copies_across_many_duplicate_rows(spark, strained):
    docs = spark.range(10_000).selectExpr(
        "1 AS doc_id", "'same' AS text", "map(1, 2) AS extra"
    )
    copy_counts_df = (
        docs.limit(1)
        .select("doc_id", text_hash())
        .selectExpr("*", "10000 AS rows", "19000 AS copies")
    )
    assert replicate_documents(docs, copy_counts_df).count() == 19_000
