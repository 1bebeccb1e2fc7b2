from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest

from starkeep import EndDate
from starkeep.operators.temporal import get_versions_as_of, lookup_as_of, build_timeline
from starkeep.retail import STORES
from tests.support import OPEN_END_DATE, sort_rows, table, collect_tuples


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def test_timeline_resumes_earlier_version_after_overlapping_version_ends(spark):
    versions = [
        (1, 9, "long", None, day(0), day(30), False),
        (2, 9, "short", None, day(10), day(20), False),
        (3, 9, "never valid", None, day(25), day(25), False),
        (4, 9, "after a gap", None, day(40), OPEN_END_DATE, True),
    ]
    assert collect_tuples(
        build_timeline(table(spark, STORES.columns, versions), STORES, ["store_name"])
    ) == [
        (9, day(0), day(10), 1, "long"),
        (9, day(10), day(20), 2, "short"),
        (9, day(20), day(30), 1, "long"),
        (9, day(40), OPEN_END_DATE, 4, "after a gap"),
    ]


@pytest.mark.parametrize("convention", EndDate)
def test_as_of_lookups_match_brute_force_search(spark, convention):
    spec = replace(STORES, end_date=convention)
    rng = random.Random(3)
    versions = []
    for sk in rng.sample(range(999), 300):
        start = rng.randrange(200)
        end = rng.choice(
            [
                None,
                *[day(start + rng.randrange(-1, 6))] * 20,
                day(start + 40),
                OPEN_END_DATE,
            ]
        )
        store_id = rng.choice([0, 0, 1, rng.randrange(20)])
        versions.append(
            (sk, store_id, None, None, day(start) if start else None, end, None)
        )
    lookups = [
        (store_id, day(offset))
        for store_id in (None, *range(21))
        for offset in range(-2, 250)
    ]
    lookups += [(0, None), (0, date(1, 1, 1)), (0, OPEN_END_DATE), (0, day(7))]

    def get_expected_sk(store_id: int | None, as_of: date | None) -> int | None:
        valid_versions = [
            (start, sk)
            for sk, version_store_id, _, _, start, end, _ in versions
            if version_store_id == store_id
            and None not in (as_of, start, end)
            and start <= as_of
            if as_of < end or (as_of == end and convention is EndDate.INCLUSIVE)
        ]
        return max(valid_versions)[1] if valid_versions else None

    dimension_df = table(spark, spec.columns, versions)
    lookups_df = table(spark, {"store_id": "bigint", "day": "date"}, lookups)
    result_df = lookup_as_of(lookups_df, dimension_df, spec, "day")
    assert collect_tuples(result_df) == sort_rows(
        (*lookup, get_expected_sk(*lookup)) for lookup in lookups
    )

    expected_sks = {get_expected_sk(store_id, day(90)) for store_id in range(21)} - {
        None
    }
    assert {
        row.store_sk
        for row in get_versions_as_of(dimension_df, spec, day(90)).collect()
    } == expected_sks
