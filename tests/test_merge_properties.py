"""Property tests comparing the single-pass merges with a row-by-row reference model."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from starkeep import Compare, EndDate, Type1Dimension, Type2Dimension, money, text
from starkeep.operators import staging, type1, type2
from tests.samples import D1, T1, T2, T3, T4
from tests.support import OPEN_END_DATE, sort_rows, table, collect_tuples

NAMES = (None, "", "a", "A ", " a", "b", "long")
PRICES = (None, Decimal(0), Decimal(1))
TIMES = (T2, T2 + timedelta(hours=1), T3, T4)

ITEM_SPEC_KWARGS = {
    "table": "items",
    "staging_table": "stg",
    "business_key": {"id": "int"},
}


def generate_values(rng: random.Random) -> tuple:
    return rng.choice(NAMES), rng.choice(PRICES)


def generate_staged_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (rng.choice([None, *range(150)]), *generate_values(rng), rng.choice(TIMES))
        for _ in range(500)
    ]
    return rows + rows[:50]


def get_expected_accepted_rows(
    staged_rows: list[tuple], batch_time
) -> dict[int, tuple]:
    variants_by_key = {}
    for key, name, price, loaded_at in staged_rows:
        if loaded_at == batch_time and key is not None:
            variants_by_key.setdefault(key, set()).add((name, price))
    unambiguous = {
        key: variants.pop()
        for key, variants in sorted(variants_by_key.items())
        if len(variants) == 1
    }
    return {
        key: values for key, values in unambiguous.items() if len(values[0] or "") <= 3
    }


def fold(name: str | None) -> str:
    return (name or "").rstrip(" ").lower()


@given(seed=st.integers())
def test_type1_merge(spark, seed):
    attributes = (text("name", 3), money("price", Compare.NULL_AS_ZERO))
    spec = Type1Dimension(
        **ITEM_SPEC_KWARGS, surrogate_key="sk", attributes=attributes, audit=True
    )
    rng = random.Random(seed)
    existing_rows = [
        (key, 2 * key + 1, *generate_values(rng), T1, T1) for key in range(100)
    ]
    staged_rows = generate_staged_rows(rng)

    expected = {row[0]: row for row in existing_rows}
    for batch_time in TIMES:
        for key, (name, price) in get_expected_accepted_rows(
            staged_rows, batch_time
        ).items():
            if key not in expected:
                max_sk = max(row[1] for row in expected.values())
                expected[key] = (key, max_sk + 1, name, price, batch_time, batch_time)
            _, sk, old_name, old_price, created_at, _ = expected[key]
            if (fold(name), price or 0) != (fold(old_name), old_price or 0):
                expected[key] = (key, sk, name, price, created_at, batch_time)

    accepted_df = staging.get_accepted_rows(
        table(spark, spec.staging_columns, staged_rows), spec
    )
    merged_df = type1.merge(
        table(spark, spec.columns, existing_rows), accepted_df, spec
    )
    assert collect_tuples(merged_df) == sort_rows(expected.values())


@given(seed=st.integers(), convention=st.sampled_from(EndDate))
def test_type2_merge(spark, seed, convention):
    attributes = (text("name", 3), money("price"))
    spec = Type2Dimension(
        **ITEM_SPEC_KWARGS,
        surrogate_key="sk",
        attributes=attributes,
        end_date=convention,
    )
    rng = random.Random(seed)
    existing_rows = [
        (
            sk,
            rng.randrange(100),
            *generate_values(rng),
            D1,
            OPEN_END_DATE,
            rng.choice([True, False, None]),
        )
        for sk in range(1, 400)
    ]
    staged_rows = generate_staged_rows(rng)

    expected = list(existing_rows)
    for batch_time in TIMES:
        batch_date = batch_time.date()
        batch = get_expected_accepted_rows(staged_rows, batch_time)
        prior_current_keys = {row[1] for row in expected if row[6]}
        for index, (_, key, name, price, _, _, is_current) in enumerate(expected):
            if is_current and key in batch:
                if (fold(name), price) != (fold(batch[key][0]), batch[key][1]):
                    end_date = batch_date - timedelta(convention.days_to_successor)
                    expected[index] = (*expected[index][:5], end_date, False)
        keys_to_insert = batch.keys() - {row[1] for row in expected if row[6]}
        for key in sorted(
            keys_to_insert, key=lambda key: (key in prior_current_keys, key)
        ):
            expected.append(
                (len(expected) + 1, key, *batch[key], batch_date, OPEN_END_DATE, True)
            )

    accepted_df = staging.get_accepted_rows(
        table(spark, spec.staging_columns, staged_rows), spec
    )
    merged_df = type2.merge(
        table(spark, spec.columns, existing_rows), accepted_df, spec
    )
    assert collect_tuples(merged_df) == sort_rows(expected)
