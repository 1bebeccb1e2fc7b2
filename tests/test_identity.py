from __future__ import annotations

import random
from itertools import combinations, pairwise

from starkeep.operators import identity
from tests.support import sort_rows, table, collect_tuples


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (5000, 5000),
    ]
    components = identity.connected_components(
        table(spark, {"a": "int", "b": "int"}, edges)
    )

    expected_star = [(node, 1000) for node in (*range(1000, 1100), 2000)]
    assert (
        collect_tuples(components) == [(node, 0) for node in range(300)] + expected_star
    )


def test_identifier_shared_by_too_many_members_is_ignored(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (3, "b"), (4, None), (5, None)]
    rows += [(member, "placeholder") for member in (1, 4, 6)]
    df = table(spark, {"member": "int", "token": "string"}, rows)

    groups = identity.resolve_identities(df, "member", "token", most_holders=2)
    assert collect_tuples(groups) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def test_near_duplicates_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(identity, "_TILE_MEMBERS", 4)
    rng = random.Random(1)
    people = [
        (
            key,
            rng.choice(["x", "y", None]),
            "".join(rng.choices("aé🌿 ", k=rng.randint(1, 5))),
        )
        for key in rng.sample(range(999), 250)
    ]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(sorted(people), 2)
        if left[1] and left[1] == right[1]
        if (distance := edit_distance(left[2], right[2])) <= 1
    ]
    df = table(spark, {"id": "int", "town": "string", "name": "string"}, people)
    assert collect_tuples(
        identity.find_near_duplicates(df, "id", "name", ["town"])
    ) == sort_rows(expected)
