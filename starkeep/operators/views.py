"""Read-only views over dimensions and star schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from starkeep.operators.keys import assign_keys
from starkeep.operators.relational import get_max_row_per_key
from starkeep.operators.sequences import Sequences
from starkeep.spec import IS_CURRENT, Dimension, Fact, Type2Dimension


def get_current_rows(dimension: DataFrame) -> DataFrame:
    """Return every version flagged current, regardless of its effective dates."""
    return dimension.where(IS_CURRENT)


def get_active_rows(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Return the rows a new fact can reference: all rows for Type 1, current rows for Type 2."""
    return (
        get_current_rows(dimension) if isinstance(spec, Type2Dimension) else dimension
    )


def get_current_members(
    dimension: DataFrame, spec: Type2Dimension, *columns: str
) -> DataFrame:
    """Return keys and `columns` of each member's current version with the highest surrogate key."""
    current = get_current_rows(dimension).select(
        *spec.keys, spec.surrogate_key, *columns
    )
    return get_max_row_per_key(current, spec.keys, [spec.surrogate_key])


def with_status(dimension: DataFrame) -> DataFrame:
    """Add a `status` column of Current or Historical. A null flag counts as Historical."""
    status = when(col(IS_CURRENT), "Current").otherwise("Historical")
    return dimension.withColumn("status", status)


def list_versions(dimension: DataFrame, spec: Type2Dimension) -> DataFrame:
    """List all versions by member and start date, numbered both per member and overall."""
    numbered = Sequences.of(dimension, spec.keys, spec.version_order).with_number(
        "version_no"
    )
    return assign_keys(
        numbered.rows, "listing_position", [*spec.keys, *spec.version_order]
    ).rows


def star_join(
    facts: DataFrame,
    fact: Fact,
    dimensions: Mapping[str, DataFrame],
    **columns: Sequence[Column | str],
) -> DataFrame:
    """Join facts to the dimension rows they reference, adding the `columns` given for each role.

    A Type 2 role returns the member's version as of the fact load, and a Type 1 role its current
    state. The joins are inner, so a fact with no match in any one of the given roles is dropped.
    """
    for role, role_columns in columns.items():
        join_keys = list(fact.dimensions[role].primary_key)
        facts = facts.join(
            dimensions[role].select(*join_keys, *role_columns), join_keys
        )
    return facts
