"""Transform staged rows into facts: key lookups, pricing, rejects and corrections.

`dimensions` always maps each role of the fact to its dimension DataFrame. Every lookup is a
left join that matches at most one row, so staged rows are never dropped or duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    max_by,
    try_multiply,
    when,
)

from starkeep.functions.compare import any_null, any_of
from starkeep.functions.money import try_cast_money, overflows_money
from starkeep.operators.relational import lookup_join
from starkeep.operators.temporal import lookup_as_of
from starkeep.spec import IS_CURRENT, REASON, Dimension, Fact, Type2Dimension

ACCEPTED = "accepted"
AMOUNT_OVERFLOW = "amount_overflow"
NO_VERSION = "no_version"


def bind_current(
    staged: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each staged row to the current dimension members and price it, ignoring history.

    Adds the foreign keys, the amount, `amount_overflow` and `<role>_fault`. The fault is 'null'
    (null key), 'unknown' (no Type 1 match), 'no_version' (no Type 2 match), or null on success.
    Rows with no fault or overflow are `accepted`; the rest list all their errors in `reason`.
    """
    df = staged
    for role, spec in fact.dimensions.items():
        members = _get_current_member_lookup(
            dimensions[role], spec, _get_price_columns(fact, role)
        )
        unmatched_code = NO_VERSION if isinstance(spec, Type2Dimension) else "unknown"
        error_code = when(any_null(spec.keys), "null").when(
            isnull("_found"), unmatched_code
        )
        df = lookup_join(df, members.withColumn("_found", lit(True)), spec.keys)
        df = df.withColumn(f"{role}_fault", error_code).drop("_found")
    return _price_and_validate(df, fact)


def refine_reject_reasons(
    rejects: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Refine 'no_version' to 'not_current' if the member has closed versions, else 'unknown'.

    `rejects` is read more than once, so it should be materialized.
    """
    df = rejects
    for role, spec in _get_type2_roles(fact).items():
        error_column = f"{role}_fault"
        is_unmatched = col(error_column) == NO_VERSION
        unmatched_keys = rejects.where(is_unmatched).select(*spec.keys).distinct()
        expired_keys = (
            dimensions[role]
            .select(*spec.keys)
            .join(unmatched_keys, spec.keys, "left_semi")
        )
        df = lookup_join(
            df, expired_keys.distinct().withColumn("_retired", lit(True)), spec.keys
        )
        refined_code = when(col("_retired"), "not_current").when(
            is_unmatched, "unknown"
        )
        df = df.withColumn(error_column, coalesce(refined_code, error_column)).drop(
            "_retired"
        )
    return _add_validation_columns(df, fact)


def reconstruct_staged_rows(
    facts: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconstruct the staged rows that the stored facts were loaded from."""
    for role, spec in _get_type2_roles(fact).items():
        key_mapping = dimensions[role].select(spec.surrogate_key, *spec.keys)
        facts = lookup_join(facts.drop(*spec.keys), key_mapping, [spec.surrogate_key])
    return facts.select(*fact.staging_columns)


def bind_as_of(
    staged: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Like `bind_current`, but use the versions and price in effect on each row's date.

    Every role must be a Type 2 dimension. The fault codes are 'null' and 'no_version'.
    """
    df = staged
    for role, spec in fact.dimensions.items():
        df = lookup_as_of(
            df, dimensions[role], spec, fact.date, _get_price_columns(fact, role)
        )
        is_unmatched = col(spec.surrogate_key).isNull()
        error_code = when(any_null(spec.keys), "null").when(is_unmatched, NO_VERSION)
        df = df.withColumn(f"{role}_fault", error_code)
    return _price_and_validate(df, fact)


def find_stale_dimension_keys(
    facts: DataFrame, fact: Fact, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find facts that reference a dimension version other than the one in effect on their date.

    Each Type 2 key is returned as `old_<key>` and `new_<key>`. A key is unchanged if it is null or
    unknown, or if its member had no version on that date.
    """
    type2_roles = _get_type2_roles(fact)
    surrogate_keys = [spec.surrogate_key for spec in type2_roles.values()]
    df = facts.select(fact.surrogate_key, fact.date, *surrogate_keys).where(
        col(fact.date).isNotNull()
    )
    for role, spec in type2_roles.items():
        key, dimension = spec.surrogate_key, dimensions[role]
        df = df.join(dimension.select(key, *spec.keys), key, "left")
        df = lookup_as_of(
            df.withColumnRenamed(key, f"old_{key}"), dimension, spec, fact.date
        )
        df = df.withColumn(f"new_{key}", coalesce(key, f"old_{key}")).drop(
            key, *spec.keys
        )
    is_stale = any_of(col(f"old_{key}") != col(f"new_{key}") for key in surrogate_keys)
    key_columns = (
        f"{prefix}_{key}" for key in surrogate_keys for prefix in ("old", "new")
    )
    return df.where(is_stale).select(fact.surrogate_key, fact.date, *key_columns)


def apply_key_corrections(
    facts: DataFrame, stale_keys: DataFrame, fact: Fact
) -> DataFrame:
    """Return all facts with the corrections from `find_stale_dimension_keys` applied."""
    surrogate_keys = [spec.surrogate_key for spec in _get_type2_roles(fact).values()]
    corrections = stale_keys.select(
        fact.surrogate_key, *(f"new_{key}" for key in surrogate_keys)
    )
    return (
        facts.join(corrections, fact.surrogate_key, "left")
        .withColumns({key: coalesce(f"new_{key}", key) for key in surrogate_keys})
        .select(*facts.columns)
    )


def _get_type2_roles(fact: Fact) -> dict[str, Type2Dimension]:
    roles = fact.dimensions.items()
    return {role: spec for role, spec in roles if isinstance(spec, Type2Dimension)}


def _get_price_columns(fact: Fact, role: str) -> list[str]:
    return [fact.price] if role == fact.priced_by else []


def _get_current_member_lookup(
    dimension: DataFrame, spec: Dimension, columns: list[str]
) -> DataFrame:
    """Return one row per current member, taken from its current version with the highest key."""
    if not isinstance(spec, Type2Dimension):
        return dimension.select(*spec.keys, *columns)
    surrogate_key = spec.surrogate_key
    latest_values = (max_by(name, surrogate_key).alias(name) for name in columns)
    return (
        dimension.where(IS_CURRENT)
        .groupBy(*spec.keys)
        .agg(F.max(surrogate_key).alias(surrogate_key), *latest_values)
    )


def _price_and_validate(df: DataFrame, fact: Fact) -> DataFrame:
    raw_amount = try_multiply(fact.quantity, fact.price)
    df = df.withColumns(
        {
            fact.amount: try_cast_money(raw_amount),
            AMOUNT_OVERFLOW: overflows_money(raw_amount),
        }
    )
    return _add_validation_columns(df.drop(fact.price), fact)


def _add_validation_columns(df: DataFrame, fact: Fact) -> DataFrame:
    errors = [concat(lit(f"{role}_"), f"{role}_fault") for role in fact.dimensions]
    errors.append(when(col(AMOUNT_OVERFLOW), AMOUNT_OVERFLOW))
    first_error = coalesce(*errors)
    reason = when(isnotnull(first_error), concat_ws(",", *errors))
    return df.withColumns({ACCEPTED: isnull(first_error), REASON: reason})
