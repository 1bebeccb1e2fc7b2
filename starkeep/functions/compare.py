"""Change detection and other multi-column expressions.

These are rebuilt for every batch. Each is passed to Spark as a single SQL string, which takes one
JVM call, whereas an equivalent tree of `Column` operators takes dozens.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from starkeep.spec import Attribute, Compare, quoted

_NORMALIZATION_TEMPLATES = {
    Compare.TEXT: "lower(rtrim(coalesce({}, '')))",
    Compare.CASE_SENSITIVE_TEXT: "rtrim(coalesce({}, ''))",
    Compare.NULL_AS_ZERO: "coalesce({}, 0)",
    Compare.EXACT: "{}",
}


def normalize_for_comparison(column: str, rule: Compare) -> Column:
    """Normalize `column` so that values are equal exactly when they match under `rule`."""
    return expr(_NORMALIZATION_TEMPLATES[rule].format(quoted(column)))


def state(attributes: Iterable[Attribute], parent_struct: str | None = None) -> Column:
    """Return a struct of the normalized `attributes`, read from `parent_struct` if given.

    Two such structs differ exactly when an attribute changed. The comparison is null-safe.
    """
    prefix = f"{parent_struct}." if parent_struct else ""
    fields = (
        f"{_NORMALIZATION_TEMPLATES[attr.compare].format(quoted(prefix + attr.name))} AS {quoted(attr.name)}"
        for attr in attributes
    )
    return expr(f"struct({', '.join(fields)})")


def differs(attribute: Attribute, left: str, right: str) -> Column:
    """Check whether `attribute` differs between the struct columns `left` and `right`."""
    return state([attribute], left) != state([attribute], right)


def overrides_from_struct(
    struct_column: str, columns: Iterable[str]
) -> dict[str, Column]:
    """Return expressions that overwrite `columns` from `struct_column`, including null fields.

    Rows where the struct itself is null keep their existing values.
    """
    source = quoted(struct_column)
    return {
        name: expr(f"IF({source} IS NULL, {quoted(name)}, {source}.{quoted(name)})")
        for name in columns
    }


def fingerprint(columns: Iterable[str]) -> Column:
    """Return an order-independent aggregate checksum of a group's rows, counting duplicates."""
    # xxhash64 skips nulls, so precede each value with a null indicator.
    hash_inputs = ", ".join(
        f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns
    )
    return expr(
        f"concat(count(*), ':', sum(CAST(xxhash64({hash_inputs}) AS decimal(28,0))))"
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Iterable[str]) -> Column:
    return _any_of_sql(f"{quoted(name)} IS NULL" for name in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this pushes down to Parquet scans."""
    return expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length in code points. Nulls are ignored."""
    return _any_of_sql(
        f"(length({quoted(name)}) > {limit}) IS TRUE"
        for name, limit in max_lengths.items()
    )


def _any_of_sql(conditions: Iterable[str]) -> Column:
    return expr(" OR ".join(conditions) or "false")
