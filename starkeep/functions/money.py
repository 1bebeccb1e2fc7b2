"""Exact decimal arithmetic that behaves the same with and without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from starkeep.spec import MONEY

MONEY_SUM_TYPE = "decimal(20,2)"
WIDE_MONEY_SUM_TYPE = "decimal(38,2)"

DECIMAL_OVERFLOW = "decimal_overflow"


def try_cast_money(value: Column) -> Column:
    """Cast `value` to `MONEY`, rounding to the nearest cent. Return null on overflow."""
    return value.try_cast(MONEY)


def overflows_money(value: Column) -> Column:
    """Check whether `value` is non-null and overflows the `MONEY` type."""
    return value.isNotNull() & try_cast_money(value).isNull()


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0)).cast(data_type)
