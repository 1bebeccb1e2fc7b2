"""Text normalization. Only U+0020 is trimmed; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when

from starkeep.functions.compare import normalize_for_comparison
from starkeep.spec import Compare


def normalize_text(column: str) -> Column:
    """Normalize text for change detection: lowercase, right-trim, and treat null as empty."""
    return normalize_for_comparison(column, Compare.TEXT)


def cleaned(value: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    trimmed = trim(value)
    return when(trimmed != "", trimmed)


def normalize_for_matching(value: Column | str) -> Column:
    """Trim and lowercase text for record matching. Blanks become null, so they never match."""
    return lower(cleaned(value))
