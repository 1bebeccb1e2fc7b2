"""Parse the raw lines of a feed into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, when

from starkeep.functions.compare import exceeds_max_length
from starkeep.functions.money import DECIMAL_OVERFLOW
from starkeep.functions.parsing import (
    overflows_decimal,
    plain_fields,
    quoted_fields,
    parse_field,
)
from starkeep.operators.staging import OVER_LONG_TEXT
from starkeep.spec import REASON, Feed


def parse_lines(
    lines_df: DataFrame, feed: Feed, text_col: str = "raw_text"
) -> DataFrame:
    """Parse each line into the feed's typed columns, dropping empty lines and headers.

    An invalid line gets null fields, and its first validation error is recorded in `reason`.
    """
    line, fields = col(text_col), col("_fields")
    split_fields = quoted_fields if feed.quoted else plain_fields
    raw_fields = {name: get(fields, index) for index, name in enumerate(feed.fields)}

    reason = when(fields.isNull(), "bad_quoting")
    reason = reason.when(size(fields) != len(raw_fields), "wrong_field_count")
    for name, field in raw_fields.items():
        if feed.fields[name].startswith("decimal"):
            reason = reason.when(
                overflows_decimal(field, feed.fields[name]), DECIMAL_OVERFLOW
            )
        reason = reason.when(
            field.isNotNull() & col(name).isNull(), f"unreadable_{name}"
        )
    for name in feed.required:
        reason = reason.when(col(name).isNull(), f"null_{name}")
    reason = reason.when(exceeds_max_length(feed.widths), OVER_LONG_TEXT)

    return (
        lines_df.where(~line.isin("", feed.header))
        .withColumn("_fields", split_fields(line))
        .withColumns(
            {
                name: parse_field(raw_fields[name], data_type)
                for name, data_type in feed.fields.items()
            }
        )
        .withColumn(REASON, reason)
        .withColumns(
            {name: when(col(REASON).isNull(), col(name)) for name in raw_fields}
        )
        .drop("_fields")
    )
