"""Dimension and fact specs that configure every operator and job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Self

LOADED_AT = "loaded_at"
CREATED_AT = "created_at"
MODIFIED_AT = "modified_at"
START_DATE = "start_date"
END_DATE = "end_date"
IS_CURRENT = "is_current"
ACTION = "action_taken"
REASON = "reason"

INSERT = "INSERT"
UPDATE = "UPDATE"

# The partition of a Type 2 table that holds its current versions.
CURRENT = "current"

MONEY = "decimal(10,2)"
TIMESTAMP = "timestamp_ntz"

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def quoted(column: str) -> str:
    """Quote a column name or dotted struct field path for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in column.split("."))


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


class Compare(Enum):
    """Equality rule for an attribute's values. Stored values are never normalized."""

    TEXT = "case and trailing spaces are ignored, and null equals the empty text"
    CASE_SENSITIVE_TEXT = "trailing spaces are ignored, and null equals the empty text"
    NULL_AS_ZERO = "null equals zero"
    EXACT = "null equals only null"


class OnFault(Enum):
    """How a load handles null keys, duplicate keys, over-length strings and decimal overflow."""

    QUARANTINE = (
        "identical rows count once; faulty members are set aside and the rest loads"
    )
    REFUSE = "any fault, even a repeated identical row, fails the whole batch"


class EndDate(Enum):
    """Whether the `end_date` of a Type 2 table is inclusive or exclusive."""

    INCLUSIVE = "a version ends the day before its successor starts"
    EXCLUSIVE = "a version ends on the day its successor starts"

    @property
    def days_to_successor(self) -> int:
        return 1 if self is EndDate.INCLUSIVE else 0


@dataclass(frozen=True)
class Attribute:
    """A descriptive column of a dimension.

    `width` is the maximum string length in characters. In a Type 2 dimension, a change to an
    attribute that is not `tracked` overwrites it on all versions instead of creating a new one.
    """

    name: str
    data_type: str
    compare: Compare = Compare.EXACT
    width: int | None = None
    tracked: bool = True


def text(name: str, width: int | None = None, *, tracked: bool = True) -> Attribute:
    """Create a string attribute whose change detection ignores case and trailing spaces."""
    return Attribute(name, "string", Compare.TEXT, width, tracked)


def money(name: str, compare: Compare = Compare.EXACT) -> Attribute:
    """Create a monetary attribute with two decimal places."""
    return Attribute(name, MONEY, compare)


@dataclass(frozen=True, kw_only=True)
class Dimension:
    """Base class for dimension specs; use `Type1Dimension` or `Type2Dimension`.

    With `clean_text`, staged strings are trimmed and blanks become null before any other step.
    """

    table: str
    staging_table: str
    business_key: Columns
    attributes: tuple[Attribute, ...]
    surrogate_key: str | None = None
    on_fault: OnFault = OnFault.QUARANTINE
    clean_text: bool = False

    def __post_init__(self) -> None:
        names = [*self.keys, *self.attribute_names]
        if not self.keys or not self.tracked:
            raise ValueError(
                f"{self.table} needs a business key and a tracked attribute"
            )
        if len(set(names)) < len(names):
            raise ValueError(f"{self.table} declares a column twice: {names}")

    @property
    def keys(self) -> list[str]:
        return list(self.business_key)

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def tracked(self) -> list[Attribute]:
        return [attribute for attribute in self.attributes if attribute.tracked]

    @property
    def widths(self) -> dict[str, int]:
        return {
            attr.name: attr.width for attr in self.attributes if attr.width is not None
        }

    @property
    def member_columns(self) -> Columns:
        """The columns supplied by the source: the business key and the attributes."""
        return {
            **self.business_key,
            **{attr.name: attr.data_type for attr in self.attributes},
        }

    @property
    def staging_columns(self) -> Columns:
        return {**self.member_columns, LOADED_AT: TIMESTAMP}

    @property
    def columns(self) -> Columns:
        """The schema of the dimension table."""
        raise NotImplementedError

    @property
    def primary_key(self) -> Columns:
        """The columns that uniquely identify a row and that fact foreign keys reference."""
        raise NotImplementedError

    @property
    def quarantine_table(self) -> str:
        return f"{self.table}_quarantine"

    @property
    def changes_table(self) -> str:
        return f"{self.table}_changes"

    @property
    def log_table(self) -> str:
        return f"{self.table}_load_log"

    def without_widths(self) -> Self:
        """Return a copy of this spec without string length limits."""
        unlimited = tuple(
            replace(attribute, width=None) for attribute in self.attributes
        )
        return replace(self, attributes=unlimited)


@dataclass(frozen=True, kw_only=True)
class Type1Dimension(Dimension):
    """An SCD Type 1 dimension: one row per member, overwritten in place.

    `audit` maintains `created_at` and `modified_at`. With `change_test` disabled, every staged row
    overwrites its member, even if the values compare as equal.
    """

    audit: bool = False
    change_test: bool = True

    @property
    def columns(self) -> Columns:
        surrogate = {self.surrogate_key: "bigint"} if self.surrogate_key else {}
        audit = {CREATED_AT: TIMESTAMP, MODIFIED_AT: TIMESTAMP} if self.audit else {}
        return {**self.business_key, **surrogate, **self.member_columns, **audit}

    @property
    def primary_key(self) -> Columns:
        return self.business_key


@dataclass(frozen=True, kw_only=True)
class Type2Dimension(Dimension):
    """An SCD Type 2 dimension: one row per version, with validity dates and a current flag."""

    end_date: EndDate = EndDate.EXCLUSIVE

    def __post_init__(self) -> None:
        super().__post_init__()
        if not self.surrogate_key:
            raise ValueError(
                f"{self.table} needs a surrogate key to tell its versions apart"
            )

    @property
    def columns(self) -> Columns:
        validity = {START_DATE: "date", END_DATE: "date", IS_CURRENT: "boolean"}
        return {**self.primary_key, **self.member_columns, **validity}

    @property
    def primary_key(self) -> Columns:
        return {self.surrogate_key: "bigint"}

    @property
    def overwritten(self) -> list[str]:
        return [
            attribute.name for attribute in self.attributes if not attribute.tracked
        ]

    @property
    def version_order(self) -> list[str]:
        """Sort columns for a member's versions; the surrogate key breaks ties on start date."""
        return [START_DATE, self.surrogate_key]


@dataclass(frozen=True, kw_only=True)
class Fact:
    """An append-only fact table of quantities and amounts, and the dimensions it references.

    `dimensions` maps a role, such as "customer", to its dimension; `priced_by` is the role whose
    `price` attribute supplies the unit price. `by_month` partitions the table by month, and
    `keep_business_keys` stores the business keys alongside the surrogate keys. `carried` lists
    extra staging columns, such as a file name, that are passed through to facts and rejects.
    """

    table: str
    staging_table: str
    surrogate_key: str
    dimensions: Mapping[str, Dimension]
    priced_by: str
    date: str = "sale_date"
    month: str = "sale_month"
    quantity: str = "quantity"
    price: str = "price"
    amount: str = "total_amount"
    by_month: bool = False
    keep_business_keys: bool = False
    carried: Columns = field(default_factory=dict)

    def __post_init__(self) -> None:
        price_dim = self.dimensions.get(self.priced_by)
        if price_dim is None or self.price not in price_dim.attribute_names:
            raise ValueError(
                f"{self.table} finds no {self.price} in role {self.priced_by!r}"
            )

    @property
    def by_staging_table(self) -> dict[str, Dimension | Fact]:
        """All specs in the star schema, keyed by staging table name, dimensions first."""
        return {spec.staging_table: spec for spec in (*self.dimensions.values(), self)}

    @property
    def business_keys(self) -> Columns:
        specs = self.dimensions.values()
        return {
            name: dtype for spec in specs for name, dtype in spec.business_key.items()
        }

    @property
    def foreign_keys(self) -> Columns:
        specs = self.dimensions.values()
        return {
            name: dtype for spec in specs for name, dtype in spec.primary_key.items()
        }

    @property
    def staging_columns(self) -> Columns:
        event_columns = {self.date: "date", self.quantity: "int"}
        return {
            **self.business_keys,
            **event_columns,
            LOADED_AT: TIMESTAMP,
            **self.carried,
        }

    @property
    def columns(self) -> Columns:
        """The schema of the fact table; `loaded_at` identifies each row's source batch."""
        return {
            self.surrogate_key: "bigint",
            **self.foreign_keys,
            **(self.business_keys if self.keep_business_keys else {}),
            self.date: "date",
            self.quantity: "int",
            self.amount: MONEY,
            LOADED_AT: TIMESTAMP,
            **self.carried,
        }

    @property
    def rejects_table(self) -> str:
        return f"{self.table}_rejects"


@dataclass(frozen=True, kw_only=True)
class Feed:
    """A feed of CSV files with a header row that populates a staging table.

    In a `quoted` feed, fields may be enclosed in double quotes and strings are not trimmed.
    Otherwise quotes are literal characters and every field is trimmed.
    """

    name: str
    staging_table: str
    fields: Columns
    quoted: bool = False
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    @property
    def rejects_table(self) -> str:
        return f"{self.staging_table}_rejected_lines"

    @property
    def files_table(self) -> str:
        return f"{self.staging_table}_files"


@dataclass(frozen=True, kw_only=True)
class Summary:
    """An incrementally maintained aggregate table, grouped by `date` and `keys`.

    `sums` columns are summed and `latest` columns keep their maximum. If `row_count` names one of
    the sums, a group is deleted once all of its rows have been retracted.
    """

    table: str
    date: str
    keys: tuple[str, ...]
    sums: Columns
    latest: tuple[str, ...] = ()
    row_count: str | None = None
