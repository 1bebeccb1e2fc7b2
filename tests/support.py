"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starkeep import Warehouse
from starkeep.operators.relational import TASK_ROWS_SETTING
from starkeep.operators.sequences import HOT_KEY_SETTING
from starkeep.spec import Columns, to_ddl

OPEN_END_DATE = date(9999, 12, 31)

STRESS_SETTINGS = {
    HOT_KEY_SETTING: 4,
    TASK_ROWS_SETTING: 200,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 3,
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def make_arrow_table(columns: Columns, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, columns: Columns, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows), to_ddl(columns))


def store(
    warehouse: Warehouse, name: str, columns: Columns, rows: Iterable[tuple]
) -> None:
    with warehouse.begin() as txn:
        txn.replace(name, table(warehouse.spark, columns, rows))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir: Path | str):
    """Return a DuckDB connection with one view per Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET memory_limit = '6GB'; SET temp_directory = ''")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query.

    Rows are compared as multisets, and floats to nine significant digits. If the query omits
    `sale_id`, the generated ids must be unique and, when they extend an existing fact table,
    greater than all of its ids.
    """
    connection = connect_duckdb(data_dir)
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    types = [
        (name, _SPARK_TYPE_NAMES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    if "sale_id" in result.columns and "sale_id" not in dict(types):
        (max_stored_id,) = connection.execute(
            "SELECT max(sale_id) FROM fact_sales"
        ).fetchone()
        id_offset = (max_stored_id or 0) if "dim_products" in sql else 0
        ids = [sale_id for (sale_id,) in result.select("sale_id").collect()]
        assert result.dtypes[0] == ("sale_id", "bigint")
        assert len(set(ids)) == len(ids) and all(sale_id > id_offset for sale_id in ids)
        result = result.drop("sale_id")
    assert result.dtypes == types, f"columns {result.dtypes}, expected {types}"

    actual = _to_multiset(result.collect())
    expected = _to_multiset(connection.execute(sql).fetchall())
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, (
        f"{len(extra)} unexpected rows, such as {sorted(extra, key=str)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:3]}"
    )


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    def normalize_float(value: object) -> object:
        if not isinstance(value, float):
            return value
        return "0" if math.isclose(value, 0, abs_tol=1e-9) else f"{value:.9g}"

    return Counter(tuple(map(normalize_float, row)) for row in rows)
