"""Ingest delivered text files into staging tables. Invalid lines are kept with a reject reason."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from starkeep.functions.dates import timestamp
from starkeep.jobs.facts import append_to_fact_table
from starkeep.operators.lines import parse_lines
from starkeep.operators.relational import lookup_join
from starkeep.operators.staging import conform_to_schema
from starkeep.session import run_concurrently
from starkeep.sources.files import HadoopFileSystem
from starkeep.sources.landing import (
    FILE_NAME,
    RAW_TEXT,
    list_delivered_files,
    read_delivered_lines,
)
from starkeep.sources.scratch import Materializer, scratch_tables
from starkeep.sources.warehouse import Load, Warehouse
from starkeep.spec import LOADED_AT, REASON, TIMESTAMP, Fact, Feed

REJECT_COLUMNS = {
    FILE_NAME: "string",
    LOADED_AT: TIMESTAMP,
    RAW_TEXT: "string",
    REASON: "string",
}

# Up to this many new files are selected with a name filter, which avoids opening ingested files.
_MAX_FILTER_FILE_NAMES = 2000


def reload_staging(
    spark: SparkSession, delivery: str, feed: Feed, location: str, loaded_at: datetime
) -> bool:
    """Overwrite the staging table with the files in `delivery`; return False if already loaded."""
    with Warehouse(spark, location).begin() as load, scratch_tables(
        spark
    ) as materialize:
        if load.has_batch(feed.staging_table, loaded_at):
            return False
        valid_df, rejected_df = _parse_and_split_lines(
            read_delivered_lines(spark, delivery), feed, loaded_at, materialize
        )
        run_concurrently(
            spark,
            lambda: load.replace(feed.staging_table, valid_df.drop(FILE_NAME)),
            lambda: load.append(feed.rejects_table, rejected_df),
        )
        load.record_batches(feed.staging_table, [loaded_at])
        return True


def ingest_files(
    spark: SparkSession, delivery: str, feed: Feed, location: str, loaded_at: datetime
) -> bool:
    """Append new files in `delivery` to the staging table; return False if there are none.

    Files are identified by folder and name, so a folder can be ingested incrementally as files
    arrive, with either a new load time or the same one.
    """
    with Warehouse(spark, location).begin() as load:
        return _stage_new_files(load, delivery, feed, loaded_at) is not None


def load_fact_files(
    spark: SparkSession,
    delivery: str,
    feed: Feed,
    fact: Fact,
    location: str,
    loaded_at: datetime,
) -> bool:
    """Stage new files and append them to the fact table in one load; return False if none are new.

    Files are tracked as in `ingest_files`. Each line is stored exactly once, as a fact, a rejected
    fact or an invalid line, however files are grouped into runs and even if a load time is reused.
    """
    with Warehouse(spark, location).begin() as load:
        staged_df = _stage_new_files(load, delivery, feed, loaded_at)
        if staged_df is not None:
            append_to_fact_table(
                load, conform_to_schema(staged_df, fact.staging_columns), fact
            )
            load.record_batches(fact.table, [loaded_at])
        return staged_df is not None


def _stage_new_files(
    load: Load, delivery: str, feed: Feed, loaded_at: datetime
) -> DataFrame | None:
    """Stage new files as part of `load`; return their valid rows, or None if no files are new."""
    spark = load.spark
    source_path = lit(HadoopFileSystem(spark, delivery).qualified(delivery))
    files_df = list_delivered_files(spark, delivery).withColumn("delivery", source_path)
    load.declare(feed.files_table, dict(files_df.dtypes))
    with scratch_tables(spark) as materialize:
        files_df = materialize(
            files_df.join(load.read(feed.files_table), files_df.columns, "left_anti")
        )
        file_names = [
            row[FILE_NAME] for row in files_df.take(_MAX_FILTER_FILE_NAMES + 1)
        ]
        if not file_names:
            return None
        lines_df = read_delivered_lines(spark, delivery)
        if len(file_names) <= _MAX_FILTER_FILE_NAMES:
            lines_df = lines_df.where(col(FILE_NAME).isin(file_names))
        else:
            lines_df = lookup_join(lines_df, files_df, [FILE_NAME], "left_semi")
        valid_df, rejected_df = _parse_and_split_lines(
            lines_df, feed, loaded_at, materialize
        )
        return run_concurrently(
            spark,
            lambda: load.append(feed.staging_table, valid_df),
            lambda: load.append(feed.rejects_table, rejected_df),
            lambda: load.append(feed.files_table, files_df),
        )[0]


def _parse_and_split_lines(
    lines_df: DataFrame, feed: Feed, loaded_at: datetime, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and return the valid typed rows and the rejected lines."""
    parsed_df = materialize(
        parse_lines(lines_df, feed, RAW_TEXT).withColumns(
            {
                RAW_TEXT: when(col(REASON).isNotNull(), col(RAW_TEXT)),
                LOADED_AT: timestamp(loaded_at),
            }
        )
    )
    valid_df = parsed_df.where(col(REASON).isNull()).select(
        FILE_NAME, *feed.fields, LOADED_AT
    )
    rejected_df = parsed_df.where(col(REASON).isNotNull()).select(*REJECT_COLUMNS)
    return valid_df, rejected_df
