"""Streaming loads for fact tables, daily aggregates and full star schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    input_file_name,
    octet_length,
    substring,
    substring_index,
)
from pyspark.sql.streaming import StreamingQuery

from starkeep.jobs.facts import DELIVERY, append_unloaded
from starkeep.jobs.star import declare_star_schema
from starkeep.jobs.summaries import fold_into
from starkeep.jobs.tables import stage
from starkeep.operators import staging
from starkeep.session import run_concurrently
from starkeep.sources.scratch import Materializer, scratch_tables
from starkeep.sources.warehouse import Load
from starkeep.spec import Dimension, Fact, Summary
from starkeep.streaming.dimensions import merge_arrived
from starkeep.streaming.sink import union_streams, part, start_load

# For one table, maps each incoming batch's load time to the callable that loads it.
_StepsByLoadTime = dict[datetime, Callable[..., object]]


def start_fact_load(
    stream: DataFrame,
    fact: Fact,
    location: str,
    every: str | None = None,
    *,
    skip_redelivered: bool = False,
) -> StreamingQuery:
    """Append each staged row exactly once, as a fact or a reject, using the current dimensions.

    A batch may be split arbitrarily, so two deliveries with identical rows count as separate sales.
    Set `skip_redelivered` if the producer may instead resend a delivery under a new name.
    """
    process_batch = partial(
        append_unloaded, fact=fact, skip_redelivered=skip_redelivered
    )
    return start_load(
        _conform_stream(stream, fact), fact.table, location, process_batch, every
    )


def start_summary_load(
    stream: DataFrame, summary: Summary, location: str, every: str | None = None
) -> StreamingQuery:
    """Add each row to its date's totals, even if late. Rows must have the summary's columns."""
    return start_load(
        stream, summary.table, location, partial(fold_into, summary=summary), every
    )


def start_star_refresh(
    streams: Mapping[str, DataFrame],
    fact: Fact,
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh a star schema from one independent stream per staging table.

    Streams do not wait for each other: a fact resolves to the dimension versions that are current
    at processing time. Each micro-batch is committed atomically and processed in load time order,
    dimensions before facts, so that a backlog is not priced at its latest prices. A batch may span
    several deliveries; an exact duplicate of an earlier delivery is skipped.
    """
    specs = fact.by_staging_table
    dimensions = [specs[name] for name in streams if name != fact.staging_table]

    def plan_dimension_merges(
        load: Load, batch_df: DataFrame, spec: Dimension
    ) -> _StepsByLoadTime:
        staged_df = stage(load, part(batch_df, spec.staging_table), spec, None)
        merge = partial(merge_arrived, load, staged_df, spec)
        return {
            time: partial(merge, [(time, fingerprint)])
            for time, fingerprint in staging.compute_batch_fingerprints(staged_df)
        }

    def plan_fact_appends(
        load: Load, batch_df: DataFrame, materialize: Materializer
    ) -> _StepsByLoadTime:
        if fact.staging_table not in streams:
            return {}
        staged_df = part(batch_df, fact.staging_table)
        load_times = staging.get_load_times(staged_df)
        # A backlog is scanned once per batch, so materialize its facts separately.
        staged_df = materialize(staged_df) if len(load_times) > 1 else staged_df
        append = partial(append_unloaded, load, fact=fact)
        return {
            time: partial(append, staging.filter_by_load_times(staged_df, time))
            for time in load_times
        }

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        declare_star_schema(load, fact)
        with scratch_tables(load.spark) as materialize:
            # A micro-batch can only be scanned in full; materialize it to read each stream alone.
            batch_df = materialize(batch_df)
            *dimension_steps, fact_steps = run_concurrently(
                load.spark,
                *(
                    partial(plan_dimension_merges, load, batch_df, dim)
                    for dim in dimensions
                ),
                partial(plan_fact_appends, load, batch_df, materialize),
            )
            # Files are immutable, so one batch's facts can load while the next batch is merged.
            pending_appends = []
            for time in sorted(set().union(*dimension_steps, fact_steps)):
                run_concurrently(
                    load.spark,
                    *(steps[time] for steps in dimension_steps if time in steps),
                    *pending_appends,
                )
                pending_appends = (
                    [partial(fact_steps[time], against=load.so_far())]
                    if time in fact_steps
                    else []
                )
            run_concurrently(load.spark, *pending_appends)

    conformed_streams = {
        name: _conform_stream(stream, specs[name]) for name, stream in streams.items()
    }
    return start_load(
        union_streams(conformed_streams),
        f"{fact.table}_star",
        location,
        process_batch,
        every,
    )


def _conform_stream(stream: DataFrame, spec: Dimension | Fact) -> DataFrame:
    """Conform to the staging schema. Facts also get `delivery`: their source directory, if any."""
    if isinstance(spec, Dimension):
        return staging.conform_dimension_rows(stream, spec)
    # Avoid a regex here: it would cost more than reading the row.
    path = input_file_name()
    filename_bytes = octet_length(substring_index(path, "/", -1))
    directory = substring(
        path.cast("binary"), 1, octet_length(path) - filename_bytes - 1
    )
    return staging.conform_to_schema(stream, spec.staging_columns).withColumn(
        DELIVERY, directory.cast("string")
    )
