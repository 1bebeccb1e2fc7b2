"""Join a fact stream to a stream of late-arriving dimension members."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from starkeep.functions.compare import all_not_null
from starkeep.functions.dates import timestamp
from starkeep.jobs.tables import PENDING, partition_by_pending_status
from starkeep.operators.relational import lookup_join
from starkeep.session import run_concurrently
from starkeep.sources.warehouse import Load
from starkeep.spec import LOADED_AT, TIMESTAMP
from starkeep.streaming.sink import union_streams, part, start_load

SEEN_AT = "seen_at"


def start_late_member_join(
    facts: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    table: str,
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Write every fact to `table` with `seen_at`, its member's first load time in the join window.

    The window extends `tolerance` before and after the fact's `loaded_at`. Each stream must arrive
    in ascending `loaded_at` order; how the two interleave does not matter. A fact stays pending
    until it is matched or the member stream advances past its window, and is never updated after
    that. Likewise, a member event is evicted once the fact stream advances past its window.

    A stream-stream outer join would duplicate a fact for each match, and withhold unmatched facts
    for as long as either stream is idle.
    """
    member_events_table = f"{table}_sightings"

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        new_facts_df = part(batch_df, "facts")
        new_members_df = part(batch_df, "members").where(all_not_null(keys))
        load.declare(table, {**dict(new_facts_df.dtypes), SEEN_AT: TIMESTAMP})
        load.declare(member_events_table, dict(new_members_df.dtypes))
        pending_df = load.read(table, [PENDING]).drop(SEEN_AT).unionByName(new_facts_df)
        member_events_df = load.read(member_events_table).unionByName(
            new_members_df.distinct()
        )

        max_load_times = batch_df.agg(
            F.max(f"facts.{LOADED_AT}"), F.max(f"members.{LOADED_AT}")
        ).first()
        is_member_expired, is_fact_expired = (
            col(LOADED_AT) < timestamp(max_time - tolerance) if max_time else lit(False)
            for max_time in max_load_times
        )
        first_seen_df = _join_first_seen_times(
            pending_df, member_events_df, keys, tolerance
        )
        joined_df = lookup_join(pending_df, first_seen_df, [*keys, LOADED_AT])
        partitioning = partition_by_pending_status(
            settled=isnotnull(SEEN_AT) | is_fact_expired
        )
        run_concurrently(
            load.spark,
            lambda: load.rewrite(table, [PENDING], joined_df, partitioning),
            lambda: load.replace(
                member_events_table, member_events_df.where(~is_member_expired)
            ),
        )

    streams = union_streams(
        {"facts": facts, "members": members.select(*keys, LOADED_AT)}
    )
    return start_load(streams, table, location, process_batch, every)


def _join_first_seen_times(
    facts: DataFrame,
    member_events: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Return the earliest member load time within `tolerance` for each fact key and load time.

    Both join sides have one row per member and batch, however many facts a member has.
    """
    loaded_at = col(LOADED_AT)
    interval = lit(tolerance)
    return (
        facts.select(*keys, LOADED_AT)
        .distinct()
        .join(member_events.withColumnRenamed(LOADED_AT, SEEN_AT), list(keys))
        .where(col(SEEN_AT).between(loaded_at - interval, loaded_at + interval))
        .groupBy(*keys, LOADED_AT)
        .agg(F.min(SEEN_AT).alias(SEEN_AT))
    )
