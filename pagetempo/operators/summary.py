"""Build the summary table from events: one row per session and metric id, with session-level labels.

A browser reports a metric again under the same metric id whenever it changes. A *group* is the set of events in
`SUMMARY_EVENT_NAMES` that share a session and metric id, with null treated as an id. Conflicting values within a
group, including the event name, resolve to the minimum so that the output is deterministic.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    element_at,
    floor,
    lit,
    try_subtract,
    unix_seconds,
    when,
)

from pagetempo.functions.metrics import engagement_label, to_summary_units, user_type
from pagetempo.functions.numbers import money_sum
from pagetempo.functions.times import format_compact_date, date_at_offset
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import block_pushdown, filter_not_null
from pagetempo.operators.joins import (
    CO_PARTITION_JOIN_CONF,
    FileBucketer,
    build_file_bucketer,
    with_group_totals,
)
from pagetempo.schema import (
    DESCRIPTIVE_COLUMNS,
    ENGAGED,
    SUMMARY_EVENT_NAMES,
    NEW_USER,
    SESSION,
    SESSION_MARKER_EVENTS,
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
)
from pagetempo.session import default_settings
from pagetempo.sources.tables import VersionedTable


def extract_reports(events: DataFrame, *extra: str | Column) -> DataFrame:
    """Flatten the events in `SUMMARY_EVENT_NAMES` to the group schema, so each report is a single-event group."""
    value_columns = (
        "event_name",
        "event_time",
        "metric_value",
        "session_engaged",
        "purchase_revenue",
    )
    flattened = flatten(
        events,
        *extra,
        *SUMMARY_KEY,
        *DESCRIPTIVE_COLUMNS,
        *value_columns,
        named=SUMMARY_EVENT_NAMES
    )
    return flattened.withColumnsRenamed(
        {"event_time": "event_timestamp", "purchase_revenue": "session_revenue"}
    )


def filter_session_reports(reports: DataFrame) -> DataFrame:
    """Drop reports without a session id. Few lack one, so pushdown is blocked to avoid extracting the id twice."""
    return filter_not_null(block_pushdown(reports, SESSION), SESSION)


def min_event_name() -> Column:
    """Return an aggregate for the minimum event name among `SUMMARY_EVENT_NAMES`.

    It compares positions in the sorted list of names, because aggregating strings forces a sort aggregate.
    This lets queries that need no descriptive columns use a hash aggregate.
    """
    names = lit(sorted(SUMMARY_EVENT_NAMES))
    return element_at(
        names, F.min(array_position(names, col("event_name"))).cast("int")
    )


@functools.cache
def group_values() -> tuple[Column, ...]:
    """Return the group aggregates. Each keeps its input column name, so partial results can be re-aggregated."""
    return (
        min_event_name().alias("event_name"),
        *(F.min(name).alias(name) for name in DESCRIPTIVE_COLUMNS),
        *(
            F.max(name).alias(name)
            for name in ("event_timestamp", "metric_value", "session_engaged")
        ),
        money_sum("session_revenue").alias("session_revenue"),
    )


def merge_groups(partial_groups: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate individual reports or partial groups, such as per-shard results, into complete groups."""
    return partial_groups.groupBy(*SUMMARY_KEY, *within).agg(*group_values())


def build_session_groups(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Group the events that have a session id, using the event columns `within` as additional grouping keys."""
    return merge_groups(
        filter_session_reports(extract_reports(events, *within)), within
    )


def is_metric_group() -> Column:
    return ~col("event_name").isin(*SESSION_MARKER_EVENTS)


def is_new_user_marker() -> Column:
    return col("event_name") == "first_visit"


def is_engagement_marker() -> Column:
    return col("session_engaged") > 0


def session_label_aggregates() -> list[Column]:
    """Return the aggregates that derive `user_type` and `session_engagement` from a session's groups."""
    return [
        user_type(F.max(is_new_user_marker())).alias("user_type"),
        engagement_label(F.max(is_engagement_marker())).alias("session_engagement"),
    ]


def label_counts() -> list[Column]:
    """Return the aggregates that count summary rows from new users and from engaged sessions."""
    return [
        count_if(col("user_type") == NEW_USER).alias("new_user_rows"),
        count_if(col("session_engagement") == ENGAGED).alias("engaged_rows"),
    ]


def first_hour_quarter() -> Column:
    """Return the row's 15-minute bucket (0-3) within its session's first hour, or null outside that hour."""
    elapsed_seconds = try_subtract(unix_seconds("event_timestamp"), col(SESSION))
    return when(elapsed_seconds.between(0, 3599), floor(elapsed_seconds / 900))


def with_session_labels(
    groups: DataFrame, within: Sequence[str] = (), filing: FileBucketer | None = None
) -> DataFrame:
    """Add `user_type` and `session_engagement` to every group, handling skewed sessions.

    Hot keys come from stuck session ids that never expire, so only groups outside a session's first hour are
    salted by hash. The rest are co-located in 15-minute buckets.
    """
    flagged = with_group_totals(
        groups,
        [SESSION, *within],
        small_slice=first_hour_quarter(),
        filing=filing,
        user_type=(F.max, is_new_user_marker()),
        session_engagement=(F.max, is_engagement_marker()),
    )
    return flagged.withColumns(
        {
            "user_type": user_type(col("user_type")),
            "session_engagement": engagement_label(col("session_engagement")),
        }
    )


def select_metric_rows(groups: DataFrame) -> DataFrame:
    """Return metric groups with name, date and value in summary units. Label sessions first: this drops markers."""
    return with_metric_columns(groups.filter(is_metric_group()))


def with_metric_columns(groups: DataFrame) -> DataFrame:
    return groups.withColumns(
        {
            "metric_name": col("event_name"),
            "metric_value": to_summary_units(col("event_name"), col("metric_value")),
            "event_date": format_compact_date(date_at_offset("event_timestamp")),
        }
    )


def summarize_groups(groups: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build summary rows from `groups`, which must contain every group of each session."""
    return select_metric_rows(with_session_labels(groups, within)).select(
        *within, *SUMMARY_COLUMNS
    )


def summarize_reports(reports: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build summary rows from the output of `extract_reports`."""
    return summarize_groups(
        merge_groups(filter_session_reports(reports), within), within
    )


def summarize(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build summary rows from nested events. Sessions are never merged across values of the `within` columns."""
    return summarize_reports(extract_reports(events, *within), within)


def write_groups(
    table: VersionedTable,
    groups: DataFrame,
    like: DataFrame,
    extra: Sequence[str] = (),
    **marks
) -> None:
    """Overwrite a `summary_table` with the summary of `groups`, including their `extra` columns.

    A single shuffle both labels the groups and clusters them by day. Partition sizes are estimated from `like`, the
    source reports or partial groups, from which only the timestamps are read.
    """
    labelled = with_session_labels(
        groups, filing=build_file_bucketer(like, date_at_offset("event_timestamp"))
    )
    with default_settings(groups.sparkSession, CO_PARTITION_JOIN_CONF):
        table.without_shuffle().replace(
            select_metric_rows(labelled).select(*SUMMARY_COLUMNS, *extra), **marks
        )


def write_summary(table: VersionedTable, reports: DataFrame) -> None:
    """Summarize the output of `extract_reports` and overwrite a `summary_table` with the result."""
    write_groups(table, merge_groups(filter_session_reports(reports)), like=reports)
