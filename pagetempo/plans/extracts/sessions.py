"""Session-level extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    grouping,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagetempo.functions.metrics import engagement_label, to_summary_units, user_type
from pagetempo.functions.numbers import floor_divide, money_sum, nearest_rank
from pagetempo.functions.times import MINUTE, time_slot
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup, with_group_totals
from pagetempo.operators.ordered import with_preceding_sums
from pagetempo.operators.percentiles import percentiles
from pagetempo.operators.summary import (
    min_event_name,
    filter_session_reports,
    is_metric_group,
    extract_reports,
    is_engagement_marker,
    is_new_user_marker,
    select_metric_rows,
    build_session_groups,
    session_label_aggregates,
)
from pagetempo.schema import (
    SESSION,
    SESSION_LABELS,
    SUMMARY_COLUMNS,
    SUMMARY_KEY,
    VISITOR,
)
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import summary_table
from pagetempo.sources.scratch import materialize, new_scratch_path
from pagetempo.sources.tables import VersionedTable


def label_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its labels, summary row count, first and last timestamps, and shard count.

    Labels are derived from the session's summary groups and the shard count from its shard dates. Grouping sets
    compute both in a single pass.
    """
    summary_keys = list(SUMMARY_KEY)
    shard_keys = [SESSION, "event_date"]
    partial_aggregates = (
        filter_session_reports(extract_reports(events, "event_date"))
        .groupingSets([summary_keys, shard_keys], *SUMMARY_KEY, "event_date")
        .agg(
            when(grouping("event_date") == 1, min_event_name()).alias("event_name"),
            F.max("session_engaged").alias("session_engaged"),
            F.min("event_timestamp").alias("first_time"),
            F.max("event_timestamp").alias("last_time"),
        )
    )
    return partial_aggregates.groupBy(SESSION).agg(
        *session_label_aggregates(),
        count_if(is_metric_group()).alias("summary_rows"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        count("event_date").alias("shards"),
    )


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every session by user type and engagement, including sessions with no metrics."""
    return label_sessions(SiteData(spark, data_dir).daily_events())


def nest_measurements(
    measurements: DataFrame, max_length: int | None = None
) -> DataFrame:
    """Collect measurements into one array per session and UTC day, sorted by timestamp and metric id.

    Each array must fit in a single task's memory, which a heavily shared session id can exceed. If `max_length` is
    set, each day is split in order into chunks of at most that size, indexed by `part` from 0. No data is dropped.
    """
    keys = [SESSION, "day"]
    if max_length:
        with_sort_key = measurements.withColumns(
            {"place": struct("event_timestamp", "metric_id"), "one": lit(1)}
        )
        indexed = with_preceding_sums(
            with_sort_key,
            keys,
            "place",
            time_slot("event_timestamp", MINUTE),
            {"before": "one"},
        )
        measurements = indexed.withColumn(
            "part", floor_divide(col("before"), max_length)
        )
        keys = [*keys, "part"]
    measurement_struct = struct(
        "event_timestamp", "metric_id", "metric_name", "metric_value", "page_path"
    )
    return measurements.groupBy(*keys, *SESSION_LABELS).agg(
        count("*").alias("measurement_count"),
        sort_array(collect_list(measurement_struct)).alias("measurements"),
    )


def unnest_measurements(nested: DataFrame) -> DataFrame:
    """Explode the output of `nest_measurements` back to one row per measurement, keeping the session labels."""
    return nested.select("*", inline("measurements")).drop(
        "measurements", "measurement_count"
    )


def session_measurement_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one time-ordered array of measurements per session and day, for session-level drill-down."""
    return nest_measurements(
        SiteData(spark, data_dir).labelled_measurements("page_path")
    )


def session_measurement_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's daily measurements in numbered arrays of at most 100, regardless of session size."""
    return nest_measurements(
        materialize(SiteData(spark, data_dir).labelled_measurements("page_path")),
        max_length=100,
    )


def summarize_visitor_sessions(events: DataFrame) -> DataFrame:
    """Build a summary that identifies sessions by the composite key of visitor and session id.

    A session id is the session's start time in seconds, so ids often collide across visitors on a large site. This
    summary separates those sessions, as well as metrics that share a metric id. Every row includes its session's
    total revenue.
    """
    session_keys = [VISITOR, SESSION]
    reports = (
        filter_not_null(extract_reports(events), *session_keys)
        .groupBy(*session_keys, "event_name", "metric_id")
        .agg(
            to_summary_units(col("event_name"), F.max("metric_value")).alias(
                "metric_value"
            ),
            F.max("event_timestamp").alias("event_timestamp"),
            F.min("page_path").alias("page_path"),
            F.max("session_engaged").alias("session_engaged"),
            money_sum(
                when(col("event_name") == "purchase", col("session_revenue"))
            ).alias("revenue"),
        )
    )
    with_session_totals = with_group_totals(
        reports,
        session_keys,
        is_new=(F.max, is_new_user_marker()),
        is_engaged=(F.max, is_engagement_marker()),
        session_revenue=(F.sum, col("revenue")),
    )
    return filter_not_null(
        with_session_totals.filter(is_metric_group()), "metric_id"
    ).select(
        *session_keys,
        col("event_name").alias("metric_name"),
        "metric_id",
        "metric_value",
        "event_timestamp",
        "page_path",
        user_type(col("is_new")).alias("user_type"),
        engagement_label(col("is_engaged")).alias("session_engagement"),
        "session_revenue",
    )


def summary_by_visitor_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by visitor and session id, for large sites where session ids collide across visitors."""
    return summarize_visitor_sessions(SiteData(spark, data_dir).daily_events())


def stratified_sample_sessions(sessions: DataFrame, percent: int) -> DataFrame:
    """Flag exactly `percent` of the sessions in each stratum (label pair), rounded up, as `sampled` and add `weight`.

    Sessions with the smallest id hashes are selected. The hash is one-to-one on 64-bit ids, so there are no ties.
    The cutoff is an exact percentile of the hash, which avoids sorting or ranking a stratum in a single task.
    """
    hashed = sessions.withColumn("lot", xxhash64(SESSION))
    stratum_cutoffs = percentiles(
        hashed, SESSION_LABELS, [percent], value="lot", count_as="sessions"
    )
    return hashed.join(broadcast(stratum_cutoffs), list(SESSION_LABELS)).select(
        *sessions.columns,
        (col("sessions") / nearest_rank(col("sessions"), percent)).alias("weight"),
        (col("lot") <= col(f"p{percent}")).alias("sampled"),
    )


def write_session_sample(
    events: DataFrame, target_table: VersionedTable, percent: int = 10
) -> DataFrame:
    """Write the sampled sessions' summary rows and weights, and return all sessions with their `sampled` flag."""
    groups = materialize(build_session_groups(events))
    sessions = groups.groupBy(SESSION).agg(
        *session_label_aggregates(), count_if(is_metric_group()).alias("summary_rows")
    )
    flagged_sessions = materialize(
        stratified_sample_sessions(sessions.filter(col("summary_rows") > 0), percent)
    )
    sampled = join_lookup(
        select_metric_rows(groups), flagged_sessions.filter("sampled"), [SESSION]
    )
    target_table.replace(sampled.select(*SUMMARY_COLUMNS, "weight"))
    return flagged_sessions


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of whole sessions, stratified by user type and engagement."""
    target_table = summary_table(spark, new_scratch_path(spark, "sample"))
    return write_session_sample(SiteData(spark, data_dir).daily_events(), target_table)
