"""Checks on the summary's assumptions about session IDs, metric IDs and visitor cookies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from pagetempo.functions.times import date_at_offset
from pagetempo.functions.urls import null_if_empty
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.graphs import connected_components
from pagetempo.operators.joins import join_lookup, global_aggregate, with_group_totals
from pagetempo.operators.percentiles import percentiles, value_counts
from pagetempo.operators.subtotals import expand_grouping_sets
from pagetempo.operators.summary import (
    filter_session_reports,
    extract_reports,
    is_engagement_marker,
    is_new_user_marker,
)
from pagetempo.schema import DESCRIPTIVE_COLUMNS, SESSION, SUMMARY_KEY, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize


def find_shared_session_ids(events: DataFrame) -> DataFrame:
    """Find session IDs shared by multiple visitors. Labels conflict if only some are new or only some are engaged."""
    visitors = (
        filter_not_null(extract_reports(events), SESSION, VISITOR)
        .groupBy(SESSION, VISITOR)
        .agg(
            bool_or(is_new_user_marker()).alias("is_new"),
            bool_or(is_engagement_marker()).alias("is_engaged"),
            count("*").alias("events"),
        )
    )
    sessions = visitors.groupBy(SESSION).agg(
        count("*").alias("visitors"),
        count_if("is_new").alias("new_visitors"),
        count_if("is_engaged").alias("engaged_visitors"),
        F.sum("events").alias("events"),
    )
    all_but_one = col("visitors") - 1
    has_conflict = col("new_visitors").between(1, all_but_one) | col(
        "engaged_visitors"
    ).between(1, all_but_one)
    return sessions.filter(col("visitors") > 1).withColumn(
        "labels_conflict", has_conflict
    )


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session ID collisions between visitors, whose sessions the summary merges and may mislabel."""
    return find_shared_session_ids(SiteData(spark, data_dir).daily_events())


def find_group_conflicts(events: DataFrame) -> DataFrame:
    """Return one row per group and column in which the group's events have conflicting values.

    Most groups have no conflicts, so only those with multiple distinct rows are unpivoted.
    """
    keys = list(SUMMARY_KEY)
    value_cols = ["event_name", *DESCRIPTIVE_COLUMNS]
    distinct_rows = (
        filter_session_reports(extract_reports(events))
        .select(*keys, *value_cols)
        .distinct()
    )
    with_counts = with_group_totals(
        distinct_rows.withColumn("group", struct(*keys)).drop(*keys),
        ["group"],
        variants=(F.sum, lit(1)),
    )
    conflicting_rows = with_counts.filter(col("variants") > 1).select(
        "group.*", *value_cols
    )
    return (
        filter_not_null(
            conflicting_rows.unpivot(keys, value_cols, "column_name", "value"), "value"
        )
        .distinct()
        .groupBy(*keys, "column_name")
        .agg(
            count("*").alias("distinct_values"),
            F.min("value").alias("smallest_value"),
            F.max("value").alias("largest_value"),
        )
        .filter(col("distinct_values") > 1)
    )


def ambiguous_group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicting values within a group, of which the summary can keep only one."""
    return find_group_conflicts(SiteData(spark, data_dir).daily_events())


def profile_visitors(
    events: DataFrame, loads_per_day: int = 200, days_per_session: int = 7
) -> DataFrame:
    """Profile each visitor's activity. Reaching either threshold is implausible for a human and sets `automated`."""
    flat = flatten(
        filter_not_null(events, VISITOR, "event_timestamp"),
        VISITOR,
        "event_time",
        "batch_page_id",
        SESSION,
    )
    activity = materialize(
        flat.groupBy(
            VISITOR, date_at_offset("event_time").alias("day"), "batch_page_id", SESSION
        ).count()
    )
    daily_stats = (
        activity.groupBy(VISITOR, "day")
        .agg(
            F.sum("count").alias("events"),
            count_distinct("batch_page_id").alias("loads"),
        )
        .groupBy(VISITOR)
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("active_days"),
            F.max("loads").alias("busiest_day_loads"),
        )
    )
    session_stats = (
        filter_not_null(activity, SESSION)
        .groupBy(VISITOR, SESSION)
        .agg(count_distinct("day").alias("days"))
        .groupBy(VISITOR)
        .agg(F.max("days").alias("longest_session_days"))
    )
    is_automated = (col("busiest_day_loads") >= loads_per_day) | (
        col("longest_session_days") >= days_per_session
    )
    return (
        daily_stats.join(session_stats, VISITOR, "left")
        .fillna({"longest_session_days": 0})
        .select(
            VISITOR,
            "events",
            (col("events") / global_aggregate(activity, F.sum("count"))).alias(
                "event_share"
            ),
            "active_days",
            "busiest_day_loads",
            "longest_session_days",
            is_automated.alias("automated"),
        )
    )


def automated_visitor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every visitor, flagging synthetic monitors and bots whose traffic would distort the site's metrics."""
    return profile_visitors(SiteData(spark, data_dir).daily_events())


def compare_without_automation(
    measurements: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each metric's p75 with and without automated visitors. Rows with no visitor ID count as human traffic."""
    automated_visitors = profiles.filter("automated").select(VISITOR, "automated")
    flagged = join_lookup(
        measurements, materialize(automated_visitors), [VISITOR], "left"
    )
    counts = value_counts(flagged, ["metric_name", "automated"])
    expanded = expand_grouping_sets(
        counts, "people_only", {False: [], True: []}
    ).filter("NOT people_only OR automated IS NULL")

    def pivot_stat(col_name: str, people_only: bool) -> Column:
        return F.max(when(col("people_only") == people_only, col(col_name)))

    total_measurements = pivot_stat("measurements", False)
    return (
        percentiles(expanded, ["metric_name", "people_only"], weighted=True)
        .groupBy("metric_name")
        .agg(
            total_measurements.alias("measurements"),
            (
                1 - zeroifnull(pivot_stat("measurements", True)) / total_measurements
            ).alias("automated_share"),
            pivot_stat("p75", False).alias("p75"),
            pivot_stat("p75", True).alias("people_p75"),
        )
    )


def automation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of synthetic monitors and bots on each metric's p75."""
    site = SiteData(spark, data_dir)
    return compare_without_automation(
        site.measurements(), profile_visitors(site.daily_events())
    )


def resolve_identities(events: DataFrame, measurements: DataFrame) -> DataFrame:
    """Map each visitor to a person, defined as a connected component of visitors linked by shared accounts.

    Each visitor is linked to the account's minimum visitor ID rather than to every other visitor, so the edge
    count stays linear in the number of visitors, even for widely shared accounts.
    """
    account = null_if_empty(col("user_id")).alias("account")
    visitor_accounts = materialize(
        filter_not_null(events, VISITOR).select(VISITOR, account).distinct()
    )
    signed_in = filter_not_null(visitor_accounts, "account")
    owners = signed_in.groupBy("account").agg(F.min(VISITOR).alias("owner"))
    components = connected_components(
        join_lookup(signed_in, owners, ["account"]).select(VISITOR, "owner")
    )

    account_counts = owners.groupBy(col("owner").alias(VISITOR)).agg(
        count("*").alias("accounts")
    )
    members = materialize(
        visitor_accounts.select(VISITOR)
        .distinct()
        .join(account_counts, VISITOR, "left")
        .join(components.withColumnRenamed("node", VISITOR), VISITOR, "left")
        .select(VISITOR, coalesce("component", VISITOR).alias("person_id"), "accounts")
        .fillna({"accounts": 0})
    )
    cluster_sizes = members.groupBy("person_id").agg(
        count("*").alias("person_visitors"), F.sum("accounts").alias("person_accounts")
    )
    lcp = filter_not_null(
        measurements.filter(col("metric_name") == "LCP"), VISITOR
    ).select(VISITOR, "metric_value")
    lcp_p75 = percentiles(join_lookup(lcp, members, [VISITOR]), ["person_id"])
    people = cluster_sizes.join(
        lcp_p75.select("person_id", col("p75").alias("person_lcp_p75")),
        "person_id",
        "left",
    )
    return join_lookup(members.drop("accounts"), people, ["person_id"])


def visitor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitor cookies by shared account so that user experience can be measured across devices."""
    site = SiteData(spark, data_dir)
    return resolve_identities(site.daily_events(), site.measurements())
