"""Engagement, conversion and retention by landing page speed."""

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    get,
    lead,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from pagetempo.functions.numbers import clamp
from pagetempo.functions.times import date_at_offset, week_start, weeks_between
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup, global_aggregate
from pagetempo.operators.measurements import earliest_lcp
from pagetempo.operators.sessions import get_session_landings, with_lcp_rating
from pagetempo.operators.summary import build_session_groups
from pagetempo.schema import ENGAGED, SESSION, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

# Ecommerce events from product view to purchase, in funnel order.
CHECKOUT_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
BUCKETS_PER_SECOND, LAST_BUCKET = 2, 16


def engagement_by_speed(events: DataFrame) -> DataFrame:
    """Compute engaged and single-page session shares by user type and half-second bucket of the first LCP."""
    multi_page_flags = (
        filter_not_null(flatten(events, SESSION, "batch_page_id"), SESSION)
        .groupBy(SESSION)
        .agg((F.min("batch_page_id") < F.max("batch_page_id")).alias("went_on"))
    )
    bucket = floor(clamp(BUCKETS_PER_SECOND * col("lcp"), 0, LAST_BUCKET)).cast("int")
    session_count = count("*")
    return (
        get_session_landings(events)
        .join(multi_page_flags, [SESSION])
        .groupBy("user_type", bucket.alias("bucket"))
        .agg(
            session_count.alias("sessions"),
            (count_if(col("session_engagement") == ENGAGED) / session_count).alias(
                "engaged_share"
            ),
            ((session_count - count_if("went_on")) / session_count).alias(
                "single_page_share"
            ),
        )
    )


def engagement_by_landing_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how engagement and single-page session rates vary with landing page speed."""
    return engagement_by_speed(SiteData(spark, data_dir).daily_events())


def count_funnel_steps(events: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """Count the steps `reached` at strictly increasing timestamps, for each session that entered the funnel.

    Greedily matching the earliest eligible event maximizes the number of steps reached. This needs only one min
    aggregation per step, so a session's events are never sorted or collected.
    """
    flattened = flatten(events, SESSION, "event_name", "event_timestamp", named=steps)
    funnel_events = materialize(filter_not_null(flattened, SESSION, "event_timestamp"))

    def get_step_events(step: str) -> DataFrame:
        return funnel_events.filter(col("event_name") == step)

    min_timestamp = F.min("event_timestamp").alias("at")
    stages = [get_step_events(steps[0]).groupBy(SESSION).agg(min_timestamp)]
    for step in steps[1:]:
        eligible = join_lookup(get_step_events(step), stages[-1], [SESSION]).filter(
            col("event_timestamp") > col("at")
        )
        stages.append(eligible.groupBy(SESSION).agg(min_timestamp))
    return (
        functools.reduce(DataFrame.unionByName, stages)
        .groupBy(SESSION)
        .agg(count("at").alias("reached"))
    )


def funnel_by_speed(
    events: DataFrame, thresholds: DataFrame, steps: tuple[str, ...] = CHECKOUT_STEPS
) -> DataFrame:
    """Count the sessions reaching each funnel step by first LCP rating. Step 0 counts all sessions with that rating."""
    step_names = ("session", *steps)
    step_counts = array(
        *(count_if(zeroifnull("reached") >= step) for step in range(len(step_names)))
    )
    funnels = (
        with_lcp_rating(get_session_landings(events), thresholds)
        .join(count_funnel_steps(events, steps), [SESSION], "left")
        .groupBy("rating")
        .agg(step_counts.alias("counts"))
    )
    step = col("step")
    return funnels.select("*", posexplode("counts").alias("step", "sessions")).select(
        "rating",
        step,
        get(lit(list(step_names)), step).alias("step_name"),
        "sessions",
        try_divide("sessions", get("counts", step - 1)).alias("step_rate"),
    )


def checkout_funnel_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare funnel drop-off from product view to purchase between fast and slow landing pages."""
    site = SiteData(spark, data_dir)
    return funnel_by_speed(site.daily_events(), site.thresholds())


def compute_cohort_retention(events: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of new visitors, defined by first visit week and first LCP rating."""
    cohort_keys = ["cohort_week", "rating"]
    visitor_events = flatten(events, VISITOR, "event_name", "event_time")
    visitor_weeks = materialize(
        filter_not_null(visitor_events, "event_time")
        .groupBy(VISITOR, week_start(date_at_offset("event_time")).alias("week"))
        .agg(bool_or(col("event_name") == "first_visit").alias("is_first"))
    )
    visitor_window = Window.partitionBy(
        VISITOR
    )  # Each partition has only one row per week.
    first_lcp = (
        filter_not_null(build_session_groups(events), VISITOR)
        .groupBy(VISITOR)
        .agg(earliest_lcp()["lcp"].alias("lcp"))
    )
    active_counts = (
        filter_not_null(visitor_weeks, VISITOR)
        .withColumn(
            "cohort_week",
            F.min(when(col("is_first"), col("week"))).over(visitor_window),
        )
        .filter(col("week") >= col("cohort_week"))
        .join(with_lcp_rating(first_lcp, thresholds), VISITOR, "left")
        .fillna({"rating": "unmeasured"})
        .groupBy(
            *cohort_keys, weeks_between("cohort_week", "week").alias("active_week")
        )
        .count()
    )
    # Fill gaps by expanding each active week into a range that includes the inactive weeks after it.
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("active_week")
    last_week = weeks_between(
        "cohort_week", global_aggregate(visitor_weeks, F.max("week"))
    )
    week_ranges = active_counts.withColumn("last_week", last_week).withColumns(
        {
            "cohort_size": first("count").over(cohort_window),
            "until": coalesce(lead("active_week").over(cohort_window) - 1, "last_week"),
        }
    )
    active_visitors = when(
        col("weeks_later") == col("active_week"), col("count")
    ).otherwise(0)
    return week_ranges.withColumn(
        "weeks_later", explode(sequence("active_week", "until"))
    ).select(
        *cohort_keys,
        "weeks_later",
        "cohort_size",
        active_visitors.alias("active_visitors"),
        (active_visitors / col("cohort_size")).alias("return_rate"),
    )


def return_cohorts_by_first_lcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly cohort retention to show whether new visitors return less often after a slow first page."""
    site = SiteData(spark, data_dir)
    return compute_cohort_retention(site.daily_events(), site.thresholds())
