"""Completeness and timeliness checks for the event export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from pagetempo.functions.numbers import money_sum
from pagetempo.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    date_at_offset,
    parse_compact_date,
    time_slot,
)
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.measurements import measurements_from_events
from pagetempo.operators.ordered import with_preceding_maxima
from pagetempo.operators.percentiles import percentiles, window_ends
from pagetempo.operators.shards import filter_by_shard_dates
from pagetempo.schema import (
    SUMMARY_EVENT_NAMES,
    METRICS,
    SESSION,
    SITE_UTC_OFFSET_HOURS,
    SUMMARY_KEY,
    VISITOR,
)
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

LAG_THRESHOLDS = {
    "behind_10_minutes": 10 * MINUTE,
    "behind_1_hour": HOUR,
    "behind_24_hours": DAY,
}


def build_shard_inventory(events: DataFrame) -> DataFrame:
    """Return counts and a status for every date from the first shard to the last.

    A date is `missing` if it has no rows, and `thin` if its event count is below half the mean of the shards in the
    preceding seven days.
    """
    count_cols = ["events", "kept_events", "visitors", "late_events"]
    site_day = date_at_offset(
        timestamp_micros("event_timestamp"), SITE_UTC_OFFSET_HOURS
    )
    # Pre-aggregate to avoid parsing the shard date once per event.
    visitor_days = events.groupBy(
        "event_date", VISITOR, site_day.alias("site_day")
    ).agg(
        count("*").alias("events"),
        count_if(col("event_name").isin(*SUMMARY_EVENT_NAMES)).alias("kept_events"),
    )
    shards = materialize(
        visitor_days.withColumn("shard_date", parse_compact_date(col("event_date")))
        .groupBy("shard_date")
        .agg(
            F.sum("events").alias("events"),
            F.sum("kept_events").alias("kept_events"),
            count_distinct(VISITOR).alias("visitors"),
            F.sum(when(col("site_day") < col("shard_date"), col("events"))).alias(
                "late_events"
            ),
        )
    )
    calendar = shards.select(
        explode(sequence(F.min("shard_date"), F.max("shard_date"))).alias("shard_date")
    )
    trailing_avg = (
        shards.select(
            explode(window_ends(date_add("shard_date", 1), 7)).alias("shard_date"),
            "events",
        )
        .groupBy("shard_date")
        .agg(avg("events").alias("usual_events"))
    )
    status = (
        when(col("events") == 0, "missing")
        .when(col("events") < col("usual_events") / 2, "thin")
        .otherwise("ok")
    )
    inventory = calendar.join(shards, "shard_date", "left").join(
        trailing_avg, "shard_date", "left"
    )
    return inventory.fillna(0, count_cols).select(
        "shard_date", *count_cols, status.alias("status")
    )


def shard_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List daily shards by date, flagging those that are missing or have unusually low volume."""
    return build_shard_inventory(SiteData(spark, data_dir).daily_events())


def count_events_by_outcome(events: DataFrame) -> DataFrame:
    """Total each shard's events and revenue by outcome: `other_name`, `no_session`, `label_only` or `summarised`.

    An event is `summarised` if its group contains a metric event in any shard, because metric names sort first.
    """
    flat = flatten(events, "event_date", "event_name", *SUMMARY_KEY, "purchase_revenue")
    is_summary_event = coalesce(
        col("event_name").isin(*SUMMARY_EVENT_NAMES), lit(False)
    )
    exclusion_reason = when(~is_summary_event, "other_name").when(
        col(SESSION).isNull(), "no_session"
    )
    partial_totals = (
        flat.withColumn("early_fate", exclusion_reason)
        .withColumn("group", when(col("early_fate").isNull(), struct(*SUMMARY_KEY)))
        .groupBy("group", "early_fate", "event_date")
        .agg(
            count("*").alias("events"),
            money_sum("purchase_revenue").alias("revenue"),
            bool_or(col("event_name").isin(*METRICS)).alias("has_metric"),
        )
    )
    # Window partitions stay small: after aggregation, each group has at most one row per shard.
    group_has_metric = bool_or("has_metric").over(Window.partitionBy("group"))
    outcome = coalesce(
        "early_fate", when(group_has_metric, "summarised").otherwise("label_only")
    )
    return (
        partial_totals.withColumn("fate", outcome)
        .groupBy("event_date", "fate")
        .agg(F.sum("events").alias("events"), money_sum("revenue").alias("revenue"))
    )


def event_fate_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all exported events and revenue by whether they reach the summary or why they are excluded."""
    return count_events_by_outcome(SiteData(spark, data_dir).daily_events())


def reconcile_exports(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Reconcile the daily and intraday exports at event level on the dates that both cover.

    Events have no ID, so they are keyed by date, name, timestamp, visitor and page load. The matched count for a
    key is the smaller of its two row counts, so duplicates are never joined to each other.
    """
    keys = ["event_date", "event_name"]
    event_key = [*keys, "event_timestamp", VISITOR, "batch_page_id"]
    combined = (
        filter_by_shard_dates(daily, intraday)
        .select(*event_key, lit(True).alias("is_daily"))
        .unionByName(
            filter_by_shard_dates(intraday, daily).select(
                *event_key, lit(False).alias("is_daily")
            )
        )
    )
    key_counts = combined.groupBy(*event_key).agg(
        count_if("is_daily").alias("daily"),
        count_if(~col("is_daily")).alias("intraday"),
    )
    totals = key_counts.groupBy(*keys).agg(
        F.sum("daily").alias("daily_rows"),
        F.sum("intraday").alias("intraday_rows"),
        F.sum(least("daily", "intraday")).alias("matched"),
    )
    unmatched = {
        f"only_{side}": col(f"{side}_rows") - col("matched")
        for side in ("daily", "intraday")
    }
    return totals.withColumns(unmatched)


def intraday_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the intraday export against the daily export to assess the reliability of preliminary results."""
    site = SiteData(spark, data_dir)
    return reconcile_exports(site.daily_events(), site.intraday_events())


def compare_intraday_p75(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Compare each day's p75 between the intraday and daily exports, using the shard dates present in both."""
    sides = {
        "early": filter_by_shard_dates(intraday, daily),
        "final": filter_by_shard_dates(daily, intraday),
    }
    early, final = (
        measurements_from_events(events).withColumn("side", lit(side))
        for side, events in sides.items()
    )
    pivot_exprs = [
        F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")
        for name in ("measurements", "p75")
        for side in sides
    ]
    return (
        percentiles(early.unionByName(final), ["day", "metric_name", "side"])
        .groupBy("day", "metric_name")
        .agg(*pivot_exprs)
        .fillna({f"{side}_measurements": 0 for side in sides})
        .withColumn("p75_drift", col("final_p75") - col("early_p75"))
    )


def early_p75_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each day's p75 when the daily export replaces the intraday export."""
    site = SiteData(spark, data_dir)
    return compare_intraday_p75(site.daily_events(), site.intraday_events())


def profile_arrivals(intraday: DataFrame) -> DataFrame:
    """Compute delay percentiles in seconds and counts of events over each lag threshold, by arrival date.

    Lag is how far an event's timestamp trails the maximum event time received before it, which is the same
    reference point that a watermark uses.
    """
    arrivals = filter_not_null(intraday, "event_timestamp").select(
        "received_at",
        "event_timestamp",
        date_at_offset("received_at").alias("received_day"),
    )
    with_delay = arrivals.withColumn(
        "delay", (unix_micros("received_at") - col("event_timestamp")) / SECOND
    )
    delays = percentiles(
        with_delay, ["received_day"], [50, 99], value="delay", count_as="events"
    )

    arrival_max = arrivals.groupBy("received_at").agg(
        F.max("event_timestamp").alias("latest")
    )
    running_max = with_preceding_maxima(
        arrival_max,
        [],
        "received_at",
        time_slot("received_at", MINUTE),
        {"front": "latest"},
    )
    lag = col("front") - col("event_timestamp")
    late_counts = (
        join_lookup(arrivals, running_max, ["received_at"])
        .groupBy("received_day")
        .agg(
            *(
                count_if(lag > threshold).alias(name)
                for name, threshold in LAG_THRESHOLDS.items()
            )
        )
    )
    return join_lookup(
        delays.withColumnsRenamed({"p50": "delay_p50", "p99": "delay_p99"}),
        late_counts,
        ["received_day"],
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order events to help choose a watermark delay for streaming reports."""
    return profile_arrivals(SiteData(spark, data_dir).intraday_events())
