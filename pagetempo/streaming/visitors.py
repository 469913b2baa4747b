"""Per-visitor streaming tables: sessionized visits and the performance metrics preceding each purchase.

Without a watermark, Spark's session windows would emit every visit in every batch, and a stream-stream join would
pair every purchase with every report. These jobs therefore store their state in append-only tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, explode, when

from pagetempo.functions.metrics import worst_value
from pagetempo.functions.numbers import is_finite
from pagetempo.functions.times import MINUTE, shifted, slot_start, time_slot
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.ordered import with_rolling_aggregates
from pagetempo.schema import CORE_METRICS, METRICS, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import table_by_day
from pagetempo.sources.scratch import Workspace, new_scratch_path
from pagetempo.streaming.jobs import IncrementalStreamingJob
from pagetempo.streaming.logs import HourlyLog

VISIT_GAP = 30 * MINUTE
LOOKBACK_WINDOW = 30 * MINUTE
WORST_VALUE_COLUMNS = {f"worst_{metric.lower()}": metric for metric in CORE_METRICS}


def _worst_values() -> list[Column]:
    return [
        worst_value(metric).alias(name) for name, metric in WORST_VALUE_COLUMNS.items()
    ]


def aggregate_visit_slots(events: DataFrame) -> DataFrame:
    """Aggregate flattened events by visitor and time slot. A slot is `VISIT_GAP` long, so it never spans two visits."""
    partial_visits = events.groupBy(
        VISITOR, time_slot("event_time", VISIT_GAP).alias("slot")
    ).agg(
        F.min("event_time").alias("visit_start"),
        F.max("event_time").alias("visit_end"),
        count("*").alias("events"),
        count_if(col("event_name") == "page_view").alias("page_views"),
        *_worst_values(),
    )
    return partial_visits.drop("slot")


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Merge possibly overlapping partial visits. Even a high-volume visitor has only one or two per 30 minutes."""
    visitor_window = Window.partitionBy(VISITOR).orderBy("visit_start", "visit_end")
    max_previous_end = F.max("visit_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "after_gap", col("visit_start") > shifted(max_previous_end, VISIT_GAP)
        )
        .withColumn("visit", count_if("after_gap").over(visitor_window))
        .groupBy(VISITOR, "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *(F.sum(name).alias(name) for name in ("events", "page_views")),
            *(F.max(name).alias(name) for name in WORST_VALUE_COLUMNS),
        )
        .drop("visit")
    )


class LiveVisits(IncrementalStreamingJob):
    """Sessionizes each visitor's events into visits, splitting at gaps over 30 minutes. A late event can merge two visits.

    Each batch appends its own partial visits without reading existing state. Partial visits from different batches
    are merged on read, and permanently during compaction.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._pieces = table_by_day(
            spark, f"{root}/visits", "visit_end", fold=join_pieces
        )

    def updates(self, events: DataFrame) -> DataFrame:
        valid_events = filter_not_null(events, VISITOR, "event_timestamp")
        return flatten(
            valid_events, VISITOR, "event_time", "event_name", "metric_value"
        )

    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        self._pieces.append(
            join_pieces(aggregate_visit_slots(updates)), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return join_pieces(self._pieces.read())


def stream_visit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming export's visits and their worst metrics, sessionized by inactivity instead of session ID."""
    return LiveVisits(spark, new_scratch_path(spark, "live")).replay(
        SiteData(spark, data_dir).intraday_events()
    )


def _is_purchase() -> Column:
    return col("event_name") == "purchase"


def enrich_purchases(activity: DataFrame) -> DataFrame:
    """Return one row per visitor and purchase time, aggregating the distinct reports in the 30 minutes up to it."""
    per_timestamp = (
        activity.distinct()
        .groupBy(VISITOR, "event_time")
        .agg(
            bool_or(_is_purchase()).alias("bought"),
            F.max("revenue").alias("revenue"),
            count("metric_value").alias("reports"),
            *_worst_values(),
        )
    )
    rolling = with_rolling_aggregates(
        per_timestamp,
        [VISITOR],
        "event_time",
        LOOKBACK_WINDOW,
        sums=["reports"],
        maxima=list(WORST_VALUE_COLUMNS),
    )
    return (
        rolling.filter("bought")
        .drop("bought")
        .withColumnRenamed("event_time", "purchased_at")
    )


def _get_nearby_slots(activity: DataFrame, *offsets: int) -> DataFrame:
    """Return the distinct (visitor, slot) pairs at the given offsets, in 30-minute slots, from each slot with activity."""
    slot_starts = [
        shifted(slot_start("event_time", LOOKBACK_WINDOW), offset * LOOKBACK_WINDOW)
        for offset in offsets
    ]
    return activity.select(
        VISITOR, explode(array(*slot_starts)).alias("slot")
    ).distinct()


def _filter_to_slots(df: DataFrame, time_col: str, slots: DataFrame) -> DataFrame:
    return join_lookup(
        df.withColumn("slot", slot_start(time_col, LOOKBACK_WINDOW)),
        slots,
        slots.columns,
        "semi",
    ).drop("slot")


class PurchaseVitals(IncrementalStreamingJob):
    """Maintains the `purchases` table: each purchase with its visitor's performance metrics from the prior 30 minutes.

    Purchases and reports are logged on arrival. Each batch then recomputes the purchases it may affect.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._activity = HourlyLog(spark, f"{root}/activity", "event_time")
        self.purchases = table_by_day(
            spark, f"{root}/purchases", "purchased_at", key=[VISITOR, "purchased_at"]
        )

    def updates(self, events: DataFrame) -> DataFrame:
        columns = (VISITOR, "event_time", "event_name")
        valid_events = filter_not_null(events, VISITOR, "event_timestamp")
        flat_events = flatten(
            valid_events,
            *columns,
            "metric_value",
            "purchase_revenue",
            named=[*METRICS, "purchase"],
        )
        return flat_events.filter(_is_purchase() | is_finite("metric_value")).select(
            *columns,
            when(~_is_purchase(), col("metric_value")).alias("metric_value"),
            when(_is_purchase(), col("purchase_revenue")).alias("revenue"),
        )

    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        self._activity.append(updates, batch_id)
        activity = self._activity.read(
            _get_nearby_slots(updates, -1, 0, 1).select("slot"), like=updates
        )
        affected_purchases = workspace.materialize(
            _filter_to_slots(
                activity.filter(_is_purchase()),
                "event_time",
                _get_nearby_slots(updates, 0, 1),
            )
        )
        reports = _filter_to_slots(
            activity.filter(~_is_purchase()),
            "event_time",
            _get_nearby_slots(affected_purchases, -1, 0),
        )
        self.purchases.append(
            enrich_purchases(affected_purchases.unionByName(reports)), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.purchases.read()


def stream_purchase_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase in the streaming export with its visitor's performance metrics from the prior 30 minutes."""
    return PurchaseVitals(spark, new_scratch_path(spark, "live")).replay(
        SiteData(spark, data_dir).intraday_events()
    )
