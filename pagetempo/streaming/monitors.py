"""Small live tables for on-call monitoring: hourly ratings, active alerts and new debug targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    explode,
    lit,
    struct,
    unix_micros,
    when,
    window,
)

from pagetempo.functions.metrics import RATINGS, to_summary_units, rating
from pagetempo.functions.numbers import is_finite
from pagetempo.functions.times import HOUR, MINUTE, shifted, slot_start
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup, with_thresholds
from pagetempo.schema import METRICS
from pagetempo.site_data import SiteData
from pagetempo.sources.changes import with_tombstones
from pagetempo.sources.layouts import table_by_metric
from pagetempo.sources.scratch import Workspace, materialize, new_scratch_path
from pagetempo.streaming.jobs import IncrementalStreamingJob
from pagetempo.streaming.logs import HourlyLog

EXPERIENCE_KEY = ["metric_id", "metric_name"]
HOURLY_KEY = ["hour_start", "metric_name"]
WINDOW_KEY = ["window_start", "metric_name"]
TARGET_KEY = ["metric_name", "debug_target"]
# Alert on a window with at least MIN_REPORTS reports, if at least one in REPORTS_PER_POOR is rated poor.
MIN_REPORTS, REPORTS_PER_POOR = 5, 5


def _select_metric_reports(events: DataFrame, *columns: str) -> DataFrame:
    """Select `metric_name`, `event_time`, `value` (summary units, null if not finite) and `columns` from metric events."""
    name = col("event_name")
    value = col("metric_value")
    return flatten(
        events, "event_name", "event_time", "metric_value", *columns, named=METRICS
    ).select(
        name.alias("metric_name"),
        "event_time",
        when(is_finite(value), to_summary_units(name, value)).alias("value"),
        *columns,
    )


class HourlyRatings(IncrementalStreamingJob):
    """Counts experiences by rating and hour. Reports sharing a metric id form one experience with their maximum value.

    A later report can move an experience to another rating or an earlier hour, so `counts` stores deltas. A ledger
    records +1 for the experience's current hour and rating and -1 for its previous ones, and `result` sums the deltas.
    """

    def __init__(self, spark: SparkSession, root: str, thresholds: DataFrame):
        super().__init__(spark, root)
        self._thresholds = thresholds
        self._ledger = HourlyLog(spark, f"{root}/ledger", "hour_start")
        self.counts = table_by_metric(
            spark, f"{root}/counts", "hour_start", fold=_aggregate_hourly_totals
        )

    def updates(self, events: DataFrame) -> DataFrame:
        """Emit only the experiences this batch changed, detected by storing the batch timestamp with each min and max.

        `former_hours` lists the hours in which an experience may already be counted, and is null for a new one.
        """
        batch_time = unix_micros(current_timestamp())
        hour = slot_start("event_time", HOUR)
        reports = filter_not_null(
            _select_metric_reports(events, "metric_id"),
            "metric_id",
            "event_time",
            "value",
        ).withColumn("batch", batch_time)
        experiences = reports.groupBy(*EXPERIENCE_KEY).agg(
            F.min(struct(hour.alias("hour_start"), "batch")).alias("first"),
            F.min(struct(-col("value"), "batch", "value")).alias("worst"),
            collect_set(hour).alias("hours"),
            (F.min("batch") < F.max("batch")).alias("known"),
        )
        hour_changed = col("first.batch") == batch_time
        value_changed = col("worst.batch") == batch_time
        former_hours = when(
            col("known"),
            when(hour_changed, col("hours")).otherwise(array("first.hour_start")),
        )
        changed = experiences.filter(hour_changed | value_changed)
        return changed.select(
            *EXPERIENCE_KEY,
            "first.hour_start",
            "worst.value",
            former_hours.alias("former_hours"),
        )

    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        """Append the batch's count deltas. The ledger is written last, so a replayed batch produces the same entries."""
        increments = with_thresholds(updates, self._thresholds).select(
            *EXPERIENCE_KEY,
            "hour_start",
            rating("value").alias("rating"),
            lit(1).cast("long").alias("change"),
        )
        ledger = self._ledger.read(
            updates.select(explode("former_hours")), like=increments
        )
        previous_entries = join_lookup(
            ledger,
            filter_not_null(updates, "former_hours").select(*EXPERIENCE_KEY),
            EXPERIENCE_KEY,
            "semi",
        )
        entries = workspace.materialize(
            increments.unionByName(
                previous_entries.withColumn("change", -col("change"))
            )
            .groupBy(*EXPERIENCE_KEY, "hour_start", "rating")
            .agg(F.sum("change").alias("change"))
            .filter(col("change") != 0)
        )
        rating_deltas = {
            name: when(col("rating") == name, col("change")).otherwise(0)
            for name in RATINGS
        }
        changes = entries.withColumns({"experiences": col("change"), **rating_deltas})
        self.counts.append(_aggregate_hourly_totals(changes), batch_id=batch_id)
        self._ledger.append(entries, batch_id)

    def result(self) -> DataFrame:
        return _aggregate_hourly_totals(self.counts.read()).filter(
            col("experiences") > 0
        )


def _aggregate_hourly_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*HOURLY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("experiences", *RATINGS))
    )


def stream_hourly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full streaming export and return hourly experience counts by rating."""
    site = SiteData(spark, data_dir)
    return HourlyRatings(
        spark, new_scratch_path(spark, "live"), site.thresholds()
    ).replay(site.intraday_events())


class PoorShareAlerts(IncrementalStreamingJob):
    """Maintains `alerts` for one-hour windows, sliding every 15 minutes, with a high share of poor reports.

    An alert is retracted when later reports bring the share below the threshold. The state is two counts per metric
    and window.
    """

    def __init__(self, spark: SparkSession, root: str, thresholds: DataFrame):
        super().__init__(spark, root)
        self._thresholds = thresholds
        self.alerts = table_by_metric(
            spark, f"{root}/alerts", "window_start", key=WINDOW_KEY
        )

    def updates(self, events: DataFrame) -> DataFrame:
        return (
            with_thresholds(
                filter_not_null(_select_metric_reports(events), "event_time", "value"),
                self._thresholds,
            )
            .groupBy(
                window("event_time", "60 minutes", "15 minutes")["start"].alias(
                    "window_start"
                ),
                "metric_name",
            )
            .agg(
                count("*").alias("reports"),
                count_if(rating("value") == "poor").alias("poor_reports"),
            )
        )

    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        """Upsert and retract alerts without reading the table. Counts only grow, so they identify possible retractions."""
        reports = col("reports")
        poor_reports = col("poor_reports")
        meets_threshold = poor_reports * REPORTS_PER_POOR >= reports
        retracted_keys = updates.filter(
            (reports > MIN_REPORTS) & (poor_reports > 0) & ~meets_threshold
        ).select(*WINDOW_KEY)
        active_alerts = updates.filter(
            (reports >= MIN_REPORTS) & meets_threshold
        ).select(
            "window_start",
            shifted("window_start", 60 * MINUTE).alias("window_end"),
            "metric_name",
            reports,
            poor_reports,
            (poor_reports / reports).alias("poor_share"),
        )
        self.alerts.append(
            with_tombstones(active_alerts, retracted_keys), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_poor_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full streaming export and return the alerts that are still active."""
    site = SiteData(spark, data_dir)
    return PoorShareAlerts(
        spark, new_scratch_path(spark, "live"), site.thresholds()
    ).replay(site.intraday_events())


class NewTargetMonitor(IncrementalStreamingJob):
    """Tracks, per metric, the debug targets (page elements) that appear in the stream but not in `history`.

    Reports are aggregated before the anti join, so a frequently reported target is joined as a single row. Each batch
    then appends its totals for the new targets. The stream is stateless, and nothing is written for known targets.
    """

    def __init__(self, spark: SparkSession, root: str, history: DataFrame):
        super().__init__(spark, root)
        self._known = materialize(
            _select_metric_reports(history, "debug_target")
            .select(*TARGET_KEY)
            .distinct()
        )
        self._sightings = table_by_metric(
            spark, f"{root}/targets", fold=_aggregate_target_totals
        )

    def updates(self, events: DataFrame) -> DataFrame:
        target_reports = _select_metric_reports(
            events, "debug_target", "page_path"
        ).filter(col("debug_target") != "")
        return target_reports.select(
            *TARGET_KEY,
            lit(1).alias("reports"),
            col("event_time").alias("first_seen"),
            col("event_time").alias("last_seen"),
            col("page_path").alias("example_page"),
            col("value").alias("worst_value"),
        )

    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        self._sightings.append(
            join_lookup(
                _aggregate_target_totals(updates), self._known, TARGET_KEY, "anti"
            ),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return _aggregate_target_totals(self._sightings.read())


def _aggregate_target_totals(sightings: DataFrame) -> DataFrame:
    aggregations = {
        "reports": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
        "example_page": F.min,
        "worst_value": F.max,
    }
    return sightings.groupBy(*TARGET_KEY).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def stream_new_debug_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debug targets first seen in the streaming export, such as a new banner that causes layout shifts."""
    site = SiteData(spark, data_dir)
    return NewTargetMonitor(
        spark, new_scratch_path(spark, "live"), site.daily_events()
    ).replay(site.intraday_events())
