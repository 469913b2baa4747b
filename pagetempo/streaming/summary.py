"""Streaming upserts into the summary table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)

from pagetempo.functions.times import DAY, slot_start
from pagetempo.operators.filters import filter_not_null, key_range_predicate
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.summary import (
    min_event_name,
    group_values,
    filter_session_reports,
    extract_reports,
    is_new_user_marker,
    select_metric_rows,
    session_label_aggregates,
)
from pagetempo.operators.upserts import relabelled
from pagetempo.schema import SESSION, SESSION_IDS_PER_DAY, SUMMARY_COLUMNS, SUMMARY_KEY
from pagetempo.site_data import SiteData
from pagetempo.sources.changes import with_tombstones
from pagetempo.sources.layouts import session_partition, summary_table
from pagetempo.sources.scratch import Workspace, new_scratch_path
from pagetempo.sources.tables import VersionedTable
from pagetempo.streaming.jobs import IncrementalStreamingJob

SESSION_IDS_PER_HOUR = SESSION_IDS_PER_DAY // 24


class StreamingSummary(IncrementalStreamingJob):
    """Upserts each batch's changed groups into `summary` and relabels sessions whose labels changed.

    Groups are held in Spark's state store, keyed by session and metric id, so a very large session causes no skew.
    Context from earlier batches comes from a metadata log with one row per session, day and batch, plus a separate row
    for each group that had a first visit or spans days. A session's old groups are never reread. Writes are
    append-only: a batch adds its changed rows, plus a tombstone in the old partition when a row moves to another day.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.summary = summary_table(spark, f"{root}/summary", key=SUMMARY_KEY)
        self._notes = VersionedTable(
            spark, f"{root}/notes", {"sessions": session_partition()}, [SESSION]
        )

    def updates(self, events: DataFrame) -> DataFrame:
        days = collect_set(struct(slot_start("event_timestamp", DAY).alias("day")))
        return (
            filter_session_reports(extract_reports(events))
            .groupBy(*SUMMARY_KEY)
            .agg(
                *group_values(),
                bool_or(is_new_user_marker()).alias("had_first_visit"),
                days.alias("days"),
            )
        )

    def apply(self, updates: DataFrame, batch_id: int, workspace: Workspace) -> None:
        batch_metadata = _build_group_metadata(updates).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        self._notes.append(batch_metadata, batch_id=batch_id)
        in_session_range = key_range_predicate(updates, SESSION, SESSION_IDS_PER_HOUR)
        metadata = self._notes.read(self._notes.partitions_of(updates)).filter(
            in_session_range
        )
        metadata = join_lookup(
            metadata, updates.select(SESSION).distinct(), [SESSION], "semi"
        )
        labels = workspace.materialize(_derive_session_labels(metadata))
        previous_metadata = metadata.filter(col("batch") < batch_id)

        upserts = join_lookup(select_metric_rows(updates), labels, [SESSION]).select(
            *SUMMARY_COLUMNS
        )
        new_labels = labels.subtract(_derive_session_labels(previous_metadata))
        days_to_relabel = join_lookup(
            previous_metadata, new_labels, [SESSION], "semi"
        ).select(col("day").alias("event_timestamp"))
        if partitions := self.summary.stored_partitions_of(days_to_relabel):
            relabelled_rows = relabelled(
                self.summary.read(partitions).filter(in_session_range),
                workspace.materialize(new_labels),
            )
            upserts = upserts.unionByName(
                join_lookup(
                    relabelled_rows, updates.select(*SUMMARY_KEY), SUMMARY_KEY, "anti"
                )
            )
        self.summary.append(
            with_tombstones(upserts, _find_stale_day_keys(updates, previous_metadata)),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.summary.read()


def _build_group_metadata(groups: DataFrame) -> DataFrame:
    """Aggregate groups into metadata rows by session and day.

    A group is `tracked` by metric id if a later report could mask its first visit, or if it spans multiple days.
    """
    tracked = when(
        col("had_first_visit") | (array_size("days") > 1), struct("metric_id")
    ).alias("tracked")
    return groups.groupBy(
        SESSION, tracked, slot_start("event_timestamp", DAY).alias("day")
    ).agg(
        min_event_name().alias("event_name"),
        F.max("session_engaged").alias("session_engaged"),
    )


def _derive_session_labels(metadata: DataFrame) -> DataFrame:
    """Derive session labels from the metadata log. A group's event name only decreases, so the minimum is current."""
    current = metadata.groupBy(SESSION, "tracked").agg(
        min_event_name().alias("event_name"),
        F.max("session_engaged").alias("session_engaged"),
    )
    return current.groupBy(SESSION).agg(*session_label_aggregates())


def _find_stale_day_keys(groups: DataFrame, previous_metadata: DataFrame) -> DataFrame:
    """Return the key of each multi-day group, paired with every other day that may hold a stale row for it."""
    stored_days = (
        filter_not_null(previous_metadata, "tracked")
        .groupBy(SESSION, "tracked.metric_id")
        .agg(F.max("day").alias("filed"))
    )
    multi_day_groups = groups.filter(array_size("days") > 1).select(
        *SUMMARY_KEY, "event_timestamp", inline("days")
    )
    previous_day = coalesce("filed", "day")
    stale_rows = join_lookup(multi_day_groups, stored_days, SUMMARY_KEY, "left").filter(
        ~previous_day.eqNullSafe(slot_start("event_timestamp", DAY))
    )
    return stale_rows.select(
        *SUMMARY_KEY, previous_day.alias("event_timestamp")
    ).distinct()


def stream_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full streaming export and return the resulting summary table."""
    return StreamingSummary(spark, new_scratch_path(spark, "live")).replay(
        SiteData(spark, data_dir).intraday_events()
    )
