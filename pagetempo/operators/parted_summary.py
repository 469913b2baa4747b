"""A summary maintained incrementally from a table of partial aggregates, without rereading old events.

A maximum cannot be retracted using the summary alone, so a separate *parts* table stores each group's partial
aggregates per shard and visitor. A job updates the parts atomically, then refreshes the summary from them. The
summary records which version of the parts it reflects, so the next run can complete an interrupted refresh.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    sort_array,
    when,
    xxhash64,
)

from pagetempo.functions.metrics import engagement_label, user_type
from pagetempo.functions.times import HOUR, time_slot
from pagetempo.operators.erased import ErasedVisitors
from pagetempo.operators.filters import key_range_predicate
from pagetempo.operators.joins import build_file_bucketer, join_lookup
from pagetempo.operators.sieves import candidates, split_duplicate_candidates
from pagetempo.operators.summary import (
    group_values,
    filter_session_reports,
    is_metric_group,
    extract_reports,
    is_engagement_marker,
    is_new_user_marker,
    merge_groups,
    first_hour_quarter,
    write_groups,
)
from pagetempo.operators.upserts import compute_corrections, rewrite_changed_days
from pagetempo.schema import (
    SESSION,
    SESSION_IDS_PER_DAY,
    SESSION_LABELS,
    SUMMARY_KEY,
    VISITOR,
)
from pagetempo.sources.layouts import session_partition
from pagetempo.sources.scratch import Workspace
from pagetempo.sources.tables import VersionedTable, safe_partition_value


def extract_shard_reports(events: DataFrame) -> DataFrame:
    """Extract the session reports, with their shard date, from which the parts are aggregated."""
    return filter_session_reports(extract_reports(events, "event_date"))


class ShardedSummary:
    """A summary and its parts table, which is partitioned by shard and session start day for partition pruning.

    `flags` are additional boolean columns of the parts. A flag is set on a summary row if any of its parts has it.
    """

    def __init__(
        self, summary: VersionedTable, parts_root: str, flags: Sequence[str] = ()
    ):
        partition_spec = {
            "shard": safe_partition_value(col("event_date")),
            "sessions": session_partition(),
        }
        self.summary = summary
        self.parts = VersionedTable(
            summary.spark, parts_root, partition_spec, [SESSION]
        )
        self.erased = ErasedVisitors(summary)
        self._flags = flags

    def add_parts(
        self,
        reports: DataFrame,
        drop: Collection[str] = (),
        batch_id: int | None = None,
        **marks,
    ) -> None:
        """Aggregate `extract_shard_reports` output, with flag columns, and write it via `VersionedTable.append`.

        A single shuffle both aggregates the parts and clusters them by output file. To avoid skew, a long-running
        group may have parts in several files of its shard.
        """
        salt = xxhash64("metric_id", time_slot("event_timestamp", HOUR))
        file_id = build_file_bucketer(reports, col("event_date"))(
            xxhash64(SESSION, coalesce(first_hour_quarter(), salt))
        )
        bucketed = (
            self.erased.leave_out(reports)
            .withColumns({"sender": col(VISITOR), "file": file_id})
            .repartition("file")
        )
        parts = merge_groups(
            bucketed, within=["event_date", *self._flags, "sender", "file"]
        ).drop("sender", "file")
        self.parts.without_shuffle().append(parts, drop, batch_id, **marks)

    def partitions_in(self, shards: Collection[str]) -> set[str]:
        """Return the parts table's partitions for the given shards, which are named like `shard=20240301`."""
        return {
            name
            for name in self.parts.version().partitions
            if name.split("/")[0] in shards
        }

    def rebuild(self) -> None:
        """Rebuild the summary from all parts. Most groups have a single part and need no further aggregation."""
        parts = self.parts.read()
        with Workspace(self.parts.spark) as workspace:
            merge_candidates, single_parts = split_duplicate_candidates(
                parts, SUMMARY_KEY, workspace
            )
            groups = self._groups(merge_candidates).unionByName(
                single_parts.drop("event_date")
            )
            write_groups(
                self.summary,
                groups,
                like=parts,
                extra=self._flags,
                parts=self.parts.version().number,
            )

    def is_current(self) -> bool:
        """Return whether the summary reflects the latest version of the parts."""
        return (
            self.summary.version().marks.get("parts", 0) == self.parts.version().number
        )

    def catch_up(
        self,
        workspace: Workspace,
        apply_changes: Callable[..., None] = rewrite_changed_days,
        differing: DataFrame | None = None,
    ) -> DataFrame:
        """Refresh the summary from the parts and return its changed rows, valid for the lifetime of `workspace`.

        Only groups whose parts changed are recomputed. Other parts partitions are read only for the same session
        start days, and summary partitions only if they contain a changed group or a relabelled session.
        Pass the keys of all changed parts as `differing` to skip the diff of old and new parts.
        """
        previous = self.parts.version_at(self.summary.version().marks.get("parts", 0))
        current = self.parts.version()
        if previous.number == current.number:
            self.summary.refresh_view()
            return self.summary.read(()).select(lit("update").alias("change_type"), "*")

        def read_with_sign(folders: Collection[str], sign: int) -> DataFrame:
            return self.parts.rows_in(folders).withColumn("sign", lit(sign))

        old_folders = set(previous.folders)
        new_folders = set(current.folders)
        delta = read_with_sign(old_folders - new_folders, -1).union(
            read_with_sign(new_folders - old_folders, 1)
        )
        if differing is None:
            net_counts = delta.groupBy(*delta.columns[:-1]).agg(
                F.sum("sign").alias("balance")
            )
            differing = net_counts.filter(col("balance") != 0)
        changed_keys = workspace.materialize(differing.select(*SUMMARY_KEY).distinct())
        range_filter = key_range_predicate(changed_keys, SESSION, SESSION_IDS_PER_DAY)
        suffixes = tuple(
            f"/sessions={day}"
            for (day,) in changed_keys.select(session_partition()).distinct().collect()
        )
        unchanged = read_with_sign(
            [
                folder
                for folder in old_folders & new_folders
                if folder.endswith(suffixes)
            ],
            0,
        )
        sessions = workspace.materialize(
            self._outline(unchanged.union(delta).filter(range_filter), changed_keys)
        )

        partitions = {
            name for (name,) in sessions.select(explode("places")).distinct().collect()
        }
        parts = self.erased.leave_out(self.parts.read(partitions).filter(range_filter))
        existing = self.summary.read(partitions).filter(range_filter)
        labels = sessions.select(SESSION, *SESSION_LABELS)
        changes = workspace.materialize(
            compute_corrections(existing, changed_keys, parts, labels, self._flags)
        )
        apply_changes(self.summary, changes, parts=current.number)
        return changes.drop("stored_timestamp")

    def _groups(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*SUMMARY_KEY).agg(
            *group_values(), *(F.max(name).alias(name) for name in self._flags)
        )

    def _outline(self, parts: DataFrame, changed_keys: DataFrame) -> DataFrame:
        """Return each changed session's new labels and, as `places`, the parts and summary partitions needed to
        update it. Reads only a few columns of the removed (`sign` -1), unchanged (0) and added (1) parts.
        """
        sign, is_erased = col("sign"), col("erased")
        snapshot_filters = {
            "was": (sign <= 0) & ~is_erased,
            "is": (sign >= 0) & ~is_erased,
        }
        indicators = {"lost_visitor": bool_or((sign < 0) & is_erased)}
        for prefix, in_snapshot in snapshot_filters.items():
            # Every metric name sorts before the first-visit event name, so it takes precedence within a group.
            indicators[f"{prefix}_new"] = bool_or(
                in_snapshot & is_new_user_marker()
            ) & ~bool_or(in_snapshot & is_metric_group())
            indicators[f"{prefix}_engaged"] = (
                count_if(in_snapshot & is_engagement_marker()) > 0
            )
        candidate_parts = self.erased.flag(
            candidates(parts, changed_keys.select(SESSION))
        )
        groups = candidate_parts.groupBy(*SUMMARY_KEY).agg(
            *(expr.alias(name) for name, expr in indicators.items()),
            sort_array(collect_set(self.parts.partition_name())).alias("folders"),
            sort_array(collect_set(self.summary.partition_name())).alias("days"),
        )

        def union_arrays(arrays: Column) -> Column:
            return array_distinct(flatten(collect_set(arrays)))

        def has_changed(indicator: str) -> Column:
            return bool_or(f"was_{indicator}") != bool_or(f"is_{indicator}")

        is_relabelled = (
            has_changed("new") | has_changed("engaged") | bool_or("lost_visitor")
        )
        changed_partitions = union_arrays(
            when(col("changed"), concat("folders", "days"))
        )
        flagged = join_lookup(
            groups, changed_keys.withColumn("changed", lit(True)), SUMMARY_KEY, "left"
        )
        sessions = flagged.groupBy(SESSION).agg(
            bool_or("changed").alias("changed"),
            user_type(bool_or("is_new")).alias("user_type"),
            engagement_label(bool_or("is_engaged")).alias("session_engagement"),
            when(is_relabelled, concat(changed_partitions, union_arrays(col("days"))))
            .otherwise(changed_partitions)
            .alias("places"),
        )
        return sessions.filter("changed").drop("changed")
