"""Incremental updates to stored tables, writing only what changed."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from pagetempo.operators.filters import key_range_predicate
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.sieves import candidates, split_by_bloom_filter
from pagetempo.operators.summary import (
    with_metric_columns,
    group_values,
    is_metric_group,
    merge_groups,
    session_label_aggregates,
)
from pagetempo.schema import SESSION, SESSION_IDS_PER_DAY, SESSION_LABELS, SUMMARY_KEY
from pagetempo.sources.changes import with_tombstones
from pagetempo.sources.scratch import materialize
from pagetempo.sources.tables import VersionedTable

REVENUE_TOLERANCE = 0.000001


def upsert(
    table: VersionedTable,
    partitions: Collection[str],
    delete_keys: DataFrame,
    new_rows: DataFrame,
    **marks,
) -> None:
    """Delete the rows matching `delete_keys` and insert `new_rows` in a single commit.

    Only `partitions` are scanned and rewritten, and a Bloom filter limits the shuffle to rows that may match.
    """
    candidate_rows, unaffected_rows = split_by_bloom_filter(
        table.read(partitions, like=new_rows), delete_keys
    )
    retained_rows = join_lookup(
        candidate_rows, delete_keys, delete_keys.columns, "anti"
    )
    table.append(
        retained_rows.unionByName(new_rows),
        partitions,
        carried=unaffected_rows,
        **marks,
    )


def diff_summary_rows(row_pairs: DataFrame) -> DataFrame:
    """Derive inserts, updates and deletes from pairs of summary rows in the nullable structs `before` and `after`.

    Each output row has a `change_type`, the new values (the old ones for a delete), and `stored_timestamp`, which
    locates the row's current partition, since an update can move it to another day.
    """
    before, after = col("before"), col("after")
    revenue = "session_revenue"
    same_revenue = before[revenue].eqNullSafe(after[revenue]) | (
        F.abs(before[revenue] - after[revenue]) <= REVENUE_TOLERANCE
    )
    change_type = (
        when(before.isNull() & after.isNull(), None)
        .when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(
            same_revenue & (before.dropFields(revenue) == after.dropFields(revenue)),
            None,
        )
        .otherwise("update")
    )
    changes = row_pairs.select(
        change_type.alias("change_type"),
        coalesce(after, before).alias("row"),
        coalesce(before, after)["event_timestamp"].alias("stored_timestamp"),
    )
    return changes.filter(col("change_type").isNotNull()).select(
        "change_type", "row.*", "stored_timestamp"
    )


def relabelled(summary_rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the summary rows whose session labels differ from `labels`, with the new labels applied."""
    label_struct = struct(*SESSION_LABELS)
    new_labels = col("new_labels")
    # Unlike the join that adds the labels, a semi join is pushed down to the scan.
    matched_rows = join_lookup(summary_rows, labels.select(SESSION), [SESSION], "semi")
    joined = join_lookup(
        matched_rows,
        labels.select(SESSION, label_struct.alias("new_labels")),
        [SESSION],
    ).filter(new_labels != label_struct)
    return joined.withColumns({name: new_labels[name] for name in SESSION_LABELS}).drop(
        "new_labels"
    )


def compute_corrections(
    stored: DataFrame,
    changed_keys: DataFrame,
    partial_groups: DataFrame,
    labels: DataFrame,
    flag_columns: Sequence[str] = (),
) -> DataFrame:
    """Return `diff_summary_rows` changes for `stored`, given changed keys, all their partial groups and session labels.

    Keys, partial groups and stored rows are matched by a union and one aggregation, so no task has to hold all keys.
    """
    before_rows = candidates(stored, changed_keys).select(
        *SUMMARY_KEY, struct(*stored.columns).alias("before")
    )
    combined = candidates(partial_groups, changed_keys).unionByName(
        before_rows, allowMissingColumns=True
    )
    combined = combined.unionByName(
        changed_keys.withColumn("changed", lit(True)), allowMissingColumns=True
    )
    extra_aggs = (
        F.max(name).alias(name) for name in (*flag_columns, "before", "changed")
    )
    groups = (
        combined.groupBy(*SUMMARY_KEY)
        .agg(*group_values(), *extra_aggs)
        .filter("changed")
    )
    after = when(is_metric_group(), struct(*stored.columns))
    row_pairs = with_metric_columns(
        join_lookup(groups, labels, [SESSION], "left")
    ).select("before", after.alias("after"))
    label_updates = join_lookup(
        relabelled(stored, labels), changed_keys.hint("merge"), SUMMARY_KEY, "anti"
    )
    return diff_summary_rows(row_pairs).union(
        label_updates.select(lit("update"), *stored.columns, "event_timestamp")
    )


def rewrite_changed_days(summary: VersionedTable, changes: DataFrame, **marks) -> None:
    """Apply `diff_summary_rows` changes by rewriting their day partitions. Commits nothing without changes or marks."""
    timestamps = changes.select(
        explode(array("event_timestamp", "stored_timestamp")).alias("event_timestamp")
    )
    if (partitions := summary.partitions_of(timestamps)) or marks:
        upsert(
            summary,
            partitions,
            changes.select(*SUMMARY_KEY),
            _rows_to_upsert(changes),
            **marks,
        )


def append_changes(summary: VersionedTable, changes: DataFrame, **marks) -> None:
    """Apply `diff_summary_rows` changes to a keyed table by appending only upserted rows and tombstones."""
    needs_tombstone = (col("change_type") == "delete") | ~col(
        "stored_timestamp"
    ).eqNullSafe(col("event_timestamp"))
    tombstones = changes.filter(needs_tombstone).select(
        *SUMMARY_KEY, col("stored_timestamp").alias("event_timestamp")
    )
    summary.append(with_tombstones(_rows_to_upsert(changes), tombstones), **marks)


def _rows_to_upsert(changes: DataFrame) -> DataFrame:
    return changes.filter(col("change_type") != "delete").drop(
        "change_type", "stored_timestamp"
    )


def apply_group_corrections(
    summary: VersionedTable, changed_keys: DataFrame, partial_groups: DataFrame
) -> None:
    """Update the stored summary for the groups identified by `changed_keys`.

    `partial_groups` must hold all current reports or partial groups for the affected sessions. For unchanged groups,
    only the columns needed for labels are shuffled, so a small change to a very large session stays cheap.
    """
    in_key_range = key_range_predicate(changed_keys, SESSION, SESSION_IDS_PER_DAY)
    partial_groups = partial_groups.filter(in_key_range)
    stored = summary.read().filter(in_key_range)
    affected_sessions = join_lookup(
        partial_groups, changed_keys.select(SESSION).distinct(), [SESSION], "semi"
    )
    labels = materialize(
        merge_groups(affected_sessions)
        .groupBy(SESSION)
        .agg(*session_label_aggregates())
    )
    rewrite_changed_days(
        summary,
        materialize(compute_corrections(stored, changed_keys, partial_groups, labels)),
    )
