"""Apply visitor erasure requests to the stored shards and the summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, year

from pagetempo.functions.times import date_at_offset
from pagetempo.operators.erased import ErasedVisitors
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import fits_broadcast, join_lookup
from pagetempo.operators.sieves import candidates, split_by_bloom_filter
from pagetempo.operators.summary import extract_reports, merge_groups, write_summary
from pagetempo.operators.upserts import apply_group_corrections
from pagetempo.schema import SUMMARY_EVENT_NAMES, SESSION, SUMMARY_KEY, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import summary_table, table_by_shard
from pagetempo.sources.scratch import materialize, new_scratch_path
from pagetempo.sources.tables import VersionedTable


def receipt_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the erasure audit table, which has one receipt per processed request.

    Receipts contain `request_id`, `requested_at` and `events_removed`, but no visitor ID.
    """
    return VersionedTable(
        spark, root, {"request_year": year(date_at_offset("requested_at"))}
    )


def erase_visitors(
    requests: DataFrame,
    shards: VersionedTable,
    summary: VersionedTable,
    receipts: VersionedTable,
) -> list[str]:
    """Delete the requesting visitors from both tables and return the retired folders that still contain their data.

    An erased visitor may have determined the labels of a session ID shared with others, so affected sessions are
    recomputed from the remaining events. Only changed partitions are rewritten. Shards are updated last because
    pending work is derived from them, which makes the operation idempotent and safe to retry after a failure.

    Erased visitors are recorded with the summary so that later merges and rebuilds exclude them.
    Erasure is complete only once the storage retention job has purged the returned folders.
    """
    visitors = materialize(
        filter_not_null(requests, VISITOR)
        .groupBy(VISITOR)
        .agg(F.min("request_id").alias("request_id"))
    )
    ErasedVisitors(summary).add(visitors)
    events = shards.read()
    candidate_events = candidates(
        filter_not_null(events, VISITOR), visitors.select(VISITOR)
    )
    flat = flatten(candidate_events, VISITOR, "event_date", "event_name", *SUMMARY_KEY)
    matched_events = materialize(join_lookup(flat, visitors, [VISITOR]).drop(VISITOR))
    affected_partitions = shards.partitions_of(matched_events)
    if affected_partitions:
        summary_events = filter_not_null(matched_events, SESSION).filter(
            col("event_name").isin(*SUMMARY_EVENT_NAMES)
        )
        sessions = materialize(summary_events.select(SESSION).distinct())
        affected_reports = join_lookup(
            candidates(extract_reports(events), sessions), sessions, [SESSION], "semi"
        )
        recomputed_groups = materialize(
            merge_groups(join_lookup(affected_reports, visitors, [VISITOR], "anti"))
        )
        apply_group_corrections(
            summary, summary_events.select(*SUMMARY_KEY).distinct(), recomputed_groups
        )
    _record_receipts(requests, matched_events, receipts)
    if affected_partitions:
        _remove_events(shards, affected_partitions, visitors.select(VISITOR))
    return shards.retired_folders() + summary.retired_folders()


def _remove_events(
    shards: VersionedTable, partitions: set[str], visitors: DataFrame
) -> None:
    """Rewrite the given shard partitions without the visitors' events.

    A small visitor list is broadcast to avoid a shuffle. Otherwise, a Bloom filter limits the join to candidate events.
    """
    events = shards.read(partitions)
    unaffected_events = None
    if fits_broadcast(visitors, VISITOR):
        shards = shards.without_shuffle()
        visitors = broadcast(visitors)
    else:
        events, unaffected_events = split_by_bloom_filter(events, visitors)
    shards.append(
        join_lookup(events, visitors, [VISITOR], "anti"),
        drop=partitions,
        carried=unaffected_events,
    )


def _record_receipts(
    requests: DataFrame, matched_events: DataFrame, receipts: VersionedTable
) -> None:
    """Append receipts for requests that have none yet, attributing each visitor's events to their first request."""
    removed_counts = matched_events.groupBy("request_id").agg(
        count("*").alias("events_removed")
    )
    df = join_lookup(
        requests.drop(VISITOR), removed_counts, ["request_id"], "left"
    ).fillna({"events_removed": 0})
    receipts.append(
        join_lookup(
            df, receipts.read(like=df).select("request_id"), ["request_id"], "anti"
        )
    )


def summary_visitor_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to the stored shards and summary, and return the updated summary."""
    site = SiteData(spark, data_dir)
    root = new_scratch_path(spark, "erasure")
    shards = table_by_shard(spark, f"{root}/shards")
    summary = summary_table(spark, f"{root}/summary")
    shards.without_shuffle().replace(site.daily_events())
    write_summary(summary, extract_reports(shards.read()))
    erase_visitors(
        site.erasure_requests(),
        shards,
        summary,
        receipt_table(spark, f"{root}/receipts"),
    )
    return summary.read()
