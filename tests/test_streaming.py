"""Test streaming jobs with out-of-order input, mid-batch failures and late-arriving events."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagetempo.cli import LIVE_JOBS
from pagetempo.functions.times import DAY, HOUR, MINUTE
from pagetempo.operators.summary import summarize
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import table_by_shard
from pagetempo.streaming.handover import SummaryHandover
from pagetempo.streaming.jobs import STATE_SETTINGS
from pagetempo.streaming.monitors import HourlyRatings, PoorShareAlerts
from pagetempo.streaming.shards import EventDeduplicator, LatestShards
from pagetempo.streaming.summary import StreamingSummary
from pagetempo.streaming.visitors import LiveVisits, PurchaseVitals
from tests.builders import day, event, make_df, timestamp_at, thresholds, write_file
from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples

# (job name, reference SQL statement for its final result, last table written in each batch)
CASES = [
    ("summary", "stream_summary_upsert", "summary"),
    ("deliveries", "stream_shard_deliveries", "receipts"),
    ("hourly-ratings", "stream_hourly_ratings", "ledger"),
    ("alerts", "stream_poor_share_alerts", "alerts"),
    ("new-targets", "stream_new_debug_targets", "targets"),
    ("visits", "stream_visit_windows", "visits"),
    ("purchases", "stream_purchase_vitals", "purchases"),
]


def ingest_batch(job, rows):
    """Write the rows as one file to the job's input directory, process it, and return the job's result."""
    input_dir = Path(job.root) / "inbox"
    write_file(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet", rows, job.schema
    )
    job.catch_up(str(input_dir))
    return job.result()


def delete_last_checkpoint_commit(job) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch wrote its output."""
    commits_dir = Path(job.root) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc", f"{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def count_parquet_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def shuffled_rows(site_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{site_dir}/{table}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("name", "final_result", "last_table"), CASES, ids=[case[0] for case in CASES]
)
def test_result_is_unaffected_by_arrival_order_and_failures(
    spark, odd_site, tmp_path, fail_commit, name, final_result, last_table
):
    rows = shuffled_rows(
        odd_site, "refresh_events" if name == "deliveries" else "intraday_events"
    )
    job = LIVE_JOBS[name](SiteData(spark, odd_site), str(tmp_path))
    ingest_batch(job, rows[0::3])
    fail_commit(last_table)
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        ingest_batch(job, rows[1::3])
    job.catch_up(f"{tmp_path}/inbox")
    delete_last_checkpoint_commit(job)
    assert_same_rows(
        ingest_batch(job, rows[2::3]),
        run_sql(odd_site, f"SELECT * FROM ${final_result}"),
    )


def test_events_are_emitted_unchanged_exactly_once(spark, odd_site, tmp_path):
    rows = shuffled_rows(odd_site, "intraday_events")
    rows += [event("CLS", value=zero, revenue=zero) for zero in (0.0, -0.0)]
    rows += [
        event("CLS", event_params=entries, geo=geo)
        for entries in (None, [], [None], [{}])
        for geo in (None, {})
    ]
    job = EventDeduplicator(spark, str(tmp_path))
    ingest_batch(job, rows[::2])
    delete_last_checkpoint_commit(job)
    ingest_batch(job, [{**row, "received_at": timestamp_at(99 * DAY)} for row in rows])
    assert_same_rows(job.events(), make_df(spark, rows).distinct())


def test_deduplication_handles_duplicate_burst_with_one_state_operator_and_one_file(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "24"})
    job = EventDeduplicator(spark, str(tmp_path))
    unique_events = [event("LCP", session_id) for session_id in range(200)]
    write_file(
        tmp_path / "inbox/0.parquet",
        unique_events + unique_events[:1] * 20_000,
        job.schema,
    )
    query = job.follow(f"{tmp_path}/inbox", every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsTotal == job.events().count() == 200
        and state.customMetrics["numDroppedDuplicateRows"] < 5
    )
    assert len(job.events().inputFiles()) == 1


@pytest.mark.parametrize(
    "name",
    ["summary", "hourly-ratings", "new-targets", "visits", "purchases", "handover"],
)
def test_write_amplification_is_bounded_for_small_batches(
    spark, odd_site, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("pagetempo.sources.tables.CROWDED_FOLDERS", 4)
    if name == "handover":
        job = SummaryHandover(
            spark, str(tmp_path), table_by_shard(spark, f"{tmp_path}/daily")
        )
    else:
        job = LIVE_JOBS[name](SiteData(spark, odd_site), str(tmp_path))
    for n in range(7):
        event_kwargs = {
            "at": n * MINUTE,
            "visitor": f"v{n}",
            "params": [("debug_target", f"#banner{n}")],
        }
        rows = [
            event("LCP", n, f"m{n}", 1000, **event_kwargs),
            event("purchase", n, **event_kwargs),
        ]
        write_file(tmp_path / f"inbox/{n}.parquet", rows, job.schema)
    job.catch_up(f"{tmp_path}/inbox", batch_bytes=1)
    assert sum(row.get("experiences", 1) for row in to_records(job.result())) == 7
    # Rewriting the daily partition in every batch would write each row four times on average.
    for log_dir in tmp_path.glob("*/_versions"):
        current_row_count = sum(
            count_parquet_rows(log_dir.parent / name)
            for name in table_by_shard(spark, str(log_dir.parent)).version().folders
        )
        assert count_parquet_rows(log_dir.parent) <= 2 * max(current_row_count, 7)


def test_batch_reads_only_affected_hourly_partitions(spark, tmp_path, opened):
    job = PurchaseVitals(spark, str(tmp_path))
    ingest_batch(job, [event("LCP", value=1000, at=hour * HOUR) for hour in range(12)])
    opened.clear()
    assert to_sorted_tuples(
        ingest_batch(job, [event("purchase", at=6 * HOUR + MINUTE)]), "reports"
    ) == [(1,)]
    assert len({path.rsplit("/", 1)[1] for path in opened if "/activity/" in path}) == 2


@pytest.mark.parametrize("stop_at", ["shard_groups", "summary"])
def test_daily_shard_fully_replaces_its_streamed_events(
    spark, tmp_path, fail_commit, stop_at
):
    daily_table = table_by_shard(spark, f"{tmp_path}/daily")
    history = [event("LCP", 1, "old", 1000)]
    shard = [event("CLS", 1, "both", 0.1, at=DAY)]
    superseded = [
        event("CLS", 1, "both", 0.9, at=DAY, revenue=5.0),
        event("first_visit", at=DAY),
        event("INP", 2, at=DAY),
    ]
    pending = [
        event("CLS", 1, "both", 0.2, at=2 * DAY),
        event("LCP", 3, "new", at=2 * DAY, revenue=1.0),
    ]

    def make_job() -> SummaryHandover:
        return SummaryHandover(spark, str(tmp_path), daily_table)

    daily_table.append(make_df(spark, history))
    pre_handover_df = summarize(make_df(spark, history + superseded + pending))
    assert_same_rows(
        ingest_batch(make_job(), superseded + pending).drop("live"), pre_handover_df
    )
    daily_table.append(make_df(spark, shard))
    fail_commit(stop_at)
    with pytest.raises(InterruptedError):
        make_job().hand_over()
    assert_same_rows(make_job().result().drop("live"), pre_handover_df)

    delete_last_checkpoint_commit(make_job())
    result_df = ingest_batch(make_job(), superseded + pending[1:])
    assert_same_rows(
        result_df.drop("live"),
        summarize(make_df(spark, history + shard + pending + pending[1:])),
    )
    assert to_sorted_tuples(result_df, "metric_id", "live") == [
        ("both", True),
        ("new", True),
        ("old", False),
    ]
    assert set(
        to_sorted_tuples(make_job().parts.read().filter("live"), "event_date")
    ) == {("20240306",)}


def test_later_events_update_summary_date_metric_name_and_user_type(spark, tmp_path):
    job = StreamingSummary(spark, str(tmp_path))
    columns = ("metric_id", "metric_name", "event_date", "user_type")
    ingest_batch(
        job,
        [
            event("LCP", 1, "a"),
            event("LCP", 1, "b", at=None),
            event("LCP", 2, "other", at=5 * DAY),
        ],
    )
    (unaffected_partition,) = [
        folder
        for folder in job.summary.version().folders
        if folder.endswith(str(day(5)))
    ]

    session_df = ingest_batch(
        job, [event("first_visit", 1, at=2 * DAY), event("CLS", 1, "b", at=DAY)]
    ).filter("ga_session_id = 1")
    assert to_sorted_tuples(session_df, *columns) == [
        ("a", "LCP", "20240304", "New user"),
        ("b", "CLS", "20240305", "New user"),
    ]

    session_df = ingest_batch(
        job, [event("INP", 1, at=DAY), event("CLS", 1, "b", at=3 * DAY)]
    ).filter("ga_session_id = 1")
    assert to_sorted_tuples(session_df, *columns) == [
        (None, "INP", "20240306", "Returning user"),
        ("a", "LCP", "20240304", "Returning user"),
        ("b", "CLS", "20240307", "Returning user"),
    ]
    assert unaffected_partition in job.summary.version().folders


def test_long_running_session_does_not_rewrite_old_partitions(spark, tmp_path):
    def make_events(*days: int):
        return [
            event("LCP", 1, metric_id, at=n * DAY)
            for n in days
            for metric_id in (None, str(n))
        ]

    job = StreamingSummary(spark, str(tmp_path))
    ingest_batch(job, make_events(0, 1, 2))
    old_partitions = job.summary.version().folders[:2]
    assert_same_rows(
        ingest_batch(job, make_events(3)),
        summarize(make_df(spark, make_events(0, 1, 2, 3))),
    )
    assert set(old_partitions) < set(job.summary.version().folders)


def test_stale_delivery_does_not_overwrite_newer_delivery(spark, tmp_path):
    job = LatestShards(spark, str(tmp_path))
    for delivery_time, name in [
        (1, "first"),
        (3, "newest"),
        (2, "late"),
        (3, "rest of newest"),
    ]:
        ingest_batch(job, [event(name, delivered_at=timestamp_at(delivery_time))])
    assert to_sorted_tuples(job.shards.read(), "event_name") == [
        ("newest",),
        ("rest of newest",),
    ]
    assert to_sorted_tuples(
        job.result(), "deliveries", "events", "superseded_events"
    ) == [(3, 2, 2)]


def test_resent_metric_is_retracted_from_previous_hour_and_rating(spark, tmp_path):
    job = HourlyRatings(spark, str(tmp_path), thresholds(spark))
    ingest_batch(job, [event("CLS", 1, "a", 0.1, at=DAY)])
    assert to_sorted_tuples(
        ingest_batch(job, [event("CLS", 2, "a", 0.3, at=HOUR + 1)])
    ) == [(timestamp_at(HOUR), "CLS", 1, 0, 0, 1)]


def test_alert_is_retracted_when_poor_share_drops_below_threshold(spark, tmp_path):
    job = PoorShareAlerts(spark, str(tmp_path), thresholds(spark))
    assert (
        ingest_batch(
            job, [event("INP", value=value) for value in (501, 500, 1, 1, 1)]
        ).count()
        == 4
    )
    assert ingest_batch(job, [event("INP", value=1)]).isEmpty()
    assert (
        to_sorted_tuples(
            ingest_batch(job, [event("INP", value=501)]), "reports", "poor_reports"
        )
        == [(7, 2)] * 4
    )


def test_unchanged_alerts_are_not_rewritten(spark, tmp_path):
    job = PoorShareAlerts(spark, str(tmp_path), thresholds(spark))
    for hour in range(3):
        alerts_df = ingest_batch(
            job,
            [
                event("INP", value=501, at=hour * HOUR),
                event("CLS", value=0, at=hour * HOUR),
            ]
            * 6,
        )
    assert alerts_df.count() == count_parquet_rows(tmp_path / "alerts") == 12


def test_late_event_merges_two_visits_across_midnight(spark, tmp_path):
    job = LiveVisits(spark, str(tmp_path))
    assert (
        ingest_batch(
            job,
            [
                event("scroll", at=at)
                for at in (-30 * MINUTE, 30 * MINUTE, 60 * MINUTE + 1)
            ],
        ).count()
        == 3
    )
    visits = to_sorted_tuples(
        ingest_batch(job, [event("page_view")]), "visit_start", "events", "page_views"
    )
    assert visits == [
        (timestamp_at(-30 * MINUTE), 3, 1),
        (timestamp_at(60 * MINUTE + 1), 1, 0),
    ]


def test_late_reports_are_joined_to_existing_purchase(spark, tmp_path):
    job = PurchaseVitals(spark, str(tmp_path))
    assert to_sorted_tuples(
        ingest_batch(job, [event("purchase", revenue=5.0)]), "revenue", "reports"
    ) == [(5.0, 0)]
    late_events = [
        event("LCP", value=value, at=at)
        for value, at in [(9000, -30 * MINUTE - 1), (2000, -30 * MINUTE)] * 2
    ]
    assert to_sorted_tuples(
        ingest_batch(job, late_events), "revenue", "reports", "worst_lcp"
    ) == [(5.0, 1, 2.0)]


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    job = HourlyRatings(spark, str(tmp_path), thresholds(spark))
    for value in (100, 900, 300):
        write_file(
            tmp_path / f"inbox/{value}.parquet",
            [event("INP", 1, "a", value)],
            job.schema,
        )
    job.catch_up(f"{tmp_path}/inbox", batch_bytes=1)
    assert job.counts.version().last_batch == 2 and to_sorted_tuples(
        job.result(), "experiences", "poor"
    ) == [(1, 1)]


def test_follow_processes_input_and_restores_session_config(spark, tmp_path):
    job = LiveVisits(spark, str(tmp_path))
    write_file(tmp_path / "inbox/0.parquet", [event("scroll")], job.schema)
    query = job.follow(f"{tmp_path}/inbox", every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().count() == 1
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
