"""Test batch job output, failure recovery and idempotency."""

import json
import shutil

import pytest
from pyspark.sql.functions import col, lit, raise_error

from pagetempo.functions.times import DAY
from pagetempo.operators.erased import ErasedVisitors
from pagetempo.operators.joins import BROADCAST_BYTES
from pagetempo.operators.summary import summarize
from pagetempo.operators.validation import InvalidEventError
from pagetempo.plans.alerts.limits import check_and_notify
from pagetempo.plans.dashboards.audiences import audience_cube
from pagetempo.plans.dashboards.distributions import rating_distribution
from pagetempo.plans.extracts.ingest import DumpStore, write_deduplicated_events
from pagetempo.plans.extracts.sessions import session_sample, write_session_sample
from pagetempo.plans.summary.backfill import Backfill, backfill_summary
from pagetempo.plans.summary.dashboard import read_slice
from pagetempo.plans.summary.erasure import erase_visitors, receipt_table
from pagetempo.plans.summary.merge import IncrementalSummary
from pagetempo.plans.summary.properties import (
    property_table,
    publish_properties,
    publish_property_shards,
    read_properties,
    rejected_codes_table,
    build_run_report,
)
from pagetempo.plans.summary.quarantine import publish_with_quarantine
from pagetempo.plans.summary.rebuild import publish_summary, rebuild_summary
from pagetempo.schema import (
    DELIVERY_SCHEMA,
    DUMP_LINE_SCHEMA,
    ERASURE_REQUEST_SCHEMA,
    INTRADAY_SCHEMA,
    SESSION_LABELS,
)
from pagetempo.site_data import SiteData, use_summary_table
from pagetempo.sources.json_lines import parse_lines
from pagetempo.sources.layouts import (
    summary_table,
    table_by_metric,
    table_by_property,
    table_by_shard,
)
from tests.builders import (
    day,
    event,
    make_df,
    timestamp_at,
    make_measurement,
    measurements,
    param,
    thresholds,
    write_file,
    write_site,
)
from tests.compare import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.odd_site import to_dump_format

DUPLICATE_PARAM_EVENT = event("LCP", 2, "b", params=[("metric_id", "b")])
MALFORMED_EVENT = event("LCP", None, "c", params=[("session_engaged", "true")])


def get_partition_paths_by_day(table) -> dict[str, str]:
    return {path.rsplit("=", 1)[1]: path for path in table.version().folders}


def test_rebuild_finds_shards_by_pattern(spark, tmp_path):
    revenue_event = event("LCP", revenue=5.0)
    write_file(tmp_path / "events_20240304/part.parquet", [revenue_event])
    write_file(
        tmp_path / "events_intraday_20240304/part.parquet",
        [revenue_event],
        INTRADAY_SCHEMA,
    )
    write_file(tmp_path / "users_20240304/part.parquet", [revenue_event])
    for pattern, revenue in {"events_*": 10.0, "events_[0-9]*": 5.0}.items():
        summary = rebuild_summary(spark, f"{tmp_path}/{pattern}", f"{tmp_path}/summary")
        assert to_sorted_tuples(summary, "session_revenue") == [(revenue,)]


@pytest.mark.parametrize("offender", [DUPLICATE_PARAM_EVENT, MALFORMED_EVENT])
def test_strict_rebuild_fails_on_invalid_event_and_preserves_table(
    spark, tmp_path, offender
):
    valid_events = [
        event("LCP", 1, "a", params=[("other", 1), ("other", 2)]),
        event("page_view", params=[("session_engaged", "true")]),
    ]
    publish_summary(make_df(spark, valid_events), str(tmp_path), strict=True)
    with pytest.raises(
        InvalidEventError, match="20240304.*(repeated_key|malformed_number)"
    ):
        rebuild_summary(
            spark,
            write_file(tmp_path / "shard", [offender]),
            str(tmp_path),
            strict=True,
        )
    assert to_sorted_tuples(
        summary_table(spark, str(tmp_path)).read(), "metric_id"
    ) == [("a",)]


def test_invalid_events_are_quarantined_intact_and_excluded_from_summary(
    spark, tmp_path
):
    events = make_df(
        spark, [event("LCP", 1, "a"), DUPLICATE_PARAM_EVENT, MALFORMED_EVENT]
    )
    quarantined = publish_with_quarantine(
        events, f"{tmp_path}/summary", f"{tmp_path}/quarantine"
    )
    assert_same_rows(
        quarantined.drop("problems"),
        make_df(spark, [DUPLICATE_PARAM_EVENT, MALFORMED_EVENT]),
    )
    assert to_sorted_tuples(
        summary_table(spark, f"{tmp_path}/summary").read(), "metric_id"
    ) == [("a",)]


def test_read_slice_prunes_partitions_and_validates_schema(spark, tmp_path):
    events = [
        event(name, day_index, name, at=day_index * DAY)
        for day_index in range(5)
        for name in ("LCP", "CLS")
    ]
    summary = publish_summary(make_df(spark, events), str(tmp_path))
    table = summary_table(spark, str(tmp_path))
    slice_df = read_slice(table, "LCP", day(1), day(2))
    assert to_sorted_tuples(slice_df, "ga_session_id", "metric_name") == [
        (1, "LCP"),
        (2, "LCP"),
    ]
    assert len(slice_df.inputFiles()) == 2
    table.replace(summary.drop("country"))
    with pytest.raises(ValueError, match="not a summary table"):
        read_slice(table, "LCP", day(1), day(2))


def test_reports_read_stored_summary_only_when_enabled(spark, odd_site, tmp_path):
    site = write_site(tmp_path)
    shutil.copy(f"{odd_site}/metric_thresholds.parquet", site)
    publish_summary(
        SiteData(spark, odd_site).daily_events(), f"{site}/web_vitals_summary"
    )
    with use_summary_table(spark, f"{site}/web_vitals_summary"):
        for report in (rating_distribution, audience_cube):
            assert_same_rows(
                report(spark, site),
                run_sql(odd_site, f"SELECT * FROM ${report.__name__}"),
            )
    assert rating_distribution(spark, site).isEmpty()


def test_backfill_resumes_without_rewriting_committed_partitions(
    spark, tmp_path, fail_commit
):
    rows = [
        event("LCP", 1, str(day_index), at=day_index * DAY) for day_index in range(5)
    ]
    events = make_df(
        spark,
        [
            *rows,
            event("CLS", 1, "timeless", at=None),
            event("first_visit", 1, at=9 * DAY),
        ],
    )
    table = summary_table(spark, f"{tmp_path}/summary")
    backfill = Backfill(events, table)
    days = backfill.pending_days()
    backfill.publish(days[:2])
    fail_commit("summary")
    with pytest.raises(InterruptedError):
        backfill.publish(days[2:])
    assert not table.retired_folders()
    assert to_sorted_tuples(table.read(), "metric_id", "user_type") == [
        ("0", "New user"),
        ("1", "New user"),
    ]

    committed_paths = set(table.version().folders)
    unreadable_events = events.where(
        raise_error("The resumed run read the events.").isNull()
    )
    backfill_summary(
        unreadable_events, summary_table(spark, table.root), days_per_commit=1
    )
    assert committed_paths < set(table.version().folders)
    assert_same_rows(table.read(), summarize(events))
    final_version = table.version()
    backfill_summary(events, table)
    assert table.version() == final_version


@pytest.mark.parametrize("stop_at", ["summary", "shard_groups"])
def test_merge_matches_rebuild_after_failed_commit(
    spark, tmp_path, fail_commit, stop_at
):
    retained = [
        event("LCP", 1, "relabelled"),
        event("LCP", 2, "moved", at=DAY),
        event("LCP", 3, "same", at=2 * DAY),
    ]
    deleted = event("LCP", 4, "withdrawn", at=3 * DAY)
    shard = [
        event("first_visit", 1, at=3 * DAY),
        event("LCP", 2, "moved", at=3 * DAY),
        event("CLS", 3, at=3 * DAY),
    ]
    deliveries = [
        {**deleted, "delivered_at": timestamp_at(0)},
        *({**row, "delivered_at": timestamp_at(1)} for row in shard),
    ]
    deliveries = make_df(spark, deliveries, DELIVERY_SCHEMA)
    incremental = IncrementalSummary(spark, str(tmp_path))
    incremental.build(make_df(spark, [*retained, deleted]))
    paths_before = get_partition_paths_by_day(incremental.summary)

    fail_commit(stop_at)
    with pytest.raises(InterruptedError):
        incremental.merge(deliveries)
    incremental.merge(deliveries)
    assert_same_rows(
        incremental.summary.read(), summarize(make_df(spark, retained + shard))
    )
    paths_after = get_partition_paths_by_day(incremental.summary)
    assert [
        date for date in paths_after if paths_after[date] == paths_before[date]
    ] == [str(day(2))]

    merged_version = incremental.summary.version()
    assert (
        incremental.merge(deliveries).isEmpty()
        and incremental.summary.version() == merged_version
    )


def make_delivery_df(spark, offset: int, *rows: dict):
    return make_df(
        spark,
        [{**row, "delivered_at": timestamp_at(offset)} for row in rows],
        DELIVERY_SCHEMA,
    )


def test_merge_ignores_stale_delivery_and_keeps_view_current(
    spark, tmp_path, fail_commit
):
    def open_summary() -> IncrementalSummary:
        return IncrementalSummary(spark, f"{tmp_path}/my tables", "followed")

    open_summary().build(make_df(spark, [event("CLS", 1, "a", 0.5)]))
    fail_commit("summary")
    with pytest.raises(InterruptedError):
        open_summary().merge(make_delivery_df(spark, 2, event("CLS", 1, "a", 0.2)))
    assert to_sorted_tuples(spark.table("followed"), "metric_value") == [(0.5,)]
    stale = make_delivery_df(
        spark, 1, event("CLS", 1, "a", 0.9), event("CLS", 1, "b", 0.9)
    )
    assert to_sorted_tuples(
        open_summary().merge(stale), "change_type", "metric_value"
    ) == [("update", 0.2)]
    assert open_summary().merge(stale).isEmpty() and to_sorted_tuples(
        spark.table("followed"), "metric_value"
    ) == [(0.2,)]


def test_merge_reads_only_affected_partitions(spark, tmp_path, opened):
    def make_shard(day_index: int, value: int) -> list[dict]:
        session_ids = (day_index * 86_400, 50 * 86_400)
        return [
            event("INP", session_id, f"on day {day_index}", value, at=day_index * DAY)
            for session_id in session_ids
        ]

    incremental = IncrementalSummary(spark, str(tmp_path))
    incremental.build(
        make_df(spark, make_shard(0, 1) + make_shard(1, 1) + make_shard(2, 1))
    )
    opened.clear()
    assert incremental.merge(make_delivery_df(spark, 0, *make_shard(1, 2))).count() == 2
    # One session spans every shard, so its partition is read in each of them to compute the session labels.
    partitions = {
        path.split("/write=")[1].split("/", 1)[1]
        for path in opened
        if not path.endswith("sessions=50")
    }
    assert partitions == {"shard=20240305/sessions=1", f"event_day={day(1)}"}


@pytest.mark.parametrize("through", ["the merge's tables", "a shard store"])
def test_erased_visitor_is_not_restored_by_merge_or_rebuild(spark, tmp_path, through):
    retained = [event("LCP", 1, "a", 1000), event("LCP", 1, "far", at=9 * DAY)]
    to_erase = [
        event("LCP", 1, "a", 9000, visitor="gone"),
        event("first_visit", 1, at=DAY, visitor="gone"),
    ]
    requests = make_df(
        spark, [{"request_id": 1, "user_pseudo_id": "gone"}], ERASURE_REQUEST_SCHEMA
    )
    incremental = IncrementalSummary(spark, str(tmp_path))
    events = make_df(spark, retained + to_erase)
    incremental.build(events)
    if through == "a shard store":
        shards = table_by_shard(spark, f"{tmp_path}/shards")
        shards.replace(events)
        erase_visitors(
            requests,
            shards,
            incremental.summary,
            receipt_table(spark, f"{tmp_path}/receipts"),
        )
    else:
        assert (
            incremental.erase(requests)
            and incremental.parts.read().where("user_pseudo_id = 'gone'").isEmpty()
        )
    assert_same_rows(incremental.summary.read(), summarize(make_df(spark, retained)))

    late_event = event("LCP", 1, "a", 2000)
    incremental.merge(make_delivery_df(spark, 0, retained[0], to_erase[0], late_event))
    assert_same_rows(
        incremental.summary.read(), summarize(make_df(spark, [*retained, late_event]))
    )
    assert_same_rows(
        publish_summary(events, incremental.summary.root),
        summarize(make_df(spark, retained)),
    )


@pytest.mark.parametrize(
    ("stop_at", "broadcast_bytes"), [("receipts", BROADCAST_BYTES), ("shards", 0)]
)
def test_erasure_recomputes_shared_sessions(
    spark, tmp_path, monkeypatch, fail_commit, stop_at, broadcast_bytes
):
    monkeypatch.setattr("pagetempo.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    retained = [event("LCP", 1, "a", 1000), event("LCP", 2, "b", at=DAY, visitor=None)]
    to_erase = [
        event(name, 1, "a" if name == "LCP" else None, 9000, visitor="gone")
        for name in ("LCP", "first_visit")
    ]
    shards = table_by_shard(spark, f"{tmp_path}/shards")
    summary = summary_table(spark, f"{tmp_path}/summary")
    receipts = receipt_table(spark, f"{tmp_path}/receipts")
    shards.replace(
        make_df(spark, [*retained, *to_erase, event("scroll", None, visitor="gone")])
    )
    summary.replace(summarize(shards.read()))
    requesters = enumerate(["gone", "gone", None, "unknown"])
    requests = [
        {"request_id": i, "user_pseudo_id": visitor, "requested_at": timestamp_at(0)}
        for i, visitor in requesters
    ]
    requests = make_df(spark, requests, ERASURE_REQUEST_SCHEMA)

    fail_commit(stop_at)
    with pytest.raises(InterruptedError):
        erase_visitors(requests, shards, summary, receipts)
    to_purge = erase_visitors(requests, shards, summary, receipts)
    assert_same_rows(shards.read(), make_df(spark, retained))
    assert_same_rows(summary.read(), summarize(make_df(spark, retained)))
    assert {path.rsplit("/", 1)[1] for path in to_purge} == {
        "shard=20240304",
        "event_day=2024-03-04",
    }

    versions = shards.version(), summary.version()
    erase_visitors(requests, shards, summary, receipts)
    assert (shards.version(), summary.version()) == versions
    assert to_sorted_tuples(receipts.read(), "request_id", "events_removed") == [
        (0, 3),
        (1, 0),
        (2, 0),
        (3, 0),
    ]


def make_dump_df(spark, *lines: tuple[str, str, str]):
    rows = [
        dict(zip(DUMP_LINE_SCHEMA.names, (line_id, *line)))
        for line_id, line in enumerate(lines)
    ]
    return make_df(spark, rows, DUMP_LINE_SCHEMA)


def test_publish_properties_replaces_only_requested_numeric_properties(spark, tmp_path):
    def make_lines(metric_id: str):
        json_line = json.dumps(to_dump_format(event("LCP", 1, metric_id)))
        return make_dump_df(
            spark,
            *((code, "events_20240304", json_line) for code in ("1", "01", "X-1")),
        )

    run = publish_properties(
        make_lines("old"), str(tmp_path), ["1", "01", "X-1", "../1"]
    )
    assert run.published == ["01", "1"] and to_sorted_tuples(run.refused) == [
        ("../1",),
        ("X-1",),
    ]
    publish_properties(make_lines("new"), str(tmp_path), ["1", "X-1"])
    assert_same_rows(rejected_codes_table(spark, str(tmp_path)).read(), run.refused)
    summaries = read_properties(spark, str(tmp_path), run.published)
    assert to_sorted_tuples(summaries, "property_code", "metric_id") == [
        ("01", "old"),
        ("1", "new"),
    ]


def test_visitor_erasure_is_scoped_to_one_property(spark, tmp_path):
    json_line = json.dumps(to_dump_format(event("LCP", 1, "a", visitor="gone")))
    ErasedVisitors(property_table(spark, str(tmp_path), "1")).add(
        make_df(spark, [event("LCP", visitor="gone")])
    )
    run = publish_properties(
        make_dump_df(spark, *((code, "events_20240304", json_line) for code in "12")),
        str(tmp_path),
    )
    assert to_sorted_tuples(
        read_properties(spark, str(tmp_path), run.published), "property_code"
    ) == [("2",)]


@pytest.mark.parametrize("layout", ["folders", "store"])
def test_properties_are_published_from_nested_shards(spark, tmp_path, layout):
    shards = {
        ("1", "events_20240304"): [
            event("LCP", 1, "a", 1000),
            event("first_visit"),
            event("scroll"),
        ],
        ("1", "events_intraday_20240305"): [event("LCP", 2, "b", 3000, at=DAY)],
        ("1", "users_20240304"): [event("LCP", 3, "stray", 9000)],
        ("2", "events_20240304"): [event("CLS", 1, "a", 0.1, at=None)],
        ("3", "events_20240304"): [event("scroll")],
        ("x", "events_20240304"): [event("LCP")],
    }
    source = f"{tmp_path}/events_store"
    target = f"{tmp_path}/tables"
    for (code, shard_name), rows in shards.items():
        if layout == "folders":
            write_file(
                tmp_path / "events_store" / code / shard_name / "part.parquet", rows
            )
        else:
            source_columns = {"property_code": lit(code), "shard_name": lit(shard_name)}
            table_by_property(spark, source).append(
                make_df(spark, rows).withColumns(source_columns)
            )
    assert to_sorted_tuples(
        build_run_report(publish_property_shards(spark, source, target), target)
    ) == [
        ("1", "published", 2, 4, 2, 2, 1, 0, "20240305", 3.0),
        ("2", "published", 1, 1, 1, 1, 0, 0, None, None),
        ("3", "published", 1, 1, 0, 0, 0, 0, None, None),
        ("x", "refused", *[None] * 8),
    ]
    files_before = set(read_properties(spark, target, "12").inputFiles())
    publish_property_shards(spark, source, target, ["2"])
    assert {
        "code=2" in path
        for path in files_before
        ^ set(read_properties(spark, target, "12").inputFiles())
    } == {True}


def test_dump_values_of_wrong_type_parse_as_null(spark):
    # All but the last entry intentionally use the wrong type for each field.
    values = [
        {"string_value": 5, "int_value": 12.7, "double_value": True},
        {"string_value": [1], "int_value": True, "double_value": "much"},
        {"string_value": {"a": 1}, "int_value": "12.7", "double_value": [1.5]},
        {"string_value": "5", "int_value": "-12", "double_value": 0.1},
    ]
    line = json.dumps(
        {
            "event_name": "a",
            "user_pseudo_id": [1],
            "event_params": [{"value": value} for value in values],
        }
    )
    parsed = (
        parse_lines(make_dump_df(spark, ("1", "events_20240304", line))).first().event
    )
    assert parsed.user_pseudo_id is None
    assert [tuple(entry.value) for entry in parsed.event_params] == [
        (None,) * 4
    ] * 3 + [("5", -12, None, 0.1)]


def test_ingest_round_trips_events_and_is_idempotent(spark, odd_site, tmp_path):
    events = (
        SiteData(spark, odd_site)
        .refresh_events()
        .drop("delivered_at")
        .where("event_name IS NOT NULL")
    )
    json_lines = [json.dumps(to_dump_format(row)) for row in to_records(events)]
    # The last line is intentionally truncated.
    lines = make_dump_df(
        spark,
        *(("1", "events_20240304", line) for line in [*json_lines, json_lines[0][:30]]),
    )
    store = DumpStore(spark, str(tmp_path))
    store.load(lines)
    store.load(lines)
    assert_same_rows(store.events.read().select(events.columns), events)
    assert to_sorted_tuples(store.quarantine.read(), "status", "line") == [
        ("not_object", json_lines[0][:30])
    ]


def test_parse_lines_assigns_first_matching_status(spark):
    # These lines are intentionally malformed.
    statuses = {
        "  ": "blank",
        '{"event_name": "a"} {}': "not_object",
        '{"event_timestamp": "soon"}': "no_name",
        '{"event_name": "a", "event_timestamp": 1.5}': "bad_time",
        '{"event_name": null, "event_name": "a", "geo": 3}': "accepted",
    }
    parsed = parse_lines(
        make_dump_df(spark, *(("1", "events_20240304", line) for line in statuses))
    )
    assert to_sorted_tuples(parsed, "line_id", "status") == list(
        enumerate(statuses.values())
    )


def test_deduplication_distinguishes_null_from_empty_and_respects_param_order(
    spark, tmp_path
):
    params = [param("a", 1), param("b", 2)]
    distinct_events = [
        event("LCP", event_params=entries)
        for entries in (None, [], [None], params, params[::-1])
    ]
    distinct_events += [event("LCP", geo=geo) for geo in (None, {}, {"country": ""})]
    shards = table_by_shard(spark, str(tmp_path))
    report = write_deduplicated_events(make_df(spark, distinct_events * 3), shards)
    assert to_sorted_tuples(report, "rows_before", "rows_after") == [(24, 8)]
    assert_same_rows(shards.read(), make_df(spark, distinct_events))


def test_alert_is_recorded_once(spark, tmp_path):
    outbox = table_by_metric(spark, str(tmp_path))
    history = [make_measurement("LCP", 9.0), make_measurement("CLS", 0.1)]
    for rows in (history, history, [*history, make_measurement("LCP", 1.0, DAY)]):
        check_and_notify(measurements(spark, rows), thresholds(spark), outbox)
    assert to_sorted_tuples(outbox.read(), "run_date", "metric_name") == [
        (day(1), "LCP"),
        (day(2), "LCP"),
    ]


def test_alert_checks_since_date_match_full_run(spark, tmp_path):
    df = measurements(
        spark,
        [
            make_measurement("LCP", value, n * DAY)
            for n, value in [(1, 9.0), (8, 9.0), (19, 1.0)]
        ],
    )
    all_checks, recent_checks = (
        check_and_notify(
            df, thresholds(spark), table_by_metric(spark, f"{tmp_path}/{since}"), since
        )
        for since in (None, day(9))
    )
    assert_same_rows(recent_checks, all_checks.where(col("run_date") >= day(9)))


def test_sample_is_unbiased_deterministic_ten_percent_of_whole_sessions(
    spark, large_shop, tmp_path
):
    events = SiteData(spark, large_shop).daily_events()
    sample_table = summary_table(spark, str(tmp_path))
    sessions = write_session_sample(events.repartition(3), sample_table)
    assert_same_rows(sessions, session_sample(spark, large_shop))
    sql = "SELECT ga_session_id, user_type, session_engagement, count(*) AS summary_rows FROM $web_vitals_summary"
    assert_same_rows(
        sessions.drop("weight", "sampled"), run_sql(large_shop, f"{sql} GROUP BY ALL")
    )
    expected = summarize(events).join(
        sessions.where("sampled").select("ga_session_id", "weight"), "ga_session_id"
    )
    assert_same_rows(sample_table.read(), expected)

    for _, stratum in sessions.toPandas().groupby(list(SESSION_LABELS)):
        sample_size = -(-len(stratum) // 10)
        assert stratum.sampled.sum() == sample_size and set(stratum.weight) == {
            len(stratum) / sample_size
        }
        for sort_keys in (["ga_session_id"], ["summary_rows", "ga_session_id"]):
            lower_half = stratum.sort_values(sort_keys).head(len(stratum) // 2)
            assert len(stratum) < 1000 or 0.05 <= lower_half.sampled.mean() <= 0.15
