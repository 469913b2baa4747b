"""Run each CLI command end to end, as a scheduler would."""

import re

import pytest

from pagetempo.catalog import discover_queries
from pagetempo.cli import main
from pagetempo.functions.times import DAY
from pagetempo.operators.summary import summarize, summarize_reports
from pagetempo.operators.validation import extract_valid_reports
from pagetempo.plans.extracts.ingest import DumpStore
from pagetempo.plans.summary.properties import property_table
from pagetempo.plans.summary.stable_name import query_view_stats
from pagetempo.site_data import SiteData
from pagetempo.sources.layouts import summary_table, table_by_metric, table_by_shard
from pagetempo.streaming.visitors import LiveVisits
from tests.builders import day, event, make_df
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Run a CLI command, replacing {site} with the smallest site's path and {out} with an empty directory."""
    return lambda command: main(
        [
            arg.format(site=f"{data_root}/sf0.001", out=tmp_path)
            for arg in command.split()
        ]
    )


@pytest.fixture
def stated(data_root):
    return lambda query_name: run_sql(
        f"{data_root}/sf0.001", f"SELECT * FROM ${query_name}"
    )


@pytest.mark.parametrize(
    ("line", "result"),
    [
        ("rebuild --target {out}/summary", "web_vitals_summary"),
        ("backfill --target {out}/summary", "web_vitals_summary"),
        (
            "merge --deliveries {site}/refresh_events.parquet --root {out}",
            "summary_scheduled_refresh",
        ),
    ],
)
def test_summary_commands(spark, run, stated, tmp_path, line, result):
    assert run(line + " --source {site}/daily_*") == 0
    assert_same_rows(summary_table(spark, f"{tmp_path}/summary").read(), stated(result))


def test_deduplicated_store_supports_rebuild_erase_and_read(
    spark, run, tmp_path, capsys
):
    run("deduplicate --source {site}/daily_* --shards {out}/shards")
    run("rebuild --source {out}/shards --target {out}/summary --quarantine {out}/held")
    run(
        "erase --requests {site}/erasure_* --shards {out}/shards --target {out}/summary --receipts {out}/receipts"
    )
    assert f"{tmp_path}/shards/write=" in capsys.readouterr().out
    run("read --target {out}/summary LCP 2024-01-01 2024-12-31 --output {out}/slice")
    remaining = extract_valid_reports(
        table_by_shard(spark, f"{tmp_path}/shards").read()
    )
    expected = summarize_reports(remaining).filter(
        "metric_name = 'LCP' AND event_date IS NOT NULL"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/slice"), expected)


def test_merged_summary_view_reflects_erasure(spark, run, stated):
    run(
        "merge --source {site}/daily_* --deliveries {site}/refresh_* --root {out} --name merged"
    )
    run("forget --requests {site}/erasure_* --root {out}")
    expected = stated("summary_stable_name WHERE run_number = 3").drop("run_number")
    assert_same_rows(query_view_stats(spark, "merged"), expected)


def test_view_reads_current_version_and_prunes_partitions(spark, run, tmp_path):
    def make_summary(*offsets):
        return summarize(
            make_df(
                spark, [event("LCP", 1, str(offset), at=offset) for offset in offsets]
            )
        )

    table = summary_table(spark, str(tmp_path))
    table.replace(make_summary())
    run("view vitals --target {out}")
    assert spark.table("vitals").isEmpty()

    table.replace(make_summary(0, DAY))
    table.append(make_summary(DAY + 1), drop={f"event_day={day(1)}"})
    table.append(make_summary(None))
    assert_same_rows(
        spark.table("vitals").drop("event_day"), make_summary(0, DAY + 1, None)
    )
    day_df = spark.sql(
        f"SELECT metric_id FROM vitals WHERE event_day = DATE '{day(1)}'"
    )
    assert to_sorted_tuples(day_df) == [(str(DAY + 1),)]
    assert "event_day" not in "".join(
        re.findall(r"Filter .*", day_df._jdf.queryExecution().executedPlan().toString())
    )


def test_expected_failures_are_reported_in_one_line(run, capsys, odd_site):
    assert run(f"rebuild --strict --source {odd_site}/daily_* --target {{out}}") == 1
    assert run("read --target {out} LCP 2024-01-01 2024-12-31") == 1
    rebuild_error, read_error = capsys.readouterr().err.splitlines()[-2:]
    assert rebuild_error.startswith("Invalid event") and read_error.startswith(
        "No table"
    )


def test_dump_commands(spark, run, stated, tmp_path):
    assert run("ingest --lines {site}/export_lines.parquet --root {out}") == 0
    assert_same_rows(
        DumpStore(spark, str(tmp_path)).outcomes(), stated("export_json_ingest")
    )
    assert (
        run(
            "properties --lines {site}/export_lines.parquet --root {out}/properties 7 X-1"
        )
        == 1
    )
    assert property_table(spark, f"{tmp_path}/properties", "7").exists()


def test_report_and_alert_commands(spark, run, stated, tmp_path):
    run("report metric_percentiles --site {site} --output {out}/report")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), stated("metric_percentiles")
    )
    run("alert --site {site} --outbox {out}/outbox")
    outbox = table_by_metric(spark, f"{tmp_path}/outbox").read()
    assert_same_rows(outbox.drop("message"), stated("threshold_alerts WHERE alert"))


def test_live_command(spark, run, stated, tmp_path):
    run("live visits --site {site} --inbox {site}/intraday_* --root {out}")
    assert_same_rows(
        LiveVisits(spark, str(tmp_path)).result(), stated("stream_visit_windows")
    )


def test_handover_command(spark, run, stated, data_root, tmp_path):
    table_by_shard(spark, f"{tmp_path}/shards").replace(
        SiteData(spark, f"{data_root}/sf0.001").daily_events()
    )
    run("handover --shards {out}/shards --inbox {site}/intraday_* --root {out}")
    assert_same_rows(
        summary_table(spark, f"{tmp_path}/summary").read(),
        stated("stream_summary_handover"),
    )


def test_queries_command_lists_every_query_with_description(capsys):
    main(["queries"])
    listed = dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())
    assert listed.keys() == discover_queries().keys() and all(
        text.endswith((".", "?")) for text in listed.values()
    )
