"""The jobs as commands, for a scheduler to call: `python -m pagetempo <command> --help`."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from pagetempo.catalog import discover_queries
from pagetempo.operators.validation import InvalidEventError
from pagetempo.plans.alerts.limits import check_and_notify
from pagetempo.plans.extracts.ingest import DumpStore, write_deduplicated_events
from pagetempo.plans.summary.backfill import backfill_summary
from pagetempo.plans.summary.dashboard import read_slice
from pagetempo.plans.summary.erasure import erase_visitors, receipt_table
from pagetempo.plans.summary.merge import IncrementalSummary
from pagetempo.plans.summary.properties import (
    publish_properties,
    publish_property_shards,
)
from pagetempo.plans.summary.quarantine import publish_with_quarantine
from pagetempo.plans.summary.rebuild import publish_summary
from pagetempo.schema import DELIVERY_SCHEMA, DUMP_LINE_SCHEMA, ERASURE_REQUEST_SCHEMA
from pagetempo.session import build_session
from pagetempo.site_data import SiteData, use_summary_table
from pagetempo.sources.export import read_with_schema, read_shards
from pagetempo.sources.layouts import summary_table, table_by_metric, table_by_shard
from pagetempo.streaming.handover import SummaryHandover
from pagetempo.streaming.jobs import LiveJob
from pagetempo.streaming.monitors import (
    HourlyRatings,
    NewTargetMonitor,
    PoorShareAlerts,
)
from pagetempo.streaming.shards import EventDeduplicator, LatestShards
from pagetempo.streaming.summary import StreamingSummary
from pagetempo.streaming.visitors import LiveVisits, PurchaseVitals

LIVE_JOBS = {
    "summary": lambda site, root: StreamingSummary(site.spark, root),
    "deliveries": lambda site, root: LatestShards(site.spark, root),
    "distinct-events": lambda site, root: EventDeduplicator(site.spark, root),
    "hourly-ratings": lambda site, root: HourlyRatings(
        site.spark, root, site.thresholds()
    ),
    "alerts": lambda site, root: PoorShareAlerts(site.spark, root, site.thresholds()),
    "new-targets": lambda site, root: NewTargetMonitor(
        site.spark, root, site.daily_events()
    ),
    "visits": lambda site, root: LiveVisits(site.spark, root),
    "purchases": lambda site, root: PurchaseVitals(site.spark, root),
}


def rebuild(args: Namespace) -> None:
    """Replace the summary table with the summary of all shards."""
    if args.quarantine:
        publish_with_quarantine(_load_events(args), args.target, args.quarantine)
    else:
        publish_summary(_load_events(args), args.target, args.strict)


def backfill(args: Namespace) -> None:
    """Publish the days that the summary table lacks. After a stop, run it again."""
    backfill_summary(_load_events(args), summary_table(build_session(), args.target))


def merge(args: Namespace) -> None:
    """Merge delivered shards into the summary at ROOT/summary, which the first run builds from all shards."""
    spark = build_session()
    stored = IncrementalSummary(spark, args.root, args.name)
    if not stored.summary.exists():
        stored.build(_load_events(args))
    stored.merge(read_with_schema(spark, DELIVERY_SCHEMA, args.deliveries)).groupBy(
        "change_type"
    ).count().show()


def erase(args: Namespace) -> None:
    """Erase visitors from a shard store and its summary, and print the folders that must then be purged."""
    spark = build_session()
    requests = read_with_schema(spark, ERASURE_REQUEST_SCHEMA, args.requests)
    shards = table_by_shard(spark, args.shards)
    summary = summary_table(spark, args.target)
    for folder in erase_visitors(
        requests, shards, summary, receipt_table(spark, args.receipts)
    ):
        print(folder)


def forget(args: Namespace) -> None:
    """Erase visitors from the tables that `merge` keeps under ROOT, and print the folders that must then be purged."""
    spark = build_session()
    requests = read_with_schema(spark, ERASURE_REQUEST_SCHEMA, args.requests)
    for folder in IncrementalSummary(spark, args.root).erase(requests):
        print(folder)


def deduplicate(args: Namespace) -> None:
    """Replace a shard store with the shards, less their repeated rows."""
    write_deduplicated_events(
        _load_events(args), table_by_shard(build_session(), args.shards)
    )


def ingest(args: Namespace) -> None:
    """Load JSON dumps into ROOT/events, and their unreadable lines into ROOT/quarantine."""
    spark = build_session()
    DumpStore(spark, args.root).load(
        read_with_schema(spark, DUMP_LINE_SCHEMA, args.lines)
    )


def properties(args: Namespace) -> int:
    """Replace the summary table of each property under ROOT. Exits with 1 if a code was refused."""
    spark, codes = build_session(), args.codes or None
    if args.lines:
        run = publish_properties(
            read_with_schema(spark, DUMP_LINE_SCHEMA, args.lines), args.root, codes
        )
    else:
        run = publish_property_shards(spark, args.store, args.root, codes)
    if refused := run.refused.count():
        print(
            f"Refused {refused} property codes that are not all digits; see {args.root}/refused.",
            file=sys.stderr,
        )
    return int(refused > 0)


def read(args: Namespace) -> None:
    """Read some days of one metric from the summary table."""
    _write_or_show(
        read_slice(
            summary_table(build_session(), args.target),
            args.metric,
            args.first,
            args.last,
        ),
        args.output,
    )


def view(args: Namespace) -> None:
    """Give the summary table a name in Spark's catalog. From then on, every job that changes it updates that view."""
    summary_table(build_session(), args.target, name=args.name).refresh_view()


def alert(args: Namespace) -> None:
    """Check the metrics against their limits, and add the alerts that are not yet there to the outbox."""
    site = SiteData(build_session(), args.site)
    with use_summary_table(site.spark, args.summary):
        check_and_notify(
            site.measurements(),
            site.thresholds(),
            table_by_metric(site.spark, args.outbox),
            args.since,
        )


def live(args: Namespace) -> None:
    """Take new files into a live table under ROOT: those that are there now, or with --every until stopped."""
    _run_streaming_job(
        LIVE_JOBS[args.job](SiteData(build_session(), args.site), args.root), args
    )


def handover(args: Namespace) -> None:
    """Keep at ROOT/summary the summary of a shard store together with the streamed dates that the store lacks."""
    spark = build_session()
    _run_streaming_job(
        SummaryHandover(spark, args.root, table_by_shard(spark, args.shards)), args
    )


def report(args: Namespace) -> None:
    """Run a named query on a site's folder."""
    spark = build_session()
    with use_summary_table(spark, args.summary):
        _write_or_show(discover_queries()[args.name](spark, args.site), args.output)


def queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def _load_events(args: Namespace) -> DataFrame:
    store = table_by_shard(build_session(), args.source)
    return store.read() if store.exists() else read_shards(store.spark, args.source)


def _run_streaming_job(job: LiveJob, args: Namespace) -> None:
    if args.every:
        job.follow(args.inbox, args.every).awaitTermination()
    else:
        job.catch_up(args.inbox)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)


PATH_HELP = {
    "source": "path or glob pattern of Parquet shards, or a shard store",
    "target": "the summary table",
    "root": "the folder for this job's tables",
    "deliveries": "Parquet files of later deliveries",
    "requests": "Parquet files of erasure requests",
    "shards": "the store of nested events by shard date",
    "receipts": "the table of requests that were carried out",
    "lines": "Parquet files of dumped JSON lines",
    "site": "the folder with the site's tables",
    "outbox": "the table of notifications",
    "inbox": "the folder in which Parquet files of events appear",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagetempo", description="Page-performance analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=PATH_HELP[path])
        return options

    on_problem = command(rebuild, "source", "target").add_mutually_exclusive_group()
    on_problem.add_argument(
        "--strict",
        action="store_true",
        help="fail on a repeated key or a malformed number",
    )
    on_problem.add_argument(
        "--quarantine", help="set events with such problems aside in this table"
    )
    command(backfill, "source", "target")
    command(merge, "source", "deliveries", "root").add_argument(
        "--name", help="a view to keep current, as with 'view'"
    )
    command(forget, "requests", "root")
    command(erase, "requests", "shards", "target", "receipts")
    command(deduplicate, "source", "shards")
    command(ingest, "lines", "root")
    command(view, "target").add_argument("name", help="the view's name in SQL")
    command(queries)

    streaming = command(live, "site", "inbox", "root")
    streaming.add_argument("job", choices=LIVE_JOBS)
    for options in (streaming, command(handover, "shards", "inbox", "root")):
        options.add_argument("--every", help="an interval such as '5 minutes'")

    several = command(properties, "root")
    several.add_argument(
        "codes",
        nargs="*",
        help="numeric property codes; without any, all that are found",
    )
    origin = several.add_mutually_exclusive_group(required=True)
    origin.add_argument("--lines", help=PATH_HELP["lines"])
    origin.add_argument(
        "--store",
        help="the events that 'ingest' stored, or a folder of <code>/events_* shards",
    )

    reading = command(read, "target")
    reporting = command(report, "site")
    reading.add_argument("metric")
    for day in ("first", "last"):
        reading.add_argument(
            day, type=date.fromisoformat, help=f"the {day} UTC day, as 2024-03-31"
        )
    reporting.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    for options in (reading, reporting):
        options.add_argument(
            "--output",
            help="a new folder for the whole result; without it, some rows are shown",
        )
    alerting = command(alert, "site", "outbox")
    alerting.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the first morning to check; by default, all",
    )
    for options in (reporting, alerting):
        options.add_argument(
            "--summary",
            help="take measurements from this summary table instead of the daily events",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        return args.run(args) or 0
    except (InvalidEventError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
