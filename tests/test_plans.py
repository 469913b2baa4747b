"""Test the physical plan properties that matter at scale: scan pruning, shuffle volume and skew handling."""

import random
import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    rand,
    struct,
    timestamp_micros,
    when,
)

from pagetempo.catalog import discover_queries
from pagetempo.functions.times import DAY, HOUR, MINUTE, SECOND, time_slot
from pagetempo.operators.filters import key_range_predicate
from pagetempo.operators.joins import join_lookup, with_group_totals
from pagetempo.operators.ordered import (
    with_lag,
    with_preceding_sums,
    with_rolling_aggregates,
)
from pagetempo.operators.percentiles import percentiles
from pagetempo.operators.shards import (
    MAX_LISTED_SHARDS,
    filter_by_shard_dates,
    union_with_fallback_shards,
)
from pagetempo.operators.sieves import SIEVE_WORDS
from pagetempo.operators.summary import extract_reports, summarize, summarize_reports
from pagetempo.operators.upserts import compute_corrections
from pagetempo.operators.validation import strict_reports, extract_valid_reports
from pagetempo.plans.dashboards.distributions import metric_histogram
from pagetempo.plans.extracts.ingest import write_deduplicated_events
from pagetempo.plans.summary.erasure import summary_visitor_erasure
from pagetempo.plans.summary.merge import IncrementalSummary
from pagetempo.plans.summary.rebuild import publish_summary
from pagetempo.schema import EVENT_SCHEMA, SESSION, SESSION_LABELS, SUMMARY_KEY
from pagetempo.site_data import SiteData
from pagetempo.sources.export import read_shards
from pagetempo.sources.layouts import table_by_shard
from pagetempo.sources.scratch import materialize
from pagetempo.streaming.handover import SummaryHandover
from tests.builders import event, make_df, write_file, write_site
from tests.compare import assert_same_rows, to_sorted_tuples

ROWS, PARTITIONS = 90_000, 32
# The JVM does not JIT-compile methods above this bytecode size, and interpreting them is over ten times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(autouse=True)
def as_on_a_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": str(PARTITIONS),
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )


def get_final_plan(rows):
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().executedPlan()


def iter_shuffle_partition_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle under this node of an executed plan."""
    if node.nodeName() == "ShuffleQueryStage":
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName().endswith("QueryStage"):
        yield from iter_shuffle_partition_sizes(node.plan())
    for index in range(node.children().size()):
        yield from iter_shuffle_partition_sizes(node.children().apply(index))


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame: a third of the rows share one key, and a third of each key's rows share one value."""
    row_id = col("id")
    return spark.range(ROWS, numPartitions=8).select(
        row_id,
        when(row_id % 3 == 0, -1).otherwise(row_id % 5000).alias("key"),
        when(row_id % 9 < 3, 0.0).otherwise(rand(1) + 1).alias("metric_value"),
        timestamp_micros(row_id * SECOND).alias("time"),
    )


def hot_session(rows):
    def make_param(key: str, field: str, value):
        return struct(
            lit(key).alias("key"), empty_value.withField(field, value).alias("value")
        )

    empty_value = from_json(
        lit("{}"), EVENT_SCHEMA["event_params"].dataType.elementType["value"].dataType
    )
    metric_id = when(col("metric_value") > 0, col("id").cast("string"))
    params = array(
        make_param("ga_session_id", "int_value", col("key")),
        make_param("metric_id", "string_value", metric_id),
    )
    return summarize(
        rows.select(lit("LCP").alias("event_name"), params.alias("event_params")).to(
            EVENT_SCHEMA
        )
    )


BLOCKED_OPERATORS = {
    "summary": hot_session,
    "percentiles": lambda rows: percentiles(rows, ["key"]),
    "group totals": lambda rows: with_group_totals(
        rows, ["key"], last=(F.max, col("time"))
    ),
    "running sums": lambda rows: with_preceding_sums(
        rows, ["key"], "time", time_slot("time", MINUTE), {"sum": "id"}
    ),
    "previous": lambda rows: with_lag(
        rows, ["key"], ["time"], time_slot("time", 10 * MINUTE), "id", "before"
    ),
    "trailing totals": lambda rows: with_rolling_aggregates(
        rows, ["key"], "time", HOUR, ["id"], ["metric_value"]
    ),
}


@pytest.mark.parametrize("name", BLOCKED_OPERATORS)
def test_hot_key_does_not_skew_shuffle_partitions(hot_rows, name):
    shuffles = list(
        iter_shuffle_partition_sizes(get_final_plan(BLOCKED_OPERATORS[name](hot_rows)))
    )
    assert max(map(max, shuffles)) < 0.12 * max(map(sum, shuffles))


def test_unskewed_sessions_are_not_salted(spark, shop):
    sizes = sorted(
        map(
            sum,
            iter_shuffle_partition_sizes(
                get_final_plan(summarize(SiteData(spark, shop).daily_events()))
            ),
        )
    )
    assert sizes[0] + sizes[1] < 0.15 * sizes[-1]


def test_join_lookup_on_aggregate_allows_skew_join_optimization(hot_rows):
    joined_df = join_lookup(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert (
        "skew=true"
        in get_final_plan(
            joined_df.groupBy("key").sum("metric_value", "count")
        ).toString()
    )


@pytest.fixture(params=["lenient", "filtered", "strict"])
def reports(request, spark, tmp_path):
    events_df = SiteData(
        spark, write_site(tmp_path, daily_events=[event("LCP")])
    ).daily_events()
    with strict_reports(events_df) as strict_df:
        yield {
            "lenient": extract_reports(events_df),
            "filtered": extract_valid_reports(events_df),
            "strict": strict_df,
        }[request.param]


def test_generated_code_is_within_jit_method_size_limit(reports, settings, capsys):
    settings({"spark.sql.adaptive.enabled": "false"})
    summarize_reports(reports).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )


@pytest.mark.parametrize("listed", [MAX_LISTED_SHARDS, 1])
def test_shard_filter_is_pushed_down_unless_limit_is_exceeded(
    spark, tmp_path, monkeypatch, listed
):
    monkeypatch.setattr("pagetempo.operators.shards.MAX_LISTED_SHARDS", listed)
    fallback_df = read_shards(
        spark,
        write_file(tmp_path / "shards", [event(str(n), at=n * DAY) for n in range(3)]),
    )
    result_df = union_with_fallback_shards(
        make_df(spark, [event("new"), event("new", at=DAY)]), fallback_df
    )
    assert to_sorted_tuples(result_df, "event_name") == [("2",), ("new",), ("new",)]
    assert (
        "Not(In(event_date" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == (listed > 1)


@pytest.mark.parametrize("listed", [MAX_LISTED_SHARDS, 0])
@pytest.mark.parametrize("dates", [{"a", None}, {"a"}, {None}])
def test_shard_date_filter_is_null_safe(spark, monkeypatch, listed, dates):
    monkeypatch.setattr("pagetempo.operators.shards.MAX_LISTED_SHARDS", listed)
    all_dates = {"a", "b", None}
    events_df, filter_df = (
        make_df(spark, [event("LCP", event_date=date) for date in date_set])
        for date_set in (all_dates, dates)
    )
    for present, expected in {True: dates, False: all_dates - dates}.items():
        assert {
            date
            for (date,) in to_sorted_tuples(
                filter_by_shard_dates(events_df, filter_df, present), "event_date"
            )
        } == expected


def test_key_range_predicate_is_pushed_down_and_covers_sparse_keys(spark):
    stored_df = materialize(spark.range(-5000, 5000))
    filtered_df = stored_df.filter(
        key_range_predicate(stored_df.filter("id IN (-4000, 11, 13)"), "id", width=10)
    )
    assert to_sorted_tuples(filtered_df) == [(-4000,), (11,), (12,), (13,)]
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    for sparse_df in (stored_df.filter("id % 100 = 0"), stored_df.filter("id % 2 = 0")):
        assert sparse_df.filter(
            ~key_range_predicate(sparse_df, "id", width=1)
        ).isEmpty()


def test_summary_scans_once_and_prunes_unused_columns(reports):
    plan = get_final_plan(summarize_reports(reports)).toString()
    (scan,) = re.findall("FileScan.*", plan)
    assert "In(event_name" in scan and len(re.findall("SortAggregate", plan)) == 2
    assert not re.search(
        "float_value|web_info|transaction_id|user_id|batch_page_id", scan
    )
    assert not re.search("Python|Cartesian|NestedLoop|collect_list", plan)


@pytest.mark.parametrize(
    "name",
    [
        "page_assessment",
        "summary_by_visitor_session",
        "ambiguous_group_values",
        "exit_rate_by_rating",
    ],
)
def test_self_join_reuses_shuffle_exchange(spark, odd_site, name):
    plan = get_final_plan(discover_queries()[name](spark, odd_site)).toString()
    assert len(re.findall("FileScan.*event_params", plan)) == 1
    assert len(re.findall("- Exchange.*REPARTITION_BY_COL", plan)) == 1


def test_unused_dimension_columns_are_not_read_or_sorted(spark, shop):
    plan = get_final_plan(metric_histogram(spark, shop)).toString()
    assert not re.search("SortAggregate|device|traffic_source", plan)


def get_distinct_shuffle_sizes(*plans) -> list[int]:
    """Return each shuffle's size in bytes. An exchange reused within a plan is written once, so it counts once."""
    return [
        sum(sizes)
        for plan in plans
        for sizes in set(map(tuple, iter_shuffle_partition_sizes(plan)))
    ]


def get_total_shuffle_bytes(*plans) -> int:
    return sum(get_distinct_shuffle_sizes(*plans))


def measure_single_shuffle_bytes(rows) -> int:
    return get_total_shuffle_bytes(get_final_plan(rows.repartition("event_timestamp")))


def make_high_entropy_events() -> list[dict]:
    """Build events for 200 visitors, using random hex page URLs so that the data compresses poorly."""
    page_params = (
        [("page_location", random.Random(seed).randbytes(200).hex())]
        for seed in range(2000)
    )
    return [
        event("INP", n // 10, str(n), 1, at=n, visitor=f"v{n // 10}", params=params)
        for n, params in enumerate(page_params)
    ]


@pytest.fixture
def written(monkeypatch, settings) -> list:
    """Capture the executed plan of every DataFrame written to Parquet."""
    settings(
        {"spark.sql.adaptive.forceApply": "true", "spark.sql.shuffle.partitions": "8"}
    )
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_final_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("words", [SIEVE_WORDS, 1])
def test_deduplication_shuffles_only_candidate_duplicates(
    spark, tmp_path, monkeypatch, written, words
):
    monkeypatch.setattr("pagetempo.operators.sieves.SIEVE_WORDS", words)
    unique_events = make_high_entropy_events()
    events_df = read_shards(
        spark, write_file(tmp_path / "export", unique_events + unique_events[:5])
    )
    shard_table = table_by_shard(spark, f"{tmp_path}/shards")
    write_deduplicated_events(events_df, shard_table)
    assert get_total_shuffle_bytes(*written) < 0.5 * measure_single_shuffle_bytes(
        events_df
    )
    assert to_sorted_tuples(shard_table.read(), "event_timestamp") == [
        (row["event_timestamp"],) for row in unique_events
    ]


@pytest.fixture
def varied_site(tmp_path) -> str:
    requests = [{"request_id": 1, "user_pseudo_id": "v7"}]
    return write_site(
        tmp_path / "site",
        daily_events=make_high_entropy_events(),
        erasure_requests=requests,
    )


def test_erasure_avoids_sorting_nested_events_and_limits_shuffle(
    spark, varied_site, written
):
    summary_df = summary_visitor_erasure(spark, varied_site)
    shard_plans = [
        plan.toString()
        for plan in written
        if "event_params" in plan.schema().fieldNames()
    ]
    assert len(shard_plans) == 2 and not any("Sort" in plan for plan in shard_plans)
    assert get_total_shuffle_bytes(*written) < 2.7 * measure_single_shuffle_bytes(
        summary_df
    )


def test_handover_backfill_shuffles_rows_only_twice(
    spark, varied_site, tmp_path, written
):
    daily_table = table_by_shard(spark, f"{tmp_path}/daily").without_shuffle()
    daily_table.append(SiteData(spark, varied_site).daily_events())
    job = SummaryHandover(spark, str(tmp_path), daily_table)
    job.hand_over()
    assert get_total_shuffle_bytes(*written) < 2.7 * measure_single_shuffle_bytes(
        job.result()
    )


def test_incremental_erasure_shuffles_less_than_full_summary(
    spark, varied_site, tmp_path, written
):
    site = SiteData(spark, varied_site)
    incremental = IncrementalSummary(spark, str(tmp_path))
    incremental.build(site.daily_events())
    written.clear()
    assert incremental.erase(site.erasure_requests())
    assert get_total_shuffle_bytes(*written) < measure_single_shuffle_bytes(
        incremental.summary.read()
    )


@pytest.mark.parametrize("words", [SIEVE_WORDS, 1])
def test_corrections_avoid_key_broadcast_and_full_shuffle(
    spark, varied_site, monkeypatch, settings, words
):
    reports_df = extract_reports(SiteData(spark, varied_site).daily_events())
    monkeypatch.setattr("pagetempo.operators.sieves.SIEVE_WORDS", words)
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    stored_df = materialize(summarize_reports(reports_df))
    affected_df = materialize(stored_df.filter(col(SESSION).isin(0, 199)))
    updated_df = reports_df.withColumn("metric_value", lit(2.0))
    changes_df = compute_corrections(
        stored_df,
        affected_df.select(*SUMMARY_KEY),
        updated_df,
        affected_df.select(SESSION, *SESSION_LABELS).distinct(),
    )
    actual = to_sorted_tuples(changes_df, SESSION, "change_type", "metric_value")
    assert actual == [(0, "update", 2.0)] * 10 + [(199, "update", 2.0)] * 10
    plan = get_final_plan(changes_df)
    assert not re.search(r"BroadcastHashJoin.*_lookup_metric_id", plan.toString())
    # A one-word Bloom filter saturates and yields many false positives, which must not change the result.
    assert (
        get_total_shuffle_bytes(plan) < 0.2 * measure_single_shuffle_bytes(stored_df)
    ) == (words > 1)


def test_rebuild_shuffles_twice_and_splits_large_partition_across_files(
    spark, tmp_path, monkeypatch, settings, written
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    monkeypatch.setattr("pagetempo.operators.joins.ROWS_PER_FILE", 1500)
    rows = [event("first_visit"), *(event("LCP", 1, str(n), at=n) for n in range(5000))]
    events_df = read_shards(spark, write_file(tmp_path / "export", rows))
    summary_df = publish_summary(events_df, f"{tmp_path}/summary")
    sizes = get_distinct_shuffle_sizes(*written)
    assert sum(size > 0.1 * max(sizes) for size in sizes) == 2
    assert len(summary_df.inputFiles()) > 1
    assert_same_rows(summary_df, summarize(events_df))
