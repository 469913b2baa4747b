"""Test that sketch estimates match exact results within their stated error bounds."""

import random

from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    transform,
    when,
)

from pagetempo.plans.dashboards.sketches import (
    DIGEST_BUCKETS_PER_DOUBLING,
    approx_affected_visitors,
    approx_page_percentiles,
    approx_top_debug_targets,
    build_daily_digests,
    digest_period_percentiles,
    estimate_affected_visitors,
    estimate_page_percentiles,
    find_frequent_bad_targets,
)
from tests.brute_force import exact_percentile
from tests.builders import (
    day,
    event,
    make_df,
    make_measurement,
    measurements,
    thresholds,
)
from tests.compare import assert_same_rows, to_records, run_sql


def matched(estimates_df, exact, *key_cols: str) -> list[tuple[dict, dict]]:
    """Pair estimated and exact rows by key, asserting that their keys and measurement counts match."""
    assert_same_rows(
        estimates_df.select(*key_cols, "measurements"),
        exact.select([*key_cols, "measurements"]),
    )
    exact_by_key = {
        tuple(row[name] for name in key_cols): row for row in to_records(exact)
    }
    return [
        (row, exact_by_key[tuple(row[name] for name in key_cols)])
        for row in to_records(estimates_df)
    ]


def test_page_percentile_rank_error_is_within_one_percent(spark, any_site):
    sql = "SELECT page_path, metric_name, count(*) AS measurements, list(metric_value) AS values FROM $measurements"
    exact = run_sql(any_site, f"{sql} GROUP BY ALL")
    for estimate, page in matched(
        approx_page_percentiles(spark, any_site), exact, "page_path", "metric_name"
    ):
        for percent in (50, 75, 95):
            low, high = (
                exact_percentile(page["values"], percent + error) for error in (-1, 1)
            )
            assert low <= estimate[f"p{percent}"] <= high


def test_page_percentile_error_bound_holds_across_partitions(spark):
    sizes = [3, 99, 101, 999, 1001, 2500, 200_000]
    df = spark.range(max(sizes)).select(
        explode(lit(sizes)).alias("page_path"),
        lit("LCP").alias("metric_name"),
        (col("id") + 1.0).alias("metric_value"),
    )
    repartitioned_df = df.filter("metric_value <= page_path").repartition(50)
    for page in estimate_page_percentiles(repartitioned_df).collect():
        for percent in (50, 75, 95):
            low, high = (
                exact_percentile(range(1, page.page_path + 1), percent + error)
                for error in (-1, 1)
            )
            assert low <= page[f"p{percent}"] <= high


def test_visitor_counts_are_within_five_percent(spark, any_site):
    sql = """
        SELECT c.day, metric_name, count(*) AS measurements, count(DISTINCT user_pseudo_id) AS visitors,
            count(DISTINCT user_pseudo_id) FILTER (rating = 'poor') AS affected_visitors
        FROM $measured_days c JOIN $rated_measurements m ON m.day BETWEEN c.day - 6 AND c.day
        WHERE user_pseudo_id IS NOT NULL
        GROUP BY ALL
    """
    estimates_df = approx_affected_visitors(spark, any_site)
    for estimate, exact in matched(
        estimates_df, run_sql(any_site, sql), "day", "metric_name"
    ):
        for name in ("visitors", "affected_visitors"):
            assert abs(estimate[name] - exact[name]) <= max(2, 0.05 * exact[name])
        assert estimate["affected_visitors"] <= (
            estimate["visitors"] if exact["affected_visitors"] else 0
        )


def test_visitors_are_deduplicated_across_days_at_high_cardinality(spark):
    df = spark.range(300_000).select(
        date_add(lit(day(0)), (col("id") % 3).cast("int")).alias("day"),
        (col("id") % 100_000).cast("string").alias("user_pseudo_id"),
        lit("LCP").alias("metric_name"),
        when(col("id") < 30_000, 9.0).otherwise(1.0).alias("metric_value"),
    )
    latest = (
        estimate_affected_visitors(df, thresholds(spark)).orderBy(desc("day")).first()
    )
    assert (
        95_000 <= latest.visitors <= 105_000
        and 28_500 <= latest.affected_visitors <= 31_500
    )


def test_digest_period_percentiles_are_within_two_percent(spark, any_site):
    sql = """
        SELECT period_kind, period_start, metric_name, device_category, count(*) AS measurements,
            quantile_disc(metric_value, 0.75) AS p75, quantile_disc(metric_value, 0.95) AS p95
        FROM (
            SELECT *, unnest(['week', 'month', 'all']) AS period_kind,
                unnest([date_trunc('week', day), date_trunc('month', day), NULL])::DATE AS period_start
            FROM $measurements
        )
        WHERE metric_value >= 0
        GROUP BY ALL
    """
    key_cols = ("period_kind", "period_start", "metric_name", "device_category")
    for estimate, exact in matched(
        digest_period_percentiles(spark, any_site), run_sql(any_site, sql), *key_cols
    ):
        for name in ("p75", "p95"):
            assert abs(estimate[name] - exact[name]) <= 0.02 * exact[name]


def test_digest_size_is_bounded(spark):
    rng = random.Random(1)
    df = measurements(
        spark, [make_measurement("LCP", rng.uniform(1, 8)) for _ in range(20_000)]
    )
    assert (
        len(build_daily_digests(df).first().digest) <= 3 * DIGEST_BUCKETS_PER_DOUBLING
    )


def test_top_debug_targets_include_frequent_and_exclude_rare(spark, any_site):
    sql = """
        SELECT metric_name, debug_target, count(*) AS n, sum(count(*)) OVER (PARTITION BY metric_name)::BIGINT AS total
        FROM $flat_events JOIN metric_thresholds ON metric_name = event_name
        WHERE is_vital AND debug_target <> '' AND finite_value > good_max
        GROUP BY 1, 2
    """
    estimates = {
        (name, target): counts
        for name, target, *counts in approx_top_debug_targets(spark, any_site).collect()
    }
    for row in to_records(run_sql(any_site, sql)):
        count, total = estimates.pop(
            (row["metric_name"], row["debug_target"]), (None, None)
        )
        if count is None:
            assert row["n"] * 100 < row["total"]
        else:
            assert (
                total == row["total"]
                and row["n"] * 200 >= total >= abs(count - row["n"]) * 200
            )
    assert not estimates


def test_frequent_targets_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    target = (
        when(row_id % 100 == 0, "frequent")
        .when(row_id % 250 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    template_df = make_df(
        spark, [event("CLS", value=1.0, params=[("debug_target", "")])]
    )
    updated_params = transform(
        "event_params", lambda entry: entry.withField("value.string_value", target)
    )
    events_df = template_df.withColumn(
        "id", explode(sequence(lit(1), lit(200_000)))
    ).repartition(4)
    (result,) = find_frequent_bad_targets(
        events_df.withColumn("event_params", updated_params), thresholds(spark)
    ).collect()
    assert result.debug_target == "frequent" and abs(result.bad_reports - 2000) <= 100
