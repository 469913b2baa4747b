"""Page-level performance assessments, rankings and element attribution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    sqrt,
    when,
)

from pagetempo.functions.metrics import PASSING_SHARE, max_metric_value, rating
from pagetempo.functions.numbers import Z_SCORE_95, clamp
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup, with_thresholds
from pagetempo.operators.ordered import top_n_per_group
from pagetempo.operators.page_loads import page_loads
from pagetempo.operators.percentiles import percentiles
from pagetempo.schema import CORE_METRICS
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

PAGE_DEVICE_KEY = ["page_path", "device_category"]


def _compute_page_device_stats(
    measurements: DataFrame, thresholds: DataFrame, metrics: tuple[str, ...]
) -> DataFrame:
    """Compute the p75 of the given metrics per page and device category, joined to their thresholds."""
    filtered = filter_not_null(measurements, "page_path").filter(
        col("metric_name").isin(*metrics)
    )
    return with_thresholds(
        percentiles(filtered, [*PAGE_DEVICE_KEY, "metric_name"]), thresholds
    )


def _value_for_metric(metric: str, value: Column) -> Column:
    """Return an aggregate that selects `value` from the row for `metric`. Assumes one row per metric in a group."""
    return F.max(when(col("metric_name") == metric, value))


def assess_pages(
    measurements: DataFrame, thresholds: DataFrame, min_measurements: int = 5
) -> DataFrame:
    """Assign a verdict per page and device category: `pass` if every core metric's p75 is good, otherwise `fail`.

    The verdict is `insufficient` if LCP or CLS has too few measurements. INP is optional because not every page
    receives interactions.
    """
    p75 = when(col("measurements") >= min_measurements, col("p75"))
    pages = (
        _compute_page_device_stats(measurements, thresholds, CORE_METRICS)
        .groupBy(*PAGE_DEVICE_KEY)
        .agg(
            F.sum("measurements").alias("measurements"),
            *(
                _value_for_metric(metric, p75).alias(f"{metric.lower()}_p75")
                for metric in CORE_METRICS
            ),
            bool_and(p75 <= col("good_max")).alias("all_good"),
        )
    )
    is_insufficient = col("lcp_p75").isNull() | col("cls_p75").isNull()
    verdict = (
        when(is_insufficient, "insufficient")
        .when(col("all_good"), "pass")
        .otherwise("fail")
    )
    return pages.withColumn("verdict", verdict).drop("all_good")


def page_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page passes the three core metrics, by device category."""
    site = SiteData(spark, data_dir)
    return assess_pages(site.measurements(), site.thresholds())


def compare_fid_with_inp(
    measurements: DataFrame, thresholds: DataFrame, min_measurements: int = 5
) -> DataFrame:
    """Compare FID and INP for each page and device category with enough measurements of both."""
    metrics = ("FID", "INP")
    stat_exprs = {
        "measurements": col("measurements"),
        "p75": col("p75"),
        "rating": rating("p75"),
    }
    pages = (
        _compute_page_device_stats(measurements, thresholds, metrics)
        .filter(col("measurements") >= min_measurements)
        .groupBy(*PAGE_DEVICE_KEY)
        .agg(
            *(
                _value_for_metric(m, expr).alias(f"{m.lower()}_{name}")
                for name, expr in stat_exprs.items()
                for m in metrics
            )
        )
    )
    newly_failing = (col("fid_rating") == "good") & (col("inp_rating") != "good")
    return filter_not_null(pages, "fid_p75", "inp_p75").withColumn(
        "newly_failing", newly_failing
    )


def fid_to_inp_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages go from passing to failing when INP replaces FID as the responsiveness metric."""
    site = SiteData(spark, data_dir)
    return compare_fid_with_inp(site.measurements(), site.thresholds())


def rank_slow_pages(
    measurements: DataFrame, top_n: int = 20, min_measurements: int = 10
) -> DataFrame:
    """Return the `top_n` pages by p75 per metric, with their share of its measurements that have a page path."""
    page_stats = materialize(
        percentiles(
            filter_not_null(measurements, "page_path"), ["metric_name", "page_path"]
        )
    )
    metric_totals = page_stats.groupBy("metric_name").agg(
        F.sum("measurements").alias("traffic")
    )
    eligible = page_stats.filter(col("measurements") >= min_measurements)
    order_by = [desc("p75"), desc("measurements"), "page_path"]
    slowest = join_lookup(
        top_n_per_group(eligible, ["metric_name"], order_by, top_n, "page_rank"),
        metric_totals,
        ["metric_name"],
    )
    traffic_share = (col("measurements") / col("traffic")).alias("traffic_share")
    return slowest.select(
        "metric_name", "page_rank", "page_path", "measurements", "p75", traffic_share
    )


def slowest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 worst-performing pages per metric, among pages with enough measurements."""
    return rank_slow_pages(SiteData(spark, data_dir).measurements())


def rank_debug_targets(
    measurements: DataFrame, thresholds: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` elements per page and metric by number of measurements above the good threshold."""
    keys = ["metric_name", "page_path"]
    attributed = with_thresholds(
        filter_not_null(measurements, "page_path").filter(col("debug_target") != ""),
        thresholds,
    )
    count_conditions = {"bad_measurements": col("metric_value") > col("good_max")}
    target_stats = percentiles(
        attributed, [*keys, "debug_target", "good_max"], count_where=count_conditions
    )
    target_stats = materialize(target_stats.filter(col("bad_measurements") > 0))
    totals = target_stats.groupBy(*keys).agg(F.sum("bad_measurements").alias("all_bad"))
    top_targets = top_n_per_group(
        target_stats,
        keys,
        [desc("bad_measurements"), "debug_target"],
        top_n,
        "target_rank",
    )
    bad_share = (col("bad_measurements") / col("all_bad")).alias("bad_share")
    return join_lookup(top_targets, totals, keys).select(
        *keys,
        "target_rank",
        "debug_target",
        "measurements",
        "bad_measurements",
        "p75",
        bad_share,
    )


def debug_target_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the elements that account for the most bad measurements, per page and metric."""
    site = SiteData(spark, data_dir)
    return rank_debug_targets(site.measurements(), site.thresholds())


def compute_loading_phases(events: DataFrame, min_loads: int = 5) -> DataFrame:
    """Compute each page's p75 duration in milliseconds for three phases: TTFB, TTFB to FCP, and FCP to LCP.

    Only page loads with 0 <= TTFB <= FCP <= LCP are included.
    """
    ttfb = col("first_byte")
    fcp = col("first_paint")
    lcp = col("main_content")
    metric_by_column = {
        "first_byte": "TTFB",
        "first_paint": "FCP",
        "main_content": "LCP",
    }
    phases = {"server": ttfb, "paint": fcp - ttfb, "content": lcp - fcp}
    timing_exprs = [
        max_metric_value(metric).alias(name)
        for name, metric in metric_by_column.items()
    ]
    durations = (
        filter_not_null(
            page_loads(events, "page_path", extra=timing_exprs), "page_path"
        )
        .filter((ttfb >= 0) & fcp.between(ttfb, lcp))
        .withColumns(phases)
        .unpivot("page_path", list(phases), "phase", "duration")
    )
    phase_stats = percentiles(
        durations, ["page_path", "phase"], value="duration", count_as="page_loads"
    )
    pages = (
        phase_stats.filter(col("page_loads") >= min_loads)
        .groupBy("page_path", "page_loads")
        .agg(
            *(
                F.max(when(col("phase") == phase, col("p75"))).alias(f"{phase}_p75")
                for phase in phases
            )
        )
    )
    max_p75 = greatest(*(f"{phase}_p75" for phase in phases))
    slowest_phase = coalesce(
        *(when(col(f"{phase}_p75") == max_p75, phase) for phase in phases)
    )
    return pages.withColumn("slowest_phase", slowest_phase)


def lcp_phase_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each page's LCP into server, first paint and main content phases to identify the bottleneck."""
    return compute_loading_phases(SiteData(spark, data_dir).daily_events())


def compute_verdict_confidence(
    measurements: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Compute the share of good measurements per page and metric, with its 95% Wilson interval and a verdict.

    The p75 is good if and only if at least 75% of values are good. If the interval contains 75%, the verdict is
    `undecided`, because sampling noise alone could flip the page between passing and failing.
    """
    n = col("measurements")
    share = col("good_share")
    z = Z_SCORE_95
    midpoint = (n * share + z * z / 2) / (n + z * z)
    margin = z * sqrt(n * share * (1 - share) + z * z / 4) / (n + z * z)
    verdict = (
        when(col("share_low") >= PASSING_SHARE, "pass")
        .when(col("share_high") < PASSING_SHARE, "fail")
        .otherwise("undecided")
    )
    is_good = col("metric_value") <= col("good_max")
    return (
        with_thresholds(filter_not_null(measurements, "page_path"), thresholds)
        .groupBy("page_path", "metric_name")
        .agg(
            count("*").alias("measurements"),
            (count_if(is_good) / count("*")).alias("good_share"),
        )
        .withColumns(
            {
                "share_low": clamp(midpoint - margin, 0, 1),
                "share_high": clamp(midpoint + margin, 0, 1),
            }
        )
        .withColumn("verdict", verdict)
    )


def page_verdict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages pass or fail each metric at 95% confidence, and which need more measurements."""
    site = SiteData(spark, data_dir)
    return compute_verdict_confidence(site.measurements(), site.thresholds())
