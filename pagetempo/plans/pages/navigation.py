"""Navigation reports: prefetch candidates, exit rates, back/forward cache hit rates and optimization priority."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, when

from pagetempo.functions.metrics import rating
from pagetempo.functions.times import MINUTE, time_slot
from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.graphs import page_rank
from pagetempo.operators.joins import join_lookup, with_group_totals, with_thresholds
from pagetempo.operators.ordered import top_n_per_group, with_lag
from pagetempo.operators.page_loads import explode_metrics, page_loads
from pagetempo.operators.percentiles import percentiles, value_counts
from pagetempo.schema import CORE_METRICS, SESSION, VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

VISIT_KEY = [SESSION, VISITOR]
LOAD_ORDER = ["started_at", "batch_page_id"]
# Browser-reported navigation types: restored from the back/forward cache (hit) or reloaded (miss).
CACHE_HIT = "back-forward-cache"
CACHE_MISS = "back-forward"


def rank_next_pages(loads: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each page's most frequent next pages within a visit, with the p75 LCP of those next-page loads."""
    transition_keys = ["from_page", "to_page"]
    valid_loads = filter_not_null(loads, SESSION, "started_at", "page_path")
    visit_loads = valid_loads.select(
        *VISIT_KEY, *LOAD_ORDER, col("page_path").alias("to_page"), "lcp"
    )
    transitions = with_lag(
        visit_loads,
        VISIT_KEY,
        LOAD_ORDER,
        time_slot("started_at", 10 * MINUTE),
        "to_page",
        "from_page",
    )
    lcp_counts = materialize(
        value_counts(
            transitions.filter(col("from_page") != col("to_page")),
            transition_keys,
            "lcp",
        )
    )

    transition_counts = lcp_counts.groupBy(*transition_keys).agg(
        F.sum("weight").alias("moves")
    )
    outbound_counts = lcp_counts.groupBy("from_page").agg(
        F.sum("weight").alias("departures")
    )
    top_transitions = top_n_per_group(
        transition_counts, ["from_page"], [desc("moves"), "to_page"], top_n, "next_rank"
    )
    lcp_stats = percentiles(lcp_counts, transition_keys, value="lcp", weighted=True)
    return join_lookup(
        join_lookup(top_transitions, outbound_counts, ["from_page"]),
        lcp_stats,
        transition_keys,
        "left",
    ).select(
        "from_page",
        "next_rank",
        "to_page",
        "moves",
        (col("moves") / col("departures")).alias("probability"),
        col("p75").alias("lcp_p75"),
    )


def prefetch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's most likely next pages and their LCP, to help decide what to prefetch."""
    return rank_next_pages(
        page_loads(SiteData(spark, data_dir).daily_events(), SESSION, "page_path")
    )


def compute_exit_rates(
    loads: DataFrame, thresholds: DataFrame, min_loads: int = 5
) -> DataFrame:
    """Compute the exit rate (share of loads that ended a visit) by page, core metric and rating."""
    valid_loads = filter_not_null(loads, SESSION, "started_at").select(
        *VISIT_KEY,
        *LOAD_ORDER,
        "page_path",
        *(metric.lower() for metric in CORE_METRICS)
    )
    sort_key = struct(*LOAD_ORDER)
    metric_rows = with_group_totals(
        valid_loads, VISIT_KEY, last=(F.max, sort_key)
    ).select(
        "page_path",
        (sort_key == col("last")).alias("is_exit"),
        explode_metrics(CORE_METRICS),
    )
    return (
        with_thresholds(
            filter_not_null(metric_rows, "page_path", "metric_value"), thresholds
        )
        .groupBy("page_path", "metric_name", rating("metric_value").alias("rating"))
        .agg(count("*").alias("page_loads"), count_if("is_exit").alias("exits"))
        .filter(col("page_loads") >= min_loads)
        .withColumn("exit_rate", col("exits") / col("page_loads"))
    )


def exit_rate_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's exit rate by metric rating, to show how it rises with poor performance."""
    site = SiteData(spark, data_dir)
    return compute_exit_rates(
        page_loads(site.daily_events(), SESSION, "page_path"), site.thresholds()
    )


def compute_cache_hit_rates(loads: DataFrame) -> DataFrame:
    """Count back/forward cache hits and misses per page, with the p75 LCP of each outcome."""
    back_forward_loads = filter_not_null(loads, "page_path").filter(
        col("navigation_type").isin(CACHE_HIT, CACHE_MISS)
    )
    keys = ["page_path", "navigation_type"]
    is_hit = col("navigation_type") == CACHE_HIT
    lcp_counts = materialize(value_counts(back_forward_loads, keys, "lcp"))
    totals = lcp_counts.groupBy(*keys).agg(F.sum("weight").alias("loads"))
    hits = F.sum(when(is_hit, col("loads")).otherwise(0))
    return (
        join_lookup(
            totals,
            percentiles(lcp_counts, keys, value="lcp", weighted=True),
            keys,
            "left",
        )
        .groupBy("page_path")
        .agg(
            hits.alias("hits"),
            (F.sum("loads") - hits).alias("misses"),
            (hits / F.sum("loads")).alias("hit_rate"),
            F.max(when(is_hit, col("p75"))).alias("hit_lcp_p75"),
            F.max(when(~is_hit, col("p75"))).alias("miss_lcp_p75"),
        )
    )


def back_navigation_cache_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's back/forward cache hit rate and its LCP on hits versus misses."""
    return compute_cache_hit_rates(
        page_loads(
            SiteData(spark, data_dir).daily_events(), "page_path", "navigation_type"
        )
    )


def prioritize_pages(
    events: DataFrame, measurements: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Score each viewed page as its PageRank in the referrer graph times its share of LCP above the good threshold."""
    page_views = filter_not_null(
        flatten(events, "referrer_path", "page_path", named=["page_view"]), "page_path"
    )
    view_counts = materialize(
        page_views.toDF("source", "target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    nodes = view_counts.select(col("target").alias("node")).distinct()
    edges = join_lookup(
        view_counts.filter(col("source") != col("target")),
        nodes.toDF("source"),
        ["source"],
        "semi",
    )
    importance = page_rank(nodes, edges).toDF("page_path", "importance")

    is_bad = col("metric_value") > col("good_max")
    bad_lcp_shares = (
        with_thresholds(measurements.filter(col("metric_name") == "LCP"), thresholds)
        .groupBy("page_path")
        .agg((count_if(is_bad) / count("*")).alias("bad_lcp_share"))
    )
    priority = col("importance") * col("bad_lcp_share")
    return join_lookup(importance, bad_lcp_shares, ["page_path"], "left").withColumn(
        "priority", priority
    )


def page_fix_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize pages for optimization by navigation centrality and share of slow loads."""
    site = SiteData(spark, data_dir)
    return prioritize_pages(site.daily_events(), site.measurements(), site.thresholds())
