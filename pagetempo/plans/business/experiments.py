"""A/B test analysis of per-visitor performance metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from pagetempo.operators.events import flatten
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.ordered import with_preceding_sums
from pagetempo.operators.percentiles import fine_bucket, percentiles, value_counts
from pagetempo.schema import VISITOR
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

VARIANT_KEY = ["metric_name", "variant"]


def compute_visitor_scores(events: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return each visitor's `variant` and per-metric median as `score`, excluding visitors in multiple variants."""
    assignments = (
        filter_not_null(
            flatten(events, VISITOR, "experiment_variant"),
            VISITOR,
            "experiment_variant",
        )
        .groupBy(VISITOR)
        .agg(
            F.min("experiment_variant").alias("variant"),
            F.max("experiment_variant").alias("last_variant"),
        )
        .filter(col("variant") == col("last_variant"))
    )
    medians = percentiles(
        filter_not_null(measurements, VISITOR), [VISITOR, "metric_name"], [50]
    )
    return medians.join(assignments, VISITOR).select(
        VISITOR, *VARIANT_KEY, col("p50").alias("score")
    )


def compare_variants(scores: DataFrame, control_variant: str = "control") -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test of each variant against the control.

    `prob_faster` is the probability that a variant visitor has a lower score than a control visitor, and a
    positive `z_score` means the variant is faster. To avoid a pairwise join of visitors, a cumulative count gives
    the number of control visitors below each distinct score.
    """
    counts = materialize(value_counts(scores, VARIANT_KEY, "score"))
    is_control = col("variant") == control_variant
    weight = col("weight")
    control_weight = col("tied")
    control_counts = counts.groupBy("metric_name", "score").agg(
        F.sum(when(is_control, weight).otherwise(0)).alias("tied")
    )
    cumulative_counts = with_preceding_sums(
        control_counts,
        ["metric_name"],
        "score",
        fine_bucket(control_counts, "score"),
        {"below": "tied"},
    )
    # Control rows hold the tie term for the control alone; variant rows hold the increase from pooling both samples.
    tie_correction = when(is_control, _tie_term(control_weight)).otherwise(
        _tie_term(control_weight + weight) - _tie_term(control_weight)
    )
    rank_stats = (
        join_lookup(counts, cumulative_counts, ["metric_name", "score"])
        .groupBy(*VARIANT_KEY)
        .agg(
            F.sum(weight * (col("below") + control_weight / 2)).alias("lost"),
            F.sum(tie_correction).alias("ties"),
            F.max(control_weight + weight).alias("largest_tie"),
        )
    )
    variant_stats = materialize(
        join_lookup(
            rank_stats,
            percentiles(
                counts, VARIANT_KEY, [50], value="score", weighted=True, count_as="n"
            ),
            VARIANT_KEY,
        )
    )
    control_stats = variant_stats.filter(is_control).select(
        "metric_name",
        col("n").alias("m"),
        col("p50").alias("control_p50"),
        col("ties").alias("control_ties"),
    )
    pair_count = col("n").cast("double") * col("m")
    pooled_size = (col("n") + col("m")).cast("double")
    variance = (
        pair_count
        / 12
        * (
            pooled_size
            + 1
            - (col("ties") + col("control_ties")) / (pooled_size * (pooled_size - 1))
        )
    )
    z_score = try_divide(pair_count / 2 - col("lost"), sqrt(variance))
    return join_lookup(
        variant_stats.filter(~is_control), control_stats, ["metric_name"]
    ).select(
        *VARIANT_KEY,
        col("n").alias("visitors"),
        col("m").alias("control_visitors"),
        col("p50").alias("median_score"),
        col("control_p50").alias("control_median_score"),
        ((pair_count - col("lost")) / pair_count).alias("prob_faster"),
        when(col("largest_tie") < pooled_size, z_score).alias("z_score"),
    )


def _tie_term(count: Column) -> Column:
    return count**3 - count


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each experiment variant is faster than the control, counting each visitor once."""
    site = SiteData(spark, data_dir)
    return compare_variants(
        compute_visitor_scores(site.daily_events(), site.measurements())
    )
