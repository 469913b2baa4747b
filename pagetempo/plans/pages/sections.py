"""Metrics aggregated by URL section and by configured page group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    left,
    lit,
    max_by,
    sequence,
    when,
)

from pagetempo.functions.urls import extract_host, is_http_url, path_segments
from pagetempo.operators.joins import join_lookup, global_aggregate, with_thresholds
from pagetempo.operators.percentiles import percentiles, value_counts
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import materialize

UNASSIGNED = "unassigned"


def count_page_values(measurements: DataFrame) -> DataFrame:
    """Materialize value counts by page and metric, from which any set of pages can be scored."""
    return materialize(value_counts(measurements, ["page_path", "metric_name"]))


def explode_sections(pages: DataFrame) -> DataFrame:
    """Explode each row into one row per enclosing `section`, from the host (`depth` 0) down to the page itself."""
    page = col("page_path")
    return (
        pages.withColumn(
            "pieces", concat(array(extract_host(page)), path_segments(page))
        )
        .withColumn("depth", explode(sequence(lit(0), array_size("pieces") - 1)))
        .withColumn("section", array_join(F.slice("pieces", 1, col("depth") + 1), "/"))
        .drop("pieces")
    )


def roll_up_sections(measurements: DataFrame) -> DataFrame:
    """Compute the page count, measurement count and p75 for each section and metric.

    URL scheme, host case, fragments and extra slashes are ignored.
    """
    keys = ["section", "metric_name", "depth"]
    counts = count_page_values(measurements.filter(is_http_url(col("page_path"))))
    section_p75 = percentiles(explode_sections(counts), keys, weighted=True)
    pages = explode_sections(counts.select("page_path", "metric_name").distinct())
    page_counts = pages.groupBy(*keys).agg(count("*").alias("pages"))
    return join_lookup(section_p75, page_counts, keys).select(
        *keys, "measurements", "pages", "p75"
    )


def url_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics along the URL hierarchy, from pages through directories to hosts."""
    return roll_up_sections(SiteData(spark, data_dir).measurements())


def assign_page_groups(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (`page_path`, `page_group`) for each distinct page, using the longest matching `url_prefix`.

    Each path is truncated to every distinct prefix length and equi-joined to the rules, avoiding a cross join.
    """
    prefix_lengths = global_aggregate(rules, collect_set(F.length("url_prefix")))
    page_prefixes = (
        df.select("page_path")
        .distinct()
        .withColumn("lengths", prefix_lengths)
        .withColumn(
            "length",
            explode_outer(
                F.filter("lengths", lambda length: length <= F.length("page_path"))
            ),
        )
        .select("page_path", "length", left("page_path", "length").alias("url_prefix"))
    )
    matched_length = when(col("page_group").isNotNull(), col("length"))
    return (
        join_lookup(page_prefixes, rules, ["url_prefix"], "left")
        .groupBy("page_path")
        .agg(
            coalesce(max_by("page_group", matched_length), lit(UNASSIGNED)).alias(
                "page_group"
            )
        )
    )


def score_page_groups(
    measurements: DataFrame, rules: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return one scorecard row per page group and metric. Pages that match no rule are grouped as `unassigned`."""
    keys = ["page_group", "metric_name"]
    counts = count_page_values(measurements)
    grouped = with_thresholds(
        join_lookup(
            counts, materialize(assign_page_groups(counts, rules)), ["page_path"]
        ),
        thresholds,
    )
    count_conditions = {"good": col("metric_value") <= col("good_max")}
    group_stats = percentiles(
        grouped, [*keys, "good_max"], weighted=True, count_where=count_conditions
    )
    page_counts = grouped.groupBy(*keys).agg(count_distinct("page_path").alias("pages"))
    return join_lookup(group_stats, page_counts, keys).select(
        *keys,
        "measurements",
        "pages",
        "p75",
        (col("good") / col("measurements")).alias("good_share"),
        (col("p75") <= col("good_max")).alias("passes"),
    )


def page_group_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each of the site's configured page groups on each metric."""
    site = SiteData(spark, data_dir)
    return score_page_groups(site.measurements(), site.page_groups(), site.thresholds())
