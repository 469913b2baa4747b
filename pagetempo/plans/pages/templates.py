"""Infer page templates from URLs so that low-traffic pages can be scored together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)

from pagetempo.functions.urls import extract_host, is_http_url, path_segments
from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.ordered import top_n_per_group
from pagetempo.operators.percentiles import percentiles
from pagetempo.plans.pages.sections import count_page_values
from pagetempo.site_data import SiteData
from pagetempo.sources.scratch import LoopCheckpointer, Workspace

ID, SLUG = "{id}", "{slug}"
# A number, or a long hexadecimal token such as a UUID.
ID_PATTERN = r"\A(?:[0-9]+|(?=.*[0-9])[0-9A-Fa-f-]{16,})\z"
# A slug that ends in an item number, such as `oak-desk-1042`.
NUMBERED_SLUG_PATTERN = r"[-_][0-9]{3,}\z"
# A single-word first path segment, such as `cart`, is treated as a static route regardless of cardinality.
ROUTE_PATTERN = r"\A[\p{L}\p{M}]+\z"
# A segment is a slug if the values outside its top BUSY_VALUES account for at least MIN_RARE_SHARE of its traffic.
BUSY_VALUES, MIN_RARE_SHARE = 7, 0.1


def learn_templates(traffic: DataFrame) -> DataFrame:
    """(`page_path`, `template`) for each distinct page, a template being like `shop.example/p/{slug}/{id}`.

    `traffic` has pages with a `weight`, such as their views. Pieces that look like ids are folded at once. The rest
    is learned: where addresses differ in one piece only, and its rare values together carry a real share of their
    traffic, that piece is a slug. Stray addresses beside a few busy routes do not, however long the history is.
    Folding can make further addresses alike, so this repeats until nothing changes. Scheme, host case, fragments
    and `;` parameters are ignored. Other than web pages stay as they are.
    """
    page = col("page_path")
    weight = F.sum("weight").alias("weight")
    checkpointer = LoopCheckpointer()
    segments = transform(
        path_segments(regexp_replace(page, ";[^/#]*", "")), _mask_dynamic_segment
    )
    template = when(
        is_http_url(page), concat(array(extract_host(page)), segments)
    ).otherwise(array(page))
    templates = checkpointer.store(
        filter_not_null(traffic, "page_path")
        .groupBy(page)
        .agg(weight)
        .withColumn("pieces", template)
    )
    while True:
        with Workspace(traffic.sparkSession) as workspace:
            replacements = workspace.materialize(
                _find_slug_replacements(templates.groupBy("pieces").agg(weight))
            )
            if replacements.isEmpty():
                return templates.select(
                    page, array_join("pieces", "/").alias("template")
                )
            joined = join_lookup(templates, replacements, ["pieces"], "left")
            templates = checkpointer.store(
                joined.select(
                    page, "weight", coalesce("folded", "pieces").alias("pieces")
                )
            )


def _mask_dynamic_segment(piece: Column) -> Column:
    return (
        when(piece.rlike(ID_PATTERN), ID)
        .when(piece.rlike(NUMBERED_SLUG_PATTERN), SLUG)
        .otherwise(piece)
    )


def _find_slug_replacements(templates: DataFrame) -> DataFrame:
    """Map each `pieces` array with an inferred slug to `folded`, a copy with its highest-cardinality slug masked."""
    position = col("position")
    segment = col("piece")
    is_fixed = (
        (position == 0)
        | segment.isin(ID, SLUG)
        | ((position == 1) & segment.rlike(ROUTE_PATTERN))
    )
    masked = transform(
        "pieces", lambda value, index: when(index == position, SLUG).otherwise(value)
    )
    candidates = templates.select(
        "pieces", "weight", posexplode("pieces").alias("position", "piece")
    ).filter(~is_fixed)
    candidates = candidates.withColumn("folded", masked)
    totals = candidates.groupBy("folded").agg(
        count("*").alias("count"), F.sum("weight").alias("all")
    )
    top_values = top_n_per_group(
        candidates.select("folded", "weight"),
        ["folded"],
        [desc("weight")],
        BUSY_VALUES,
        "rank",
    )
    traffic_stats = totals.join(
        top_values.groupBy("folded").agg(F.sum("weight").alias("busy")), "folded"
    )
    long_tailed = traffic_stats.filter(
        col("all") - col("busy") >= MIN_RARE_SHARE * col("all")
    )
    best_replacement = max_by("folded", struct("count", "position"))
    return (
        join_lookup(candidates, long_tailed, ["folded"])
        .groupBy("pieces")
        .agg(best_replacement.alias("folded"))
    )


def score_templates(measurements: DataFrame, min_measurements: int = 5) -> DataFrame:
    """Compute p75 by template and metric. `rare_pages` counts pages with too few measurements to score individually."""
    keys = ["template", "metric_name"]
    counts = count_page_values(measurements)
    templated = join_lookup(counts, learn_templates(counts), ["page_path"])
    page_stats = (
        templated.groupBy(*keys, "page_path")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*keys)
        .agg(
            count("*").alias("pages"),
            count_if(col("weight") < min_measurements).alias("rare_pages"),
            min_by("page_path", struct(-col("weight"), "page_path")).alias(
                "busiest_page"
            ),
        )
    )
    return join_lookup(page_stats, percentiles(templated, keys, weighted=True), keys)


def url_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer page templates from raw URLs and report each template's page count and pooled p75."""
    return score_templates(SiteData(spark, data_dir).measurements())
