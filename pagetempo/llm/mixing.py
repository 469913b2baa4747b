"""Mix sources to target weights with hash-based sampling, using only built-in Spark functions.

Each document gets a sampling hash (`draw`). A source sampled at 1.3 times its size contributes every document
once, plus a second copy of those whose hash is below a threshold. The threshold comes from a histogram of word
counts by hash prefix, in which only the boundary bucket is refined, so documents are never sorted. All budgets
use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pagetempo.llm.frames import null_safe_join, materialize_for_join
from pagetempo.operators.joins import join_lookup
from pagetempo.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DRAW_BITS, BUCKET_BITS = 56, 8


def _sampling_hash() -> Column:
    return shiftrightunsigned(xxhash64(lit("mix"), "doc_id", "text"), 64 - DRAW_BITS)


def compute_document_stats(docs: DataFrame) -> DataFrame:
    """Materialize the per-row stats for planning a mix: `doc_id`, `source`, `size` (words) and `draw` (sampling hash).

    Null or blank text has size 0. Rows with the same id and text share a hash and are sampled together.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(
        docs.select(
            "doc_id", "source", word_count.alias("size"), _sampling_hash().alias("draw")
        )
    )


def assign_cyclic_weights(doc_stats: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), assigning `weights` round-robin to sources in code point order, nulls last."""
    ordered = (
        doc_stats.select("source").distinct().orderBy(col("source").asc_nulls_last())
    )
    indexed = materialize(
        ordered.withColumns(
            {"part": spark_partition_id(), "id": monotonically_increasing_id()}
        )
    )
    # This global window processes only one row per partition, regardless of the number of sources.
    preceding_count = F.sum("sources").over(Window.orderBy("part")) - col("sources")
    partition_stats = indexed.groupBy("part").agg(
        count("*").alias("sources"), F.min("id").alias("first_id")
    )
    offsets = partition_stats.select(
        "part", (preceding_count - col("first_id")).alias("shift")
    )
    weight_idx = ((col("id") + col("shift")) % len(weights)).cast("int")
    return indexed.join(offsets, "part").select(
        "source", lit(list(map(float, weights)))[weight_idx].alias("weight")
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Return `source_size`, `target`, full `epochs` and the partial-epoch `threshold` per `source` and `budget`.

    A budget is a multiple of the total word count, allocated by `weights` (`source`, `weight`). Targets are capped
    at `max_epochs` times the source size. Any excess is redistributed by weight, or left unallocated once all
    sources are capped. Null is treated as its own source, and sources without a positive weight contribute nothing.
    The sampled word count differs from the target by at most half the size of the boundary document, including its
    duplicates. Empty `doc_stats` produce an empty plan.
    """
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_weights = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    weighted = join_lookup(sizes, max_weights, ["source"], "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(weighted)
    targets = reduce(
        DataFrame.union,
        (
            _allocate_budget(sources, budget, max_epochs)
            for budget in sorted(set(budgets))
        ),
    )
    target_words = F.round("target").cast("long")
    epochs = coalesce(floor(try_divide(target_words, col("source_size"))), lit(0))
    quotas = targets.withColumns(
        {"epochs": epochs, "wanted": target_words - epochs * col("source_size")}
    )
    plan = join_lookup(
        quotas.drop("wanted"),
        _thresholds(doc_stats, quotas),
        ["source", "budget"],
        "left",
    )
    return materialize_for_join(plan.fillna({"threshold": 0}))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by water-filling on words per unit weight. Each iteration collects only three sums."""
    capacity = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        capped = capacity <= col("weight") * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(capped, capacity).otherwise(0)),
            F.sum(when(~capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(capacity, col("weight") * level)
            return sources.select(
                "source",
                lit(float(budget)).alias("budget"),
                "source_size",
                target.alias("target"),
            )
        level = next_level


def _thresholds(doc_stats: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find each quota's threshold by refining its boundary bucket, eight bits at a time, down to a single hash.

    The full `doc_stats` table is scanned twice. Later passes read only the rows materialized from boundary buckets.
    """
    boundaries = materialize_for_join(
        quotas.filter("wanted > 0").select(
            "source", "budget", "wanted", lit(0).alias("bucket")
        )
    )
    for shift in range(DRAW_BITS, 0, -BUCKET_BITS):
        join_keys = {"source": col("source"), "bucket": shiftright("draw", shift)}
        if shift < DRAW_BITS:
            doc_stats = materialize(
                null_safe_join(
                    doc_stats.select("source", "size", "draw"),
                    boundaries,
                    join_keys,
                    "semi",
                )
            )
        boundary_docs = null_safe_join(
            doc_stats,
            boundaries.select(*join_keys, "budget", "wanted"),
            join_keys,
            "inner",
        )
        sub_bucket = shiftright("draw", shift - BUCKET_BITS).alias("bucket")
        histogram = boundary_docs.groupBy("source", "budget", "wanted", sub_bucket).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        prior_words = F.sum("words").over(
            Window.partitionBy("source", "budget").orderBy("bucket")
        ) - col("words")
        remaining = histogram.withColumn("wanted", col("wanted") - prior_words)
        boundaries = materialize_for_join(
            remaining.filter(col("wanted").between(1, col("words")))
        )
        if boundaries.filter("lowest < highest").isEmpty():
            break
    include_boundary = (2 * col("wanted") >= col("words")).cast("long")
    return boundaries.select(
        "source", "budget", (col("lowest") + include_boundary).alias("threshold")
    )


def with_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each input row once per budget, with its source's plan and the number of `copies` to sample."""
    joined = null_safe_join(doc_stats, plan, {"source": col("source")}, "inner")
    return joined.withColumn(
        "copies", col("epochs") + (col("draw") < col("threshold")).cast("long")
    )


def sample_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Repeat each document by its planned copy count for `budget`, leaving all columns unchanged."""
    hashed = docs.select(
        struct("*").alias("row"), "source", _sampling_hash().alias("draw")
    )
    with_copies = with_copy_counts(hashed, plan.filter(col("budget") == budget))
    return with_copies.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")
