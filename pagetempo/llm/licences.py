"""Licence detection by hashing canonicalised text, using only built-in Spark functions.

Text is canonicalised to ignore case, punctuation, list markers, copyright lines and spelling variants, and its
SHA-256 digest is joined against those of known licences. Matching the whole text detects licence files, while
matching each paragraph and line detects headers and notices embedded in other documents. There is no partial
matching: a licence with one word changed is treated as a different licence.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    from_json,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from pagetempo.llm.frames import null_safe_join, document_key, materialize_for_join
from pagetempo.llm.licence_texts import LONG_LICENCE_DIGESTS, build_licence_texts
from pagetempo.operators.joins import join_lookup

# Maps equivalent spellings in licence texts to their canonical form.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licencing": "licensing",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "utilise": "utilize",
    "whilst": "while",
    "wilful": "willful",
}
# These patterns expect lowercase text. A copyright line requires a symbol, a year or a placeholder, because wrapped
# licence text may have lines that begin with "copyright notice".
LINE_START_PATTERN = r"(?m)^[^\p{L}\p{N}\r\n(©]*+"
COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright\h*+(?:\(c\)|©|[<\[{]|\d{4})|\(c\)\h*+(?:\d{4}|copyright)|©).*"
)
LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h+\S)"
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]++|(?<! ))"
ALL_RIGHTS_RESERVED = "all rights reserved "
LINE_BREAK = r"\r\n?+|\n"
PARAGRAPH_BREAK = r"(?>\r\n?+|\n)[^\p{L}\p{N}\r\n]*+[\r\n]++"


def with_digest(df: DataFrame) -> DataFrame:
    """Replace `text` with the `digest` of its canonical form, or null if no words remain."""
    stripped = regexp_replace(
        lower("text"),
        f"{LINE_START_PATTERN}(?:{COPYRIGHT_LINE_PATTERN}|{LIST_MARKER_PATTERN})",
        "",
    )
    normalised = regexp_replace(
        replace(stripped, lit("&"), lit(" and ")), WORD_SEPARATOR_PATTERN, " "
    )
    text_col = col("text")
    # "All rights reserved" is treated as part of the copyright line when more text follows. On its own it is a notice.
    replacements = {ALL_RIGHTS_RESERVED: "", **SPELLING_VARIANTS}
    canonical = reduce(
        lambda text, pair: replace(text, *map(lit, pair)),
        replacements.items(),
        text_col,
    )
    digest = when(text_col != "", sha2(canonical, 256))
    return (
        df.withColumn("text", trim(normalised))
        .withColumn("digest", digest)
        .drop("text")
    )


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Return (`licence`, `digest`) for the built-in texts and notices, plus the precomputed long licence digests."""
    texts_df = _literal_table(spark, build_licence_texts(), "text")
    return with_digest(texts_df).union(
        _literal_table(spark, LONG_LICENCE_DIGESTS, "digest")
    )


def _literal_table(
    spark: SparkSession, pairs: list[tuple[str, str]], value_col: str
) -> DataFrame:
    rows_json = json.dumps([dict(zip(("licence", value_col), pair)) for pair in pairs])
    return spark.tvf.inline(
        from_json(lit(rows_json), f"array<struct<licence string, {value_col} string>>")
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Return (`licence`, `digest`) for each file in a directory, e.g. the SPDX texts, named by file name without `.txt`."""
    licence_name = regexp_replace(col("_metadata.file_name"), r"\.txt$", "").alias(
        "licence"
    )
    return with_digest(
        spark.read.text(directory, wholetext=True).select(
            licence_name, col("value").alias("text")
        )
    )


def with_licences(docs_df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Add the sorted `licences` from `catalogue_df` (`licence`, `digest`) found in each `text`, and their `matches`.

    Each match has the `licence`, the `scope` (`text`, `paragraph` or `line`), the 1-based position of the `first`
    matching segment, and the number of `occurrences`. Null, blank and unmatched texts get empty arrays. If two
    licences share a canonical form, both match. All rows are preserved, including duplicates, and existing columns
    with these two names are replaced.
    """
    doc_key = document_key()
    digests_df = materialize_for_join(
        catalogue_df.select("licence", "digest").dropna().distinct()
    )
    scopes_df = docs_df.select(
        *(expr.alias(name) for name, expr in doc_key.items()),
        explode(_split_by_scope()).alias("scope", "units"),
    )
    # A single paragraph or line is already covered by the whole-text lookup.
    filtered_df = scopes_df.filter((col("scope") == "text") | (size("units") > 1))
    segments_df = filtered_df.select(
        *doc_key, "scope", posexplode("units").alias("place", "text")
    )
    grouped_matches = join_lookup(
        with_digest(segments_df), digests_df, ["digest"]
    ).groupBy(*doc_key, "licence", "scope")
    match_stats_df = grouped_matches.agg(
        (F.min("place") + 1).alias("first"),
        count_distinct("place").alias("occurrences"),
    )
    match = struct("licence", "scope", "first", "occurrences")
    matches_df = match_stats_df.groupBy(*doc_key).agg(
        sort_array(collect_list(match)).alias("matches")
    )
    joined_df = null_safe_join(
        docs_df, materialize_for_join(matches_df), doc_key
    ).withColumn("matches", coalesce("matches", array()))
    return joined_df.withColumn("licences", array_distinct(col("matches")["licence"]))


def _split_by_scope() -> Column:
    """Return a map from each scope to the segments of `text` at that scope."""
    segments = array(
        array("text"), split("text", PARAGRAPH_BREAK), split("text", LINE_BREAK)
    )
    return map_from_arrays(lit(["text", "paragraph", "line"]), segments)
