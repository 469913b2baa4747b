"""Small test corpora. All texts, languages, sites and vectors are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
SYLLABLES = {
    "ka": "ka ki ku ko ta ti mu na ni".split(),
    "ör": "ör sch ung berg ei lich ß au".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !?",
    "one",
    "Ünï code 漢字 😀\x00 end",
    "a" * 30_000,
    "a b " * 40_000,
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).coalesce(2)


def prose(seed: int, words: int = 60, lang: str = "ka") -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(words)
        )
        + "."
    )


def make_edge_case_documents(first_id: int = 1000) -> list[tuple]:
    """Return rows with edge-case texts, a duplicate row, a duplicate ID and a row that is null except for its text."""
    rows = [(first_id + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = (first_id + 50, prose(-1001), "ka", "odd")
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id + 50, prose(-1002), "ka", "odd"),
        (None, prose(-1003), None, None),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with output or internal columns, or require quoting."""
    edge_case_names = (
        "_",
        "__own_doc_id",
        "_lookup_doc_id",
        "text_hash",
        "row",
        "count",
        "node",
        "a.b c",
    )
    return df.withColumns({name: lit("mine") for name in (*names, *edge_case_names)})


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def min_reachable_ids(ids: list[int | None], adjacency) -> list[int | None]:
    """Return the minimum ID in each row's connected component, given an adjacency matrix."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            component, stack = {start}, [start]
            while stack:
                unvisited = (
                    set(adjacency[stack.pop()].nonzero()[0].tolist()) - component
                )
                component, stack = component | unvisited, stack + list(unvisited)
            component_ids |= dict.fromkeys(
                component,
                min(
                    (ids[row] for row in component if ids[row] is not None),
                    default=None,
                ),
            )
    return [component_ids[row] for row in range(len(ids))]
