"""Merge-on-read change logs: writers append only changes, and readers resolve the current rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

SEQUENCE, REMOVED = "_sequence", "_removed"


def with_tombstones(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union `upserts` with a tombstone for each row of `deletes`, which needs only key and partitioning columns."""
    return upserts.withColumn(REMOVED, lit(False)).unionByName(
        deletes.withColumn(REMOVED, lit(True)), True
    )


def with_sequence(df: DataFrame, sequence: int) -> DataFrame:
    changes = df if REMOVED in df.columns else df.withColumn(REMOVED, lit(False))
    return changes.withColumn(SEQUENCE, lit(sequence).cast("long"))


def newest(changes: DataFrame, key_columns: Sequence[Column | str]) -> DataFrame:
    """Return the latest change per key. An upsert takes precedence over a tombstone with the same sequence number."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(desc(SEQUENCE), REMOVED)
    )
    return changes.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")


def drop_tombstones(latest_changes: DataFrame) -> DataFrame:
    return latest_changes.filter(~col(REMOVED)).drop(SEQUENCE, REMOVED)


def build_current_rows_sql(changes_sql: str, key_columns: Sequence[str]) -> str:
    """Build the SQL equivalent of `drop_tombstones(newest(...))` over a query, for use in a view definition."""
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY {SEQUENCE} DESC, {REMOVED})"
    ranked_sql = f"SELECT *, {row_number_sql} AS _age FROM ({changes_sql})"
    return f"SELECT * EXCEPT (_age, {SEQUENCE}, {REMOVED}) FROM ({ranked_sql}) WHERE _age = 1 AND NOT {REMOVED}"
