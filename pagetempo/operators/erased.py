"""Suppression list of visitors erased from a summary, so that later loads and rebuilds cannot reintroduce them.

The list is stored in the summary's directory and contains hashes rather than raw cookie ids.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, sha2

from pagetempo.operators.filters import filter_not_null
from pagetempo.operators.joins import join_lookup
from pagetempo.operators.sieves import candidates
from pagetempo.schema import VISITOR
from pagetempo.sources.layouts import unpartitioned_table
from pagetempo.sources.tables import VersionedTable


class ErasedVisitors:
    def __init__(self, summary: VersionedTable):
        self._hashes = unpartitioned_table(summary.spark, f"{summary.root}/erased")

    def exists(self) -> bool:
        return self._hashes.exists()

    def hashes(self) -> DataFrame:
        return self._hashes.read()

    def add(self, requests: DataFrame) -> None:
        requested_hashes = (
            filter_not_null(requests, VISITOR)
            .select(sha2(VISITOR, 256).alias("visitor_hash"))
            .distinct()
        )
        self._hashes.append(
            requested_hashes.subtract(self._hashes.read(like=requested_hashes))
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add a boolean `erased` column indicating whether the row's visitor is on the suppression list."""
        if not self.exists():
            return df.withColumn("erased", lit(False))
        erased_hashes = self.hashes().withColumn("erased", lit(True))
        joined = join_lookup(
            df.withColumn("visitor_hash", sha2(VISITOR, 256)),
            erased_hashes,
            ["visitor_hash"],
            "left",
        )
        return joined.withColumn("erased", isnotnull("erased")).drop("visitor_hash")

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows whose visitor is on the suppression list."""
        candidate_rows = candidates(
            df.withColumn("visitor_hash", sha2(VISITOR, 256)), self.hashes()
        )
        return join_lookup(
            candidate_rows, self.hashes(), ["visitor_hash"], "semi"
        ).drop("visitor_hash")

    def leave_out(self, df: DataFrame) -> DataFrame:
        return (
            self.flag(df).filter(~col("erased")).drop("erased") if self.exists() else df
        )


def exclude_erased_by(
    df: DataFrame, column: str, suppression_lists: Mapping[str, ErasedVisitors]
) -> DataFrame:
    """Drop erased visitors' rows from several summaries at once, using `column` to select the suppression list."""
    hash_dfs = [
        visitors.hashes().withColumn(column, lit(value))
        for value, visitors in suppression_lists.items()
    ]
    if not hash_dfs:
        return df
    hashed = df.withColumn("visitor_hash", sha2(VISITOR, 256))
    join_keys = ["visitor_hash", column]
    return join_lookup(
        hashed, functools.reduce(DataFrame.union, hash_dfs), join_keys, "anti"
    ).drop("visitor_hash")
