"""Subtotals for aggregates that Spark's `cube` and `rollup` cannot compute, such as exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when


def expand_grouping_sets(
    df: DataFrame, level_column: str, grouping_sets: Mapping[int | bool, Sequence[str]]
) -> DataFrame:
    """Replicate each row once per grouping set, with the set's level in `level_column`.

    Each grouping set lists the columns it keeps; columns listed only by other sets become null. Pre-aggregate the
    input to limit the number of replicated rows.
    """
    level = col(level_column)
    grouping_columns = dict.fromkeys(
        column for columns in grouping_sets.values() for column in columns
    )
    masked_columns = {
        column: when(
            level.isin(
                [key for key, columns in grouping_sets.items() if column in columns]
            ),
            col(column),
        )
        for column in grouping_columns
    }
    return df.withColumn(level_column, explode(lit(list(grouping_sets)))).withColumns(
        masked_columns
    )


def cube_grouping_sets(columns: Sequence[str]) -> dict[int, list[str]]:
    """Return all column subsets, keyed like `grouping_id`: a bit per omitted column, first column most significant."""
    last_index = len(columns) - 1
    return {
        grouping_id: [
            column
            for index, column in enumerate(columns)
            if not grouping_id >> (last_index - index) & 1
        ]
        for grouping_id in range(2 ** len(columns))
    }


def rollup_grouping_sets(columns: Sequence[str]) -> dict[int, list[str]]:
    """Return the rollup grouping sets keyed by depth, where depth n keeps the first n columns (none at depth 0)."""
    return {depth: list(columns[:depth]) for depth in range(len(columns) + 1)}
