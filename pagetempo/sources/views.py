"""Spark catalog views that give dashboards a stable name for each table."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from pagetempo.sources.changes import build_current_rows_sql
from pagetempo.sources.folders import NULL_PARTITION


def create_or_replace_view(
    spark: SparkSession,
    name: str,
    root: str,
    folders: Sequence[str],
    schema: StructType,
    partition_schema: StructType,
    key: Sequence[str],
) -> None:
    """Create or update a view over exactly the given table folders.

    The view exposes the table's columns plus those of `partition_schema`, such as `event_day`. Filtering on the
    latter enables partition pruning.
    """
    partitions_by_path = defaultdict(list)
    for folder in folders:
        write_dir, partition = folder.split("/", 1)
        partitions_by_path[f"{root}/{write_dir}".replace("`", "``")].append(
            f"'{partition}'"
        )
    types = {
        column.name: column.dataType.simpleString()
        for column in (*schema, *partition_schema)
    }
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {column}" for column, data_type in types.items()
    )
    cast_columns = ", ".join(
        f"CAST({column} AS {data_type}) AS {column}"
        for column, data_type in types.items()
    )
    segments = ", ".join(
        f"'{column}=' || coalesce(CAST({column} AS STRING), '{NULL_PARTITION}')"
        for column in partition_schema.names
    )
    query = f"SELECT {null_columns} WHERE false" + "".join(
        f" UNION ALL SELECT {cast_columns} FROM parquet.`{path}` WHERE concat_ws('/', {segments}) IN ({', '.join(partitions)})"
        for path, partitions in partitions_by_path.items()
    )
    # Replacing a view drops it first, so use ALTER to keep it available to readers.
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(
        f"{command} VIEW {name} AS {build_current_rows_sql(query, [*key, *partition_schema.names]) if key else query}"
    )
