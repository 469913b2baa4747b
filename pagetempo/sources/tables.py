"""Versioned, partitioned Parquet tables with atomic commits.

Overwriting Parquet in place removes the old files before the new ones are complete. Instead, each write goes to a new
folder, and a numbered manifest lists the folders that make up the table:

    <root>/write=<id>/event_day=2024-03-01/part-*.parquet
    <root>/_versions/0000000007.json

Readers use the latest manifest, so they see either the old or the new version, and a failed run has no effect.
This module never deletes data: `retired_folders` lists what the storage retention job may remove.
"""

import dataclasses
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, sha2, when
from pyspark.sql.types import StructType

from pagetempo.session import SPARK_SETTINGS, default_settings
from pagetempo.sources import changes
from pagetempo.sources.folders import NULL_PARTITION, Folder
from pagetempo.sources.views import create_or_replace_view

# Compaction threshold. Each append adds a folder; when a partition has more than this many in one tier, they are
# compacted into one folder of the next tier. A row is thus rewritten each time its partition grows by about this factor.
CROWDED_FOLDERS = 16
# Rows take up to 40x their stored size in memory, so use smaller input splits for tasks that may have to sort.
WRITE_SETTINGS = SPARK_SETTINGS | {"spark.sql.files.maxPartitionBytes": "32m"}
# Concurrent writers keep a file open per partition, so Spark can skip sorting by partition before the write.
UNSORTED_WRITE_SETTINGS = WRITE_SETTINGS | {
    "spark.sql.maxConcurrentOutputFileWriters": "100"
}


def safe_partition_value(text: Column) -> Column:
    """Return the text unchanged if it is safe in a partition path, otherwise its SHA-256 hash."""
    return when(text.rlike(r"\A[0-9A-Za-z_-]{1,60}\z"), text).otherwise(sha2(text, 256))


def new_write_id(tier: int = 0) -> str:
    return f"{uuid.uuid4().hex}-{tier}"


def read_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read the Parquet files under `paths`, or return an empty DataFrame if no paths are given."""
    if not paths:
        return (
            spark.range(0)
            .select([lit(None).cast(c.dataType).alias(c.name) for c in schema])
            .filter(lit(False))
        )
    with default_settings(spark, SPARK_SETTINGS):
        return spark.read.schema(schema).options(**options).parquet(*paths)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version.

    `last_batch` is the latest committed streaming batch, and `marks` holds job metadata that must be committed
    atomically with the rows. `staged` folders are fully written but not yet visible; the next version drops them.
    """

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_batch: int = -1
    key: list[str] = field(default_factory=list)
    name: str | None = None
    marks: dict = field(default_factory=dict)
    staged: list[str] = field(default_factory=list)

    @property
    def partitions(self) -> set[str]:
        return {partition_of(folder) for folder in self.folders}

    def crowded_folders(self, tier: int) -> list[str]:
        tier_folders = [
            folder
            for folder in self.folders
            if folder.split("/")[0].endswith(f"-{tier}")
        ]
        counts = Counter(map(partition_of, tier_folders))
        return [
            folder
            for folder in tier_folders
            if counts[partition_of(folder)] > CROWDED_FOLDERS
        ]


def partition_of(folder: str) -> str:
    """Return a folder's partition, e.g. `event_day=2024-03-01` for `write=<id>/event_day=2024-03-01`."""
    return folder.split("/", 1)[1]


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A single-writer versioned table stored at `root`.

    `partition_by` maps partition column names to expressions; these columns only define the layout and are not read
    back. Their values must be dates, numbers or `safe_partition_value` strings. Files are sorted by `cluster_by`.

    If `key` is set, appends are merge-on-read upserts within each partition. If `name` is set, every commit points
    the view of that name at the new version. Both are persisted, so they apply to all later readers and writers.
    `fold` optionally aggregates rows during compaction.
    """

    spark: SparkSession
    root: str
    partition_by: Mapping[str, Column]
    cluster_by: Sequence[str] = ()
    rebalance: bool = True
    key: Sequence[str] = ()
    name: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    _last_seen: list[TableVersion] = field(default_factory=list, repr=False)

    def without_shuffle(self) -> "VersionedTable":
        """Return this table with rebalancing disabled, for input whose files each hold a single partition."""
        return dataclasses.replace(self, rebalance=False)

    def version(self) -> TableVersion:
        """Return the latest version. The log is listed once; later calls only probe for higher version numbers."""
        log = self._log()
        cached = (
            self._last_seen[0]
            if self._last_seen
            else self.version_at(int((log.find_last("*.json") or "0")[:10]))
        )
        number = cached.number
        while log.has(_version_filename(number + 1)):
            number += 1
        self._last_seen[:] = [
            cached if number == cached.number else self.version_at(number)
        ]
        return self._last_seen[0]

    def version_at(self, number: int) -> TableVersion:
        return (
            TableVersion(**json.loads(self._log().read_text(_version_filename(number))))
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(
        self, partitions: Collection[str] | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally pruned to `partitions` before any files are listed.

        If the table has not been written yet, return an empty DataFrame with the schema of `like`.
        """
        version = self.version()
        if version.schema is None and like is not None:
            return read_folders(self.spark, like.schema, [])
        selected = {
            folder
            for folder in version.folders
            if partitions is None or partition_of(folder) in partitions
        }
        if not version.key:
            return self.rows_in(selected)
        counts = Counter(map(partition_of, selected))
        single_folders = {
            folder for folder in selected if counts[partition_of(folder)] == 1
        }
        return changes.drop_tombstones(
            self.rows_in(single_folders).union(
                self._newest_in(selected - single_folders)
            )
        )

    def rows_in(self, folders: Iterable[str]) -> DataFrame:
        """Read the raw rows in `folders`, whether or not the latest version still references them."""
        if (schema := self.version().schema) is None:
            raise FileNotFoundError(f"No table has been published at {self.root}")
        paths = [f"{self.root}/{folder}" for folder in sorted(folders)]
        return read_folders(self.spark, StructType.fromJson(schema), paths)

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        segments = [
            concat(lit(f"{name}="), coalesce(value.cast("string"), lit(NULL_PARTITION)))
            for name, value in self.partition_by.items()
        ]
        return concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names of `df`. Only one short string per partition reaches the driver."""
        return {
            name for (name,) in df.select(self.partition_name()).distinct().collect()
        }

    def stored_partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partitions of `df` that already exist in the table."""
        existing = self.version().partitions
        return existing & self.partitions_of(df) if existing else set()

    def write_files(
        self, df: DataFrame, path: str, outer_levels: Sequence[str] = ()
    ) -> None:
        """Append files under `path` in this table's layout. Rebalancing merges small partitions and splits large ones."""
        partition_cols = [*outer_levels, *self.partition_by]
        output_df = df.withColumns(dict(self.partition_by))
        if self.rebalance:
            output_df = output_df.hint("rebalance", *partition_cols)
        if needs_sort := self.rebalance or self.cluster_by:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, *self.cluster_by
            )
        with default_settings(
            df.sparkSession, WRITE_SETTINGS if needs_sort else UNSORTED_WRITE_SETTINGS
        ):
            output_df.write.parquet(path, "append", partitionBy=partition_cols)

    def stage(
        self, df: DataFrame, tier: int = 0, carried: DataFrame | None = None
    ) -> list[str]:
        """Write `df` to uncommitted folders and return them for `commit`.

        `carried` rows are written to the same folders without a shuffle.
        """
        write_id = new_write_id(tier)
        self.write_files(df, f"{self.root}/write={write_id}")
        if carried is not None:
            self.without_shuffle().write_files(carried, f"{self.root}/write={write_id}")
        return self.folders_of(write_id)

    def folders_of(self, write_id: str) -> list[str]:
        partition_glob = "/".join(f"{name}=*" for name in self.partition_by)
        return Folder(self.spark, self.root).find(f"write={write_id}/{partition_glob}")

    def commit(
        self,
        base: TableVersion,
        schema: StructType,
        add: Iterable[str],
        drop: Iterable[str] = (),
        **fields,
    ) -> None:
        """Commit a version on top of `base`, removing the partitions or folders in `drop` and adding the folders in `add`.

        `fields` overrides other manifest fields. Fails if `base` is stale.
        """
        dropped = set(drop)
        retained = (
            folder
            for folder in base.folders
            if dropped.isdisjoint((folder, partition_of(folder)))
        )
        fields = {
            "key": list(self.key) or base.key,
            "name": self.name or base.name,
            "staged": [],
            **fields,
        }
        version = dataclasses.replace(
            base,
            number=base.number + 1,
            schema=schema.jsonValue(),
            folders=[*retained, *add],
            **fields,
        )
        self._log().create_text(
            _version_filename(version.number), json.dumps(dataclasses.asdict(version))
        )
        self._last_seen[:] = [version]
        if version.name:
            self.refresh_view()

    def refresh_view(self) -> None:
        """Point the catalog view at the latest version. This also recovers from a run that failed right after its commit."""
        version = self.version()
        empty_df = self.rows_in([])
        if self.name and self.name != version.name:
            self.commit(version, empty_df.schema, [], staged=version.staged)
        elif version.name:
            root = Folder(self.spark, self.root).full_path
            partition_schema = empty_df.select(
                [value.alias(name) for name, value in self.partition_by.items()]
            ).schema
            create_or_replace_view(
                self.spark,
                version.name,
                root,
                version.folders,
                empty_df.schema,
                partition_schema,
                version.key,
            )

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        carried: DataFrame | None = None,
        **marks,
    ) -> None:
        """Overwrite the whole table with `df` and any `carried` rows."""
        self.append(df, self.version().partitions, batch_id, carried, **marks)

    def append(
        self,
        df: DataFrame,
        drop: Collection[str] = (),
        batch_id: int | None = None,
        carried: DataFrame | None = None,
        **marks,
    ) -> None:
        """Atomically append `df`, remove the previous contents of the partitions in `drop`, and set `marks`.

        A streaming batch that is already committed is skipped, so replays are idempotent.
        """
        base = self.version()
        if batch_id is not None and batch_id <= base.last_batch:
            return
        if self.key or base.key:
            df = changes.with_sequence(df, base.number + 1)
            carried = (
                None
                if carried is None
                else changes.with_sequence(carried, base.number + 1)
            )
        last_batch = base.last_batch if batch_id is None else batch_id
        folders = self.stage(df, carried=carried)
        self.commit(
            base,
            df.schema,
            folders,
            drop,
            last_batch=last_batch,
            marks=base.marks | marks,
        )
        self._fold_crowded_folders()

    def retired_folders(self) -> list[str]:
        """List unreferenced folders from older versions and failed runs.

        They are safe to delete once a run has succeeded and their readers have finished.
        """
        version = self.version()
        referenced = {*version.folders, *version.staged}
        return [
            f"{self.root}/{folder}"
            for folder in self.folders_of("*")
            if folder not in referenced
        ]

    def _fold_crowded_folders(self) -> None:
        tier = 0
        rebalanced_table = dataclasses.replace(self, rebalance=True)
        while to_compact := (base := self.version()).crowded_folders(tier):
            df = self._newest_in(to_compact) if base.key else self.rows_in(to_compact)
            tier += 1
            self.commit(
                base,
                df.schema,
                rebalanced_table.stage(self.fold(df) if self.fold else df, tier),
                to_compact,
            )

    def _newest_in(self, folders: Iterable[str]) -> DataFrame:
        return changes.newest(
            self.rows_in(folders), [*self.version().key, *self.partition_by.values()]
        )

    def _log(self) -> Folder:
        return Folder(self.spark, f"{self.root}/_versions")


def _version_filename(number: int) -> str:
    return f"{number:010d}.json"
