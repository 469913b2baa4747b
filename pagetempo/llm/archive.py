"""A web archive stored as WARC files with a two-level capture index.

    warc/*.warc.gz    the WARC records
    index/*.cdx.gz    one line per record, sorted by reversed-host key, in independently compressed blocks
    index/*.idx       the sparse index: each block's first key, offset and length
    shards/           the first key of each pair of index files; written last to mark the archive as complete

A lookup binary-searches the sparse index, then makes one range read for the block and one for the record. No step
scans the full archive or index, and each task caches the sparse indexes of only a few shards at a time.
"""

import gzip
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema

from pagetempo.llm.frames import get_shuffle_partitions
from pagetempo.llm.url_keys import capture_key, key_prefixes
from pagetempo.llm.warc import (
    CAPTURE_SCHEMA,
    COMPRESSION_LEVEL,
    REVISIT,
    Record,
    FileStore,
    map_partition_rows,
    write_records,
)
from pagetempo.sources.folders import Folder
from pagetempo.sources.scratch import Workspace

SCOPES = ("capture", "url", "host", "domain")
# Sorts after every key character, so appending it to a prefix gives an upper bound for all keys with that prefix.
PREFIX_END_SENTINEL = "\x7f"
CACHED_DIRECTORIES = 16
CACHED_BLOCKS = 64
STRETCH_BITS = 20
SHARD_SCHEMA = pa.schema({"first_key": pa.string(), "name": pa.string()})
REQUEST_SCHEMA = pa.schema({"shard": pa.int32(), "prefix": pa.string()})
PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def _find_prefix_range(first_keys: list[str], prefix: str) -> range:
    """Return the indices of the sorted shards or blocks that may contain `prefix`, given the first key of each."""
    return range(
        max(bisect_left(first_keys, prefix) - 1, 0),
        bisect_left(first_keys, prefix + PREFIX_END_SENTINEL),
    )


@dataclass(frozen=True)
class Archive:
    """A fully written archive, with at most one shard per shuffle partition of the job that wrote it."""

    uri: str
    first_keys: list[str]
    shards: list[str]

    def find(self, requests: DataFrame, scope: str = "url") -> DataFrame:
        """Look up captures by each request's `url`, host or domain, or by `url` and `page_id` in "capture" scope.

        URLs are compared by their index keys. Requests are deduplicated, and unmatched requests return no rows.
        """
        if scope not in SCOPES:
            raise ValueError(f"The scope must be one of {SCOPES}.")

        def route_to_shards(rows: Iterator[dict]) -> Iterator[dict]:
            for prefix in (
                p
                for row in rows
                for p in key_prefixes(scope, row["url"], row.get("page_id"))
            ):
                yield from (
                    {"shard": shard, "prefix": prefix}
                    for shard in _find_prefix_range(self.first_keys, prefix)
                )

        def search_index(rows: Iterator[dict]) -> Iterator[dict]:
            reader, previous = _ArchiveReader(self), None
            for row in rows:
                if not (
                    previous
                    and row["shard"] == previous["shard"]
                    and row["prefix"].startswith(previous["prefix"])
                ):
                    yield from reader.captures(**(previous := row))

        lookups = map_partition_rows(
            requests.select("url", *["page_id"] * (scope == "capture")),
            route_to_shards,
            REQUEST_SCHEMA,
        ).distinct()
        sorted_lookups = lookups.repartitionById(
            max(len(self.shards), 1), "shard"
        ).sortWithinPartitions("shard", "prefix")
        return map_partition_rows(sorted_lookups, search_index, CAPTURE_SCHEMA)

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch each capture's `page_id`, `url`, `record_type`, `refers_to` and full `payload` using range reads.

        For a revisit record, the payload comes from the referenced response, which is looked up in the index.
        """

        def read_pages(rows: Iterator[dict]) -> Iterator[dict]:
            return map(_ArchiveReader(self).page, rows)

        locations = captures.select("url", "digest", "filename", "offset", "length")
        partitioned = locations.repartition(
            get_shuffle_partitions(locations),
            "filename",
            shiftright("offset", STRETCH_BITS),
        )
        return map_partition_rows(
            partitioned.sortWithinPartitions("filename", "offset"),
            read_pages,
            PAGE_SCHEMA,
        )


class _ArchiveReader:
    """Per-task archive reader. Requests arrive sorted, so small LRU caches avoid nearly all repeated reads."""

    def __init__(self, archive: Archive):
        self._archive = archive
        self._index = FileStore(archive.uri)
        self._records = FileStore(archive.uri)
        self._directory = lru_cache(CACHED_DIRECTORIES)(self._read_directory)
        self._block = lru_cache(CACHED_BLOCKS)(self._read_block)

    def captures(self, shard: int, prefix: str) -> Iterator[dict]:
        shard_name = self._archive.shards[shard]
        first_keys, byte_ranges = self._directory(shard_name)
        for block_index in _find_prefix_range(first_keys, prefix):
            lines = self._block(shard_name, *byte_ranges[block_index])
            for line in lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + PREFIX_END_SENTINEL
                )
            ]:
                url_key, page_id, details = line.split(" ", 2)
                yield {"key": f"{url_key} {page_id} ", **json.loads(details)}

    def page(self, capture: dict) -> dict:
        record = Record.read(self._records, capture)
        headers = record.headers
        page_id, refers_to = (
            headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
        )
        if headers["WARC-Type"] == REVISIT:
            key = capture_key(headers["WARC-Refers-To-Target-URI"], refers_to)
            candidates = (
                c
                for shard in _find_prefix_range(self._archive.first_keys, key)
                for c in self.captures(shard, key)
            )
            responses = (
                c
                for c in candidates
                if c["digest"] == capture["digest"] and c["record_type"] != REVISIT
            )
            record = Record.read(self._records, next(responses))
        return {
            "page_id": page_id and int(page_id),
            "url": capture["url"],
            "record_type": headers["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload": record.payload,
        }

    def _read_directory(
        self, shard_name: str
    ) -> tuple[list[str], list[tuple[int, int]]]:
        entries = [
            line.split("\t")
            for line in self._index.read(f"{shard_name}.idx").decode().splitlines()
        ]
        return [key for key, _, _ in entries], [
            (int(offset), int(length)) for _, offset, length in entries
        ]

    def _read_block(self, shard_name: str, offset: int, length: int) -> list[str]:
        return (
            gzip.decompress(self._index.read(f"{shard_name}.cdx.gz", offset, length))
            .decode()
            .split("\n")[:-1]
        )


def open_archive(spark: SparkSession, root: str) -> Archive:
    shards = sorted(
        spark.read.schema(from_arrow_schema(SHARD_SCHEMA))
        .parquet(f"{root}/shards")
        .collect()
    )
    return Archive(
        Folder(spark, root).uri,
        [key for key, _ in shards],
        [name for _, name in shards],
    )


def write_archive(
    pages: DataFrame,
    root: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 10**9,
    block_lines: int = 500,
) -> Archive:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new archive at `root`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the first page by id, then URL, is stored as the
    response and the rest as revisit records. Duplicate rows produce duplicate records. A null `html` becomes an
    empty payload, a null `url` is indexed as `about:blank`, and a page with a null id is never a revisit target.
    Other columns are ignored, and empty input produces an empty archive. `root` must be on a file system that Arrow
    can also access.
    """
    spark = pages.sparkSession
    folder = Folder(spark, root)
    if folder.find("shards"):
        raise FileExistsError(f"{root} already holds an archive.")
    uri = folder.uri
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_shard(rows: Iterator[dict]) -> Iterator[dict]:
        if first_row := next(rows, None):
            store = FileStore(uri)
            shard_name = f"index/{uuid.uuid4().hex}"
            rows = chain([first_row], rows)
            offset = 0
            with store.create(f"{shard_name}.cdx.gz") as cdx_file, store.create(
                f"{shard_name}.idx"
            ) as idx_file:
                while block := list(islice(rows, block_lines)):
                    lines = "".join(f"{row['key']}{row['details']}\n" for row in block)
                    length = cdx_file.write(
                        gzip.compress(lines.encode(), COMPRESSION_LEVEL, mtime=0)
                    )
                    idx_file.write(f"{block[0]['key']}\t{offset}\t{length}\n".encode())
                    offset += length
            yield {"first_key": first_row["key"], "name": shard_name}

    with Workspace(spark) as workspace:
        captures = workspace.materialize(
            write_records(pages, uri, warc_date, min_revisit_bytes, file_bytes)
        )
        entries = captures.select(
            "key", to_json(struct(*CAPTURE_SCHEMA.names[1:])).alias("details")
        )
        sorted_entries = entries.repartitionByRange(
            get_shuffle_partitions(entries), "key"
        ).sortWithinPartitions("key")
        map_partition_rows(sorted_entries, write_shard, SHARD_SCHEMA).write.parquet(
            f"{root}/shards"
        )
    return open_archive(spark, root)
