"""Write web pages to WARC 1.1 files and read individual records by byte range.

Each record is a separate gzip member, so it can be read given only its offset and length. Tasks access the files
through Arrow filesystems. Every task attempt writes to unique filenames, and only the locations returned by the
attempt that Spark accepts are ever read, so failed or retried tasks cannot corrupt the archive.
"""

import base64
import gzip
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pagetempo.llm.frames import null_safe_join, materialize_for_join
from pagetempo.llm.url_keys import capture_key, escape_url

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
COMPRESSION_LEVEL = 4
BATCH_BYTES = 2**23
ROWS_PER_PASS = 256
CAPTURE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


class FileStore:
    """Read and write the files under a directory from within a Spark task."""

    def __init__(self, uri: str):
        self._system, self._folder = FileSystem.from_uri(
            quote(uri, safe=":/@%").replace("s3a://", "s3://", 1)
        )
        self._name = self._file = None

    def create(self, name: str) -> pa.NativeFile:
        self._system.create_dir(f"{self._folder}/{name}".rpartition("/")[0])
        return self._system.open_output_stream(
            f"{self._folder}/{name}", compression=None, buffer_size=2**20
        )

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range, or the whole file by default. The file stays open for the next read."""
        if name != self._name:
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return self._file.read_at(
            self._file.size() if length is None else length, offset
        )


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2]

    def compress(self) -> bytes:
        lines = "".join(
            f"{name}: {value}\r\n"
            for name, value in self.headers.items()
            if value is not None
        )
        header_bytes = (
            f"WARC/1.1\r\n{lines}Content-Length: {len(self.block)}\r\n\r\n".encode()
        )
        return gzip.compress(
            b"".join([header_bytes, self.block, b"\r\n\r\n"]),
            COMPRESSION_LEVEL,
            mtime=0,
        )

    @classmethod
    def read(cls, store: FileStore, capture: dict) -> "Record":
        member = gzip.decompress(
            store.read(capture["filename"], capture["offset"], capture["length"])
        )
        header_bytes, _, body = member.partition(b"\r\n\r\n")
        headers = dict(
            line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
        )
        return cls(headers, body[: int(headers["Content-Length"])])


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows as dicts through a function that reads or writes files."""
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_PASS):
            yield from batch.slice(start, ROWS_PER_PASS).to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing whenever the estimated size reaches `BATCH_BYTES`."""
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += 1024 + len(row.get("payload", b""))
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def write_records(
    pages: DataFrame,
    uri: str,
    date: str,
    min_revisit_bytes: int,
    target_file_bytes: int,
) -> DataFrame:
    """Write one WARC record per page and return the captures.

    Files are written each time the result is evaluated, so materialize it before reusing it.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("long"), "url", payload.alias("payload")
    )
    join_key = {"sha256": unhex(sha2("payload", 256))}
    # Only duplicate payloads need an original record, and there are usually few enough to broadcast.
    original = F.min(when(isnotnull("page_id"), struct("page_id", "url"))).alias(
        "original"
    )
    by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        join_key["sha256"].alias("sha256")
    )
    originals = (
        by_digest.agg(original, count("*").alias("pages"))
        .where(col("pages") > 1)
        .drop("pages")
    )
    joined = null_safe_join(
        payloads, materialize_for_join(originals), join_key
    ).withColumn("sha1", unhex(sha1("payload")))

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        store = FileStore(uri)
        for first_page in rows:
            filename = f"warc/{uuid.uuid4().hex}.warc.gz"
            with store.create(filename) as file:
                offset = file.write(_build_warcinfo_record(filename, date).compress())
                for page in chain([first_page], rows):
                    record, capture = _build_page_record(page, date)
                    length = file.write(record.compress())
                    yield {
                        **capture,
                        "filename": filename,
                        "offset": offset,
                        "length": length,
                    }
                    offset += length
                    if offset >= target_file_bytes:
                        break

    return map_partition_rows(joined, write_partition, CAPTURE_SCHEMA)


def _build_warcinfo_record(filename: str, date: str) -> Record:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": date,
        "WARC-Filename": filename.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return Record(headers, b"software: pagetempo\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(page: dict, date: str) -> tuple[Record, dict]:
    page_id = page["page_id"]
    url = page["url"]
    original = page["original"]
    payload = page["payload"]
    digest = base64.b32encode(page["sha1"]).decode()
    record_type = (
        REVISIT
        if original and original != {"page_id": page_id, "url": url}
        else RESPONSE
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if record_type == REVISIT:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    capture = {
        "key": capture_key(url, page_id),
        "page_id": page_id,
        "url": url,
        "record_type": record_type,
        "digest": digest,
    }
    return (
        Record(
            headers, http_headers + payload if record_type == RESPONSE else http_headers
        ),
        capture,
    )


def _record_id(*key_parts) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"
