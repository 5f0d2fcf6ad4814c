"""Deduplicated web archives: each payload is stored once, and duplicates become revisit records.

The page that stores a payload is chosen from headers alone, shuffled by payload digest. A Bloom
filter lets payloads that are definitely unique skip the shuffle and go straight to the archives.
For the rest, each task shuffles only one copy.

A folder holds ``*.warc.gz`` files and a Parquet table ``manifest`` that lists them. Every task
attempt uses unique file names and only the manifest commits them, so readers never see the output
of failed or speculative attempts.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keelstream.folders import Folder
from keelstream.llm import warc_format
from keelstream.llm.joins import lookup_join, quoted
from keelstream.llm.repeats import RepeatFilter
from keelstream.llm.workspace import (
    Workspace,
    create_file,
    open_file,
    prepare_workers,
    estimate_num_tasks,
)

_PAGE_ID = "Keelstream-Page-ID"
_READ_BYTES_PER_TASK = 128 << 20
_READ_BYTES_PER_BATCH = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class _Writer:
    """Writes a partition's captures to WARC files and yields a manifest row for each file."""

    folder: str
    date: str
    file_bytes: int
    level: int
    min_payload_bytes: int
    namespace: uuid.UUID

    def __call__(self, batches: Iterator[pa.RecordBatch]):
        chunks = (
            batch[i : i + 256] for batch in batches for i in range(0, len(batch), 256)
        )
        records = (
            self._record(**capture) for chunk in chunks for capture in chunk.to_pylist()
        )
        for first_record in records:
            name = (
                f"{TaskContext.get().partitionId():05}-{uuid.uuid4().hex[:12]}.warc.gz"
            )
            with create_file(f"{self.folder}/{name}") as file:
                size, count = file.write(self._file_record(name)), 0
                for record in chain([first_record], records):
                    size, count = size + file.write(record), count + 1
                    if size >= self.file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "records": count, "bytes": size}]
            )

    def _file_record(self, filename: str) -> bytes:
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self.date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        block = b"software: keelstream\r\nformat: WARC File Format 1.1\r\n"
        return warc_format.encode_record(fields, block, self.level)

    def _record(
        self,
        page: dict,
        digest: bytes,
        size: int,
        payload: bytes | None,
        original: dict | None,
    ) -> bytes:
        # Each payload has one response, so revisits can derive its record id from the digest.
        response_id = f"<{uuid.uuid5(self.namespace, digest.hex()).urn}>"
        is_revisit_target = original is None and size >= self.min_payload_bytes
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": (
                response_id if is_revisit_target else f"<{uuid.uuid4().urn}>"
            ),
            "WARC-Date": self.date,
            "WARC-Target-URI": warc_format.target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha1:{warc_format.base32(digest)}",
            _PAGE_ID: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            fields |= {
                "WARC-Profile": warc_format.IDENTICAL_PAYLOAD,
                "WARC-Refers-To": response_id,
                "WARC-Refers-To-Target-URI": warc_format.target_uri(original["url"]),
                "WARC-Refers-To-Date": self.date,
            }
        block = warc_format.http_head(size) + (payload or b"")
        return warc_format.encode_record(fields, block, self.level)


def _find_revisits(headers: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the headers of duplicate captures, with the payload's first page as ``original``."""
    first_capture = F.min(F.struct("page", "serial")).alias("first")
    digest_counts = headers.groupBy("digest").agg(
        first_capture, F.count("*").alias("captures")
    )
    duplicate_digests = workspace.save(
        "originals", digest_counts.where(F.col("captures") > 1)
    )
    joined = lookup_join(
        headers, duplicate_digests, "digest", "captures", F.col("serial")
    )
    return joined.where(F.col("serial") != F.col("first.serial")).select(
        "page", "digest", "size", F.col("first.page").alias("original")
    )


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_payload_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new ``folder``, with generated headers; return the manifest.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the smallest page id (nulls last,
    ties broken by URL) becomes the response and the others become revisits. Among identical rows,
    only one becomes the response. Text is stored as UTF-8 without truncation, and a null payload
    as empty. A null id omits the page-id header. Other columns are ignored, and an empty input
    produces no archive files. ``date`` defaults to now.
    """
    workspace = Workspace(pages.sparkSession, "warc-write")
    page_id = quoted(id_column).cast("long")
    payload = F.coalesce(quoted(payload_column).cast("binary"), F.lit(b""))
    captures = pages.select(
        F.struct(
            page_id.isNull().alias("unnamed"),
            page_id.alias("page_id"),
            quoted(url_column).cast("string").alias("url"),
        ).alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).cast("long").alias("size"),
        payload.alias("payload"),
    )
    digest = F.col("digest")
    meets_min_size = F.col("size") >= min_payload_bytes
    headers = captures.where(meets_min_size).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    headers = workspace.save("headers", headers.drop("payload"))
    maybe_duplicate = meets_min_size & RepeatFilter(headers, digest).may_repeat(digest)

    deduplicated = (
        captures.where(maybe_duplicate)
        .groupBy("digest", "size")
        .agg(F.min("page").alias("page"), F.first("payload").alias("payload"))
    )
    responses = captures.where(~maybe_duplicate).unionByName(deduplicated)
    revisits = _find_revisits(headers.where(maybe_duplicate), workspace)

    folder.create()
    warc_date = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _Writer(
        folder.uri(),
        warc_date,
        file_bytes,
        compression_level,
        min_payload_bytes,
        uuid.uuid4(),
    )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    manifest = records.mapInArrow(writer, "name string, records long, bytes long")
    return (folder / "manifest").write(manifest)


def _read_files(folder: str, payloads: bool, batches: Iterator[pa.RecordBatch]):
    rows, buffered_bytes = [], 0
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        with open_file(f"{folder}/{name}") as file:
            for fields, block in warc_format.decode_records(file):
                if fields["warc-type"] in ("response", "revisit"):
                    rows.append(_record_row(fields, block, payloads))
                    buffered_bytes += len(block) + 1024
                if buffered_bytes >= _READ_BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_row(fields: dict[str, str], block: bytes, include_payload: bool) -> dict:
    page_id = fields.get(_PAGE_ID.lower())
    row = {
        "page_id": None if page_id is None else int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
    }
    if row["record_type"] == "response":
        payload = warc_format.http_payload(block)
        if warc_format.base32(hashlib.sha1(payload).digest()) != row["payload_digest"]:
            raise ValueError(
                f"the payload of {row['record_id']} does not match its digest"
            )
        row |= {
            "payload_bytes": len(payload),
            "payload": payload if include_payload else None,
        }
    return row


def read_archives(folder: Folder, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records as stored, verifying each response's digest.

    The columns are page_id, url, record_type, record_id, payload_digest, payload_bytes and
    payload. The last two are null for revisits, and payload is also null if ``payloads`` is false.
    """
    spark = folder.spark
    prepare_workers(spark)
    manifest = spark.read.parquet((folder / "manifest").path)
    num_tasks = estimate_num_tasks(
        spark, manifest.agg(F.sum("bytes")).first()[0] or 0, _READ_BYTES_PER_TASK
    )
    reader = partial(_read_files, folder.uri(), payloads)
    return (
        manifest.select("name")
        .repartition(num_tasks)
        .mapInArrow(reader, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the record headers, with each revisit joined to its response on payload digest.

    Each revisit gets the response's ``payload_bytes``, plus its page id and record id as
    ``refers_to`` and ``refers_to_record``. These are null if no response matches. If several
    match, the one with the smallest page id is used. Payloads are never shuffled.
    """
    workspace = Workspace(records.sparkSession, "warc-resolve")
    headers = workspace.save(
        "headers", records.select(*_RECORD_SCHEMA.names).drop("payload")
    )
    is_revisit = F.col("record_type") == "revisit"
    has_null_id = F.isnull("page_id").alias("unnamed")
    response = F.struct(has_null_id, "page_id", "record_id", "payload_bytes")
    originals = headers.groupBy("payload_digest").agg(
        F.min(F.when(~is_revisit, response)).alias("original"),
        F.count_if(is_revisit).alias("revisits"),
    )
    originals = workspace.save("originals", originals.where(F.col("revisits") > 0))
    revisits = lookup_join(
        headers.where(is_revisit),
        originals,
        "payload_digest",
        "revisits",
        F.col("record_id"),
    ).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "refers_to": F.col("original.page_id"),
            "refers_to_record": F.col("original.record_id"),
        }
    )
    return headers.where(~is_revisit).unionByName(
        revisits.drop("original", "revisits"), allowMissingColumns=True
    )
