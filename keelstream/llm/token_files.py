"""Token files: concatenated token ids, with Elias-Fano encoded document boundaries.

A folder holds shards in ascending order of document id. Each shard has two files:

``*.ids``
    The concatenated token ids, little-endian, two bytes each if the vocabulary allows, else
    four. A trainer can memory-map it directly.
``*.idx``
    A header (magic, bytes per token id, minimum document id), followed by the n + 1 boundaries and
    the document ids relative to the minimum. Both are Elias-Fano encoded, so there is no table of
    64-bit offsets.

The Parquet table ``manifest`` lists the shards and the corpus-wide offset of each one's first
token. It is written last. Every task attempt uses unique file names, so readers never see the
output of failed or speculative attempts.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelstream.folders import Folder
from keelstream.llm.batches import flatten, lengths_to_offsets, chunk_slices, unflatten
from keelstream.llm.elias_fano import EliasFano
from keelstream.llm.joins import quoted
from keelstream.llm.tokens import Vocabulary, worker_encoder
from keelstream.llm.workspace import (
    create_file,
    open_file,
    prepare_workers,
    estimate_num_tasks,
)

DOCUMENTS_PER_SHARD = 16_384

_MAGIC = b"KSEF"
_HEADER = struct.Struct("<4sIq")
_MAX_SHARDS = 100_000
_SAMPLED_PER_SHARD = 32
_READ_DOCUMENTS = 8192
_READ_IDS = 1 << 21
_MAX_DOC_ID = np.iinfo(np.int64).max


class Shard:
    """Random-access reader for one shard. Documents with a null id are stored last."""

    def __init__(self, stem: str):
        self._stem = stem
        with open_file(f"{stem}.idx") as file:
            index = file.read()
        magic, self._id_bytes, self._first_id = _HEADER.unpack_from(index)
        if magic != _MAGIC:
            raise ValueError(f"{stem}.idx is not a token index")
        self._boundaries, end = EliasFano.from_bytes(index, _HEADER.size)
        self._doc_ids, _ = EliasFano.from_bytes(index, end)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents ``[start, stop)``, plus the final end offset."""
        return self._boundaries.select(np.arange(start, stop + 1)).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of documents ``[start, stop)``."""
        relative_ids = self._doc_ids.select(
            np.arange(start, min(stop, self._doc_ids.count))
        )
        null_ids = pa.nulls(stop - start - len(relative_ids), pa.int64())
        return pa.concat_arrays(
            [pa.array(relative_ids.view(np.int64) + self._first_id), null_ids]
        )

    def token_ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at offsets ``[start, stop)``."""
        with open_file(f"{self._stem}.ids") as file:
            content = file.read_at(
                (stop - start) * self._id_bytes, start * self._id_bytes
            )
        return np.frombuffer(content, f"<u{self._id_bytes}", stop - start)


def _estimate_shard_boundaries(
    doc_ids: DataFrame, documents_per_shard: int
) -> np.ndarray:
    """Estimate the lower bound of every shard but the first from a bounded sample of ids."""
    num_docs = doc_ids.count()
    num_shards = min(
        estimate_num_tasks(doc_ids.sparkSession, num_docs, documents_per_shard),
        _MAX_SHARDS,
    )
    sample_size = max(_SAMPLED_PER_SHARD * num_shards, 10_000)
    sample = doc_ids.sample(min(1.0, sample_size / max(num_docs, 1)), seed=0).toArrow()
    sorted_ids = np.sort(sample["doc_id"].fill_null(_MAX_DOC_ID).to_numpy())
    num_shards = min(num_shards, len(sorted_ids))
    return sorted_ids[np.arange(1, num_shards) * len(sorted_ids) // max(num_shards, 1)]


def _assign_shards(batch: pa.RecordBatch, limits: np.ndarray) -> np.ndarray:
    """Return each row's shard. A hot id that starts several shards is salted by ``spread``."""
    doc_ids = batch["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    first_shard, last_shard = (
        np.searchsorted(limits, doc_ids, side) for side in ("left", "right")
    )
    first_shard = np.minimum(first_shard + 1, last_shard)
    return (
        first_shard + batch["spread"].to_numpy() % (last_shard - first_shard + 1)
    ).astype(np.int32)


def _encode(
    vocabulary: Vocabulary, id_bytes: int, limits: np.ndarray, batches: Iterator
):
    with worker_encoder(vocabulary) as encoder:
        for batch in batches:
            doc_ids, shards = batch["doc_id"], _assign_shards(batch, limits)
            for row_slice, token_ids, offsets in encoder.encode(batch["text"]):
                packed = unflatten(token_ids.astype(f"<u{id_bytes}"), offsets).cast(
                    pa.binary()
                )
                columns = {
                    "shard": shards[row_slice],
                    "doc_id": doc_ids[row_slice],
                    "ids": packed,
                }
                yield pa.record_batch(columns)


def _write_shard(folder: str, id_bytes: int, batches: Iterator[pa.RecordBatch]):
    batch = next(batches, None)
    if batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:05}-{uuid.uuid4().hex[:12]}"
    lengths, doc_ids = [], []
    with create_file(f"{folder}/{name}.ids") as file:
        while batch is not None:
            data, offsets = flatten(batch["ids"])
            file.write(data)
            lengths.append(np.diff(offsets) // id_bytes)
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            batch = next(batches, None)

    boundaries = lengths_to_offsets(np.concatenate(lengths))
    non_null_ids = np.concatenate(doc_ids)
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    with create_file(f"{folder}/{name}.idx") as file:
        file.write(_HEADER.pack(_MAGIC, id_bytes, first_id))
        file.write(EliasFano.encode(boundaries).to_bytes())
        file.write(
            EliasFano.encode((non_null_ids - first_id).view(np.uint64)).to_bytes()
        )
    entry = {"shard": shard_id, "name": name, "documents": len(boundaries) - 1}
    yield pa.RecordBatch.from_pylist([entry | {"tokens": int(boundaries[-1])}])


def write_token_files(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: Folder,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize ``docs``, write the token ids to a new ``folder`` and return its manifest.

    Each text is read and encoded once, and its token ids are shuffled once. The shard count is
    capped at 100,000 to bound the manifest, so shards may exceed ``documents_per_shard``.

    A null or empty text produces only the end token, and long texts are not truncated. Null
    document ids sort last. Rows with duplicate ids are all written, consecutively. Other columns
    are ignored, and an empty input produces an empty manifest.
    """
    texts = docs.select(
        quoted(id_column).cast("long").alias("doc_id"),
        quoted(text_column).cast("string").alias("text"),
    )
    shard_boundaries = _estimate_shard_boundaries(
        texts.select("doc_id"), documents_per_shard
    )
    id_bytes = 2 if vocabulary.largest_id < 1 << 16 else 4
    folder.create()
    # Don't salt the maximum id, so that it still sorts before the null ids that share its shards.
    salt = F.when(F.col("doc_id") == _MAX_DOC_ID, 0).otherwise(F.xxhash64("text"))
    shards = (
        texts.withColumn("spread", salt)
        .mapInArrow(
            partial(_encode, vocabulary, id_bytes, shard_boundaries),
            "shard int, doc_id long, ids binary",
        )
        .repartitionById(len(shard_boundaries) + 1, "shard")
        .drop("shard")
        .sortWithinPartitions(F.asc_nulls_last("doc_id"), "ids")
        .mapInArrow(
            partial(_write_shard, folder.uri(), id_bytes),
            "shard long, name string, documents long, tokens long",
        )
    )
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    return (folder / "manifest").write(shards.withColumn("start", start_offset))


def _read_shards(folder: str, batches: Iterator[pa.RecordBatch]):
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = Shard(f"{folder}/{entry['name']}")
        for start in range(0, len(shard), _READ_DOCUMENTS):
            stop = min(start + _READ_DOCUMENTS, len(shard))
            offsets = shard.offsets(start, stop)
            doc_ids = shard.doc_ids(start, stop)
            for row_slice in chunk_slices(offsets, _READ_IDS):
                bounds = offsets[row_slice.start : row_slice.stop + 1]
                token_ids = shard.token_ids(int(bounds[0]), int(bounds[-1])).astype(
                    "<u4"
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[row_slice],
                        "start": bounds[:-1] + entry["start"],
                        "n_tokens": np.diff(bounds),
                        "token_ids": unflatten(token_ids, bounds - bounds[0]).cast(
                            pa.binary()
                        ),
                    }
                )


def read_token_files(folder: Folder) -> DataFrame:
    """Read one row per document: doc_id, start (corpus-wide offset), n_tokens and token_ids.

    ``token_ids`` are little-endian unsigned 32-bit integers, regardless of their stored width.
    """
    prepare_workers(folder.spark)
    manifest = folder.spark.read.parquet((folder / "manifest").path)
    num_partitions = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return manifest.repartitionById(
        num_partitions, F.col("shard").cast("int")
    ).mapInArrow(
        partial(_read_shards, folder.uri()),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
