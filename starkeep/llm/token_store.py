"""Store token ids as flat binary files for training, with Elias-Fano encoded document offsets.

A store is a directory of shards, ordered by `doc_id`:

    shards/<name>.tokens   concatenated token ids of all documents: little-endian, 16 or 32 bits
    shards/<name>.bounds   Elias-Fano: each document's start offset, plus the final end offset
    shards/<name>.docs     Elias-Fano: each `doc_id` minus the shard's first `doc_id`
    manifest/              Parquet: one row per shard; `start` is the token count of earlier shards

Each task attempt writes to a unique file name, and only shards listed in the manifest are read. A
failed or retried task can therefore leave orphaned files behind, but cannot corrupt the store.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, octet_length, xxhash64
from tokenizers import Tokenizer

from starkeep.llm import elias_fano
from starkeep.llm.chunks import split_into_chunks, lookup_indices
from starkeep.llm.expressions import document_text
from starkeep.llm.rows import with_exclusive_running_sum
from starkeep.llm.tasks import Batches, map_batches, resolve_filesystem
from starkeep.session import checkpointed
from starkeep.sources.files import HadoopFileSystem

_MANIFEST_SCHEMA = "shard int, name string, id_bytes int, first_doc_id long, n_docs long, n_tokens long"

_MAX_CACHE_BYTES = 48 * 2**20
_ENCODE_BATCH_SIZE = 1024
_DOCS_PER_READ, _TOKENS_PER_READ = 1024, 2**21


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_text_bytes: int = 160 * 2**20,
) -> None:
    """Tokenize each text with a `tokenizers` JSON file, append `eos_token_id` and write a store.

    `location` must be accessible to both Spark and Arrow on every executor, and must not already
    contain a store. No special tokens are added, and any in the input are encoded as plain text.

    A null or empty text is stored as just `eos_token_id`. Rows with a duplicate `doc_id` are all
    stored, ordered by text hash, and null ids sort last. Empty input produces no shards. Texts are
    shuffled once, into range partitions of about `shard_text_bytes`, and streamed to shard files.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(spark, location)
    location = fs.qualified(location)
    if fs.exists(f"{location}/manifest"):
        raise FileExistsError(f"{location} already holds a token store")
    fs.make_folder(f"{location}/shards")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is not None:
            encoder = _Encoder(tokenizer_json.value, eos_token_id)
            yield _write_shard(chain([first_batch], batches), encoder, location)

    texts = docs.select(col("doc_id").cast("long"), document_text().alias("text"))
    (total_bytes,) = texts.agg(F.sum(octet_length("text").cast("long") + 8)).first()
    num_partitions = max(
        math.ceil((total_bytes or 0) / shard_text_bytes),
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    sorted_texts = texts.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = checkpointed(map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA))
    with_exclusive_running_sum(shards, "start", "n_tokens", ["shard"]).write.parquet(
        f"{location}/manifest"
    )


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a store's manifest, which has one row per shard."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{location}/manifest"
    )


def read_token_store(
    spark: SparkSession, location: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (token offset), `n_tokens` and `token_ids`.

    `token_ids` is an array, or binary little-endian 32-bit integers if `packed` is set.
    """
    location = HadoopFileSystem(spark, location).qualified(location)

    def read_shards(batches: Batches) -> Batches:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from ShardReader(location, manifest_row).batches(packed=packed)

    manifest = read_manifest(spark, location)
    token_ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}"
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return map_batches(partitioned_manifest, read_shards, schema)


class ShardReader:
    """Random-access reader for the shard in a manifest row. Data loaders can use it without Spark."""

    def __init__(self, location: str, manifest_row: Mapping[str, Any]) -> None:
        self._entry = manifest_row
        self._system, self._path = resolve_filesystem(
            f"{location}/shards/{manifest_row['name']}"
        )
        self._bounds, self._doc_ids = self._index("bounds"), self._index("docs")

    def __len__(self) -> int:
        return self._entry["n_docs"]

    def documents(
        self, start: int, stop: int, *, packed: bool = False
    ) -> pa.RecordBatch:
        """Read the documents at positions [`start`, `stop`), in the `read_token_store` schema."""
        if not 0 <= start < min(stop, len(self)):
            raise IndexError(
                f"A shard of {len(self)} documents has none from {start} to {stop}"
            )
        bounds = self._bounds.select(start, stop + 1).astype(np.int64)
        id_bytes = self._entry["id_bytes"]
        with self._system.open_input_file(f"{self._path}.tokens") as file:
            raw_bytes = file.read_at(
                int(bounds[-1] - bounds[0]) * id_bytes, int(bounds[0]) * id_bytes
            )
        ids = np.frombuffer(raw_bytes, f"<u{id_bytes}").astype("<i4")
        offsets = pa.array((bounds - bounds[0]) * (4 if packed else 1), pa.int32())
        if packed:
            buffers = [None, offsets.buffers()[1], pa.py_buffer(ids)]
            token_ids = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
        else:
            token_ids = pa.ListArray.from_arrays(offsets, ids)

        doc_ids = (
            self._doc_ids.select(start, stop).view(np.int64)
            + self._entry["first_doc_id"]
        )
        null_doc_ids = pa.nulls(len(token_ids) - len(doc_ids), pa.int64())
        return pa.record_batch(
            {
                "doc_id": pa.concat_arrays([pa.array(doc_ids), null_doc_ids]),
                "start": bounds[:-1] + self._entry["start"],
                "n_tokens": np.diff(bounds),
                "token_ids": token_ids,
            }
        )

    def batches(self, *, packed: bool = False) -> Batches:
        """Yield all documents in order, in batches of a few MB; larger ones are yielded singly."""
        start = 0
        while start < len(self):
            bounds = self._bounds.select(start, start + _DOCS_PER_READ + 1)
            num_docs = max(
                int(np.count_nonzero(bounds[1:] - bounds[0] <= _TOKENS_PER_READ)), 1
            )
            yield self.documents(start, start + num_docs, packed=packed)
            start += num_docs

    def _index(self, suffix: str) -> elias_fano.EliasFanoSequence:
        with self._system.open_input_file(f"{self._path}.{suffix}") as file:
            return elias_fano.EliasFanoSequence(file.read())


class _Encoder:
    """Per-task tokenizer wrapper. For byte-level tokenizers, token ids are cached per text chunk."""

    def __init__(self, tokenizer_json: str, eos_token_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunk = _supports_chunked_encoding(json.loads(tokenizer_json))
        self._known = pa.array([], pa.large_string())
        self._known_ids = self._ask(self._known)
        self._end_id = eos_token_id
        self.id_bytes = (
            2 if max(eos_token_id, *self._tokenizer.get_vocab().values()) < 2**16 else 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids in storage format, and the token count of each text."""
        if self._by_chunk:
            chunks = split_into_chunks(texts)
            ids, chunk_offsets = chunks.expand(self._recall(chunks.distinct))
            bounds = chunk_offsets[chunks.first]
        else:
            id_lists = self._ask(texts)
            ids = id_lists.values.to_numpy()
            bounds = id_lists.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.astype(f"<u{self.id_bytes}"), bounds[1:], self._end_id
        )
        return ids_with_eos, np.diff(bounds) + 1

    def _recall(self, chunks: pa.Array) -> pa.Array:
        indices = lookup_indices(chunks, self._known)
        cache_misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(cache_misses))

        ids = pa.concat_arrays([self._known_ids, self._ask(cache_misses)])
        if self._known.nbytes + ids.nbytes < _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _ask(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[i : i + _ENCODE_BATCH_SIZE]
            for i in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.list_(pa.int32()))


def _supports_chunked_encoding(tokenizer_config: Mapping[str, Any]) -> bool:
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and tokenizer_config["normalizer"] is None
        and all(token["special"] for token in tokenizer_config["added_tokens"])
    )


def _write_shard(batches: Batches, encoder: _Encoder, location: str) -> pa.RecordBatch:
    """Write one sorted partition of documents as a shard and return its manifest row."""
    partition_id = TaskContext.get().partitionId()
    shard_name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    fs, path = resolve_filesystem(f"{location}/shards/{shard_name}")
    doc_ids, doc_lengths = [], []
    with fs.open_output_stream(f"{path}.tokens") as file:
        for batch in batches:
            token_ids, token_counts = encoder.encode(batch["text"])
            file.write(token_ids)
            doc_lengths.append(token_counts)
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())

    doc_ids = np.concatenate(doc_ids)
    bounds = np.cumsum(np.concatenate([[0], *doc_lengths]))
    first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    for suffix, values in (("bounds", bounds), ("docs", doc_ids - first_doc_id)):
        with fs.open_output_stream(f"{path}.{suffix}") as file:
            file.write(elias_fano.encode(values))
    return pa.record_batch(
        {
            "shard": pa.array([partition_id], pa.int32()),
            "name": [shard_name],
            "id_bytes": pa.array([encoder.id_bytes], pa.int32()),
            "first_doc_id": [first_doc_id],
            "n_docs": [len(bounds) - 1],
            "n_tokens": bounds[-1:],
        }
    )
