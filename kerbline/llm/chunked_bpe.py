"""BPE encoding and decoding, with token ids reused for passages shared between documents.

Content-defined chunking with a rolling hash gives identical passages identical chunks regardless of position. Spark
finds the chunks that occur in multiple documents, encodes each once and joins the token ids back to those documents.
A chunk boundary may fall inside a token, so only the chunk's core, from its first complete word to its last, is kept.
The text around each boundary is re-encoded over a widening span until the result matches the cores on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    to_binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
    rolling_hash,
)
from kerbline.llm.bloom import join_annotations
from kerbline.llm.encoder import CONTEXT_BYTES, Encoder, load_encoder
from kerbline.llm.tables import broadcast_model, stage, select_texts
from kerbline.plans.joins import join_null_safe
from kerbline.plans.staging import release

_HASH_WINDOW = 16
_BATCH_BYTES = 4 << 20
# Chunks smaller than this fraction of the mean chunk size cost more to look up than to encode.
_MIN_SHARED_FRACTION = 1 / 8


class ChunkCore(NamedTuple):
    """The token ids of a chunk's complete words. The first and last words are the overlap used to validate a merge."""

    ids: np.ndarray
    first_word_end: int
    last_word_start: int
    n_first_ids: int
    n_last_ids: int


class _Chunks:
    """The content-defined chunks of a batch of documents, with their content hashes in ``keys``."""

    def __init__(self, batch: pa.RecordBatch, chunk_bytes: int) -> None:
        self.data, self.offsets = flatten_bytes(batch["text"])
        candidates = np.flatnonzero(
            rolling_hash(self.data, _HASH_WINDOW) < (1 << 32) // chunk_bytes
        )
        row_indices = np.searchsorted(self.offsets, candidates, side="right") - 1
        # Periodic text can produce a candidate boundary every few bytes, so keep only the first in each cluster.
        has_min_gap = np.diff(candidates, prepend=-_HASH_WINDOW) >= _HASH_WINDOW
        split_points = candidates[
            has_min_gap & (candidates + _HASH_WINDOW <= self.offsets[row_indices + 1])
        ]
        boundaries = np.union1d(split_points, self.offsets)
        self.starts = boundaries[:-1]
        self.ends = boundaries[1:]
        self.rows = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.doc_ids = batch["doc_id"].to_numpy()[self.rows]
        self.keys = hash_spans(self.data, self.starts, self.ends)

    def cores(
        self,
        encoder: Encoder,
        chunk_indices: np.ndarray,
        cached_ids: Mapping[int, np.ndarray],
    ) -> dict[int, ChunkCore]:
        """Return the cores of the selected chunks that have at least two complete words, reusing ``cached_ids``."""
        word_boundaries = np.flatnonzero(encoder.safe_places(self.data))
        first = np.searchsorted(
            word_boundaries, self.starts[chunk_indices] + CONTEXT_BYTES
        )
        last = (
            np.searchsorted(word_boundaries, self.ends[chunk_indices] - CONTEXT_BYTES)
            - 1
        )
        chunk_indices, first, last = (
            values[last - first >= 2] for values in (chunk_indices, first, last)
        )
        keys = self.keys[chunk_indices].tolist()
        is_cached = np.array([key in cached_ids for key in keys], bool)
        starts = word_boundaries[np.c_[first, first, last - 1]].ravel().tolist()
        ends = (
            word_boundaries[np.c_[np.where(is_cached, first, last), first + 1, last]]
            .ravel()
            .tolist()
        )
        buffer = self.data.tobytes()
        ids, offsets = encoder.encode(
            pa.array(
                [buffer[start:end] for start, end in zip(starts, ends)], pa.binary()
            )
        )
        bounds = offsets.tolist()
        return {
            chunk_index: ChunkCore(
                (
                    cached_ids[key]
                    if key in cached_ids
                    else ids[bounds[i] : bounds[i + 1]]
                ),
                first_word_end=ends[i + 1],
                last_word_start=starts[i + 2],
                n_first_ids=bounds[i + 2] - bounds[i + 1],
                n_last_ids=bounds[i + 3] - bounds[i + 2],
            )
            for i, chunk_index, key in zip(
                range(0, len(starts), 3), chunk_indices.tolist(), keys
            )
        }


def merge_chunk_encodings(
    encoder: Encoder, text: bytes, start: int, end: int, cores: list[ChunkCore]
) -> np.ndarray:
    """Return the token ids of ``text[start:end]`` by merging its ``cores`` with the re-encoded spans around them.

    Each boundary span overlaps the adjacent cores by one word, and the tokenizer must reproduce the core's ids for
    that word. A core that does not match is discarded, which extends the span across it, up to the whole text.
    """
    empty_ids = np.empty(0, np.uint32)
    while True:
        padded_cores = [
            ChunkCore(empty_ids, start, start, 0, 0),
            *cores,
            ChunkCore(empty_ids, end, end, 0, 0),
        ]
        boundary_spans = (
            text[left.last_word_start : right.first_word_end]
            for left, right in pairwise(padded_cores)
        )
        boundary_ids = encoder.encode_whole(
            [span.decode(errors="replace") for span in boundary_spans]
        )
        valid_cores, parts = [], [boundary_ids[0]]
        for core, (left_ids, right_ids) in zip(cores, pairwise(boundary_ids)):
            inner_start = core.n_first_ids
            inner_end = len(core.ids) - core.n_last_ids
            if (
                left_ids[len(left_ids) - inner_start :]
                == core.ids[:inner_start].tolist()
            ):
                if right_ids[: core.n_last_ids] == core.ids[inner_end:].tolist():
                    valid_cores.append(core)
                    parts += [core.ids[inner_start:inner_end], right_ids]
        if len(valid_cores) == len(cores):
            return np.concatenate(parts, dtype="<u4", casting="unsafe")
        cores = valid_cores


def _token_id_dtype(encoder: Encoder) -> np.dtype:
    return np.min_scalar_type(encoder.n_ids).newbyteorder("<")


def encode_shared_chunks(
    texts: DataFrame, encoder: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Encode the chunks that occur in multiple documents.

    Return ``doc_id`` and ``shared``, an array with the ``key`` and core ``ids`` of each shared chunk in the document.
    """

    def extract_chunk_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=_BATCH_BYTES // 16):
            chunks = _Chunks(batch, chunk_bytes)
            meets_min_size = (
                chunks.ends - chunks.starts >= chunk_bytes * _MIN_SHARED_FRACTION
            )
            doc_ids, keys = np.unique(
                np.array([chunks.doc_ids[meets_min_size], chunks.keys[meets_min_size]]),
                axis=1,
            )
            yield pa.record_batch({"doc_id": doc_ids, "key": keys})

    def encode_owned_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, limit=_BATCH_BYTES):
            chunks = _Chunks(batch, chunk_bytes)
            _, chunk_indices, _ = np.intersect1d(
                chunks.keys, batch["owned"].flatten().to_numpy(), return_indices=True
            )
            cores = chunks.cores(encoder.value, chunk_indices, {})
            ids = [
                core.ids.astype(_token_id_dtype(encoder.value)).tobytes()
                for core in cores.values()
            ]
            yield pa.record_batch(
                {"key": chunks.keys[list(cores)], "ids": pa.array(ids, pa.binary())}
            )

    doc_chunks = stage(texts.mapInArrow(extract_chunk_keys, "doc_id long, key long"))
    # Encode each shared chunk only once, from the document with the lowest doc_id that contains it.
    doc_id_ranges = doc_chunks.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    owners = stage(
        doc_id_ranges.filter("doc_id < last_id")
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("owned"))
    )
    encoded = stage(
        join_annotations(texts, owners, "inner").mapInArrow(
            encode_owned_chunks, "key long, ids binary"
        )
    )
    encoded_doc_chunks = join_null_safe(doc_chunks, encoded, ["key"], "inner")
    shared = stage(
        encoded_doc_chunks.groupBy("doc_id").agg(
            F.collect_list(F.struct("key", "ids")).alias("shared")
        )
    )
    release(doc_chunks, owners, encoded)
    return shared


def encode_documents(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 1024, decode: bool = False
) -> DataFrame:
    """Tokenize each row with a ``tokenizers`` .json file, returning ``doc_id`` and ``ids`` (little-endian uint32).

    The ids match the library's output without added special tokens, and empty text produces none. ``chunk_bytes`` is
    the mean chunk size and only affects performance. If ``decode`` is set, the same task adds a ``decoded`` column.
    """
    if not tokenizer_path.endswith(".json"):
        raise ValueError("chunk reuse needs a tokenizers .json file")
    encoder = broadcast_model(docs, load_encoder(tokenizer_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_dtype = _token_id_dtype(encoder.value)
        for batch in split_batches_by_bytes(batches, limit=_BATCH_BYTES):
            chunks = _Chunks(batch, chunk_bytes)
            cached_ids = {
                entry["key"]: np.frombuffer(entry["ids"], id_dtype)
                for entry in batch["shared"].flatten().to_pylist()
            }
            cores_by_row: list[list[ChunkCore]] = [[] for _ in range(len(batch))]
            for chunk_index, core in chunks.cores(
                encoder.value, np.arange(len(chunks.keys)), cached_ids
            ).items():
                cores_by_row[chunks.rows[chunk_index]].append(core)
            buffer, spans = chunks.data.tobytes(), pairwise(chunks.offsets.tolist())
            parts = [
                merge_chunk_encodings(encoder.value, buffer, start, end, cores)
                for (start, end), cores in zip(spans, cores_by_row)
            ]
            ids = np.concatenate(parts)
            offsets = lengths_to_offsets([len(part) for part in parts])
            columns = {"doc_id": batch["doc_id"], "ids": to_binary_array(ids, offsets)}
            yield pa.record_batch(
                columns
                | ({"decoded": encoder.value.decode(ids, offsets)} if decode else {})
            )

    texts = select_texts(docs)
    schema = "doc_id long, ids binary" + (", decoded string" if decode else "")
    return join_annotations(
        texts, encode_shared_chunks(texts, encoder, chunk_bytes), "left"
    ).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` text.

    Special tokens are included, and null ids are treated as empty.
    """
    encoder = broadcast_model(encoded, load_encoder(tokenizer_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            data, offsets = flatten_bytes(batch["ids"])
            decoded = encoder.value.decode(data.view("<u4"), offsets // 4)
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
        decode_batches, "doc_id long, decoded string"
    )
