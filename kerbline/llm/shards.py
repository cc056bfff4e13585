"""Sharded aggregation and key lookups for records too small and numerous to store as individual Spark rows.

A corpus has several n-grams per word, each only a few bytes long. The records a task sends to a shard are therefore
packed into a single row, as a payload of compressed integer columns, and a table stores one such row per shard. Spark
groups and cogroups these payloads. Keys are deduplicated before the shuffle and hash-partitioned on the full key, so
frequent words or phrases do not cause skew. To co-locate related keys, callers can supply a custom ``Partitioner``.
Those keys are sent and received in ascending order, which compresses well.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    dense_ranks,
    hash_rows,
    row_ranks,
    find_run_boundaries,
    sort_with_indices,
)
from kerbline.llm.tables import stage
from kerbline.plans.staging import release

Columns = list[np.ndarray]
# Maps each key to the 64-bit hash that determines its shard. Keys must be non-negative.
Partitioner = Callable[[Columns], np.ndarray]
PAYLOAD_SCHEMA = "shard long, payload binary"
# Maximum number of destinations per task. Higher shard counts use extra shuffle hops to keep payloads large.
FAN_OUT = 512


@dataclass(frozen=True)
class Shards:
    """A sharded table whose ``rows`` hold one packed ``payload`` per non-empty ``shard``, from 0 to ``n - 1``."""

    rows: DataFrame
    n: int


def _pack_parts(columns: Sequence[np.ndarray], parts: Sequence[slice]) -> list[bytes]:
    """Compress integer columns into one payload per slice in ``parts``.

    Mostly ascending columns are delta-encoded, and values are split into byte planes before compression.
    """
    encoded_columns = []
    for column in columns:
        column = np.ascontiguousarray(
            column, "<i4" if column.dtype == np.int32 else "<i8"
        )
        n_increases, n_decreases = (
            np.count_nonzero(op(column[1:], column[:-1]))
            for op in (np.greater, np.less)
        )
        use_delta = bool(len(column) and 10 * n_decreases <= n_increases)
        values = np.diff(column, prepend=column[:1]) if use_delta else column
        width = (
            int(values.view(f"<u{values.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        encoded_columns.append(
            (
                column,
                use_delta,
                values.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T.copy(),
            )
        )
    compressor = zstandard.ZstdCompressor(compression_params=_entropy_coding_params())
    payloads = []
    for part in parts:
        stream = compressor.compressobj()
        header = [len(columns)]
        body = []
        for column, use_delta, planes in encoded_columns:
            header += [
                len(column[part]),
                column.itemsize,
                len(planes),
                use_delta,
                column[part][0] if use_delta else 0,
            ]
            for plane in planes:
                body += [
                    stream.compress(plane[part]),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
        payloads.append(
            b"".join([np.array(header, "<i8").tobytes(), *body, stream.flush()])
        )
    return payloads


def _entropy_coding_params() -> zstandard.ZstdCompressionParameters:
    """Return zstd parameters with minimal match search, since byte values are skewed but sequences rarely repeat."""
    return zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, hash_log=6, min_match=7, window_log=17
    )


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress integer columns, which may differ in length. int32 is preserved and other types are cast to int64."""
    return _pack_parts(columns, [slice(None)])[0]


def unpack(payloads: pa.Array | pa.ChunkedArray) -> Columns:
    """Decompress payloads produced by ``pack`` and concatenate their corresponding columns."""
    decompressor = zstandard.ZstdDecompressor()
    decoded = []
    for payload in payloads.to_pylist():
        header = np.frombuffer(
            payload, "<i8", 1 + 5 * int.from_bytes(payload[:8], "little")
        )
        planes = np.frombuffer(
            decompressor.decompressobj().decompress(payload[header.nbytes :]), np.uint8
        )
        decoded.append([])
        for length, itemsize, width, use_delta, first_value in (
            header[1:].reshape(-1, 5).tolist()
        ):
            column = np.zeros(length, f"<i{itemsize}")
            for byte_index in range(width):
                column.view(np.uint8)[byte_index::itemsize], planes = (
                    planes[:length],
                    planes[length:],
                )
            if use_delta:
                column[0] = first_value
                column = column.cumsum(dtype=column.dtype)
            decoded[-1].append(column)
    return [np.concatenate(parts) for parts in zip(*decoded)]


def build_shard_row(
    shard: int, columns: Sequence[np.ndarray], **metadata: np.ndarray
) -> pa.Table:
    """Build a one-row table with a shard's packed ``columns`` and its ``metadata`` as plain array columns."""
    metadata_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in metadata.items()
    }
    return pa.table({"shard": [shard], "payload": [pack(columns)], **metadata_columns})


def find_key_indices(keys: Columns, table_keys: Columns) -> np.ndarray:
    """Return the index of each key in ``table_keys``, or -1 if it is missing. ``table_keys`` must be distinct."""
    (query_hashes, query_order), (table_hashes, table_order) = sort_with_indices(
        hash_rows(*keys)
    ), sort_with_indices(hash_rows(*table_keys))
    indices = np.full(len(query_hashes), -1, np.int32)
    if len(table_hashes):
        positions = np.searchsorted(table_hashes[:-1], query_hashes)
        hits = np.flatnonzero(table_hashes[positions] == query_hashes)
        indices[query_order[hits]] = table_order[positions[hits]]
    return indices


def _spans(n_shards: int) -> list[int]:
    """Return the number of shards a payload covers at each shuffle hop. The last value is always 1."""
    hops = max(1, math.ceil(math.log(n_shards, FAN_OUT)))
    return [math.ceil(n_shards ** (1 / hops)) ** hop for hop in reversed(range(hops))]


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _pack_by_shard(records: Columns, span: int) -> pa.Table:
    """Pack ``records`` into one payload per range of ``span`` shards. The first column must be the shard ID."""
    destinations = records[0] // span
    if (destinations[1:] < destinations[:-1]).any():
        order = _stable_argsort(destinations)
        destinations, records = destinations[order], [
            column[order] for column in records
        ]
    boundaries = find_run_boundaries(destinations)
    payloads = _pack_parts(
        records, [slice(start, end) for start, end in pairwise(boundaries)]
    )
    return pa.table(
        {
            "shard": destinations[boundaries[:-1]].astype(np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _route_payloads(payloads: DataFrame, spans: list[int]) -> DataFrame:
    """Shuffle and repack ``payloads`` until each one targets a single shard."""
    if len(spans) == 1:
        return payloads

    def repack(group: pa.Table) -> pa.Table:
        # Sort for determinism, so that a retried task produces the same payloads and routes them identically.
        return _pack_by_shard(unpack(group.sort_by("payload")["payload"]), spans[1])

    # Salt each shard range into as many groups as it has shards, so each group holds about one shard's worth of data.
    salted_groups = payloads.withColumn(
        "relay", F.pmod(F.hash("payload"), F.lit(spans[0]))
    ).groupBy("shard", "relay")
    return _route_payloads(
        salted_groups.applyInArrow(repack, PAYLOAD_SCHEMA), spans[1:]
    )


def _hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)).view(np.int64) * n_shards >> 32).astype(np.int32)


def _partition_keys(
    keys: Columns, n_shards: int, partitioner: Partitioner | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign dense IDs to the distinct ``keys``, ordered by shard.

    Returns the key ID of each row, the shard of each key ID, and a representative row index for each key ID.
    """
    if partitioner is None:
        key_ids, hashes, rows = dense_ranks(hash_rows(*keys))
        return key_ids, _hash_to_shard(hashes, n_shards), rows
    shards = (
        _hash_to_shard(partitioner(keys), n_shards)
        if n_shards > 1
        else np.zeros(len(keys[0]), np.int32)
    )
    key_ids, rows = row_ranks(shards, *keys)
    return key_ids, shards[rows], rows


def map_shards(
    rows: DataFrame, func: Callable[[int, Columns], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard's ID and unpacked columns, without a shuffle."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(batch["shard"].to_pylist()):
                yield from func(
                    shard, unpack(batch["payload"].slice(i, 1))
                ).to_batches()

    return rows.select("shard", "payload").mapInArrow(map_batches, schema)


class CountAggregator:
    """Sums counts by key across ``n_shards``. Call ``send`` on the map side and ``receive`` on the reduce side."""

    def __init__(self, n_shards: int, partitioner: Partitioner | None = None) -> None:
        self._n_shards = n_shards
        self._spans = _spans(n_shards)
        self._home = partitioner

    def send(self, keys: Columns, counts: np.ndarray | int = 1) -> pa.Table:
        """Pre-aggregate one task's counts and pack the partial sums into payloads."""
        return _pack_by_shard(
            self._summed(keys, counts, self._n_shards), self._spans[0]
        )

    def group(self, payloads: DataFrame) -> GroupedData:
        return _route_payloads(payloads, self._spans).groupBy("shard")

    def receive(self, payloads: pa.Table) -> tuple[Columns, np.ndarray]:
        """Merge one shard's partial sums and return its distinct keys and their totals."""
        _, *keys, counts = unpack(payloads["payload"])
        _, *keys, counts = self._summed(keys, counts, 1)
        return keys, counts

    def _summed(
        self, keys: Columns, counts: np.ndarray | int, n_shards: int
    ) -> Columns:
        key_ids, shards, rows = _partition_keys(keys, n_shards, self._home)
        sums = np.zeros(len(rows), np.int64)
        np.add.at(sums, key_ids, counts)
        return [shards, *[column[rows] for column in keys], sums]


@dataclass(frozen=True)
class LookupRequest:
    """A key lookup against the sharded ``table``, which must have been partitioned with ``home``.

    ``keys`` extracts the lookup keys from a source shard's columns. ``answer`` takes those keys and the columns of
    their ``table`` shard (an empty list if the shard is empty) and returns ``n_values`` values per key.
    """

    table: Shards
    keys: Callable[[Columns], Columns]
    answer: Callable[[Columns, Columns], Columns]
    n_values: int
    home: Partitioner | None = None


def _fetch_responses(source: Shards, request: LookupRequest) -> DataFrame:
    key_fn = request.keys
    lookup_fn = request.answer
    partitioner = request.home
    n_shards = request.table.n
    request_spans = _spans(n_shards)
    response_spans = _spans(source.n)

    def build_requests(source_id: int, columns: Columns) -> pa.Table:
        keys = key_fn(columns)
        _, shards, rows = _partition_keys(keys, n_shards, partitioner)
        routing_columns = [
            np.full(len(rows), source_id, np.int32),
            np.arange(len(rows), dtype=np.int32),
        ]
        return _pack_by_shard(
            [shards, *routing_columns, *[column[rows] for column in keys]],
            request_spans[0],
        )

    def build_responses(requests: pa.Table, table_shard: pa.Table) -> pa.Table:
        if not len(requests):
            return requests
        _, source_ids, key_ids, *keys = unpack(requests["payload"])
        records = [
            source_ids,
            key_ids,
            *lookup_fn(keys, unpack(table_shard["payload"])),
        ]
        source_order = _stable_argsort(source_ids)
        return _pack_by_shard(
            [column[source_order] for column in records], response_spans[0]
        )

    request_groups = _route_payloads(
        map_shards(source.rows, build_requests, PAYLOAD_SCHEMA), request_spans
    ).groupBy("shard")
    table_groups = request.table.rows.select("shard", "payload").groupBy("shard")
    return _route_payloads(
        request_groups.cogroup(table_groups).applyInArrow(
            build_responses, PAYLOAD_SCHEMA
        ),
        response_spans,
    )


def look_up(
    source: Shards,
    request: LookupRequest,
    result_fn: Callable[[int, Columns, Columns], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up each source shard's keys and stage the output of ``result_fn(shard_id, columns, values)``.

    The responses are also staged, so the request and response shuffles are never on disk at the same time.
    """
    responses = stage(_fetch_responses(source, request))
    key_fn = request.keys
    n_values = request.n_values
    partitioner = request.home
    n_shards = request.table.n

    def merge_responses(source_shard: pa.Table, shard_responses: pa.Table) -> pa.Table:
        columns = unpack(source_shard["payload"])
        key_ids = _partition_keys(key_fn(columns), n_shards, partitioner)[0]
        response_key_ids, *values = unpack(shard_responses["payload"])[1:] or np.zeros(
            (1 + n_values, 0), np.int32
        )
        indices = np.empty(len(response_key_ids), np.int64)
        indices[response_key_ids] = np.arange(len(response_key_ids))
        indices = indices[key_ids]
        values = [value[indices] for value in values]
        return result_fn(source_shard["shard"][0].as_py(), columns, values)

    source_groups = source.rows.select("shard", "payload").groupBy("shard")
    result = stage(
        source_groups.cogroup(responses.groupBy("shard")).applyInArrow(
            merge_responses, schema
        )
    )
    release(responses)
    return result
