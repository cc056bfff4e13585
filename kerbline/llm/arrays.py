"""Small helpers for the Arrow batches and NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work on about this much text at a time, which bounds their memory.
BATCH_BYTES = 6 << 20
_CACHE_BLOCK_ROWS = 1 << 14


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and the offsets between its values. Null is empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive ``offsets`` as binary values, without a copy."""
    edges = (offsets * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these ``lengths`` start when laid end to end, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of items of these ``lengths``: the item's number and the element's place in it."""
    item = np.repeat(np.arange(len(lengths)), lengths)
    return item, np.arange(len(item)) - lengths_to_offsets(lengths)[item]


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """The offsets between runs of rows that are equal in all ``columns``."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changes)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit ``values`` in ascending order, and where each came from.

    Sorting the high bits with each place packed below them is several times faster than an argsort.
    """
    places = (1 << len(values).bit_length()) - 1
    packed = values << np.uint64(64 - int(values.max(initial=1)).bit_length())
    packed &= ~np.uint64(places)
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = packed.view(np.int64) & places
    ascending = values[order]
    if (ascending[1:] < ascending[:-1]).any():
        by_low_bits = np.argsort(ascending, kind="stable")
        return ascending[by_low_bits], order[by_low_bits]
    return ascending, order


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rank of each of ``values`` among the distinct ones; those in ascending order; and a place of each."""
    ascending, order = sort_with_indices(values)
    is_new = np.ones(len(values), bool)
    ranks = np.empty(len(values), np.int32)
    is_new[1:] = ascending[1:] != ascending[:-1]
    ranks[order] = is_new.cumsum(dtype=np.int32) - 1
    firsts = np.flatnonzero(is_new)
    return ranks, ascending[firsts], order[firsts]


def row_ranks(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each row of non-negative ``columns`` among the distinct rows, and a place of each of those.

    A row's bits are cut into as few digits as leave room for its place below them, and sorted last digit first.
    """
    n_rows = len(columns[0])
    place_bits = n_rows.bit_length()
    digits = []
    used = 64
    for column in reversed(columns):
        width = int(column.max(initial=0)).bit_length()
        done = 0
        while done < width:
            if used == 64:
                digits.append(np.zeros(n_rows, np.uint64))
                used = place_bits
            bits = (column >> done if done else column).astype(np.uint64)
            bits <<= np.uint64(used)
            digits[-1] |= bits
            taken = min(width - done, 64 - used)
            used, done = used + taken, done + taken
    places, order, ascending = np.arange(n_rows), None, []
    for digit in digits:
        packed = digit if order is None else digit.take(order)
        packed |= places.view(np.uint64)
        packed.sort()
        moves = packed.view(np.int64) & (1 << place_bits) - 1
        packed >>= np.uint64(place_bits)
        order = moves if order is None else order.take(moves)
        ascending = [*[lower.take(moves) for lower in ascending], packed]
    order = places if order is None else order
    is_new = places == 0
    ranks = np.empty(n_rows, np.int32)
    for digit in ascending:
        is_new[1:] |= digit[1:] != digit[:-1]
    ranks[order] = is_new.cumsum(dtype=np.int32) - 1
    return ranks, order.compress(is_new)


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some integer ``columns``. The constants are those of SplitMix64."""
    state = np.full(len(columns[0]), 0x9E3779B97F4A7C15, np.uint64)
    for start in range(0, len(state), _CACHE_BLOCK_ROWS):
        some = state[start : start + _CACHE_BLOCK_ROWS]
        for column in columns:
            some += column[start : start + _CACHE_BLOCK_ROWS].astype(
                np.uint64, copy=False
            )
            for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
                some *= np.uint64(factor)
                some ^= some >> np.uint64(31)
    return state


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, as a signed integer."""
    whole = data.tobytes()
    digest = xxhash.xxh3_64_intdigest
    hashes = [
        digest(whole[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """The 32-bit Karp-Rabin hash of the ``width`` bytes at each place where that many remain.

    ``width`` is a power of two, so the hashes come from doubling shorter ones. Their high bits are the well-mixed ones.
    """
    base, covered = 0x9E3779B1, 1
    hashes = (data + np.uint32(1)) * np.uint32(base)
    while covered < width:
        hashes = (
            hashes[:-covered] * np.uint32(pow(base, covered, 1 << 32))
            + hashes[covered:]
        )
        covered *= 2
    return hashes


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n_nodes``, the least node that the edges from ``left`` to ``right`` connect it with."""
    label = np.arange(n_nodes)
    while len(left):
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := label[label], label):
            label = jumped
        apart = label[left] != label[right]
        left = label[left[apart]]
        right = label[right[apart]]
    return label


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, cut at ASCII white space with A to Z lower-cased, and the offsets between texts."""
    spaced = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " ", null_handling="replace"
    )
    data, offsets = flatten_bytes(spaced)
    solid = (data != 32) & (data - np.uint8(9) > 4)
    edges = np.flatnonzero(np.diff(solid, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    # A word of up to 16 bytes is given by its length and its first and last eight, which are read as numbers.
    eights = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = hash_rows(
        lengths, eights[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
    )
    longer = np.flatnonzero(lengths > 8)
    hashes[longer] = hash_rows(hashes[longer], eights[ends[longer] - 8])
    longest = longer[lengths[longer] > 16]
    hashes[longest] = hash_spans(data, starts[longest], ends[longest]).view(np.uint64)
    return hashes, np.searchsorted(starts, offsets)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` between rows into even parts with about ``limit`` bytes in ``column`` at most."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        )
        targets = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)
        for start, end in pairwise(np.unique(np.searchsorted(offsets, targets))):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut ``batches`` that are sorted by ``key`` so that no group is torn. Callers bound the size of a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        last_group = find_run_boundaries(batch[key].to_numpy())[-2]
        if last_group or (held and held[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)
