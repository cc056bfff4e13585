"""Pack documents into fixed-capacity training sequences, with few splits and little padding.

Pieces of equal length are interchangeable, so the packing is planned on a length histogram, which has at most
``capacity`` entries regardless of corpus size. Spark then ranks the pieces of each length and assigns them to the
planned slots. The result is a single global packing rather than one per partition.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import to_binary_array, split_batches_by_bytes, expand_lengths
from kerbline.llm.encoder import load_encoder
from kerbline.llm.tables import broadcast_model, stage, select_texts
from kerbline.plans.skew import fan_out

# The piece count by length for one sequence, and the number of sequences that use this pattern.
PackingPattern = tuple[Mapping[int, int], int]

# Dominance checks consider a piece and up to three others, so more copies of a length cannot affect the result.
_RELEVANT_COPIES = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into ``capacity``-sized pieces; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). An empty text produces a single piece containing ``end_id``.
    """
    encoder = broadcast_model(docs, load_encoder(tokenizer_path))

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            lengths = np.diff(offsets) + 1
            n_pieces = -(-lengths // capacity)
            row, piece = expand_lengths(n_pieces)
            end = lengths[row] - (n_pieces[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], end_id),
                        np.r_[0, offsets[row] + row + end],
                    ),
                }
            )

    return select_texts(docs).mapInArrow(
        encode_pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


def find_dominant_fill(candidates: list[int], free_space: int) -> list[int] | None:
    """Return a dominant set of lengths to fill ``free_space`` from the ascending ``candidates``, or None.

    A set dominates another if the other can be partitioned into subsets that each fit in place of one of its members.
    A set that dominates all others is part of some optimal packing (Martello and Toth, "Lower bounds and reduction
    procedures for the bin packing problem", 1990).
    """
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[0] + candidates[1] > free_space
    ):
        return candidates[-1:]
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None
    partner_indices = (
        bisect_right(candidates, free_space - length) - 1 for length in candidates
    )
    pairs = [
        (candidates[i], candidates[j]) for i, j in enumerate(partner_indices) if j > i
    ]
    if max(map(sum, pairs)) <= candidates[-1]:
        return candidates[-1:]
    return list(pairs[-1]) if pairs[-1][1] == candidates[-1] else None


def reduce_by_dominance(stock: Counter[int], capacity: int) -> list[PackingPattern]:
    """Extract dominant patterns of up to three pieces until none remain, decrementing ``stock`` in place."""
    lengths = sorted(
        length
        for length, count in stock.items()
        for _ in range(min(count, _RELEVANT_COPIES))
    )
    patterns: list[PackingPattern] = []
    prev_pattern_count = -1
    while prev_pattern_count < len(patterns):
        prev_pattern_count = len(patterns)
        for length in sorted(stock, reverse=True):
            while stock[length]:
                candidates = lengths[: bisect_right(lengths, capacity - length)]
                if 2 * length <= capacity:
                    del candidates[bisect_left(candidates, length)]
                fill_lengths = find_dominant_fill(candidates, capacity - length)
                if fill_lengths is None:
                    break
                members = Counter([length, *fill_lengths])
                # Removing pieces only eliminates alternatives, so the set stays dominant while it can be formed.
                n_sequences = min(
                    stock[member] // per_sequence
                    for member, per_sequence in members.items()
                )
                patterns.append((members, n_sequences))
                for member, per_sequence in members.items():
                    stock[member] -= n_sequences * per_sequence
                    remaining = [member] * min(stock[member], _RELEVANT_COPIES)
                    lengths[
                        bisect_left(lengths, member) : bisect_right(lengths, member)
                    ] = remaining
    return patterns


def best_fit(stock: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, processing sequences with the same pattern as a group."""
    groups: list[tuple[int, int, tuple]] = [(capacity, sum(stock.values()), ())]
    for length in sorted(stock, reverse=True):
        remaining = stock[length]
        while remaining:
            free_space, n_sequences, members = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    n_filled,
                    (*members, (length, per_sequence)),
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (free_space, n_sequences - n_filled, members))
    return [
        (dict(members), n_sequences) for _, n_sequences, members in groups if members
    ]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the pieces in ``histogram``, which maps length to count."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    stock = Counter(histogram)
    dominant_patterns = reduce_by_dominance(stock, capacity)
    return dominant_patterns + best_fit(stock, capacity)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with the rank range of its pieces and the position of the first."""
    slots, assigned, sequence_id = [], Counter(), 0
    for members, n_sequences in patterns:
        offset = 0
        for length, count in members.items():
            slots.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + count * n_sequences,
                    count,
                    sequence_id,
                    offset,
                )
            )
            assigned[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to ``pieces``, which have ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are assigned in a deterministic pseudo-random order. Other columns are preserved.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"), codec="zstd")
    # Most pieces may be full-length, so rank each length in salted buckets to avoid skew.
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4 * fan_out(pieces)))
    salted = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    histogram = dict(pieces.groupBy("length").count().collect())
    # Safe to broadcast: the plan has only a few patterns per length, regardless of the number of pieces.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(histogram, capacity))
        )
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    buckets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    return (
        salted.join(buckets, ["length", "salt"])
        .withColumn("rank", F.col("before") + rank_in_bucket)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return ``sequence_id``, ``doc_ids`` and concatenated ``ids`` per sequence (at most ``capacity`` pieces each)."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "aggregate(pieces.ids, X'', (head, ids) -> head || ids) AS ids",
        )
    )
