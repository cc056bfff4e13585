"""Tests that packing places every token exactly once and that dominance reduction never adds a sequence."""

from __future__ import annotations

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm import packing
from kerbline.llm.encoder import resolve_tokenizer_path
from kerbline.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import (
    create_documents_df,
    drop_null_ids,
    generate_text,
    with_edge_case_rows,
)
from tests.support import values


@cache
def fewest_bins(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    options = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(option)))
        for option in options
        if min(option) >= 0
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(3, 20), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    histogram = Counter(lengths)
    n_fixed_bins = sum(
        copies for _, copies in packing.reduce_by_dominance(histogram, 24)
    )
    remaining_lengths, all_lengths = (
        tuple(sorted(items, reverse=True)) for items in (histogram.elements(), lengths)
    )
    assert n_fixed_bins + fewest_bins(remaining_lengths, 24) == fewest_bins(
        all_lengths, 24
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    patterns = packing.best_fit(Counter(lengths), 30)
    assert sorted(
        sum(Counter(members).elements()) for members, n in patterns for _ in range(n)
    ) == sorted(loads)


def test_dominance_reduction_uses_no_more_sequences_than_best_fit():
    histogram = {length: 10**9 for length in (4, 6, 7, 8, 9, 10, 11, 12, 13, 15)} | {
        5: 2 * 10**9
    }
    n_best_fit, n_planned = (
        sum(n for _, n in plan(histogram, 21))
        for plan in (packing.best_fit, packing.plan_sequences)
    )
    assert n_planned <= n_best_fit
    assert packing.find_dominant_fill([4, 4, 6, 7], 11) == [4, 7]
    assert packing.find_dominant_fill([4, 5, 6, 7], 11) is None
    with pytest.raises(ValueError, match="1 to 21"):
        packing.plan_sequences({22: 1}, 21)


def test_sequences_contain_all_document_tokens_without_gaps(spark):
    rows = with_edge_case_rows(
        [generate_text(n, n) for n in range(90)] + [" a" * 63, " a" * 64, " a" * 127]
    )
    capacity = 64
    tokenizer = Tokenizer.from_file(path := resolve_tokenizer_path(BYTE_TOKENIZER))
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(create_documents_df(spark, rows), path, capacity, 2),
        capacity,
    )
    sequences = {
        n: np.frombuffer(ids, "<u4")
        for n, ids in values(
            packing.assemble_sequences(packed_df), "sequence_id", "ids"
        )
    }

    expected = []
    for doc_id, text in drop_null_ids(rows):
        ids = [*tokenizer.encode(text).ids, 2]
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        expected += [
            (doc_id, n, max(end - capacity, 0), ids[max(end - capacity, 0) : end])
            for n, end in enumerate(ends)
        ]
    pieces = packed_df.collect()
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset :][: p.length].tolist(),
        )
        for p in pieces
    ]
    assert sorted(actual) == sorted(expected)
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)
    assert max(map(len, sequences.values())) == capacity
    assert len(sequences) <= sum(p.length for p in pieces) / capacity + 3


def test_packing_handles_empty_input(spark):
    pieces_df = packing.tokenize_and_split(
        create_documents_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), 8, 2
    )
    assert packing.pack_pieces(pieces_df, 8).isEmpty()
