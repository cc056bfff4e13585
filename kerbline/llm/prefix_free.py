"""Suffix sorting for highly repetitive strings using prefix-free parsing (Boucher et al., 2019).

A rolling hash selects trigger strings, and a phrase runs from one trigger to the end of the next. Repetitive text has
a small phrase dictionary and a short parse. Phrase suffixes that end in a trigger form a prefix-free set, so text
suffixes can be ordered by their phrase suffix, with ties broken by the rest of the parse.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from kerbline.llm.arrays import (
    to_binary_array,
    dense_ranks,
    expand_lengths,
    flatten_bytes,
    lengths_to_offsets,
    rolling_hash,
    sort_with_indices,
)

_TRIGGER_BYTES = 4
_MEAN_PHRASE_BYTES = 24


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    """Compute the one-based inverse suffix array of the strings delimited by ``offsets``, using prefix doubling.

    Equal suffixes have equal ranks. Suffixes that share their first ``depth`` symbols may also tie.
    """
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))
    ranks = symbols.astype(np.uint64) + 1
    prefix_length = 1
    n_ranks = 0
    while True:
        max_rank = ranks.max()
        finished = prefix_length >= min(depth, suffix_lengths.max())
        if finished or max_rank >= (1 << 32) - 1:
            dense, distinct, _ = dense_ranks(ranks)
            if finished or len(distinct) == n_ranks:
                return dense + 1
            ranks = dense.astype(np.uint64) + 1
            max_rank = len(distinct)
            n_ranks = len(distinct)
        next_ranks = np.where(
            suffix_lengths > prefix_length, np.roll(ranks, -prefix_length), np.uint64(0)
        )
        ranks = ranks * np.uint64(max_rank + 1) + next_ranks
        prefix_length = 2 * prefix_length


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort ``suffixes`` of the non-empty strings delimited by ``offsets`` by their first ``depth`` bytes."""
    triggers = np.flatnonzero(
        rolling_hash(data, _TRIGGER_BYTES) < (1 << 32) // _MEAN_PHRASE_BYTES
    )
    is_start = np.zeros(len(data), bool)
    is_start[
        triggers[
            triggers + _TRIGGER_BYTES
            <= offsets[np.searchsorted(offsets, triggers, side="right")]
        ]
    ] = True
    is_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_start)
    parse_offsets = np.searchsorted(starts, offsets)
    ends = np.roll(starts, -1) + _TRIGGER_BYTES
    ends[parse_offsets[1:] - 1] = offsets[1:]

    phrase, position = expand_lengths(ends - starts)
    phrases = pc.dictionary_encode(
        to_binary_array(
            data[starts[phrase] + position], lengths_to_offsets(ends - starts)
        )
    )
    dictionary = phrases.dictionary
    parse = phrases.indices.to_numpy()
    tail_rank = np.roll(
        suffix_ranks(pc.rank(dictionary).to_numpy()[parse], parse_offsets, depth), -1
    )
    tail_rank[parse_offsets[1:] - 1] = 0

    # Only phrases in which a requested suffix starts need their own suffixes sorted.
    parse_idx = is_start.cumsum()[suffixes] - 1
    is_needed = np.bincount(parse[parse_idx], minlength=len(dictionary)) > 0
    dict_bytes, dict_offsets = flatten_bytes(dictionary.filter(is_needed))
    dict_positions = (
        dict_offsets[(is_needed.cumsum() - 1)[parse[parse_idx]]]
        + suffixes
        - starts[parse_idx]
    )
    head_rank = suffix_ranks(dict_bytes, dict_offsets, depth)[dict_positions]
    sort_keys = head_rank.astype(np.int64) * (len(parse) + 1) + tail_rank[parse_idx]
    return suffixes[sort_with_indices(sort_keys.view(np.uint64))[1]]
