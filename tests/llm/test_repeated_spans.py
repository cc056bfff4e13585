"""Tests for repeated span removal against a brute-force sliding-window count."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.arrays import flatten_bytes
from kerbline.llm.prefix_free import sort_suffixes
from kerbline.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    Documents,
    create_documents_df,
    apply_random_edits,
    drop_null_ids,
    generate_text,
    with_edge_case_rows,
)
from tests.support import values

PASSAGE = generate_text(0, 300)
OTHER = generate_text(1, 400, "abcdefg")
ROWS = with_edge_case_rows(
    [
        *(
            generate_text(n + 10, n)
            + apply_random_edits(PASSAGE, n, n % 4)[7 * n :]
            + generate_text(n + 90, 50 - n)
            for n in range(50)
        ),
        *[
            OTHER[:400],
            f"<{OTHER[:400]}>",
            OTHER[500:899],
            f"<{OTHER[500:899]}>",
            OTHER[1000:1200],
            OTHER[1200:1400],
        ],
        *[
            f"[{OTHER[1000:1400]}]",
            generate_text(2, 100) + "|" + generate_text(2, 100),
            "z" * 400,
            "y" * 401,
            "漢字" * 90,
        ],
        generate_text(3, 3000, "ab"),
        generate_text(-1, 60_000)[90_000:240_000] + "xy" * 70_000,
    ]
)


def brute_force_repeated_spans(rows: Documents, window: int) -> list[tuple]:
    texts = [(doc_id, text.encode()) for doc_id, text in drop_null_ids(rows)]
    counts = Counter(
        hash(text[start : start + window])
        for _, text in texts
        for start in range(len(text) - window + 1)
    )
    expected = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                removal_mask[start : start + window] = b"x" * window
        spans = [list(match.span()) for match in re.finditer(b"x+", removal_mask)]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sorted(expected)


@pytest.mark.parametrize(("window", "max_bucket"), [(400, 4096), (400, 3), (17, 8)])
def test_removed_spans_match_brute_force(spark, window, max_bucket):
    result_df = remove_repeated_spans(
        create_documents_df(spark, ROWS), window, max_bucket
    )
    actual_df = result_df.selectExpr(
        "doc_id",
        "n_bytes",
        "transform(removed, span -> array(span.start, span.end))",
        "kept",
    )
    assert values(actual_df) == brute_force_repeated_spans(ROWS, window)


def test_handles_empty_input_and_rejects_short_window(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 16"):
        remove_repeated_spans(create_documents_df(spark, []), window=15)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "b", "\0", "ab" * 20, PASSAGE[:90], OTHER[:70]]),
            min_size=1,
        ),
        min_size=1,
    ),
    st.sampled_from([3, 40, 10_000]),
)
def test_prefix_free_parsing_sorts_suffixes(parts, depth):
    data, offsets = flatten_bytes(pa.array(["".join(part) for part in parts]))
    suffix_array = sort_suffixes(data, offsets, np.arange(len(data)), depth)
    ends = offsets[np.searchsorted(offsets, suffix_array, side="right")]
    suffixes = [
        data[start:end][:depth].tobytes() for start, end in zip(suffix_array, ends)
    ]
    assert suffixes == sorted(suffixes) and len(set(suffix_array)) == len(data)
