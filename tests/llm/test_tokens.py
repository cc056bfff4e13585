"""Tests that token counts, token IDs and decoded text match the reference tokenizer libraries."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers

from kerbline.llm import chunked_bpe
from kerbline.llm.arrays import split_batches_by_bytes
from kerbline.llm.encoder import load_encoder, resolve_tokenizer_path
from kerbline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from kerbline.llm.tables import broadcast_model, select_texts
from kerbline.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    drop_null_ids,
    generate_text,
    with_edge_case_rows,
)
from tests.support import values

PASSAGE = generate_text(0, 900)
ROWS = with_edge_case_rows(
    [
        generate_text(n, 40 * n)
        + apply_random_edits(PASSAGE, n, n % 3)
        + generate_text(-n - 5, 30)
        for n in range(1, 12)
    ]
)
FRAGMENTS = [
    *" \n\t'.,!-sStrelA1éİΣж́  ’　漢😀\x1c",
    "  ",
    "'ll",
    "<|endoftext|>",
    " word",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]
)
@settings(deadline=None, max_examples=120)
@given(texts=st.lists(st.none() | TEXTS, max_size=8), batch_bytes=st.integers(7, 400))
def test_token_ids_match_reference_for_any_batch_size(name, texts, batch_bytes):
    encoder = load_encoder(resolve_tokenizer_path(name))
    column = pa.array(texts, pa.string())
    expected = encoder.encode_whole([text or "" for text in texts])
    ids, offsets = encoder.encode(column, batch_bytes)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder.count(column, batch_bytes).tolist() == [
        len(token_ids) for token_ids in expected
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_alphabetic_character_encoding_matches_reference(name):
    encoder = load_encoder(resolve_tokenizer_path(name))
    texts = [f"{c} a{c} {c}a {c}{c} e{c}n" for c in map(chr, range(0x520))]
    assert encoder.encode(pa.array(texts))[0].tolist() == [
        token_id for ids in encoder.encode_whole(texts) for token_id in ids
    ]
    assert encoder.safe_places(np.frombuffer(b"one two, three", np.uint8)).sum() == 3


def test_does_not_split_at_spaces_when_tokens_can_span_them(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.normalizer = normalizers.Replace(Regex(r"(?<=\S) "), "")
    tokenizer.save(path := str(tmp_path / "joining.json"))
    assert (
        load_encoder(path).encode(pa.array([PASSAGE]), 64)[0].tolist()
        == tokenizer.encode(PASSAGE).ids
    )


def test_batches_are_balanced_by_bytes():
    batch = pa.record_batch({"text": ["x" * 99] * 10 + [None] + ["y" * 9] * 100})
    assert [
        len(part)
        for part in split_batches_by_bytes([batch, batch.slice(0, 0)], limit=1100)
    ] == [11, 100]


def test_count_tokens_keeps_all_rows_and_overwrites_conflicting_columns(spark):
    tokenizer = Tokenizer.from_file(path := resolve_tokenizer_path(WORD_TOKENIZER))
    actual = count_tokens(
        create_documents_df(spark, ROWS), path, batch_bytes=5000
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in ROWS
    ]
    assert [(row.doc_id, row.n_bytes, row.n_tokens) for row in actual] == expected
    assert count_tokens(create_documents_df(spark, []), path).isEmpty()


@pytest.mark.parametrize(
    ("name", "chunk_bytes"), [(WORD_TOKENIZER, 64), (BYTE_TOKENIZER, 256)]
)
def test_chunk_reuse_matches_reference_ids_and_text(spark, name, chunk_bytes):
    tokenizer = Tokenizer.from_file(path := resolve_tokenizer_path(name))
    rows = ROWS + [(1000 + n, " ".join(EDGE_CASE_TEXTS[2:8]) * 9) for n in range(2)]
    encoded_df = chunked_bpe.encode_documents(
        create_documents_df(spark, rows), path, chunk_bytes, decode=True
    )
    expected_ids = sorted(
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in drop_null_ids(rows)
    )
    expected_texts = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected_ids
    ]
    actual = values(encoded_df)
    assert [
        (doc_id, unpack_token_ids(ids)) for doc_id, ids, _ in actual
    ] == expected_ids
    assert (
        [(doc_id, text) for doc_id, _, text in actual]
        == expected_texts
        == values(chunked_bpe.decode_documents(encoded_df, path))
    )
    assert name == WORD_TOKENIZER or expected_texts == sorted(drop_null_ids(rows))


def test_shared_chunks_cover_most_of_a_repeated_passage(spark):
    encoder = load_encoder(resolve_tokenizer_path(WORD_TOKENIZER))
    texts_df = select_texts(create_documents_df(spark, ROWS[:6] + ROWS[-3:-2]))
    shared_ids_by_doc = dict(
        values(
            chunked_bpe.encode_shared_chunks(
                texts_df, broadcast_model(texts_df, encoder), 256
            ).selectExpr("doc_id", "shared.ids")
        )
    )
    assert set(shared_ids_by_doc) == {doc_id for doc_id, _ in ROWS[:6]}
    assert all(
        len(b"".join(ids)) / 2 > 0.6 * encoder.count(pa.array([PASSAGE]))[0]
        for ids in shared_ids_by_doc.values()
    )


def test_merge_reencodes_across_mismatched_chunk_core():
    encoder = load_encoder(resolve_tokenizer_path(BYTE_TOKENIZER))
    text = b"the understanding of many different things here"
    # This chunk core starts mid-token, so its leading IDs differ from the full-text encoding.
    misaligned_core = chunked_bpe.ChunkCore(
        np.array(encoder.encode_whole(["standing of many"])[0]), 17, 20, 1, 1
    )
    merged_ids = chunked_bpe.merge_chunk_encodings(
        encoder, text, 0, len(text), [misaligned_core]
    )
    assert merged_ids.tolist() == encoder.encode_whole([text.decode()])[0]


def test_encode_documents_handles_empty_input(spark):
    assert chunked_bpe.encode_documents(
        create_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
    ).isEmpty()
