"""Tests that every query returns a well-defined row per document, even when all texts are null or empty."""

from __future__ import annotations

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline.llm import queries
from tests.llm.corpus import create_documents_df
from tests.support import values

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
EXPECTED_BLANK_ROWS = {
    "token_counts": {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    "language_model_scores": {"n_tokens": 1, "n_known": 1},
    "packed_sequences": {
        "piece": 0,
        "length": 1,
        "ids_crc32": zlib.crc32(b"\2\0\0\0"),
        "sequence_id": 0,
    },
    "exact_copies": {"keep_id": 0, "group_size": 4, "text_sha256": EMPTY_SHA256},
    "secret_spans": {"n_hex": 0, "base_sha256": EMPTY_SHA256, "spans": ""},
    "near_copies": {"n_shingles": 0, "kept": True},
    "languages": {"lang_pred": "und", "score": 0.0},
    "repeated_passages": {"n_removed": 0, "n_spans": 0, "kept_sha256": EMPTY_SHA256},
    "bpe_round_trip": {
        "n_tokens": 0,
        "ids_sha256": EMPTY_SHA256,
        "decoded_sha256": EMPTY_SHA256,
    },
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since planning dominates the runtime of small queries."""
    data_dir = tmp_path_factory.mktemp("blank")
    blank_df = create_documents_df(
        spark, list(enumerate([None, "", None, ""])), lang=["en", "en", None, None]
    )
    blank_df.write.parquet(str(data_dir / "documents.parquet"))

    def run_query(name: str) -> list[tuple]:
        return values(
            getattr(queries, name)(spark, str(data_dir)),
            "doc_id",
            *EXPECTED_BLANK_ROWS[name],
        )

    with ThreadPoolExecutor(3) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_BLANK_ROWS}


@pytest.mark.parametrize("name", EXPECTED_BLANK_ROWS)
def test_query_handles_null_and_empty_texts(results, name):
    assert results[name].result() == [
        (doc_id, *EXPECTED_BLANK_ROWS[name].values()) for doc_id in range(4)
    ]
