"""Test the sharded Katz backoff model against a reference implementation that stores n-grams in dictionaries."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import katz, queries, shards
from kerbline.llm.arrays import row_ranks
from tests.llm.corpus import (
    create_documents_df,
    drop_null_ids,
    generate_text,
    with_edge_case_rows,
)
from tests.support import collect_stage_metrics, values

END, UNKNOWN = b"<end mark>", b"<unknown word>"
TRAINING_ROWS = with_edge_case_rows(
    [generate_text(n % 40, 150, "abcé") for n in range(50)] + ["always the same"] * 9
)
TRAINING_ROWS = [row for row in TRAINING_ROWS if len(row[1] or "") < 100_000]
SCORING_ROWS = with_edge_case_rows(
    [generate_text(n, 80, "abcdé") for n in range(35, 45)]
    + ["always the other", "ALWAYS the same"]
)


def tokens(text: str) -> list[bytes]:
    return [END, *text.encode().lower().split(), END]


class ReferenceKatzModel:
    def __init__(self, texts: list[str], order: int, singleton_order: int) -> None:
        self.order = order
        self.following = defaultdict(Counter)
        for words in map(tokens, texts):
            for i in range(1, len(words)):
                for start in range(max(0, i - order + 1), i + 1):
                    self.following[tuple(words[start:i])][words[i]] += 1
        self.shares = []
        for context_len in range(order):
            count_of_counts = Counter(
                n
                for context, counts in self.following.items()
                if len(context) == context_len
                for n in counts.values()
            )
            self.shares.append(
                katz.good_turing_discounts(
                    [count_of_counts[n] for n in range(7)],
                    1 if context_len < singleton_order else 2,
                )
            )
        self.listed, self.weight = cache(self.listed), cache(self.weight)

    def listed(self, context: tuple) -> dict[bytes, float]:
        counts = self.following[context]
        discounted_counts = {
            word: n * self.shares[len(context)][min(n, 6)] for word, n in counts.items()
        }
        total = counts.total() + (sum(discounted_counts.values()) == counts.total())
        return {word: n / total for word, n in discounted_counts.items() if n}

    def weight(self, context: tuple) -> float:
        discounted_probs = self.listed(context)
        return (1 - sum(discounted_probs.values())) / (
            1
            - sum(
                self.chance(word, context[1:]) for word in discounted_probs if context
            )
        )

    def chance(self, word: bytes, context: tuple) -> float:
        return self.listed(context).get(word) or self.weight(context) * (
            self.chance(word, context[1:]) if context else 1
        )

    def row(self, text: str) -> tuple:
        words = tokens(text)
        unigram_counts = self.following[()]
        smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        probs = [
            self.chance(words[i], tuple(words[max(0, i - self.order + 1) : i]))
            for i in range(1, len(words))
        ]
        base_score = sum(
            math.log10((unigram_counts[word] + 0.5) / smoothed_total)
            for word in words[1:]
        )
        return (
            len(probs),
            sum(word in unigram_counts for word in words[1:]),
            base_score,
            sum(map(math.log10, probs)),
        )


def test_probabilities_sum_to_one_for_any_context():
    model = ReferenceKatzModel([text for _, text in drop_null_ids(TRAINING_ROWS)], 3, 2)
    for context in [
        (),
        (END,),
        (b"a",),
        (b"a", b"b"),
        (b"always", b"the"),
        (b"ha", b"ha"),
        (UNKNOWN, b"c"),
    ]:
        assert sum(
            model.chance(word, context) for word in [*model.following[()], UNKNOWN]
        ) == pytest.approx(1)


def test_good_turing_total_discount_equals_singleton_mass():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 33]
    discounts = katz.good_turing_discounts(count_of_counts, 1)
    assert sum(
        count * n * (1 - discounts[count]) for count, n in enumerate(count_of_counts)
    ) == pytest.approx(1000)
    assert katz.good_turing_discounts([0] * 7, 2) == [
        0,
        0,
        0.75,
        1 - 0.5 / 3,
        0.875,
        0.9,
        1,
    ]


@pytest.mark.parametrize(
    ("order", "singleton_order", "fan_out"), [(3, 2, 2), (4, 4, 512)]
)
def test_scores_match_reference_model(
    spark, monkeypatch, tmp_path, order, singleton_order, fan_out
):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    katz.fit_katz(
        create_documents_df(spark, TRAINING_ROWS),
        order,
        singleton_order,
        shard_records=2500,
    ).save(str(tmp_path))
    actual = values(
        katz.score_documents(
            create_documents_df(spark, SCORING_ROWS),
            katz.KatzModel.load(spark, str(tmp_path)),
        )
    )
    reference = ReferenceKatzModel(
        [text for _, text in drop_null_ids(TRAINING_ROWS)], order, singleton_order
    )
    assert actual == [
        pytest.approx((doc_id, *reference.row(text)))
        for doc_id, text in sorted(drop_null_ids(SCORING_ROWS))
    ]


def test_scoring_query_uses_singleton_trigrams(spark, tmp_path):
    docs_df = create_documents_df(spark, TRAINING_ROWS)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    train_split = (
        docs_df.where(~queries.in_fold(queries.SCORING_TEST_FOLD))
        .select("doc_id", "text")
        .collect()
    )
    reference = ReferenceKatzModel(
        [text for _, text in drop_null_ids(train_split)], 3, 3
    )
    scores_df = queries.language_model_scores(spark, str(tmp_path))
    actual = values(scores_df, "doc_id", "n_tokens", "n_known", "base_score", "score")
    assert actual == [
        pytest.approx((doc_id, *reference.row(text)))
        for doc_id, text in sorted(drop_null_ids(TRAINING_ROWS))
    ]


def test_backoff_weights_normalise_every_context_and_held_out_scores_beat_baseline(
    spark, sample_dir
):
    docs_df = queries.documents(spark, sample_dir)
    is_held_out = queries.in_fold(queries.SCORING_TEST_FOLD)
    model = katz.fit_katz(docs_df.where(~is_held_out), order=2)
    unigrams = (
        model.ngrams(1).selectExpr("words[0] AS word", "*").toPandas().set_index("word")
    )
    bigrams = (
        model.ngrams(2)
        .selectExpr("words[0] AS context", "words[1] AS word", "kept")
        .toPandas()
    )
    context_sums = (
        bigrams.assign(alone=bigrams.word.map(unigrams.kept / model.unigram_total))
        .groupby("context")
        .sum()
    )
    totals = context_sums.kept / (
        unigrams["count"] + unigrams.spare
    ) + 10 ** unigrams.log10_backoff.astype(float) * (1 - context_sums.alone)
    assert np.allclose(totals, 1, rtol=0, atol=1e-6) and len(totals) == model.n_words
    assert unigrams.kept.sum() + model.unknown_count == pytest.approx(
        model.unigram_total
    )
    assert (
        katz.score_documents(docs_df.where(is_held_out), model)
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.9
    )


def test_training_and_scoring_shuffle_few_bytes_per_token(spark):
    word_ids = np.random.default_rng(0).zipf(1.1, (400, 500)) % 20_000
    docs_df = create_documents_df(
        spark, [(n, " ".join(map(str, text))) for n, text in enumerate(word_ids)]
    )
    stages = collect_stage_metrics(
        spark, lambda: katz.score_documents(docs_df, katz.fit_katz(docs_df))
    )
    assert sum(stage.shuffleWriteBytes() for stage in stages) / word_ids.size < 36


def test_skewed_context_is_distributed_across_shards(spark):
    rows = [
        (n, " ".join(f"of the w{(n * 50 + i) % 2500}" for i in range(50)))
        for n in range(60)
    ]
    model = katz.fit_katz(create_documents_df(spark, rows), shard_records=1000)
    for table in model.tables:
        shard_sizes = [
            len(shards.unpack(pa.array([payload]))[-1])
            for payload in values(table.rows, "payload")
        ]
        assert sum(shard_sizes) > 5000 and max(shard_sizes) < 1500
    scoring_rows = [*rows[:3], (99, "of the of the new w7 the w8")]
    reference = ReferenceKatzModel([text for _, text in rows], 3, 3)
    actual = values(
        katz.score_documents(create_documents_df(spark, scoring_rows), model)
    )
    assert actual == [
        pytest.approx((doc_id, *reference.row(text))) for doc_id, text in scoring_rows
    ]


def test_unigram_model_matches_reference(spark):
    model = katz.fit_katz(create_documents_df(spark, [(1, "a b a")]), order=1)
    reference = ReferenceKatzModel(["a b a"], 1, 1)
    actual = values(
        katz.score_documents(create_documents_df(spark, [(7, "a c")]), model)
    )
    assert actual == [pytest.approx((7, *reference.row("a c")))]


def test_handles_empty_training_set(spark):
    model = katz.fit_katz(create_documents_df(spark, []), order=2)
    assert values(
        katz.score_documents(create_documents_df(spark, [(7, "two words")]), model)
    ) == [(7, 3, 0, 0.0, 0.0)]
    assert katz.score_documents(create_documents_df(spark, []), model).isEmpty()


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=3))
def test_packing_columns_is_lossless(columns):
    columns = [*columns, sorted(columns[0])]
    payload = shards.pack([np.array(column, np.int64) for column in columns])
    assert [column.tolist() for column in shards.unpack(pa.array([payload] * 2))] == [
        column * 2 for column in columns
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**63 - 1)] * 3)))
def test_row_ranks_are_lexicographic_for_any_bit_width(rows):
    ranks, indices = row_ranks(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert [rows[i] for i in indices] == sorted(set(rows))
    assert [rows[i] for i in indices[ranks]] == rows
