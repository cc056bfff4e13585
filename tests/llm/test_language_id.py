from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbline.llm import language_id, queries
from tests.llm.corpus import create_documents_df, generate_text, with_edge_case_rows
from tests.support import assert_tables_equal, values

DICTIONARIES = {
    "aa": generate_text(1, 4000, "aeklm").encode(),
    "oo": generate_text(2, 4000, "oustr").encode(),
}


def test_held_out_documents_are_identified_and_kept(spark, sample_dir):
    predictions_df = (
        queries.languages(spark, sample_dir)
        .join(queries.documents(spark, sample_dir), "doc_id")
        .filter("held_out")
    )
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang_pred = lang))", "avg(int(rejected))"
    ).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.03


def test_rejects_edge_case_texts_and_low_margin_predictions(spark):
    texts = [
        generate_text(3, 20, "aeklm"),
        generate_text(4, 9000, "oustr"),
        "12 + 34 = 46",
        "漢字のテキスト" * 9,
    ]
    docs_df = create_documents_df(spark, rows := with_edge_case_rows(texts))
    predictions_df = language_id.identify_languages(docs_df, DICTIONARIES)
    results_by_text = {
        row.text: (row.lang_pred, row.rejected)
        for row in predictions_df.filter("score BETWEEN 0 AND 1").collect()
    }
    assert len(results_by_text) == len(set(rows))
    assert [results_by_text[text] for text in texts] == [
        ("aa", False),
        ("oo", False),
        ("und", True),
        ("aa", True),
    ]
    assert results_by_text[None] == results_by_text[""] == ("und", True)
    expected_df = create_documents_df(
        spark, [row for row in rows if not results_by_text[row[1]][1]]
    )
    assert_tables_equal(
        language_id.drop_unidentified(docs_df, DICTIONARIES), expected_df
    )


def test_fit_limits_model_size_and_uses_only_labelled_texts(spark):
    rows = [(n, generate_text(n, 100)) for n in range(300)] + [(300, None)]
    docs_df = create_documents_df(
        spark, rows, lang=["big"] * 290 + ["small"] * 2 + [None] * 8 + ["textless"]
    )
    dictionaries = language_id.fit_dictionaries(
        docs_df, sample_docs=20, dictionary_chars=600
    )
    assert {lang: len(content.decode()) for lang, content in dictionaries.items()} == {
        "big": 600 + 19,
        "small": 600 + 1,
    }
    with pytest.raises(ValueError, match="more than 1 languages"):
        language_id.fit_dictionaries(docs_df, max_languages=1)


def test_handles_empty_training_set(spark):
    assert (
        language_id.fit_dictionaries(
            create_documents_df(spark, []).withColumn("lang", F.lit("en"))
        )
        == {}
    )
    assert values(
        language_id.identify_languages(create_documents_df(spark, [(1, "text")]), {}),
        "lang_pred",
    ) == ["und"]
