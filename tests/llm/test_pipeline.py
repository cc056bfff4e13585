from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from kerbline.llm import queries
from kerbline.llm.tables import stage
from tests.llm.corpus import create_documents_df, apply_random_edits
from tests.support import values


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    sample_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    rows_by_prefix = {
        row["text"][:40]: row
        for row in sample_rows
        if len(set(row["text"].split())) > 300
    }
    clean_rows = list(rows_by_prefix.values())[:80]
    first, second, third = (row["text"] for row in clean_rows[:3])
    # The password is a dummy test value.
    texts = [first, second, f"{third} password=not-a-real-one"] + [
        row["text"] for row in clean_rows[3:]
    ]
    injected_texts = [
        None,
        "",
        "1234 5678",
        first.replace(" ", "  "),
        apply_random_edits(second, 1, 2),
    ]
    rows = [*enumerate(texts + injected_texts), (3, texts[3]), (None, first)]
    docs_df = create_documents_df(
        spark, rows, lang=[row["lang"] for row in clean_rows] + [None] * 7
    )

    ids_by_stage = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        result_df = stage(stage_fn(spark, docs_df, sample_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, ids_by_stage[name] = result_df, values(
            result_df.filter("doc_id >= 80 OR doc_id = 3"), "doc_id"
        )
    assert ids_by_stage == {
        "language_id": [3, 3, 83, 84],
        "exact_dedup": [3, 84],
        "near_dedup": [3],
        "secret_scan": [3],
    }
    assert values(docs_df.filter("doc_id = 2"), "text")[0].endswith(
        " password=[REDACTED]"
    )
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir)
    assert (
        values(pieces_df.filter("piece = 0"), "doc_id") == values(docs_df, "doc_id")
        and docs_df.count() >= 76
    )
    assert pieces_df.filter("length(ids) <> 4 * length").isEmpty()


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_output(
    spark, sample_dir, tmp_path
):
    pq.write_table(
        pa.Table.from_batches([], pq.read_schema(f"{sample_dir}/documents.parquet")),
        tmp_path / "documents.parquet",
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_entries = set(os.listdir(checkpoint_dir))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert [
        name.split("-")[0]
        for name in set(os.listdir(checkpoint_dir)) - existing_entries
    ] == ["packing"]
    assert queries.token_counts(spark, str(tmp_path)).isEmpty()
