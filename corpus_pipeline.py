"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input schema. Nulls in columns other than ``text`` and ``doc_id`` pass through, rows with a null
``doc_id`` are dropped by the first stage that requires one, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from kerbline.folders import create_scratch_folder, scratch_scope
from kerbline.llm import (
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    queries,
    secret_scan,
)
from kerbline.llm.tables import write_table
from kerbline.session import get_cluster_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including those with null text or no letters."""
    return language_id.drop_unidentified(docs, queries.fit_language_dictionaries(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the first document. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle overlap) and all with no words."""
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker. No documents are dropped."""
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk and its token IDs to a 1,024-token sequence. Empty text counts as one token."""
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing each stage's output in the checkpoint directory."""
    docs = queries.documents(spark, sf_dir)
    previous_folder = None
    for stage_name, stage_fn in STAGES:
        folder = create_scratch_folder(spark, stage_name)
        with scratch_scope():
            docs = write_table(stage_fn(spark, docs, sf_dir), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    with scratch_scope():
        packing.assemble_sequences(
            run(get_cluster_session(), args.data_dir)
        ).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
