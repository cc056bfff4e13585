"""Queries that run the operators on a data directory's ``documents`` and ``embeddings``, with production settings.

Large outputs, such as token ids and rewritten texts, are reported as digests. The SQL constants are DuckDB reference
queries that define the expected results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import (
    chunked_bpe,
    embedding_dedup,
    exact_dedup,
    katz,
    language_id,
    near_dedup,
    packing,
    repeated_spans,
    secret_scan,
)
from kerbline.llm.encoder import resolve_tokenizer_path
from kerbline.llm.tables import select_texts
from kerbline.llm.token_counts import count_tokens
from kerbline.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
SEQUENCE_TOKENS = 1024
END_ID = 2
N_FOLDS = 5
LANGUAGE_TEST_FOLD = 0
SCORING_TEST_FOLD = 1

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents WHERE doc_id IS NOT NULL
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def in_fold(fold: int) -> Column:
    """Check whether a document is in ``fold``, one of five deterministic folds. Rows with a null id are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def fit_language_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Train compression dictionaries on the documents outside the test fold."""
    return language_id.fit_dictionaries(docs.filter(~in_fold(LANGUAGE_TEST_FOLD)))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into pieces for sequence packing, each with its token ids and their CRC32 checksum."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the model's context window."""
    counts = count_tokens(
        documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model and a unigram baseline. One of five folds is held out from training."""
    docs = documents(spark, data_dir)
    held_out = in_fold(SCORING_TEST_FOLD)
    model = katz.fit_katz(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return katz.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (same label, cosine similarity >= 0.98) and the first vector in its group."""
    return embedding_dedup.find_near_duplicate_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per piece."""
    return packing.pack_pieces(
        build_training_pieces(documents(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalization."""
    return exact_dedup.find_exact_duplicates(documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's fixed-format secrets by kind, and list their spans and those of random-looking strings.

    A span covers the full match, so for an assignment it starts at the variable name.
    """
    docs = documents(spark, data_dir)
    matches = F.expr(
        "transform(spans, span -> struct(span.match_start AS start, span.rank, span.kind, span.end))"
    )
    spans = F.coalesce(F.sort_array(matches), F.array())

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    scanned = select_texts(docs).join(secret_scan.find_secrets(docs), "doc_id", "left")
    return scanned.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its near-duplicate group (Jaccard similarity >= 80% on four-word shingles)."""
    return near_dedup.find_near_duplicates(
        documents(spark, data_dir), near_dedup.SimilarityConfig(shingle_words=4)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its margin. One of five folds is held out from training."""
    docs = documents(spark, data_dir)
    predicted = language_id.identify_languages(docs, fit_language_dictionaries(docs))
    return predicted.select(
        "doc_id",
        in_fold(LANGUAGE_TEST_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 400 bytes that are repeated in the corpus, and summarize the result per document."""
    return repeated_spans.remove_repeated_spans(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = chunked_bpe.encode_documents(
        documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER), decode=True
    )
    return encoded.selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
