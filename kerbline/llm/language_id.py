"""Compression-based language identification.

Each language gets a Zstandard raw-content dictionary, which is simply a sample of its text. A text compresses best with
the dictionary of its own language. If the runner-up does nearly as well, the prediction is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.tables import broadcast_model, unique_column_name

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# A long text would match itself more than the dictionary, so it is compressed in windows and the sizes are summed.
_WINDOW_BYTES = 4096
# Minimum match lengths. Long matches are the most informative; shorter ones are added until the margin is decisive.
_MATCH_BYTES = (6, 5, 4)
_DECISIVE_MARGIN_BYTES = 24
# The compressor finds no matches in the last few bytes and skips blocks that barely shrink. Padding prevents both.
_PADDING = b" " + bytes(63)
_LETTER = regex.compile(r"\p{L}")


def fit_dictionaries(
    labelled_df: DataFrame,
    sample_docs: int = 1000,
    dictionary_chars: int = 100_000,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from the rows with a language and non-empty text.

    Each concatenates excerpts of at most ``sample_docs`` documents, targeting ``dictionary_chars`` in total, so common
    and rare languages get the same size budget. Documents and excerpts are both selected by hash. Raises ValueError
    if there are more than ``max_languages`` languages.
    """
    valid_df = labelled_df.filter("lang IS NOT NULL AND text <> ''").select(
        "doc_id", "lang", "text"
    )
    counts = valid_df.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    if not counts:
        return {}
    n_docs = F.create_map([F.lit(value) for row in counts for value in row])[
        F.col("lang")
    ]
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    excerpt_chars = F.ceil(dictionary_chars / F.least(n_docs, F.lit(sample_docs))).cast(
        "int"
    )
    start = (
        F.pmod(F.hash("doc_id"), F.greatest(F.length("text") - excerpt_chars, F.lit(1)))
        + 1
    )
    # Pre-sample twice the target size per language during the scan, so few rows are ranked even for large languages.
    sample_df = (
        valid_df.filter(sample_key * n_docs < 2 * sample_docs)
        .select(
            "lang",
            sample_key.alias("draw"),
            F.substring("text", start, excerpt_chars).cast("binary").alias("excerpt"),
        )
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt")),
        )
        .filter(F.col("rank") <= sample_docs)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "excerpt")))["excerpt"])
    )
    return {lang: b" ".join(excerpts) for lang, excerpts in sample_df.collect()}


class _Classifier:
    """Language classifier. Compressors cannot be pickled, so workers build them from the broadcast dictionaries."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self._languages = sorted(dictionaries)
        self._contents = [dictionaries[lang] for lang in self._languages]
        self._compressors: dict[int, list[zstandard.ZstdCompressor]] = {}

    def _matching(self, match_bytes: int) -> list[zstandard.ZstdCompressor]:
        if match_bytes not in self._compressors:
            # This mode stores literals uncompressed, so only the dictionary affects the size difference.
            params = zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_FAST,
                target_length=1,
                min_match=match_bytes,
                window_log=19,
                hash_log=16,
            )
            dictionaries = [
                zstandard.ZstdCompressionDict(raw, zstandard.DICT_TYPE_RAWCONTENT)
                for raw in self._contents
            ]
            for dictionary in dictionaries:
                dictionary.precompute_compress(compression_params=params)
            self._compressors[match_bytes] = [
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
                for dictionary in dictionaries
            ]
        return self._compressors[match_bytes]

    def classify(self, text: bytes) -> tuple[str, float]:
        if not self._languages or not _LETTER.search(text.decode(errors="replace")):
            return UNDETERMINED, 0.0
        sizes = [0] * len(self._languages)
        for match_bytes in _MATCH_BYTES:
            windows = [
                b" " + text[start : start + _WINDOW_BYTES] + _PADDING
                for start in range(0, len(text), _WINDOW_BYTES)
            ]
            for i, compressor in enumerate(self._matching(match_bytes)):
                sizes[i] += sum(len(compressor.compress(window)) for window in windows)
            best, runner_up, *_ = *sorted(sizes), math.inf
            if runner_up - best >= _DECISIVE_MARGIN_BYTES:
                break
            # Repetitive text mostly matches itself, so deduplicate its words before the next pass.
            text = b" ".join(dict.fromkeys(text.split()))
        return self._languages[sizes.index(best)], 1 - best / runner_up


def _with_prediction(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float,
    prediction_col: str,
) -> DataFrame:
    classifier = broadcast_model(docs, _Classifier(dictionaries))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = (classifier.value.classify(text.as_py() or b"") for text in texts)
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        return pa.array(
            [(lang, margin, margin <= min_margin) for lang, margin in predictions],
            result_type,
        )

    return docs.withColumn(
        prediction_col, predict_language(F.col("text").cast("binary"))
    )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, replacing any existing columns with those names.

    Only ``text`` is used. ``score`` is the margin: the fraction of the runner-up's compressed size that the best
    language saves, or 1 if there is only one language. A prediction is ``rejected`` unless its score exceeds
    ``min_margin``. Ties go to the first language by name. The result is 'und' with score 0 if the text is null or has
    no letters, or if there are no dictionaries.
    """
    prediction_col = unique_column_name(docs, "verdict")
    fields = {
        field: F.col(prediction_col)[field]
        for field in ("lang_pred", "score", "rejected")
    }
    return (
        _with_prediction(docs, dictionaries, min_margin, prediction_col)
        .withColumns(fields)
        .drop(prediction_col)
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` would reject, leaving the rest unchanged."""
    prediction_col = unique_column_name(docs, "verdict")
    return (
        _with_prediction(docs, dictionaries, min_margin, prediction_col)
        .filter(~F.col(prediction_col)["rejected"])
        .drop(prediction_col)
    )
