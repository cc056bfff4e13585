"""Count tokens without a shuffle, using an Arrow UDF that returns only the counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import BATCH_BYTES
from kerbline.llm.encoder import load_encoder
from kerbline.llm.tables import broadcast_model


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for ``text``, replacing any existing columns with those names.

    Incoming rows are encoded in evenly sized batches of up to roughly ``batch_bytes``. Longer texts are split only at
    guaranteed token boundaries, so counts stay exact; a span with no such boundary is encoded whole. Null text counts
    as 0. No ``doc_id`` is required.
    """
    encoder = broadcast_model(docs, load_encoder(tokenizer_path))

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.count(texts, batch_bytes))

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": count_tokens_udf(text),
        }
    )
