"""Small test corpora. All texts, credentials and corruptions are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Documents = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "anchor bitmap block count digest ids kept label length n_tokens node score spans start verdict".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " Two  WORDS ",
    "It's 12,345.60 and they'LL say:\n\n  'no'!?\r\nYes",
    "Ünïcödé é ́x İstanbul ΣΑΣ straße ǅ    x　 漢字のテキスト。 😀👍🏽 \x85 \x1c\x00 end",
    "before<|endoftext|>after <|startoftext|> and <|ENDOFTEXT|>",
    "a" * 3000,
    "ha " * 700,
]


def generate_text(seed: int, n_words: int, alphabet: str = "aeinorstlmhdé") -> str:
    """Generate random words with occasional punctuation and line breaks. Short words repeat most often."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).capitalize()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> Documents:
    """Assign IDs to ``texts`` and append edge-case texts, a very long text, a duplicate row and a null-ID row."""
    rows: Documents = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 60_000)], -3)
    )
    return [*rows, rows[1], (None, generate_text(-2, 50))]


def drop_null_ids(rows: Documents) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def create_documents_df(
    spark: SparkSession, rows: Documents, **extra_columns: list
) -> DataFrame:
    """Create a DataFrame from ``rows`` in at most three partitions, adding columns that test for name collisions."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).coalesce(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def has_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node_name in plan for node_name in ("EvalPython", "InPandas", "InArrow"))
