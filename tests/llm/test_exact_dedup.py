from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbline.llm import exact_dedup
from kerbline.llm.bloom import BloomFilter
from kerbline.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.llm.corpus import (
    create_documents_df,
    has_python_udf,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_tables_equal, values

ROWS = with_edge_case_rows(
    [
        generate_text(1, 30),
        generate_text(2, 30),
        "a b",
        "a\t\r b",
        "a \nb",
        "a b ",
        "a b",
        "A b",
        " ",
        *["hot copy"] * 40,
    ]
)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_exact_duplicates_match_reference_sql(spark, rows):
    docs_df = create_documents_df(spark, rows)
    expected = pa.table(
        duckdb.connect()
        .register("documents", docs_df.toArrow())
        .sql(EXACT_DUPLICATES_SQL)
    )
    actual_df = exact_dedup.find_exact_duplicates(docs_df)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert_tables_equal(actual_df, expected)
    keep_ids = set(expected["keep_id"].to_pylist())
    assert_tables_equal(
        deduped_df,
        create_documents_df(
            spark, [row for row in dict.fromkeys(rows) if row[0] in keep_ids]
        ),
    )
    assert not has_python_udf(actual_df) and not has_python_udf(deduped_df)


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    connection = duckdb.connect().register(
        "documents", pq.read_table(f"{sample_dir}/documents.parquet")
    )
    assert_tables_equal(
        exact_copies(spark, sample_dir), pa.table(connection.sql(EXACT_DUPLICATES_SQL))
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, IF(id < 600, id div 6, id)) AS key"
    )
    candidates_df, unique_df = BloomFilter.of(keys_df, "key", at_least=2).split(
        keys_df, "key"
    )
    assert unique_df.filter("key < 600").isEmpty()
    assert candidates_df.filter("key >= 600").count() < 0.01 * 40_000


def test_saturated_bloom_filter_does_not_affect_results(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "string(id % 39000) AS text"
    )
    assert values(
        exact_dedup.find_exact_duplicates(docs_df, max_blocks=1).filter("NOT kept"),
        "keep_id",
    ) == list(range(1000))
