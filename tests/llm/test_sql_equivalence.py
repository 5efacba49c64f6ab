"""Test corpus queries that have a SQL equivalent against that SQL, run in DuckDB."""

import duckdb
import pyarrow as pa

from farelens.catalog import Query, get_equivalent_sql
from farelens.llm import queries
from tests.builders import INFINITY, NAN
from tests.comparison import assert_same_rows
from tests.llm.corpus import write_table
from tests.llm.test_embedding_dedup import make_clustered_vectors
from tests.llm.test_quality_rules import LOW_QUALITY_TEXTS


def run_reference_sql(query: Query, folder: str, table: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet/*.parquet')"
        )
        return connection.sql(get_equivalent_sql(query)).to_arrow_table()


def test_quality_rules_query_matches_sql(spark, corpus, tmp_path):
    write_table(
        tmp_path,
        "documents",
        [*corpus, *enumerate(LOW_QUALITY_TEXTS.values(), start=20_000)],
    )
    expected = run_reference_sql(
        queries.apply_quality_rules, str(tmp_path), "documents"
    )
    assert_same_rows(queries.apply_quality_rules(spark, str(tmp_path)), expected)


def test_embedding_grouping_query_matches_sql(spark, tmp_path):
    edge_case_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, NAN],
        [INFINITY, 1],
        [1, 1],
    ] * 6
    vectors = [*make_clustered_vectors(48, count=300).tolist(), *edge_case_vectors]
    write_table(
        tmp_path,
        "embeddings",
        [(n, vector, (0, 1, None)[n % 3]) for n, vector in enumerate(vectors)],
    )
    expected = run_reference_sql(
        queries.group_similar_embeddings, str(tmp_path), "embeddings"
    )
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.group_similar_embeddings(spark, str(tmp_path)), expected)
