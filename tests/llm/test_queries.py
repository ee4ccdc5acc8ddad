"""Test the corpus queries against equivalent DuckDB SQL, using the sample tables plus edge-case rows."""

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from funnelcast.llm import queries, queries_sql
from tests.llm.corpora import to_sorted_tuples

SQL_BY_QUERY = {
    queries.secret_findings: queries_sql.SECRET_COUNTS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.jaccard_groups: queries_sql.JACCARD_GROUPS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "benchmark"):
        table = pq.read_table(
            os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        first, second = table.slice(0, 2).to_pylist()
        edge_case_rows = [
            first,
            first | {"text": second["text"]},
            *(second | {column: None} for column in table.column_names),
        ]
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_duckdb(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query])
        assert to_sorted_tuples(
            query(spark, corpus_dir).select(expected.columns)
        ) == to_sorted_tuples(expected.fetchall())
