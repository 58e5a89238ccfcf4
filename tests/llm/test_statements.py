"""Text queries that have a reference SQL statement match its results, including on edge-case texts."""

import duckdb
import pyarrow.parquet as pq
import pytest

from spinmart.llm import queries
from spinmart.statements import has_statement, load_statement
from tests.llm.corpora import generate_overlapping_corpus, corpus_to_arrow
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", list(filter(has_statement, vars(queries))))
def test_query_matches_reference_sql(spark, tmp_path, name):
    corpus = generate_overlapping_corpus(9, 60)
    benchmark_items = [
        (item_id, text[50:250]) for item_id, (_, text) in enumerate(corpus[:12])
    ] + [(20, "One!"), (21, None)]
    with duckdb.connect() as connection:
        for table_name, table in {
            "documents": corpus_to_arrow(corpus),
            "benchmark": corpus_to_arrow(benchmark_items, "item_id"),
        }.items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
            connection.register(table_name, table)
        expected = connection.sql(load_statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, str(tmp_path)), expected)
