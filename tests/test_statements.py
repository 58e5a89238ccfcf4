"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from spinmart.registry import discover_queries
from spinmart.statements import has_statement, load_statement
from tests.support import assert_same_rows, run_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_matches_reference_sql(spark, any_folder, name):
    assert_same_rows(
        QUERIES[name](spark, any_folder), run_sql(any_folder, load_statement(name))
    )


@pytest.mark.parametrize(
    ("name", "stated_by"),
    [
        ("build_songplay", "staged_facts"),
        ("stream_songplay", "staged_facts"),
        ("resume_etl_after_stop", "delivered_facts"),
    ],
)
def test_facts_match_reference_sql_and_have_unique_ids(
    spark, any_folder, name, stated_by
):
    facts_df = QUERIES[name](spark, any_folder)
    assert_same_rows(
        facts_df.drop("songplay_id"), run_sql(any_folder, load_statement(stated_by))
    )
    ids = facts_df.toArrow()["songplay_id"].to_pylist()
    assert len(set(ids)) == len(ids) > 0
    assert min(ids) >= 0
