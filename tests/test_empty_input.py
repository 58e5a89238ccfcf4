"""Every query handles an empty dataset."""

import pytest

from spinmart.registry import discover_queries
from spinmart.statements import has_statement, load_statement
from tests.support import assert_same_rows, run_sql, write_dataset

EMPTY_INPUT_ROW_COUNTS = {
    "reset_schema": 58,
    "create_table": 9,
    "drop_table": 5,
    "forecast_hourly_plays": 168,
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_input(spark, empty_folder, name):
    result = discover_queries()[name](spark, empty_folder)
    if has_statement(name):
        assert_same_rows(result, run_sql(empty_folder, load_statement(name)))
    else:
        assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
