"""Every query expressible in SQL must match its reference SQL, including on edge-case rows."""

import pytest

from funnelcast.cli import QUERIES
from funnelcast.queries import (
    evaluation_sql,
    exports_sql,
    fitting_sql,
    preparation_sql,
    scoring_sql,
    streams_sql,
    uploads_sql,
)
from tests.comparing import assert_same_rows, physical_plan, run_sql

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for module in (
        preparation_sql,
        uploads_sql,
        fitting_sql,
        scoring_sql,
        exports_sql,
        evaluation_sql,
        streams_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}

# Together, these cover every kind of key and sort order in the salted join and range-partitioned running totals.
LARGE_MODE_QUERIES = (
    "label_encode",
    "score_explicit_network",
    "cpt_long_to_wide",
    "sensitivity_table",
    "score_with_saved_cpt",
    "threshold_curve",
)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(SQL_BY_QUERY[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(result_df, expected)
    plan = physical_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("name", LARGE_MODE_QUERIES)
def test_query_matches_reference_sql_in_large_table_mode(
    spark, data_dir, nothing_is_small, name
):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(SQL_BY_QUERY[name], data_dir)
    )
