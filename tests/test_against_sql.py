"""Test that every query expressible in SQL matches its reference SQL run in DuckDB."""

import pytest

from tests.support import assert_matches_sql, sample_dir
from topcut.catalog import QUERIES
from topcut.plans.audits import sql as audits
from topcut.plans.breakdowns import sql as breakdowns
from topcut.plans.dashboard import sql as dashboard
from topcut.plans.loading import sql as loading
from topcut.plans.records import sql as records
from topcut.plans.relations import sql as relations
from topcut.plans.trends import sql as trends
from topcut.streaming import sql as streaming

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (
        dashboard,
        loading,
        audits,
        breakdowns,
        trends,
        records,
        relations,
        streaming,
    )
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, source_dir, name):
    assert_matches_sql(QUERIES[name](spark, source_dir), source_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name", ["deck_performance", "scatter_points", "dashboard_refresh"]
)
def test_dashboard_matches_reference_sql_on_larger_sample(spark, name):
    sample = sample_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, sample), sample, STATEMENTS[name])
