"""Physical plan properties of the main jobs."""

import pytest

from caudal.plans import checks, reports
from tests.helpers import data_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()  # run it so adaptive plans are final
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [
    reports.field_monthly_production, reports.operator_takeovers,
    reports.latest_oil_delivery, reports.enrich_from_catalog, checks.invalid_values_per_file,
    checks.normalize_names, reports.field_decline_fit,
])
def test_no_python_in_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_catalog_joins_broadcast_the_checked_catalog(spark):
    for job in (reports.enrich_from_catalog, reports.catalog_coverage_by_year):
        assert "BroadcastHashJoin" in _plan(job(spark, data_dir("sf0.001")))
