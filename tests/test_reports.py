"""Production reports and catalog views against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from caudal.feeds import UNIFIED_MEASURES, UNIFIED_TOTALS
from caudal.operators import analytics
from caudal.plans import reports
from tests.helpers import assert_same, data_dir

CASES = [
    (reports.field_monthly_production, reports.FIELD_MONTHLY_PRODUCTION_SQL),
    (reports.field_production_span, reports.FIELD_PRODUCTION_SPAN_SQL),
    (reports.reporting_gaps, reports.REPORTING_GAPS_SQL),
    (reports.gas_oil_ratio_monthly, reports.GAS_OIL_RATIO_MONTHLY_SQL),
    (reports.field_cumulative_production, reports.FIELD_CUMULATIVE_PRODUCTION_SQL),
    (reports.rolling_12_month_oil, reports.ROLLING_12_MONTH_OIL_SQL),
    (reports.robust_outlier_months, reports.ROBUST_OUTLIER_MONTHS_SQL),
    (reports.field_decline_fit, reports.FIELD_DECLINE_FIT_SQL),
    (reports.operator_field_clusters, reports.OPERATOR_FIELD_CLUSTERS_SQL),
    (reports.operator_takeovers, reports.OPERATOR_TAKEOVERS_SQL),
    (reports.operator_share_by_year, reports.OPERATOR_SHARE_BY_YEAR_SQL),
    (reports.location_share_by_year, reports.LOCATION_SHARE_BY_YEAR_SQL),
    (reports.basin_year_over_year, reports.BASIN_YEAR_OVER_YEAR_SQL),
    (reports.top_fields_by_year, reports.TOP_FIELDS_BY_YEAR_SQL),
    (reports.feed_match_by_year, reports.FEED_MATCH_BY_YEAR_SQL),
    (reports.unified_grain_duplicates, reports.UNIFIED_GRAIN_DUPLICATES_SQL),
    (reports.revised_value_changes, reports.REVISED_VALUE_CHANGES_SQL),
    (reports.drop_recent_zeros, reports.DROP_RECENT_ZEROS_SQL),
    (reports.catalog_duplicate_fields, reports.CATALOG_DUPLICATE_FIELDS_SQL),
    (reports.conform_to_catalog, reports.CONFORM_TO_CATALOG_SQL),
    (reports.catalog_coverage_by_year, reports.CATALOG_COVERAGE_BY_YEAR_SQL),
    (reports.enrich_from_catalog, reports.ENRICH_FROM_CATALOG_SQL),
    (reports.latest_oil_delivery, reports.LATEST_OIL_DELIVERY_SQL),
    (reports.monthly_summary_deduplicated, reports.MONTHLY_SUMMARY_DEDUPLICATED_SQL),
    (reports.unified_normalized_keys, reports.UNIFIED_NORMALIZED_KEYS_SQL),
    (reports.liquids_balance_by_year, reports.LIQUIDS_BALANCE_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, job, sql):
    root = data_dir("odd")
    assert_same(job(spark, root), sql, root)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _unified_rows(spark):
    """Made-up rows of one field over two months, with two operators."""
    amounts = ", ".join(f"cast(1 as decimal(28,9)) as {c}" for c in UNIFIED_MEASURES + UNIFIED_TOTALS)
    return spark.range(40).selectExpr("date_add(date'2024-01-01', int(id)) as fecha", "'N' as cuenca", "'T' as ubicacion", "'F' as campo",
                                      "if(id < 35, 'A', 'B') as operador", *amounts.split(", "))


def test_only_revised_grains_are_counted_in_full(spark):
    rows = [(1, "a", 1), (1, "b", 2), (None, "a", 1), (None, "b", 3), (3, "a", 1), (3, "b", 1)]
    typed = spark.createDataFrame(rows, "k int, source_filename string, v int").selectExpr(
        "date'2024-01-01' as fecha", "'N' as cuenca", "'T' as ubicacion", "string(k) as campo", "'A' as operador", "source_filename",
        "cast(v as decimal(28,9)) as petroleo_mbd")
    got = analytics.revised_value_changes(typed)
    assert "LeftSemi" in _plan(got)
    assert {(r.campo, r.files, r["values"], int(r.max_value)) for r in got.collect()} == {("1", 2, 2, 2), (None, 2, 2, 3)}


def test_monthly_field_production_groups_once(spark):
    got = analytics.field_monthly_production(_unified_rows(spark).union(_unified_rows(spark)))
    assert _plan(got).count("Aggregate [") == 1
    assert {(r.mes, r.operador, r.reported_days, r.rows) for r in got.collect()} == {(1, "A", 31, 62), (2, "A", 4, 8), (2, "B", 5, 10)}


def test_production_span_does_not_multiply_rows(spark):
    got = analytics.field_production_span(_unified_rows(spark))
    assert "Expand" not in _plan(got)
    assert [(r.months_reported, r.operators, int(r.total_oil), str(r.last_fecha)) for r in got.collect()] == [(2, 2, 40, "2024-02-09")]


def test_both_catalog_tables_come_from_one_merge(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    count = F.udf(lambda campo: read.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(reports, "_conformed", lambda *_: _unified_rows(spark).withColumn("in_catalog", F.col("operador") == "A").where(count("campo")))
    assert reports.conform_to_catalog(spark, "").where("in_catalog").count() == 35
    assert read.value == 40


def test_forecast_builds_the_monthly_oil_once(spark):
    assert not [f for f in reports.production_forecast(spark, data_dir("sf0.001")).inputFiles() if "_raw.parquet" in f]
