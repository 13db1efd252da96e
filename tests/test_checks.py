"""Validation, monitoring and profiling jobs against their reference SQL."""

import pytest

from caudal.plans import checks
from tests.helpers import assert_same, data_dir

CASES = [
    (checks.quarantine_rejected_rows, checks.QUARANTINE_REJECTED_ROWS_SQL),
    (checks.negative_measure_values, checks.NEGATIVE_MEASURE_VALUES_SQL),
    (checks.smallest_positive_values, checks.SMALLEST_POSITIVE_VALUES_SQL),
    (checks.historical_sample, checks.HISTORICAL_SAMPLE_SQL),
    (checks.reconcile_oil_load, checks.RECONCILE_OIL_LOAD_SQL),
    (checks.reconcile_gas_load, checks.RECONCILE_GAS_LOAD_SQL),
    (checks.manifest_status_summary, checks.MANIFEST_STATUS_SUMMARY_SQL),
    (checks.stale_claims, checks.STALE_CLAIMS_SQL),
    (checks.run_log_daily_load, checks.RUN_LOG_DAILY_LOAD_SQL),
    (checks.unlisted_and_unrouted_files, checks.UNLISTED_AND_UNROUTED_FILES_SQL),
    (checks.date_format_profile, checks.DATE_FORMAT_PROFILE_SQL),
    (checks.invalid_values_per_file, checks.INVALID_VALUES_PER_FILE_SQL),
    (checks.raw_column_profile, checks.RAW_COLUMN_PROFILE_SQL),
    (checks.normalize_names, checks.NORMALIZE_NAMES_SQL),
    (checks.field_name_variants, checks.FIELD_NAME_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference(spark, job, sql):
    root = data_dir("odd")
    assert_same(job(spark, root), sql, root)


def test_smallest_values_are_kept_while_reading(spark):
    """A limit per measure, so that no measure is sorted in full."""
    from caudal.operators.validation import smallest_positive

    typed = spark.range(50).selectExpr("date'2024-01-01' as fecha", "'F' as campo", "'A' as operador", "'f' as source_filename",
                                       "cast(id as decimal(28,9)) as a", "cast(50 - id as decimal(28,9)) as b")
    got = smallest_positive(typed, ["a", "b"], k=3)
    assert got._jdf.queryExecution().executedPlan().toString().count("TakeOrderedAndProject") == 2
    assert sorted((r.measure_name, r["rank"], int(r.value)) for r in got.collect()) == [(m, i, i) for m in "ab" for i in (1, 2, 3)]
