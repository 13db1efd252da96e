"""Manifest claims and incremental loads against their reference SQL."""

import pytest

from caudal.plans import loads
from tests.helpers import assert_same, data_dir

CASES = [
    (loads.claim_oil_files, loads.CLAIM_OIL_FILES_SQL),
    (loads.claim_gas_files, loads.CLAIM_GAS_FILES_SQL),
    (loads.route_landing_files, loads.ROUTE_LANDING_FILES_SQL),
    (loads.ingest_oil_feed, loads.INGEST_OIL_FEED_SQL),
    (loads.ingest_gas_feed, loads.INGEST_GAS_FEED_SQL),
    (loads.oil_run_summary, loads.OIL_RUN_SUMMARY_SQL),
    (loads.gas_run_summary, loads.GAS_RUN_SUMMARY_SQL),
    (loads.manifest_after_oil_run, loads.MANIFEST_AFTER_OIL_RUN_SQL),
    (loads.rerun_oil_unchanged, loads.RERUN_OIL_UNCHANGED_SQL),
    (loads.recover_interrupted_oil_load, loads.RECOVER_INTERRUPTED_OIL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_reference(spark, job, sql):
    root = data_dir("odd")
    assert_same(job(spark, root), sql, root)
