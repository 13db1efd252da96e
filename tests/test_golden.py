"""Hand-built cases: NULL keys, nine-decimal values, re-deliveries and lease rules.

All rows here are made up for the tests.
"""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from caudal.feeds import GAS, OIL
from caudal.operators import bronze, manifest, silver

OIL_LINES = [
    ("01/01/2024", "North", "Terrestre", "F1", "OpA", "12", "10", "2"),
    ("2024-01-15", "North", "Terrestre", "F1", "OpA", "20", "20", None),
    ("2/1/2024", "North", "Terrestre", "F2", "OpA", "x", "1", "bad"),
    ("01/07/1977", "South", "Terrestre", "F3", "OpA", "0.00003", "0.00003", None),
    ("01/02/2024", None, "Terrestre", "F4", "OpB", "5", "5", "0"),
    ("01/02/2024", "North", "Terrestre", "F9", "OpB", "-1", "-1", "0"),
    ("31/02/2024", "North", "Terrestre", "F1", "OpA", "7", "7", "0"),
    ("01/03/2024", "North", "Terrestre", "F1", "OpA", "7", "n/a", "0"),
]
GAS_LINES = [
    ("01/01/2024", "North", "Terrestre", "F1", "OpA", "100", "5"),
    ("15/01/2024", "North", "Terrestre", "F1", "OpA", "50", None),
    ("01/01/2025", "South", "Aguas someras", "F5", "OpA", "0.000000001", "0"),
    ("01/02/2024", None, "Terrestre", "F4", "OpB", "8", "1"),
    ("01/03/2024", "North", "Terrestre", "F1", "OpA", None, "3"),
]
OIL_FILE, GAS_FILE = "s3://landing/oil/a.csv", "s3://landing/gas/a.csv"


def _raw(spark, feed, lines, name):
    cols = ", ".join(f"{c} string" for c in feed.raw_columns)
    return spark.createDataFrame(lines, cols).withColumn("source_filename", F.lit(name))


def _unified(spark, oil_lines=OIL_LINES):
    oil = bronze.typed_rows(_raw(spark, OIL, oil_lines, OIL_FILE), OIL)
    gas = bronze.typed_rows(_raw(spark, GAS, GAS_LINES, GAS_FILE), GAS)
    return silver.unify_feeds(silver.silver_feed(oil, OIL), silver.silver_feed(gas, GAS))


def test_typing_keeps_six_oil_and_four_gas_rows(spark):
    oil = bronze.typed_rows(_raw(spark, OIL, OIL_LINES, OIL_FILE), OIL)
    gas = bronze.typed_rows(_raw(spark, GAS, GAS_LINES, GAS_FILE), GAS)
    assert oil.count() == 6 and gas.count() == 4
    tiny = gas.where(F.col("campo") == "F5").first()
    assert tiny.gas_natural_sin_nitrogeno_mmpcd == Decimal("0.000000001")
    bad = oil.where(F.col("campo") == "F2").first()
    assert bad.liquidos_mbd is None and bad.condensado_mbd is None and bad.petroleo_mbd == 1


def test_quarantine_accounts_for_every_dropped_line(spark):
    raw = _raw(spark, OIL, OIL_LINES, OIL_FILE)
    reasons = sorted(r.reason for r in bronze.quarantine_rows(raw, OIL).collect())
    assert reasons == ["bad_date", "bad_primary_measure"]
    assert bronze.typed_rows(raw, OIL).count() + len(reasons) == len(OIL_LINES)


def test_unified_rows_and_null_keys_never_match(spark):
    u = _unified(spark)
    assert u.count() == 8
    f4 = u.where(F.col("campo") == "F4").collect()
    assert len(f4) == 2  # the NULL basin keeps oil and gas apart
    gas_only = u.where(F.col("petroleo_mbd").isNull()).count()
    assert gas_only == 2
    assert u.where(F.col("produccion_gas_total_mmpcd").isNull()).count() == 0


NOW = datetime(2025, 7, 1, 12, 0, tzinfo=timezone.utc)


def _ts(h, m=0, s=0):
    return datetime(2025, 7, 1, h, m, s, tzinfo=timezone.utc)


def test_claim_rules_at_the_lease_boundary(spark):
    cases = [  # file, stored domain, status, claimed_at, stored time, listed time, claimed?
        ("new.csv", None, None, None, None, _ts(9), True),
        ("other_domain.csv", "gas", "processed", _ts(10), _ts(9), _ts(9), True),
        ("done.csv", "oil", "processed", _ts(10), _ts(9), _ts(9), False),
        ("older_listing.csv", "oil", "processed", _ts(10), _ts(9), _ts(8), False),
        ("newer.csv", "oil", "processed", _ts(10), _ts(9), _ts(11), True),
        ("failed.csv", "oil", "failed", _ts(11, 59), _ts(9), _ts(9), True),
        ("rejected.csv", "oil", "rejected", _ts(11, 59), _ts(9), _ts(9), True),
        ("errors.csv", "oil", "processed_with_errors", _ts(11, 59), _ts(9), _ts(9), True),
        ("lease60.csv", "oil", "processing", _ts(11), _ts(9), _ts(9), False),
        ("lease60s59.csv", "oil", "processing", _ts(10, 59, 1), _ts(9), _ts(9), False),
        ("lease61.csv", "oil", "processing", _ts(10, 59), _ts(9), _ts(9), True),
        ("live_newer.csv", "oil", "processing", _ts(11, 50), _ts(11, 55), _ts(11, 56), True),
        ("upper.CSV", None, None, None, None, _ts(9), False),
        ("notes.txt", None, None, None, None, _ts(9), False),
    ]
    prefix = "gs://bucket/staging/energia/oil/production/2024/"
    inventory = spark.createDataFrame(
        [(prefix + f, listed, "0" * 32) for f, _, _, _, _, listed, _ in cases],
        "uri string, updated timestamp, md5_hash string")
    state = spark.createDataFrame(
        [(d, prefix + f, stored, "0" * 32, st, "old", claimed, None, None, None)
         for f, d, st, claimed, stored, _, _ in cases if d],
        manifest.MANIFEST_SCHEMA)
    got = {r.source_filename[len(prefix):]: r.claim
           for r in manifest.claim_files(inventory, state, OIL, "run-1", NOW).collect()}
    assert set(got) == {f for f, *_, want in cases if want}
    assert got["new.csv"] == "new" and got["other_domain.csv"] == "new" and got["lease61.csv"] == "reclaim"


def test_commit_and_run_log_count_rows_per_file(spark):
    claims = spark.createDataFrame(
        [("oil", "a.csv", NOW, "h", "processing", "r", NOW, None, None, None),
         ("oil", "b.csv", NOW, "h", "processing", "r", NOW, None, None, None)],
        manifest.MANIFEST_SCHEMA)
    counts = spark.createDataFrame([("a.csv", 6)], "source_filename string, n long")
    committed = manifest.commit_manifest(claims, counts, NOW)
    by_file = {r.source_filename: r for r in committed.collect()}
    assert by_file["a.csv"].status == "processed" and by_file["a.csv"].row_count_loaded == 6
    assert by_file["b.csv"].status == "processed_with_errors"
    assert by_file["b.csv"].error_message == "ALL_ROWS_REJECTED_OR_EMPTY"
    log = manifest.run_log_row(committed, "oil", "r", NOW).first()
    assert (log.files_claimed, log.files_processed, log.files_rejected, log.rows_loaded) == (2, 1, 1, 6)
    empty = manifest.run_log_row(committed, "gas", "r", NOW).first()
    assert (empty.files_claimed, empty.rows_loaded, empty.run_status) == (0, 0, "SUCCESS")


def test_manifest_compaction_keeps_the_state_and_prunes_history(spark, tmp_path):
    store = manifest.ManifestStore(spark, str(tmp_path / "manifest"))
    row = ("oil", "a.csv", NOW, "h", "processing", "r1", NOW, None, None, None)
    store.append(spark.createDataFrame([row], manifest.MANIFEST_SCHEMA))
    done = ("oil", "a.csv", NOW, "h", "processed", "r1", NOW, NOW, 3, None)
    other = ("gas", "b.csv", NOW, "h", "processing", "r1", NOW, None, None, None)
    store.append(spark.createDataFrame([done, other], manifest.MANIFEST_SCHEMA))
    before = sorted(map(tuple, store.state().collect()), key=str)
    snap = store.compact("oil")
    reread = manifest.ManifestStore(spark, store.path)
    assert sorted(map(tuple, reread.state().collect()), key=str) == before
    assert reread.versions().where("domain = 'oil'").agg(F.min("version")).first()[0] == snap == 2
    assert reread.next_version() == 3


def test_compaction_of_one_feed_keeps_an_open_load_of_the_other(spark, tmp_path):
    path = str(tmp_path / "manifest")
    oil, gas = manifest.ManifestStore(spark, path), manifest.ManifestStore(spark, path)
    row = lambda domain, status: spark.createDataFrame(
        [(domain, "a.csv", NOW, "h", status, "r1", NOW, None, None, None)], manifest.MANIFEST_SCHEMA)
    gas.append(row("gas", "processing"))
    for _ in range(4):
        oil.append(row("oil", "processed"))
    oil.compact("oil")
    gas.append(row("gas", "processed"))
    state = manifest.ManifestStore(spark, path).state().collect()
    assert {(r.domain, r.status) for r in state} == {("oil", "processed"), ("gas", "processed")}


def test_manifest_without_rows_is_an_empty_table(spark, tmp_path):
    store = manifest.ManifestStore(spark, str(tmp_path / "manifest"))
    store.seed(spark.createDataFrame([], manifest.MANIFEST_SCHEMA))
    reread = manifest.ManifestStore(spark, store.path)
    assert reread.state().count() == 0 and reread.next_version() == 0


def test_loads_compact_the_manifest_when_history_grows(spark, tmp_path, monkeypatch):
    from caudal.plans import loads
    from caudal.plans.warehouse import Warehouse
    monkeypatch.setattr(loads, "COMPACT_AFTER_VERSIONS", 3)
    prefix = "gs://bucket/staging/energia/oil/production/"
    inventory = spark.createDataFrame([(prefix + "a.csv", NOW, "h")], "uri string, updated timestamp, md5_hash string")
    raw = spark.createDataFrame([tuple(OIL_LINES[0]) + (prefix + "a.csv",)],
                                ", ".join(f"{c} string" for c in (*OIL.raw_columns, "source_filename")))
    wh = Warehouse(str(tmp_path / "wh"))
    for i in range(3):
        loads.ingest_feed(spark, wh, OIL, inventory, raw, f"r{i}", NOW)
    store = manifest.ManifestStore(spark, wh.path("manifest"))
    assert store._snapshots()["oil"] > 0
    state = store.state().collect()
    assert len(state) == 1 and state[0].status == "processed" and state[0].run_id == "r0"
