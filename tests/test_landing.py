"""Loads of landed CSV files against Python's own CSV reader."""

import csv
import hashlib
import io
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from caudal.feeds import FEEDS, OIL
from caudal.operators.manifest import ManifestStore
from caudal.plans import landing, loads
from caudal.plans.warehouse import Warehouse
from tests.helpers import data_dir, duck_rows


def _parsed(content, feed):
    """The rows of a file as dictionaries by header name, or None if its header lacks or repeats a column."""
    rows = [r for r in csv.reader(io.StringIO(content.lstrip("\ufeff"), newline="")) if "".join(r).strip() or len(r) > 1]
    if not rows:
        return []
    header = ["".join(h.split()).lower() for h in rows[0]]
    if any(header.count(c) != 1 for c in feed.raw_columns):
        return None
    return [{h: v or None for h, v in zip(header, r)} for r in rows[1:]]


@pytest.fixture(scope="module")
def expected(spark):
    """Per claimed file: its feed, row, parsed lines and the lines that typing keeps."""
    root, found = data_dir("odd"), {}
    for domain, feed in FEEDS.items():
        claims = getattr(loads, f"CLAIM_{domain.upper()}_FILES_SQL").replace(
            "file_inventory", f"(select uri, updated, null as md5_hash from read_parquet('{root}/landing_files.parquet'))")
        claimed = {r[1] for r in duck_rows(claims, root)}
        for f in spark.read.parquet(f"{root}/landing_files.parquet").collect():
            if f.uri in claimed:
                found[f.uri] = (feed, f, _parsed(f.content, feed))
    lines = [(u, i, r["fecha"], r[feed.primary]) for u, (feed, _, rows) in found.items() for i, r in enumerate(rows or [])]
    raw = spark.createDataFrame(lines, "uri string, i int, fecha string, v string")
    good = raw.where(loads.bronze.parse_date("fecha").isNotNull() & loads.bronze.parse_decimal("v").isNotNull())
    kept = {(r.uri, r.i) for r in good.collect()}
    return {u: (feed, f, rows, [r for i, r in enumerate(rows or []) if (u, i) in kept]) for u, (feed, f, rows) in found.items()}


def test_oil_rows_of_landed_files(spark, expected):
    got = landing.scan_raw_csv_files(spark, data_dir("odd")).collect()
    text = lambda r, u: (u, r["cuenca"], r["ubicacion"], r["campo"], r["operador"], r.get("observaciones"))
    want = Counter(text(r, u) for u, (feed, _, _, rows) in expected.items() if feed is OIL for r in rows)
    assert Counter(text(r.asDict(), r.source_filename) for r in got) == want and len(want) > 100
    assert {r.observaciones for r in got} - {None}
    assert all(r.file_modified_at == expected[r.source_filename][1].updated for r in got)


def test_receipts_of_landed_files(spark, expected):
    root = data_dir("odd")
    got = {r.source_filename: r for r in landing.landing_delivery_receipt(spark, root).collect()}
    files = {r.uri: r.content for r in spark.read.parquet(f"{root}/landing_files.parquet").collect()}
    assert set(got) == set(files)
    for uri, r in got.items():
        assert r.size_bytes == len(files[uri].encode())
        if uri not in expected:
            assert r.outcome == ("not_routed" if r.domain is None else "not_claimed")
            assert (r.md5_hash, r.lines_loaded, r.lines_quarantined) == (None, 0, 0)
            continue
        feed, _, rows, kept = expected[uri]
        assert r.domain == feed.domain and r.md5_hash == hashlib.md5(files[uri].encode()).hexdigest()
        assert r.outcome == ("failed" if rows is None else "processed" if kept else "processed_with_errors")
        assert (r.lines_loaded, r.lines_quarantined) == (len(kept), len(rows or []) - len(kept))
    assert {r.outcome for r in got.values()} == {"not_routed", "not_claimed", "failed", "processed", "processed_with_errors"}


def _duck_rows_over(sql, folder):
    con = duckdb.connect()
    for domain in FEEDS:
        con.execute(f"create view {domain}_raw as select * from read_parquet('{folder}/{domain}_raw.parquet')")
    return con.execute(sql).fetchall()


HEADER = "fecha,cuenca,ubicacion,campo,operador,liquidos_mbd,petroleo_mbd,condensado_mbd"
NOON = datetime(2025, 7, 1, 12, 0, tzinfo=timezone.utc)


def test_one_bad_file_stops_no_other(spark, tmp_path):
    """Files made up for the test, with names and headers that real deliveries come with."""
    folder = tmp_path / "bucket/staging/energia/oil/production"
    os.makedirs(folder)
    line = '01/01/2024,North,Terrestre,"Field ""A"", new",OpA,12,10,2'
    files = {
        "a b.csv": f"{HEADER}\n{line}\n\n",
        "p%20q+r#é.csv": f"\ufeff{HEADER.upper()},Nota \r\n{line},\"x,y\"\r\n  \r\n{line}\r\n",
        "short.csv": "fecha,cuenca\n01/01/2024,North\n",
        "twice.csv": f"{HEADER},fecha\n{line},01/01/2024\n",
        "empty.csv": "",
        "clash.csv": f"run_id,{HEADER},periodo\nmine,{line},1\n",
    }
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
        os.utime(folder / name, times=((NOON - timedelta(hours=1)).timestamp(),) * 2)
    wh = Warehouse(str(tmp_path / "warehouse"))
    loads.ingest_landing_files(spark, wh, OIL, str(tmp_path / "bucket"), "run-1", NOON)
    rows = loads.read_bronze(spark, wh, OIL).collect()
    assert len(rows) == 4 and {r.campo for r in rows} == {'Field "A", new'} and {r.run_id for r in rows} == {"run-1"}
    assert sorted((r.nota or "") for r in rows) == ["", "", "", "x,y"]
    state = {os.path.basename(r.source_filename): r for r in ManifestStore(spark, wh.path("manifest")).state().collect()}
    assert {n: r.status for n, r in state.items()} == {
        "a b.csv": "processed", "p%20q+r#é.csv": "processed", "clash.csv": "processed",
        "short.csv": "failed", "twice.csv": "failed", "empty.csv": "processed_with_errors"}
    assert state["twice.csv"].error_message == "REPEATED_COLUMNS: fecha" and "petroleo_mbd" in state["short.csv"].error_message
    log = loads.run_log_rows(spark, wh).where(F.col("run_id") == "run-1").first()
    assert (log.files_claimed, log.files_processed, log.files_rejected, log.rows_loaded) == (6, 3, 3, 4)
