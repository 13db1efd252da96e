"""Incremental loads from CSV landing files over several runs at a fixed clock.

The landing files are written by the test with made-up rows.
"""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from caudal.feeds import OIL
from caudal.operators.manifest import ManifestStore
from caudal.plans.loads import ingest_landing_files, read_bronze, run_log_rows
from caudal.plans.warehouse import Warehouse

HEADER = "fecha,cuenca,ubicacion,campo,operador,liquidos_mbd,petroleo_mbd,condensado_mbd\n"
LINES = [
    "01/01/2024,North,Terrestre,F1,OpA,12,10,2",
    "2024-01-15,North,Terrestre,F1,OpA,20,20,",
    "2/1/2024,North,Terrestre,F2,OpA,x,1,bad",
    "01/07/1977,South,Terrestre,F3,OpA,0.00003,0.00003,",
    "01/02/2024,,Terrestre,F4,OpB,5,5,0",
    "01/02/2024,North,Terrestre,F9,OpB,-1,-1,0",
    "31/02/2024,North,Terrestre,F1,OpA,7,7,0",
    "01/03/2024,North,Terrestre,F1,OpA,7,n/a,0",
]
NOON = datetime(2025, 7, 1, 12, 0, tzinfo=timezone.utc)


def _write(path, text, when):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (when.timestamp(), when.timestamp()))


def _log(spark, wh, run_id):
    r = run_log_rows(spark, wh).where(F.col("run_id") == run_id).first()
    return r.files_claimed, r.files_processed, r.files_rejected, r.rows_loaded


def test_runs_load_new_files_once_and_retry_empty_ones(spark, tmp_path):
    landing = tmp_path / "bucket"
    feed_dir = landing / "staging/energia/oil/production/2024"
    old = NOON - timedelta(hours=3)
    _write(str(feed_dir / "a.csv"), HEADER + "\n".join(LINES) + "\n", old)
    _write(str(feed_dir / "b.csv"), HEADER, old)
    _write(str(feed_dir / "c.CSV"), HEADER + LINES[0] + "\n", old)
    _write(str(landing / "staging/energia/oil/reservas/d.csv"), HEADER + LINES[0] + "\n", old)
    wh = Warehouse(str(tmp_path / "warehouse"))

    ingest_landing_files(spark, wh, OIL, str(landing), "run-1", NOON)
    assert read_bronze(spark, wh, OIL).count() == 6
    assert _log(spark, wh, "run-1") == (2, 1, 1, 6)
    state = {os.path.basename(r.source_filename): r
             for r in ManifestStore(spark, wh.path("manifest")).state().collect()}
    assert set(state) == {"a.csv", "b.csv"}
    assert state["a.csv"].status == "processed" and state["a.csv"].row_count_loaded == 6
    assert state["b.csv"].error_message == "ALL_ROWS_REJECTED_OR_EMPTY"

    # nothing changed: only the header-only file is retried
    ingest_landing_files(spark, wh, OIL, str(landing), "run-2", NOON)
    assert _log(spark, wh, "run-2") == (1, 0, 1, 0)
    assert read_bronze(spark, wh, OIL).count() == 6

    # a.csv is delivered again with a newer time: it is loaded again, rows repeat
    _write(str(feed_dir / "a.csv"), HEADER + "\n".join(LINES) + "\n", NOON - timedelta(minutes=5))
    ingest_landing_files(spark, wh, OIL, str(landing), "run-3", NOON + timedelta(minutes=1))
    assert _log(spark, wh, "run-3") == (2, 1, 1, 6)
    bronze = read_bronze(spark, wh, OIL)
    assert bronze.count() == 12
    assert bronze.where(F.col("run_id") == "run-3").select("file_modified_at").distinct().count() == 1
