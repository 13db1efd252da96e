"""Refreshes, balances and figures over several deliveries, against their reference SQL."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caudal.feeds import OIL
from caudal.plans import history, loads, reports
from caudal.plans.warehouse import Warehouse
from caudal.sources.tables import raw_lines, read_table
from tests.helpers import assert_same, data_dir


def test_a_lost_row_breaks_the_balance(spark, tmp_path):
    root, wh = data_dir("odd"), Warehouse(str(tmp_path))
    raw = raw_lines(spark, root, OIL)
    loads.ingest_feed(spark, wh, OIL, read_table(spark, root, "file_inventory"), raw, "run-1", loads.NOW, keep_rejects=True)
    balance = loads.stored_balance(spark, wh, OIL, raw, "run-1")
    assert balance.where("not complete").count() == 0
    victim = glob.glob(f"{wh.path('oil_bronze')}/periodo=2001-01-01/*.parquet")[0]
    rows = pq.read_table(victim)
    name = rows["source_filename"][0].as_py()
    pq.write_table(rows.slice(1), victim, use_deprecated_int96_timestamps=True)
    os.remove(os.path.join(os.path.dirname(victim), f".{os.path.basename(victim)}.crc"))
    assert {r.source_filename for r in loads.stored_balance(spark, wh, OIL, raw, "run-1").where("not complete").collect()} == {name}


def test_update_leaves_other_months_alone(spark, tmp_path):
    """One made-up late file touches one month; the other months keep their files."""
    wh = Warehouse(str(tmp_path))
    line = lambda day, oil, name: (day, "North", "T", "F1", "A", None, oil, None, name)
    kind = ", ".join(f"{c} string" for c in (*OIL.raw_columns, "source_filename"))
    raw = spark.createDataFrame([line("01/01/2024", "5", "a"), line("01/02/2024", "6", "a"), line("01/02/2024", "7", "b")], kind)
    files = spark.createDataFrame([("a", "2024-03-01"), ("b", "2024-04-01")], "source_filename string, t string").select(
        "source_filename", F.col("t").cast("timestamp").alias("file_modified_at"))
    history.append_delivery(spark, wh, OIL, raw, files.where("source_filename = 'a'"), "run-1", loads.NOW)
    history.write_months(history.monthly_figures(spark, wh), wh.path("monthly"))
    stored = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{wh.path('monthly')}/anio=*/mes=*/*.parquet")}
    before = stored()
    history.append_delivery(spark, wh, OIL, raw, files.where("source_filename = 'b'"), "run-2", loads.NOW)
    changes = history.update_months(spark, wh, "run-2").collect()
    assert [(r.mes, r.change, r.old_oil, r.new_oil) for r in changes] == [(2, "restated", 6, 7)]
    after = stored()
    assert {f for f in before if f in after} == {f for f in before if "/mes=1/" in f} and len(after) == 2
    assert all(after[f] == before[f] for f in before if f in after)


def test_updated_table_equals_the_deduplicated_summary(spark, monkeypatch):
    root, seen = data_dir("odd"), []
    fresh = Warehouse.fresh
    monkeypatch.setattr(Warehouse, "fresh", staticmethod(lambda s, label: seen.append(fresh(s, label)) or seen[-1]))
    history.restated_monthly_figures(spark, root)
    like = reports.monthly_summary_deduplicated(spark, root)
    assert_same(history.read_months(spark, seen[0].path("monthly"), like), reports.MONTHLY_SUMMARY_DEDUPLICATED_SQL, root)
