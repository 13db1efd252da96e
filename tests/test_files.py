"""Landing files: CSV scans, catalog CSV, file inventory and schema-evolving appends.

All files here are written by the tests with made-up rows.
"""

import hashlib
import os
from datetime import date

from pyspark.sql import functions as F

from caudal.feeds import OIL
from caudal.sources import deliveries, files, sinks

HEADER = "fecha,cuenca,ubicacion,campo,operador,liquidos_mbd,petroleo_mbd,condensado_mbd\n"


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_scan_raw_csv_keeps_text_and_tags_files(spark, tmp_path):
    folder = tmp_path / "staging/energia/oil/production"
    _write(str(folder / "a b#%20ñ.csv"), HEADER + "01/01/2024,North,Terrestre,F1,OpA,12,0010,2\n 2/1/2024 ,,Terrestre,F2,OpA,x,1,\n")
    _write(str(folder / "b.csv"), HEADER)  # header only
    rows = sorted(deliveries.scan_raw_csv(spark, str(tmp_path), OIL).collect(), key=lambda r: r.campo)
    assert len(rows) == 2
    assert rows[0].petroleo_mbd == "0010" and rows[0].source_filename.endswith("/a b#%20ñ.csv")
    assert rows[1].fecha == " 2/1/2024 " and rows[1].cuenca is None


def test_scan_raw_csv_binds_by_header(spark, tmp_path):
    _write(str(tmp_path / "swapped.csv"), "cuenca,fecha,ubicacion,campo,operador,liquidos_mbd,petroleo_mbd,condensado_mbd\n"
                                          "North,01/01/2024,T,F1,OpA,1,1,1\n")
    _write(str(tmp_path / "short.csv"), "fecha,cuenca\n01/01/2024,North\n")
    rows = deliveries.scan_raw_csv(spark, str(tmp_path), OIL).collect()
    assert [(r.fecha, r.cuenca) for r in rows] == [("01/01/2024", "North")]


def test_catalog_csv_with_byte_order_mark(spark, tmp_path):
    path = str(tmp_path / "catalog.csv")
    _write(path, "﻿cuenca,ubicacion,campo\nNorth,Terrestre,F1\nNorth,Terrestre,F1\n")
    df = files.read_catalog_csv(spark, path)
    assert df.columns == ["cuenca", "ubicacion", "campo"]
    assert df.where(F.col("cuenca") == "North").count() == 2


def test_file_inventory_lists_every_file_with_hash(spark, tmp_path):
    _write(str(tmp_path / "x/one.csv"), "a\n")
    _write(str(tmp_path / "x/y/two.txt"), "b\n")
    _write(str(tmp_path / "x/y/none + 3.csv"), "")
    inv = {os.path.basename(r.uri): r for r in deliveries.file_inventory(spark, str(tmp_path / "x"), with_hash=True).collect()}
    assert sorted(inv) == ["none + 3.csv", "one.csv", "two.txt"]
    assert all(r.updated is not None and r.md5_hash == hashlib.md5(text).hexdigest()
               for r, text in ((inv["one.csv"], b"a\n"), (inv["none + 3.csv"], b"")))
    assert inv["none + 3.csv"].size_bytes == 0


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` Petroleo  MBD` int, `FECHA` int")
    assert files.normalize_headers(df).columns == ["petroleo_mbd", "fecha"]


def test_append_new_columns_keeps_old_rows(spark, tmp_path):
    path = str(tmp_path / "bronze")
    sinks.append_new_columns(spark.createDataFrame([("a", 1)], "k string, v int"), path)
    out = sinks.append_new_columns(spark.createDataFrame([("b", 2, "x")], "k string, v int, extra string"), path)
    rows = {r.k: r for r in out.collect()}
    assert out.columns == ["k", "v", "extra"]
    assert rows["a"].extra is None and rows["b"].extra == "x"


def test_a_date_filter_reads_only_its_folders(spark, tmp_path):
    path = str(tmp_path / "bronze")
    rows = [(f"{y}-{m:02}-01", f"F{m}", "A", y) for y in range(1990, 2000) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "fecha string, campo string, operador string, v int").withColumn("fecha", F.col("fecha").cast("date"))
    sinks.write_by_date(df, path)
    part = sinks.read_by_date(spark, path, date(1994, 3, 1), date(1996, 2, 1))
    assert part.columns == df.columns and part.count() == 23
    assert {os.path.basename(os.path.dirname(f)) for f in part.select("_metadata.file_path").distinct().toPandas()["file_path"]
            } == {"periodo=1994-01-01", "periodo=1995-01-01", "periodo=1996-01-01"}
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(periodo" in plan
    assert sinks.read_by_date(spark, path).count() == len(rows)
