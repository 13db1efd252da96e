"""Sums of repeated grains, first loads without files and raw tables without rows; rows are made up."""

from datetime import date, datetime, timezone
from decimal import Decimal

from caudal.feeds import GAS, OIL
from caudal.operators import silver
from caudal.plans.loads import bronze_schema, ingest_feed, read_bronze, run_log_rows
from caudal.plans.warehouse import Warehouse

NOW = datetime(2025, 7, 1, 12, tzinfo=timezone.utc)


def _silver(spark, feed, rows, key):
    measures = [feed.primary, *feed.secondary]
    ddl = "fecha date, cuenca string, ubicacion string, campo string, operador string, " + ", ".join(
        f"{m} decimal(28,9)" for m in measures)
    return spark.createDataFrame([(date(2020, 1, 1), "c", "u", key, "o", *[Decimal("0.000000001")] * len(measures))] * rows, ddl)


def test_sums_of_a_repeated_grain_equal_those_of_its_pairs(spark):
    oil = _silver(spark, OIL, 3000, "hot").unionByName(_silver(spark, OIL, 2, None))
    gas = _silver(spark, GAS, 2000, "hot").unionByName(_silver(spark, GAS, 3, None))
    rows = silver.unified_sums(oil, gas).collect()
    hot = [r for r in rows if r.campo == "hot"]
    assert len(hot) == 1 and hot[0].petroleo_mbd == hot[0].nitrogeno_mmpcd == Decimal("0.006")
    assert sorted(r.petroleo_mbd or Decimal(0) for r in rows if r.campo is None) == [0, Decimal("0.000000002")]


def test_first_load_without_files_logs_one_row_and_survives_a_failed_write(spark):
    wh = Warehouse.fresh(spark, "first-load")
    raw = spark.createDataFrame([("1/1/2020", "c", "u", "f", "o", "1", "1", "", "x/staging/energia/oil/production/a.csv")],
                                [*OIL.raw_columns, "source_filename"])
    inventory = spark.createDataFrame([(raw.first()["source_filename"], NOW, None)], "uri string, updated timestamp, md5_hash string")
    ingest_feed(spark, wh, OIL, inventory.limit(0), raw, "none", NOW)
    assert [(r.files_claimed, r.rows_loaded) for r in run_log_rows(spark, wh).collect()] == [(0, 0)]

    other = Warehouse.fresh(spark, "failed-write")
    # a folder without data files, as a failed write leaves it
    spark.createDataFrame([], bronze_schema(OIL)).write.partitionBy("run_id").parquet(other.path("oil_bronze"))
    ingest_feed(spark, other, OIL, inventory, raw, "next", NOW)
    assert read_bronze(spark, other, OIL).count() == 1
