"""Reports that deal the rows of both feeds to tasks once, with the rows that this must give."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from caudal.feeds import GAS, GRAIN, OIL
from caudal.operators import analytics, silver, vintages
from caudal.plans.landing import fill_bronze
from caudal.plans.warehouse import Warehouse
from caudal.sources.sinks import read_by_date, write_by_date


def _bronze(spark, feed, rows):
    """Made-up deliveries: (date, basin, field, operator, value, file, month of delivery)."""
    df = spark.createDataFrame(rows, "d string, cuenca string, campo string, operador string, v string, source_filename string, t string")
    return df.select(F.col("d").cast("date").alias("fecha"), "cuenca", F.lit("T").alias("ubicacion"), "campo", "operador",
                     F.col("v").cast("decimal(28,9)").alias(feed.primary),
                     *[F.lit(None).cast("decimal(28,9)").alias(m) for m in feed.secondary],
                     "source_filename", F.col("t").cast("timestamp").alias("file_modified_at"))


OIL_ROWS = [("2024-01-01", "N", "F1", "A", "1", "a", "2024-02-01"), ("2024-01-01", "N", "F1", "A", "2", "b", "2024-04-01"),
            ("2024-01-02", "N", "F1", "A", "3", "a", "2024-02-01"), ("2024-01-02", None, "F2", "A", "4", "a", "2024-02-01"),
            ("2024-02-01", "N", "F1", "B", "5", "b", "2024-04-01")]
GAS_ROWS = [("2024-01-01", "N", "F1", "A", "7", "g", "2024-02-01"), ("2024-01-02", None, "F2", "A", "8", "g", "2024-02-01"),
            ("2024-03-01", "N", "F3", "B", "9", "g", "2024-02-01"), ("2024-03-01", "N", "F3", "B", "6", "f", "2024-02-01")]


def _shuffles(df) -> int:
    """Shuffles of a plan that has not run yet."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_newest_deliveries_merge_in_one_shuffle(spark):
    oil, gas = _bronze(spark, OIL, OIL_ROWS), _bronze(spark, GAS, GAS_ROWS)
    steps = silver.unify_feeds(*(silver.silver_feed(silver.latest_delivery(df, f), f) for df, f in ((oil, OIL), (gas, GAS))))
    merged = silver.latest_unified(oil, gas)
    assert merged.columns == steps.columns and _shuffles(merged) == 1
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, steps.collect()))


def test_vintages_shuffle_each_delivered_row_once(spark):
    known = vintages.annual_by_vintage(_bronze(spark, OIL, OIL_ROWS), OIL)
    plan = known._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "campo" in line]
    assert sorted((str(r.vintage), r.oil, r.grains) for r in known.collect()) == [
        ("2024-02-01", 8, 3), ("2024-03-01", 8, 3), ("2024-04-01", 14, 4)]


def test_takeovers_compare_lists_without_joins(spark):
    rows = [("2024-01-01", "F", "A"), ("2024-01-09", "F", "B"), ("2024-03-01", "F", "B"), ("2024-03-01", "F", "C"),
            ("2024-03-02", "F", "D"), ("2024-04-01", "F", "B"), ("2024-05-01", "F", "B"), ("2024-05-01", "F", "A"), ("2024-05-01", None, "A")]
    unified = spark.createDataFrame(rows, "d string, campo string, operador string").withColumn("fecha", F.col("d").cast("date"))
    found = analytics.operator_takeovers(unified)
    assert sorted(map(tuple, found.collect())) == [("F", 2024, 3, "C", 2), ("F", 2024, 3, "D", 2)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_rows_of_stored_periods_are_written_as_they_lie(spark, tmp_path):
    rows = _bronze(spark, OIL, OIL_ROWS + [("2023-05-01", "N", "F1", "A", "1", "a", "2024-02-01")])
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    write_by_date(rows, first)
    write_by_date(read_by_date(spark, first), second, in_periods=True)
    assert Counter(map(tuple, read_by_date(spark, second).collect())) == Counter(map(tuple, rows.collect()))
    files = [len(list((tmp_path / t).glob("periodo=*/*.parquet"))) for t in ("first", "second")]
    assert files == [2, 2]


def test_stored_merge_shuffles_both_feeds_once(spark):
    repeats = [("2024-01-01", "N", "F1", "A", "3", "c", "2024-05-01")]
    oil = silver.silver_feed(_bronze(spark, OIL, OIL_ROWS), OIL)
    gas = silver.silver_feed(_bronze(spark, GAS, GAS_ROWS + repeats), GAS)
    merged = silver.unify_feeds(oil, gas, hot_key_rows=1000)
    assert _shuffles(merged) == 1
    plain = silver.unify_feeds(oil, gas)
    assert merged.columns == plain.columns and Counter(map(tuple, merged.collect())) == Counter(map(tuple, plain.collect()))


def test_known_lines_fill_bronze_without_a_shuffle(spark, tmp_path):
    # made-up lines of one year in two tasks, each of which writes its own file
    lines = spark.range(0, 20, 1, 2).select(F.lit("2024-01-01").alias("fecha"), *[F.lit("N").alias(c) for c in GRAIN[1:]],
                                            *[F.col("id").cast("string").alias(m) for m in OIL.measures], F.lit("a").alias("source_filename"))
    wh = Warehouse(str(tmp_path))
    fill_bronze(spark, wh, OIL, lines, "r", datetime(2025, 1, 1))
    assert read_by_date(spark, wh.path("oil_bronze")).count() == 20
    assert len(list(tmp_path.glob("bronze/oil_production/periodo=*/*.parquet"))) == 2
