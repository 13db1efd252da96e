"""Approximate aggregates checked against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from caudal.feeds import OIL
from caudal.operators import bronze
from caudal.operators.sketches import approx_fields_per_operator, approx_quantiles_by_basin
from caudal.plans import reports
from caudal.sources.tables import raw_lines
from tests.helpers import data_dir


def test_fields_estimate_within_five_percent(spark):
    root = data_dir("odd")
    typed = bronze.typed_rows(raw_lines(spark, root, OIL), OIL)
    exact = {r.operador: (r.rows, r.fields) for r in typed.where(F.col("operador").isNotNull())
             .groupBy("operador").agg(F.count("*").alias("rows"),
                                      F.count_distinct("campo").alias("fields")).collect()}
    got = {r.operador: (r.rows, r.fields_estimate)
           for r in reports.approx_fields_per_operator(spark, root).collect()}
    assert got.keys() == exact.keys()
    for op, (rows, fields) in exact.items():
        assert got[op][0] == rows
        assert abs(got[op][1] - fields) <= 0.05 * fields


def test_quantiles_are_values_near_the_exact_rank(spark):
    root = data_dir("odd")
    typed = bronze.typed_rows(raw_lines(spark, root, OIL), OIL).where(F.col("cuenca").isNotNull())
    values = {}
    for r in typed.select("cuenca", "petroleo_mbd").collect():
        values.setdefault(r.cuenca, []).append(r.petroleo_mbd)
    rows = reports.approx_oil_quantiles_by_basin(spark, root).collect()
    assert {r.cuenca for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.cuenca])
        n = len(vs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == est]
            assert positions, f"{est} is not a value of {r.cuenca}"
            assert any(abs(p - target) <= slack for p in positions)


def test_sketches_on_hand_made_rows(spark):
    # made-up rows: one operator with many fields, one with a single field, NULLs
    rows = [("2020-01-01", "B1", f"F{i}", "OpA", str(i)) for i in range(300)]
    rows += [("2020-01-01", "B2", "G", "OpB", "1.5")] * 5 + [("2020-01-01", None, None, None, "2")]
    df = spark.createDataFrame(rows, "fecha string, cuenca string, campo string, operador string, petroleo_mbd string")
    typed = df.select(F.to_date("fecha").alias("fecha"), "cuenca", "campo", "operador",
                      F.col("petroleo_mbd").cast("decimal(28,9)").alias("petroleo_mbd"))
    est = {r.operador: r for r in approx_fields_per_operator(typed).collect()}
    assert set(est) == {"OpA", "OpB"}
    assert abs(est["OpA"].fields_estimate - 300) <= 15 and est["OpB"].fields_estimate == 1
    q = {r.cuenca: r for r in approx_quantiles_by_basin(typed).collect()}
    assert set(q) == {"B1", "B2"} and float(q["B2"].p50) == 1.5 and q["B1"].n == 300
