"""The merge with hot-key salting gives exactly the rows of the plain merge.

Rows are made up for the test: one grain key repeated on both sides, one
repeated on one side only, NULL keys and ordinary keys.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caudal.operators import silver

OIL_SCHEMA = ("fecha date, cuenca string, ubicacion string, campo string, operador string, "
              "petroleo_mbd decimal(28,9), liquidos_mbd decimal(28,9), condensado_mbd decimal(28,9)")
GAS_SCHEMA = ("fecha date, cuenca string, ubicacion string, campo string, operador string, "
              "gas_natural_sin_nitrogeno_mmpcd decimal(28,9), nitrogeno_mmpcd decimal(28,9)")


def _frames(spark):
    import datetime as dt
    from decimal import Decimal as D
    d = dt.date(2024, 1, 1)
    oil = [(d, "B", "T", "HOT", "Op", D(i), D(0), D(0)) for i in range(40)]
    oil += [(d, "B", "T", "ONE_SIDED", "Op", D(i), D(1), D(1)) for i in range(30)]
    oil += [(d, None, "T", "HOT", "Op", D(5), D(0), D(0))] * 3
    oil += [(d, "B", "T", f"F{i}", "Op", D(i), D(0), D(0)) for i in range(10)]
    gas = [(d, "B", "T", "HOT", "Op", D(i), D(1)) for i in range(7)]
    gas += [(d, None, "T", "HOT", "Op", D(9), D(1))] * 2
    gas += [(d, "B", "T", f"F{i}", "Op", D(i), D(0)) for i in range(5, 15)]
    return spark.createDataFrame(oil, OIL_SCHEMA), spark.createDataFrame(gas, GAS_SCHEMA)


def test_salted_merge_equals_plain_merge(spark):
    oil, gas = _frames(spark)
    plain = Counter(map(tuple, silver.unify_feeds(oil, gas).collect()))
    salted_df = silver.unify_feeds(oil, gas, hot_key_rows=20)
    salted = Counter(map(tuple, salted_df.collect()))
    assert salted == plain
    assert sum(plain.values()) == 40 * 7 + 30 + 3 + 2 + 5 + 5 + 5
    hot = silver.hot_keys(oil, gas, ["fecha", "cuenca", "ubicacion", "campo", "operador"], 20)
    assert sorted(r.campo for r in hot.collect()) == ["HOT", "ONE_SIDED"]
    assert salted_df.where(F.col("cuenca").isNull()).count() == 5
    # with sampling in use the same keys are found and counted exactly
    sampled = silver.hot_keys(oil, gas, ["fecha", "cuenca", "ubicacion", "campo", "operador"], 20,
                              expected_sample_rows=10).collect()
    assert {(r.campo, r.n_oil, r.n_gas) for r in sampled} == {("HOT", 40, 7), ("ONE_SIDED", 30, 0)}


@pytest.mark.parametrize("n_oil,n_gas", [(90, 3), (4, 70), (50, 60)])
def test_keys_heavy_on_either_or_both_sides(spark, n_oil, n_gas):
    """Repeated rows included: equal rows are spread over the grid as well."""
    keys = "date'2024-01-01' as fecha, 'B' as cuenca, 'T' as ubicacion, 'HOT' as campo, 'Op' as operador"
    amount = lambda n, *cols: ", ".join(f"cast(id % {n} as decimal(28,9)) as {c}" for c in cols)
    oil = spark.range(n_oil).selectExpr(*f"{keys}, {amount(7, *silver.UNIFIED_MEASURES[:3])}".split(", "))
    gas = spark.range(n_gas).selectExpr(*f"{keys}, {amount(5, *silver.UNIFIED_MEASURES[3:])}".split(", "))
    got = silver.unify_feeds(oil, gas, hot_key_rows=20)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, silver.unify_feeds(oil, gas).collect()))
    assert got.count() == n_oil * n_gas
