"""Decline fits and forecasts checked against a brute-force numpy fit.

The monthly rows are made up for the tests.
"""

import math
from decimal import Decimal

import numpy as np

from caudal.operators import decline


def _months(spark, series):
    rows = []
    for campo, start, values in series:
        for i, v in enumerate(values):
            m = start + i
            rows.append((campo, m // 12, m % 12 + 1, None if v is None else Decimal(str(v))))
    return spark.createDataFrame(rows, "campo string, anio bigint, mes bigint, oil_month decimal(38,9)")


SERIES = [
    ("decline", 2000 * 12, [round(100 * math.exp(-0.05 * t) * (1 + 0.01 * ((t * 7) % 3 - 1)), 6) for t in range(30)]),
    ("flat", 2010 * 12 + 5, [4.0] * 14),
    ("short", 2020 * 12, [1.0, 2.0, 3.0]),
    ("gappy", 1990 * 12, [5.0, 0.0, 4.5, -1.0, 4.0, 3.8, 3.5, 3.3, 3.1, 2.9, 2.8, 2.6, 2.5, 2.3]),
]


def _brute(values, start):
    pts = [(start + i, v) for i, v in enumerate(values) if v is not None and v > 0]
    if len(pts) < 12:
        return None
    m0 = pts[0][0]
    t = np.array([m - m0 for m, _ in pts], dtype=float)
    y = np.log(np.array([v for _, v in pts], dtype=float))
    b, a = np.polyfit(t, y, 1)
    r2 = None if y.min() == y.max() else float(np.corrcoef(t, y)[0, 1] ** 2)
    return len(pts), math.exp(a), -b, r2, m0


def test_decline_fit_matches_numpy(spark):
    got = {r.campo: r for r in decline.decline_fit(_months(spark, SERIES)).collect()}
    for campo, start, values in SERIES:
        want = _brute(values, start)
        if want is None:
            assert campo not in got
            continue
        months, rate, dec, r2, _ = want
        r = got[campo]
        assert r.months == months
        assert math.isclose(r.initial_rate, rate, rel_tol=1e-9)
        assert math.isclose(r.decline_rate, dec, rel_tol=1e-9, abs_tol=1e-12)
        assert (r.r2 is None) == (r2 is None)
        if r2 is not None:
            assert math.isclose(r.r2, r2, rel_tol=1e-9)


def test_forecast_follows_the_fit_or_the_recent_mean(spark):
    rows = decline.forecast(_months(spark, SERIES)).collect()
    by_field = {}
    for r in rows:
        by_field.setdefault(r.campo, []).append(r)
    assert set(by_field) == {c for c, _, _ in SERIES}
    for campo, start, values in SERIES:
        out = sorted(by_field[campo], key=lambda r: r.horizon)
        assert [r.horizon for r in out] == list(range(1, 13))
        last = start + len(values) - 1
        assert [(r.anio, r.mes) for r in out] == [((last + h) // 12, (last + h) % 12 + 1) for h in range(1, 13)]
        fit = _brute(values, start)
        if fit:
            _, rate, dec, _, m0 = fit
            for r in out:
                assert r.method == "exponential_decline"
                assert math.isclose(r.forecast_oil, rate * math.exp(-dec * (last + r.horizon - m0)), rel_tol=1e-9)
        else:
            recent = [v for v in values[-12:] if v is not None]
            assert all(r.method == "recent_mean" and math.isclose(r.forecast_oil, sum(recent) / len(recent))
                       for r in out)
