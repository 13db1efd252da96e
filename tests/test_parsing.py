"""Typing rules checked on generated text against a plain Python statement of them."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from caudal.functions import date_class, normalize_name, parse_date, parse_decimal

DMY = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
ISO = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def expected_date(s):
    if s is None:
        return None
    t = s.strip()
    m = DMY.fullmatch(t)
    if m:
        d, mo, y = map(int, m.groups())
    else:
        m = ISO.fullmatch(t)
        if not m:
            return None
        y, mo, d = map(int, m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def expected_decimal(s):
    if s is None:
        return None
    t = s.strip()
    if not NUM.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 19 else None


def _dates(rng, n):
    out = [None, "", " ", "ND", "sin dato", "01.07.2021", "01-07-2021", "01/02/20", "2020/01/02"]
    for _ in range(n):
        d, m = str(rng.randint(0, 33)), str(rng.randint(0, 14))
        y = str(rng.choice([rng.randint(1000, 2999), rng.randint(0, 99)]))
        if rng.random() < 0.5:
            d, m = d.zfill(2), m.zfill(2)
        s = f"{d}/{m}/{y}" if rng.random() < 0.6 else f"{y}-{m}-{d}"
        if rng.random() < 0.2:
            s = " " * rng.randint(1, 3) + s + " " * rng.randint(0, 2)
        if rng.random() < 0.05:
            s = s.replace("/", "-", 1)
        out.append(s)
    return out


def _numbers(rng, n):
    out = [None, "", "  ", "-", "n/a", "1,234.50", "0,75", "1..2", "1.2.3", ".5", "5.", "+7", "1e5",
           "9999999999999999999.999999999", "10000000000000000000", "0.0000000005", "-0.0000000005"]
    for _ in range(n):
        s = rng.choice(["", "-", "+"]) + str(rng.randint(0, 10 ** rng.randint(0, 21)))
        if rng.random() < 0.7:
            s += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 11)))
        if rng.random() < 0.1:
            s = " " + s + " "
        if rng.random() < 0.05:
            s = s.replace(".", ",")
        out.append(s)
    return out


def test_parse_date_matches_rule(spark):
    texts = _dates(random.Random(7), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_date("s").alias("d"), date_class("s").alias("c")).collect()
    for r in got:
        assert r.d == expected_date(r.s), r.s
        assert (r.c in ("dmy", "iso")) == (r.d is not None), r.s
        if r.s is None:
            assert r.c == "null"


def test_parse_decimal_matches_rule(spark):
    texts = _numbers(random.Random(11), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    for r in df.select("s", parse_decimal("s").alias("v")).collect():
        assert r.v == expected_decimal(r.s), r.s


def test_normalize_name_laws(spark):
    names = ["Área Norte", "AREA  NORTE.", "área norte ", "Gas y Petróleo, S.A. de C.V.",
             "GAS Y PETROLEO SA DE CV", "Loñuhu-93", " . ", "Cuenca\tNorte", None]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    once = df.select("s", normalize_name("s").alias("n"))
    twice = once.select("s", "n", normalize_name("n").alias("nn")).collect()
    by = {r.s: r for r in twice}
    assert by["Área Norte"].n == by["AREA  NORTE."].n == by["área norte "].n == "AREA NORTE"
    assert by["Gas y Petróleo, S.A. de C.V."].n == by["GAS Y PETROLEO SA DE CV"].n
    assert by["Loñuhu-93"].n == "LONUHU-93" and by[" . "].n is None and by[None].n is None
    assert by["Cuenca\tNorte"].n == "CUENCA NORTE"
    assert all(r.n == r.nn for r in twice)
    assert df.where(F.col("s").isNotNull()).count() == len(names) - 1


def test_any_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("\t01/02/2020\u00a0", "\r\n1.5\u2003")], "d string, n string")
    got = rows.select(parse_date("d").cast("string").alias("d"), parse_decimal("n").alias("n")).first()
    assert got.d == "2020-02-01" and got.n == 1.5


def test_names_are_normalised_once_per_value(spark):
    names = spark.range(1).selectExpr("string(id) as name").select(normalize_name("name").alias("name"))
    assert names._jdf.queryExecution().optimizedPlan().toString().count("upper(") == 1
