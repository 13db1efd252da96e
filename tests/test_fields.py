"""Volumes per operator and proposed catalog entries against their reference SQL."""

import pytest

from caudal.operators import volumes
from caudal.plans import fields
from caudal.sources.tables import read_table
from tests.helpers import assert_same, data_dir

CASES = [
    (fields.annual_production_volumes, fields.ANNUAL_PRODUCTION_VOLUMES_SQL),
    (fields.propose_catalog_entries, fields.PROPOSE_CATALOG_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, job, sql):
    root = data_dir("odd")
    assert_same(job(spark, root), sql, root)


def test_proposals_complete_the_catalog(spark):
    root = data_dir("odd")
    catalog = read_table(spark, root, "field_catalog").select("cuenca", "ubicacion", "campo")
    rows = fields.typed_places(spark, root)
    proposed = volumes.propose_entries(rows, catalog)
    assert proposed.count() > 0
    assert volumes.propose_entries(rows, catalog.unionByName(proposed.select(*catalog.columns))).count() == 0


def test_ties_go_to_the_first_name(spark):
    """Made-up rows: two basins on two rows each, spelled differently, and a location on one row only."""
    rows = spark.createDataFrame([("Sur", None, "é 1"), ("SUR.", None, "E  1"), ("Norte", "T", "e 1"), ("norte", None, "E 1"), (None, None, "E 1")],
                                 "cuenca string, ubicacion string, campo string").selectExpr("date'2024-01-01' as fecha", "*")
    got = volumes.propose_entries(rows, rows.where("false")).collect()
    assert [(r.campo, r.cuenca, r.ubicacion, r["rows"]) for r in got] == [("E 1", "NORTE", "T", 5)]


def test_proposals_read_the_rows_once(spark, tmp_path):
    """What is left to compute after the call reads the stored spellings, not the rows."""
    spark.sql("select date'2024-01-01' as fecha, 'N' as cuenca, 'T' as ubicacion, 'F' as campo").write.parquet(str(tmp_path / "rows"))
    catalog = spark.createDataFrame([("G",)], "campo string")
    got = volumes.propose_entries(spark.read.parquet(str(tmp_path / "rows")), catalog)
    assert got.inputFiles() == [] and [r.campo for r in got.collect()] == ["F"]


def test_monthly_volumes_read_the_rates_once(spark):
    rates = spark.range(4).selectExpr("date'2024-02-01' as fecha", "if(id < 2, 'F', null) as campo", "'A' as operador",
                                      "cast(id as decimal(28,9)) as rate")
    got = volumes.monthly_volumes(rates, ["campo", "operador"])
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert {r.campo: r.volume for r in got.collect()} == {"F": 0.5 * 29, None: 5.0 * 29}
