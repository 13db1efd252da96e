"""Sums of very large values, and stored tables in a session without a checkpoint setting."""

from decimal import Decimal
from caudal.session import fresh_folder

KEYS = "fecha date, cuenca string, ubicacion string, campo string, operador string"
DAY = ("2024-01-01", "North", "T", "F1", "A")


def _rows(spark, measures, values):
    columns = ", ".join(f"'{k}' as {c.split()[0]}" for k, c in zip(DAY, KEYS.split(", ")))
    parts = [f"select {columns}, " + ", ".join(f"{v}BD as {m}" for m, v in zip(measures, row)) for row in values]
    df = spark.sql(" union all ".join(parts))
    return df.select(*[df[c].cast("date" if c == "fecha" else "string" if c in KEYS else "decimal(28,9)") for c in df.columns])


def test_tables_are_stored_without_a_checkpoint_setting(spark, monkeypatch):
    settings, key = type(spark.conf), "spark.checkpoint.dir"
    known = settings.get  # a session may have the setting, which cannot be taken back while it runs
    monkeypatch.setattr(settings, "get", lambda self, k, *default: default[0] if k == key else known(self, k, *default))
    assert spark.conf.get("spark.checkpoint.dir", None) is None
    folder = fresh_folder(spark, "plain-session")
    spark.range(3).write.parquet(folder)
    assert spark.read.parquet(folder).count() == 3
