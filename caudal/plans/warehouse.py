"""Locations of the warehouse layers under one root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from caudal.session import fresh_folder

LAYOUT = {
    "oil_bronze": "bronze/oil_production",
    "gas_bronze": "bronze/gas_production",
    "oil_silver": "silver/oil_production",
    "gas_silver": "silver/gas_production",
    "unified": "silver/produccion_unificada",
    "catalog": "silver/cat_campos",
    "catalog_in": "silver/produccion_en_catalogo",
    "catalog_out": "silver/produccion_fuera_de_catalogo",
    "daily": "gold/resumen_produccion_diaria",
    "monthly": "gold/resumen_produccion_mensual",
    "annual": "gold/resumen_produccion_anual",
    "manifest": "control/bronze_manifest",
    "run_log": "control/run_log",
    "quarantine": "control/quarantine",
    "deliveries": "control/checked_deliveries",
    "quality": "control/quality_report",
}


@dataclass(frozen=True)
class Warehouse:
    """One warehouse: every layer is a Parquet table in its own folder."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{LAYOUT[table]}"

    @staticmethod
    def fresh(spark: SparkSession, label: str) -> "Warehouse":
        """An empty warehouse in a new folder of the shared root."""
        return Warehouse(fresh_folder(spark, label))
