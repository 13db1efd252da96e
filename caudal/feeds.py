"""Feed definitions: the two production feeds are two settings of one shape."""

from __future__ import annotations

from dataclasses import dataclass

# Grain of a production row: one report date for one field of one operator.
GRAIN = ["fecha", "cuenca", "ubicacion", "campo", "operador"]
DIMENSIONS = ["cuenca", "ubicacion", "campo", "operador"]
# Sort order of stored production rows: date ranges and fields stay narrow per row group.
CLUSTER_KEYS = ["fecha", "campo"]
# Lineage columns stamped on every bronze row.
LINEAGE = ["source_filename", "file_modified_at", "run_id", "ingestion_timestamp_utc"]

DECIMAL = "decimal(28,9)"


@dataclass(frozen=True)
class Feed:
    """Settings of one production feed."""

    domain: str
    raw_columns: tuple[str, ...]
    measures: tuple[str, ...]
    primary: str
    accepts_new_columns: bool

    @property
    def pattern(self) -> str:
        """SQL LIKE pattern of landing files that this feed may load."""
        return f"%/staging/energia/{self.domain}/production/%.csv"

    @property
    def secondary(self) -> tuple[str, ...]:
        return tuple(m for m in self.measures if m != self.primary)

    @property
    def typed_columns(self) -> list[str]:
        """Column order of typed rows: grain, measures (primary first), file."""
        return GRAIN + [self.primary, *self.secondary] + ["source_filename"]

    @property
    def bronze_columns(self) -> list[str]:
        return GRAIN + [self.primary, *self.secondary] + LINEAGE

    @property
    def silver_columns(self) -> list[str]:
        return GRAIN + [self.primary, *self.secondary]


OIL = Feed(
    domain="oil",
    raw_columns=("fecha", "cuenca", "ubicacion", "campo", "operador",
                 "liquidos_mbd", "petroleo_mbd", "condensado_mbd"),
    measures=("petroleo_mbd", "liquidos_mbd", "condensado_mbd"),
    primary="petroleo_mbd",
    accepts_new_columns=True,
)

GAS = Feed(
    domain="gas",
    raw_columns=("fecha", "cuenca", "ubicacion", "campo", "operador",
                 "gas_natural_sin_nitrogeno_mmpcd", "nitrogeno_mmpcd"),
    measures=("gas_natural_sin_nitrogeno_mmpcd", "nitrogeno_mmpcd"),
    primary="gas_natural_sin_nitrogeno_mmpcd",
    accepts_new_columns=False,
)

FEEDS = {"oil": OIL, "gas": GAS}

# Measures of the unified table, and its two derived totals.
UNIFIED_MEASURES = ["petroleo_mbd", "liquidos_mbd", "condensado_mbd",
                    "gas_natural_sin_nitrogeno_mmpcd", "nitrogeno_mmpcd"]
UNIFIED_TOTALS = ["produccion_liquidos_total_mbd", "produccion_gas_total_mmpcd"]
UNIFIED_COLUMNS = GRAIN + UNIFIED_MEASURES + UNIFIED_TOTALS

# Rows of one grain key, on one side, from which the stored merge salts the key;
# with fewer rows, each may carry the list of all.
HOT_KEY_ROWS = 10_000

# Manifest claim statuses that a new run takes again.
RETRYABLE_STATUSES = ("failed", "rejected", "processed_with_errors")
LEASE_MINUTES = 60
EMPTY_FILE_ERROR = "ALL_ROWS_REJECTED_OR_EMPTY"
