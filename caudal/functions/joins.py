"""Join helpers: broadcast only a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension-like side may hold and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when `df` has at most `max_rows` rows.

    The count stops at `max_rows + 1`, so the check is cheap on a large side.
    Beyond the bound the side is returned as is and Spark plans a shuffle join
    (adaptive execution may still pick a broadcast from runtime sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
