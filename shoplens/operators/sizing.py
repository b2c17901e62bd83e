"""Size checks that guard explicit broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast; larger ones fall back to
# a shuffled join chosen by the planner.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    Beyond the bound the planner picks a shuffled join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
