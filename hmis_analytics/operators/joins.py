"""Broadcast decisions with a proven size bound.

Metadata snapshots and programmes are promised not to grow with the data,
so lookups built from them are always broadcast. Org-unit lookups grow with
the tree; they are broadcast only while the tree's row count, an upper bound
of any lookup built from it, stays under ``MAX_BROADCAST_ROWS``. Beyond it
the join is left to a shuffle join (sort-merge, or AQE's runtime choice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A few short text columns per row: 500k rows stay around 50 MB per executor.
MAX_BROADCAST_ROWS = 500_000


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a lookup whose size is bounded by a promise of the inputs."""
    return F.broadcast(df)


def broadcast_if_small(df: DataFrame, upper_bound_rows: int, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only if ``upper_bound_rows`` proves it small."""
    return F.broadcast(df) if upper_bound_rows <= limit else df
