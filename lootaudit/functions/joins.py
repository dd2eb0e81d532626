"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast explicitly.  Above it the
# join is left to Catalyst and adaptive execution.
BROADCAST_MAX_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    The check runs a count limited to ``max_rows + 1`` rows, so it never
    scans more than that many rows of a large input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small."""
    return F.broadcast(df) if is_small(df, max_rows) else df
