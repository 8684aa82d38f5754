"""Joins against lookup tables whose size is checked before they are broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) shipped whole to every task; beyond it the join shuffles both sides.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    The count is taken on the lookup itself, so the decision follows the data
    rather than an estimate. Larger lookups are returned unmarked and join by
    shuffle, where adaptive execution can still split skewed keys.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
