"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Left join ``facts`` to a lookup table keyed by ``key``.

    The lookup is broadcast only after its row count is checked against
    ``limit``; a larger lookup falls back to a shuffle join chosen by the
    optimizer.
    """
    small = lookup.limit(limit + 1).count() <= limit
    side = F.broadcast(lookup) if small else lookup
    return facts.join(side, on=key, how="left")
