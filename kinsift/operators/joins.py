"""Join hints that choose between a broadcast and a sort-merge join by row count.

Spark chooses by file size. Ids and scores compress so well that it treats a table with millions of
rows as small, and broadcasting it then takes hundreds of megabytes on the driver and in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Driver memory fits a few dozen concurrent broadcasts of this many rows.
MAX_BROADCAST_ROWS = 150_000


def shuffled_if_many(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Hint a sort-merge join if ``rows`` is too large to broadcast; otherwise let Spark choose."""
    if n_rows is None:
        n_rows = rows.select().limit(MAX_BROADCAST_ROWS + 1).count()
    return rows.hint("merge") if n_rows > MAX_BROADCAST_ROWS else rows


def broadcast_if(is_small: bool, rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if small, else hint a sort-merge join. The other side is never broadcast."""
    return broadcast(rows) if is_small else rows.hint("merge")
