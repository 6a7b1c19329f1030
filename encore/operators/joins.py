"""Join helpers that pick a broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
# A few million short keys stay well within executor memory.
BROADCAST_ROW_LIMIT = 2_000_000
# Rows that a task gets, about, when many rows are dealt by a key.
ROWS_PER_TASK = 500_000
FEW_TASKS = 8


def by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` dealt by ``key``: into the session's shuffle partitions, or more if ``rows`` need them.

    Adaptive execution may merge partitions of a small table only: it looks at compressed bytes, and
    many rows with alike ids take few.
    """
    needed = -(-rows // ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(needed, usual), key) if needed > FEW_TASKS else df.repartition(key)


def bounded_broadcast(side: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``side`` for broadcast if it has at most ``row_limit`` rows.

    The count is one cheap job over the (small) side.  A larger side is left to
    the planner: adaptive execution then shuffles both sides and splits skewed
    partitions of the large one.
    """
    n = side.count()
    return F.broadcast(side) if n <= row_limit else side


def anti_join(left: DataFrame, right: DataFrame, on, row_limit: int = BROADCAST_ROW_LIMIT,
              small: bool | None = None) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right`` (key columns only).

    ``small`` states that ``right`` is known to be within the broadcast limit
    (for example because its source table was counted); when it is None the
    key table is counted here.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = right.select(*keys).where(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))).distinct()
    if small is None:
        side = bounded_broadcast(right_keys, row_limit)
    else:
        side = F.broadcast(right_keys) if small else right_keys
    joined = left.join(side, keys, "left_anti")
    return joined.select(*left.columns)
