"""Spark SQL forms of the listening totals, over temporary views.

Each call registers its input under a fresh view name, so concurrent callers
in one session do not see each other's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def _view(df: DataFrame) -> str:
    name = f"interactions_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(name)
    return name


def user_play_totals(interactions: DataFrame) -> DataFrame:
    """Total plays per listener, with ordinal GROUP BY."""
    view = _view(interactions)
    return interactions.sparkSession.sql(
        f"SELECT user_id, CAST(SUM(plays) AS BIGINT) AS total_plays FROM {view} GROUP BY 1")


def most_active_user(interactions: DataFrame) -> DataFrame:
    """The listener ranked first by total plays (ties: smallest id) and their song count.

    ``row_number() = 1`` over the whole table is planned as a per-partition
    top-1 and a merge, not as a single-partition window.
    """
    view = _view(interactions)
    return interactions.sparkSession.sql(f"""
        WITH totals AS (SELECT user_id, SUM(plays) AS total FROM {view} GROUP BY user_id),
             ranked AS (SELECT user_id, total, ROW_NUMBER() OVER (ORDER BY total DESC, user_id) AS r FROM totals)
        SELECT r.user_id, CAST(r.total AS BIGINT) AS total_plays, COUNT(DISTINCT i.song_id) AS distinct_songs
        FROM ranked r JOIN {view} i ON i.user_id = r.user_id
        WHERE r.r = 1
        GROUP BY r.user_id, r.total""")
