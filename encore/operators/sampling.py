"""Repeatable splitting, sampling and rebalancing.

Every random choice hashes the row's natural key (see
:func:`encore.functions.uniform`), so results do not depend on partitioning,
row order or retries.  Per-group numbering uses the block-wise helper in
:mod:`encore.operators.ranking`, so a group holding a large share of the rows
is still numbered by many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import uniform
from encore.operators.joins import bounded_broadcast
from encore.operators.ranking import positions_within
from encore.session import durable

# Blocks per group when numbering rows in hashed order; a hot group is split
# into this many independent windows.
HASH_BLOCKS = 256


def key_split(df: DataFrame, keys: list[str], fraction: float, salt: str,
              train: str = "train", test: str = "test", out: str = "split") -> DataFrame:
    """Row-level split: ``train`` when u(salt, keys) < fraction."""
    return df.withColumn(out, F.when(uniform(salt, *keys) < F.lit(fraction), F.lit(train)).otherwise(F.lit(test)))


def stratified_split(df: DataFrame, group: str, keys: list[str], tiebreak: list[Column], fraction: float,
                     salt: str, out: str = "split") -> DataFrame:
    """Within each group of n rows, rows numbered below fraction * n (in hashed order) train."""
    u = uniform(salt, *keys)
    keyed = df.withColumn("_u", u)
    ranked = positions_within(keyed, [group], [F.col("_u"), *tiebreak],
                              F.floor(F.col("_u") * HASH_BLOCKS), "_pos", "_n")
    split = F.when(F.col("_pos") < F.lit(fraction) * F.col("_n"), F.lit("train")).otherwise(F.lit("test"))
    return ranked.withColumn(out, split).drop("_u", "_pos", "_n")


def sample_by_key(df: DataFrame, keys: list[str], salt: str, fraction: Column | float) -> DataFrame:
    """Keep a row when u(salt, keys) < fraction (a per-row Column or a constant)."""
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return df.where(uniform(salt, *keys) < frac)


def duplicate_rows(df: DataFrame, condition: Column, copies: int = 2, out: str = "copy") -> DataFrame:
    """Rows meeting ``condition`` appear ``copies`` times (copy 1..copies), others once."""
    n = F.when(condition, F.lit(copies)).otherwise(F.lit(1))
    return df.withColumn(out, F.explode(F.sequence(F.lit(1), n)))


def poisson_quantile(u: Column, mean: float, max_k: int | None = None) -> Column:
    """Smallest k >= 0 with P(X <= k) > u for X ~ Poisson(mean).

    The cumulative probabilities are a short constant array built here, so the
    lookup is one array expression per row.
    """
    limit = max_k or int(mean + 12 * math.sqrt(mean) + 30)
    cdf, p, total = [], math.exp(-mean), 0.0
    for k in range(limit + 1):
        total += p
        cdf.append(total)
        p *= mean / (k + 1)
    arr = F.array(*[F.lit(c) for c in cdf])
    return F.size(F.filter(arr, lambda c: c <= u))


def cold_rows(split_df: DataFrame, user: str = "user_id", out: str = "split") -> DataFrame:
    """Test rows of users without any train row."""
    trained = split_df.where(F.col(out) == "train").select(user).distinct()
    return split_df.where(F.col(out) == "test").join(trained, user, "left_anti").select(*split_df.columns)


def repair_cold_start(split_df: DataFrame, keys: list[str], fraction: float = 0.7, salt: str = "repair",
                      user: str = "user_id", item: str = "song_id", out: str = "split") -> DataFrame:
    """Move part of each cold user's test rows into training.

    A cold user's n test rows are numbered 1..n by u(salt, keys), ties by item;
    rows numbered below fraction * n become train.  Other rows keep their split,
    so rows are conserved.
    """
    cold = cold_rows(split_df, user, out).withColumn("_u", uniform(salt, *keys))
    ranked = positions_within(cold, [user], [F.col("_u"), F.col(item)],
                              F.floor(F.col("_u") * HASH_BLOCKS), "_pos", "_n")
    moved = ranked.where(F.col("_pos") < F.lit(fraction) * F.col("_n")).select(*keys, F.lit(True).alias("_moved"))
    # Cold users are rare and have few rows, so the moved rows can nearly always be broadcast.
    joined = split_df.join(bounded_broadcast(durable(moved)), keys, "left")
    new_split = F.when(F.col("_moved"), F.lit("train")).otherwise(F.col(out))
    return joined.select(*[new_split.alias(out) if c == out else F.col(c) for c in split_df.columns])
