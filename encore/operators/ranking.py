"""Row numbers and running sums without a single-partition window.

A window with no PARTITION BY, or one whose partition is a hot key, sends every
row of that partition to one task.  These helpers split the ordered rows into
blocks, number rows inside each block in parallel and add per-block offsets
computed from a small summary table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import durable


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_index(df: DataFrame, order: list[Column], name: str = "index",
                 partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based position in the total order ``order``.

    The rows are range-partitioned on the order, sorted inside each partition
    and numbered there; the number of rows of each earlier partition (one small
    row per partition) gives the offset.  The numbered rows are checkpointed so a
    recomputation after an executor loss cannot shift the positions.
    ``order`` must be a total order (end it with a unique key).
    """
    n_parts = partitions or _partitions(df)
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    numbered = durable(ranged.withColumn("_pid", F.spark_partition_id())
                       .withColumn("_mid", F.monotonically_increasing_id()))
    summary = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast and to order in one task.
    offsets = summary.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_first", "_offset")


def positions_within(df: DataFrame, groups: list[str], order: list[Column], block: Column,
                     position: str = "position", size: str = "group_size") -> DataFrame:
    """1-based position of each row within its group in ``order``, and the group size.

    ``block`` must be non-decreasing along ``order`` inside a group (for example
    ``floor(u * B)`` when ``order`` starts with a uniform number u, or
    ``floor(rank / L)`` for an integer rank).  Rows are numbered inside each
    (group, block), so a group holding a large share of all rows is spread over
    many tasks; the offsets come from per-(group, block) counts.
    """
    keyed = df.withColumn("_block", block)
    in_block = Window.partitionBy(*groups, "_block").orderBy(*order)
    numbered = keyed.withColumn("_in_block", F.row_number().over(in_block))
    counts = keyed.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*groups).orderBy("_block")
    earlier = by_group.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = counts.select(*groups, "_block",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(whole).alias(size))
    out = numbered.join(offsets, [*groups, "_block"])
    out = out.withColumn(position, (F.col("_offset") + F.col("_in_block")).cast("long"))
    return out.select(*df.columns, position, size)


def quantile_blocks(df: DataFrame, col: str, blocks: int) -> Column:
    """A block number for ``col`` from approximate quantile cut points.

    Only ``blocks - 1`` cut points come to the driver.  Equal values share a
    block, so the blocks are non-decreasing along ``col``.
    """
    if blocks <= 1:
        return F.lit(0)
    probs = [i / blocks for i in range(1, blocks)]
    row = df.agg(F.percentile_approx(F.col(col), probs, 10_000).alias("cuts")).first()
    cuts = sorted(set(c for c in (row["cuts"] or []) if c is not None))
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(col).cast("double")))


def running_sums(df: DataFrame, order_col: str, sums: list[str], blocks: int = 64) -> DataFrame:
    """For each row, the sums of ``sums`` over all rows with a smaller ``order_col``.

    ``order_col`` must be unique (for example scores after a group by score).
    Rows are cut into quantile blocks; each block is summed in parallel and the
    block totals (one row per block) give the offsets.
    """
    block = quantile_blocks(df, order_col, blocks)
    keyed = df.withColumn("_block", block)
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    partial = keyed.select("*", *[F.coalesce(F.sum(s).over(inside), F.lit(0)).alias(f"_in_{s}") for s in sums])
    totals = keyed.groupBy("_block").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block, so this window and the broadcast stay small.
    offsets = totals.select("_block", *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0)).alias(f"_off_{s}")
                                        for s in sums])
    out = partial.join(F.broadcast(offsets), "_block")
    for s in sums:
        out = out.withColumn(f"below_{s}", F.col(f"_off_{s}") + F.col(f"_in_{s}"))
    return out.drop("_block", *[f"_in_{s}" for s in sums], *[f"_off_{s}" for s in sums])
