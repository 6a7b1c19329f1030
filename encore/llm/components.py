"""Tables kept in the shared folder, and connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe from lost executors."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_cells(rows: DataFrame, key: str, item: str, most: int) -> DataFrame:
    """Rows that share ``key``, in cells of at most about twice ``most`` rows that bring every two of them together.

    A key with more than ``most`` rows is dealt into parts by a hash of ``item``, and each
    two parts meet in a cell.  Adds ``cell``, by which the rows are partitioned and
    sorted, and ``asks``: whether the row belongs to the second part of its cell.  A
    key's only row meets nobody and is left out.
    """
    parts = rows.groupBy(key).count().where("count > 1").select(key, F.ceil(F.col("count") / most).cast("int").alias("parts"))
    placed = rows.join(parts, key).withColumn("part", F.pmod(F.xxhash64(item, F.lit(1)), "parts").cast("int"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Should the hashes of two cells ever agree, they are searched as one, which finds no less.
    cells = met.withColumn("cell", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
    cells = cells.withColumn("asks", F.col("part") > F.col("other")).drop("parts", "part", "other")
    return cells.repartition("cell").sortWithinPartitions("cell")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of ``links`` but the roots.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered.  In each
    round every node hands its larger, then its smaller neighbours to its smallest
    neighbour, until all links point at roots; the rounds grow with the logarithm
    of the largest component.  Nodes with many links are aggregated before the
    shuffle, and no component is gathered in one place.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while state != (state := _state(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(larger.distinct(), "links")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first())
