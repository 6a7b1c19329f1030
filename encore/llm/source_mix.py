"""Mixes sources to target weights by repeating and leaving out whole documents.

Sources share as many words as there are, by weight; none gives more than ``MOST`` times its
words, and what is left goes to the others by weight.  Each document is then taken
a whole number of times, next to its source's rate, by pivotal rounding: two documents whose
numbers are not whole yet trade words at random, in such a way that nobody gains on average, until
one of them is whole.  All words stay in the source, so at most one document is left over.  It takes the nearer
number, and some of the HELD documents before it change theirs where that brings the source nearer to its target.
Cells of documents trade among themselves first, then what each has left over trades in
the next cells: a tree of rounds, whose number grows with the logarithm of the largest source.

* A word is a run of characters other than blanks; a null text has none.
* Sources take the weights in turn, in the order of their code points, null last.
* Random numbers come from the ids, so a rerun takes the same documents.  Rows with equal or null ids are documents of their own.
* Other columns are ignored.  No documents give no rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.components import saved
from encore.operators.ranking import global_index

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST = 3
CELL = 1 << 16
HELD = 256


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: float = MOST) -> DataFrame:
    """``source``, ``source_size``, ``docs`` and ``target`` of every source, from the ``size`` of documents."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    order = F.array(*map(F.lit, weights))
    sources = global_index(totals, [F.asc_nulls_last("source")], "place").withColumn(
        "weight", F.get(order, (F.col("place") % len(weights)).cast("int")).cast("double"))
    limit = most * F.col("source_size")
    share, capped = 0.0, -1
    while True:
        over = F.col("weight") * share > limit
        now = sources.agg(F.count_if(over).alias("capped"), F.sum("source_size").alias("all"),
                          F.sum(F.when(over, limit).otherwise(0)).alias("given"), F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if now["capped"] == capped or not now["weight"]:
            break
        capped, share = now["capped"], (now["all"] - now["given"]) / now["weight"]
    return sources.select("source", "source_size", "docs", F.least(F.col("weight") * share, limit.cast("double")).alias("target"))


def trade(a: float, a_size: int, b: float, b_size: int, draw: float) -> tuple[float, float]:
    """Words of two documents after a trade that leaves one of them with none or all of its own."""
    give, take = min(a, b_size - b), min(b, a_size - a)
    if draw * (give + take) < take:
        return (0.0, b + a) if give == a else (a - give, float(b_size))
    return (a + b, 0.0) if take == b else (float(a_size), b - take)


def _round(docs: DataFrame, last: bool) -> DataFrame:
    """Documents after the trades within each cell; ``words`` stays set where a number is not whole yet.

    Larger documents trade first, so what is left over tends to be small.
    """
    ordered = docs.repartition("source", "cell").sortWithinPartitions("source", "cell", F.desc("size"), "draw", "doc_id")
    arrow = to_arrow_schema(docs.schema)
    names = docs.columns
    group, size_at, copies_at, words_at, draw_at = ([names.index(c) for c in ("source", "cell")],
                                                    *map(names.index, ("size", "copies", "words", "draw")))

    def settled(row: list, up: bool) -> list:
        row[copies_at] += up
        row[words_at] = None
        return row

    def rounded(batches) -> Iterator[list]:
        open_, now, held = None, None, deque()

        def closed() -> Iterator[list]:
            """What is left of a cell: in the last round, every document with a whole number."""
            if open_ and last:
                words = open_[words_at]
                held.append((open_, 2 * words > open_[size_at]))
                missing = words - open_[size_at] * held[-1][1]
                for row, up in sorted(held, key=lambda one: -one[0][size_at]):
                    change = -row[size_at] if up else row[size_at]
                    if abs(missing - change) < abs(missing):
                        missing, up = missing - change, not up
                    yield settled(row, up)
            else:
                yield from (settled(*one) for one in held)
                if open_:
                    yield open_

        for batch in batches:
            for row in map(list, zip(*(column.to_pylist() for column in batch.columns))):
                cell = [row[i] for i in group]
                if cell != now:
                    yield from closed()
                    open_, now, held = None, cell, deque()
                words = row[words_at]
                if not 0 < words < row[size_at]:
                    yield settled(row, False)
                elif open_ is None:
                    open_ = row
                else:
                    pair, open_ = (open_, row), None
                    for document, words in zip(pair, trade(pair[0][words_at], pair[0][size_at], words, row[size_at], row[draw_at])):
                        if 0 < words < document[size_at]:
                            document[words_at], open_ = words, document
                        else:
                            held.append((document, words > 0))
                    while len(held) > HELD * last:
                        yield settled(*held.popleft())
        yield from closed()

    def run(batches):
        rows = []
        for row in rounded(batches):
            rows.append(row)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return ordered.mapInArrow(run, docs.schema)


def mix(documents: DataFrame, weights: tuple = WEIGHTS, most: int = MOST) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and the document's ``copies``.
    """
    sizes = saved(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = saved(source_targets(sizes, weights, most), "sources")
    cells = -(-(sources.agg(F.max("docs")).first()[0] or 0) // CELL)
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    draw = lambda level: F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(1 << 52)) / float(1 << 52)
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    docs = sizes.alias("d").join(sources.alias("s"), same).select(
        "doc_id", "d.source", "size", "source_size", "target", F.floor(rate).alias("copies"), ((rate - F.floor(rate)) * F.col("size")).alias("words"),
        draw(0).alias("draw"), F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / CELL)).alias("cell"))
    settled, level = [], 0
    while True:
        docs = saved(_round(docs, cells <= 1), "rounded")
        settled.append(docs.where("words IS NULL"))
        if cells <= 1:
            break
        cells, level = -(-cells // CELL), level + 1
        docs = docs.where("words IS NOT NULL").withColumn("draw", draw(level)).withColumn("cell", F.floor(F.col("cell") / CELL))
    whole = settled[0]
    for part in settled[1:]:
        whole = whole.unionByName(part)
    return whole.select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each of them, sources weighing one, two and three in turn."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
