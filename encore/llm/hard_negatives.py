"""Hard negatives for training retrieval models: near vectors of another label.

For some vectors, the anchors, the best vectors of the same label are positives.  The hard
negatives of a positive are the best ones of any other label that score a stated share of what
the positive scores: near enough to teach something, and far enough not to be mislabelled.

All vectors are dealt into cells of bounded size, whatever their labels.  A task packs a
cell into an R-tree by sorting and tiling, and then answers one anchor after the other.  A
box bounds every coordinate, hence also the inner product with an anchor; boxes are opened from the
highest upper bound on, until that is strictly below the worst answer kept.

* Components count as whole numbers, ``floor(SCALE * x)``, so scores are exact; they must fit in 64 bits.
* Rows with a null id, label or vector, an empty vector, or a null or non-finite component take no part.
* An id that stands there twice counts once, with the least label and vector.
* Of equal scores the smaller id comes first.  Vectors only meet others of their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.components import saved

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# Shares of a positive's score, in percent, between which its negatives score.
LEAST, MOST = 50, 95
CELL = 1 << 14
LEAF, FAN_OUT = 128, 8
TILED = 4  # coordinates by which a cell is tiled
EXACT = 1 << 53  # whole numbers below this are exact as floating-point numbers


class RTree:
    """Vectors in leaves of at most LEAF, and boxes around leaves and around FAN_OUT leaves each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        spread = np.argsort(vectors.min(axis=0) - vectors.max(axis=0), kind="stable")[:TILED]
        leaves = list(self._tiles(vectors, np.lexsort((ids,)), spread))
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.cumsum([0] + [len(leaf) for leaf in leaves])
        low, high = (f.reduceat(self.vectors, self.ends[:-1]) for f in (np.minimum, np.maximum))
        above = np.arange(0, len(leaves), FAN_OUT)
        # Boxes of single leaves come first, then those around several.
        self.leaves = len(leaves)
        self.low = np.concatenate([low, np.minimum.reduceat(low, above)])
        self.high = np.concatenate([high, np.maximum.reduceat(high, above)])
        self.largest = int(np.abs(vectors).max())

    @staticmethod
    def _tiles(vectors: np.ndarray, rows: np.ndarray, coordinates: np.ndarray) -> Iterator[np.ndarray]:
        """Sort by a coordinate, cut into slabs, and tile each slab by the coordinates left."""
        leaves = -(-len(rows) // LEAF)
        if leaves == 1:
            yield rows
            return
        slabs = leaves if len(coordinates) == 1 else round(leaves ** (1 / len(coordinates)) + 0.5)
        size = -(-leaves // slabs) * LEAF
        rows = rows[np.argsort(vectors[rows, coordinates[0]], kind="stable")]
        for at in range(0, len(rows), size):
            yield from RTree._tiles(vectors, rows[at:at + size], coordinates[1:] if len(coordinates) > 1 else coordinates)

    def best(self, anchor: int, label: int, same: bool, vector: np.ndarray, windows: list[tuple], count: int) -> list[list[tuple]]:
        """For each window of scores the ``count`` best (-score, id), of the same or of other labels."""
        exact = len(vector) * self.largest * int(np.abs(vector).max()) < EXACT
        kind = np.float64 if exact else np.int64
        vector = vector.astype(kind)
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        highest = self._as(kind, "high") @ up + self._as(kind, "low") @ down
        lowest = (self._as(kind, "low") @ up + self._as(kind, "high") @ down).tolist()
        found = [[] for _ in windows]
        least = [low for low, _ in windows]
        most = max(high for _, high in windows)
        queue = [(-bound, self.leaves + i) for i, bound in enumerate(highest[self.leaves:].tolist())]
        heapify(queue)
        highest = highest.tolist()
        while queue:
            bound, box = heappop(queue)
            if -bound < min(least):
                break
            if lowest[box] > most:
                continue
            if box >= self.leaves:
                first = (box - self.leaves) * FAN_OUT
                for leaf in range(first, min(first + FAN_OUT, self.leaves)):
                    heappush(queue, (-highest[leaf], leaf))
                continue
            at = slice(self.ends[box], self.ends[box + 1])
            scores = self._as(kind, "vectors")[at] @ vector
            fits = (scores >= min(least)) & (scores <= most)
            if not fits.any():
                continue
            fits &= ((self.labels[at] == label) == same) & (self.ids[at] != anchor)
            scores, ids = scores[fits], self.ids[at][fits]
            for i, (low, high) in enumerate(windows):
                fits = np.flatnonzero((scores >= least[i]) & (scores <= high))
                if len(fits):
                    fits = fits[np.lexsort((ids[fits], -scores[fits]))[:count]]
                    found[i] = sorted(found[i] + list(zip((-scores[fits]).astype(np.int64).tolist(), ids[fits].tolist())))[:count]
                    if len(found[i]) == count:
                        least[i] = max(low, -found[i][-1][0])
        return found

    def _as(self, kind: type, name: str) -> np.ndarray:
        """An array of this tree as ``kind``, kept for the next anchor."""
        name_of_kind = f"{name}_{kind.__name__}"
        if name_of_kind not in self.__dict__:
            self.__dict__[name_of_kind] = self.__dict__[name].astype(kind)
        return self.__dict__[name_of_kind]


def _runs(batches) -> Iterator[tuple]:
    """(cell, whether these are anchors, rows) for neighbouring rows of one kind."""
    for batch in batches:
        length, cell, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        change = np.flatnonzero((np.diff(length) != 0) | (np.diff(cell) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for at, to in zip([0, *change], [*change, len(cell)]):
            if to > at:
                yield (int(length[at]), int(cell[at])), bool(asks[at]), batch.slice(at, to - at)


def _search(rows: DataFrame, anchors: DataFrame, cell: Column, cells: Column, same: bool, count: int) -> DataFrame:
    """The best rows for every anchor, or for each of its positives.

    ``cell`` places a row, and ``cells`` lists the places that an anchor visits.  Returns
    ``anchor_id``, ``label``, ``vector``, ``positive`` (null when positives are searched), ``rank``, ``id`` and ``score``.
    """
    key = rows.schema["id"].dataType
    positive = T.StructType([T.StructField("score", T.LongType()), T.StructField("id", key)])
    wanted = F.lit(None).cast(T.ArrayType(positive))
    dealt = rows.select(F.size("vector").alias("length"), cell.alias("cell"), F.lit(False).alias("asks"), "id", "label", "vector", wanted.alias("positives"))
    asked = anchors.select(F.size("vector").alias("length"), F.explode(cells).alias("cell"), F.lit(True).alias("asks"), "id", "label", "vector",
                           "positives" if "positives" in anchors.columns else wanted.alias("positives"))
    dealt = dealt.unionByName(asked).repartition("length", "cell").sortWithinPartitions("length", "cell", "asks")
    schema = T.StructType([T.StructField("anchor_id", key), T.StructField("positive", positive), T.StructField("id", key),
                           T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        now, parts, tree = None, [], None
        for at, asks, batch in _runs(batches):
            if at != now:
                now, parts, tree = at, [], None
            ids, labels, vectors = (batch.column(i) for i in (3, 4, 5))
            ids, labels = ids.to_numpy(zero_copy_only=False), labels.to_numpy(zero_copy_only=False)
            vectors = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
            if not asks:
                parts.append((ids, labels, vectors))
                continue
            if parts:
                tree, parts = RTree(*(np.concatenate(column) for column in zip(*parts))), []
            if tree is None:
                continue
            out = []
            for anchor, label, vector, positives in zip(ids.tolist(), labels.tolist(), vectors, batch.column(6).to_pylist()):
                windows = [(-(-LEAST * p["score"] // 100), MOST * p["score"] // 100) for p in positives or []] or [(-np.inf, np.inf)]
                for p, found in zip(positives or [None], tree.best(anchor, label, same, vector, windows, count)):
                    out += [(anchor, p, other, -score) for score, other in found]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    best = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "id")
    return dealt.mapInArrow(run, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Hard negatives of every row of ``vectors`` for which ``anchors`` holds.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    parts = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(SCALE * x)))
    given = vectors.select(F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), parts.alias("vector")).alias("row"),
                           F.coalesce(anchors, F.lit(False)).alias("asks"))
    usable = given.where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & (F.size("row.vector") > 0)
                         & F.forall("row.vector", lambda x: x.isNotNull()))
    rows = saved(usable.groupBy("id").agg(F.min("row").alias("row"), F.max("asks").alias("asks")).select("id", "row.*", "asks"), "vectors")
    most = rows.groupBy("label").count().agg(F.sum("count").alias("all"), F.max("count").alias("label")).first()
    tile = lambda n: F.pmod(F.xxhash64("id"), F.lit(-(-(n or 1) // CELL)))
    tiles = lambda n: F.sequence(F.lit(0).cast("long"), F.lit(-(-(n or 1) // CELL) - 1).cast("long"))
    asking = rows.where("asks")
    # Should the hashes of two cells ever agree, they are searched as one, which finds no less.
    near = _search(rows, asking, F.xxhash64("label", tile(most["label"])),
                   F.transform(tiles(most["label"]), lambda t: F.xxhash64("label", t)), True, POSITIVES)
    positives = near.groupBy("anchor_id").agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    asking = asking.join(positives, F.col("id") == F.col("anchor_id")).select("id", "label", "vector", "positives")
    found = _search(rows, asking, tile(most["all"]), tiles(most["all"]), False, NEGATIVES)
    return found.select("anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
