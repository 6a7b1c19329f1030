"""Nearest vectors by inner product, through a multi-index over binary codes.

Learned rotations turn each vector into a code of ``BITS`` bits.  Codes are indexed by
each of their bytes: of two codes within r bits, at least one of the m bytes differs
in no more than r / m bits, so probing the bytes that near finds every code within
the radius.  The original vectors of those codes then decide, in double precision.

Longer vectors win by inner product but not by angle, so every candidate gets one
more component that brings it to the length of the longest.

* Rotations and radius are fitted on at most ``SAMPLE`` vectors, chosen by a hash of
  their ids; every vector is indexed.
* Vectors that are null, zero, of another length than most, or hold null or
  non-finite components neither ask nor answer.
* Where the radius holds fewer vectors than asked for, it widens until enough are found.
* Of equal scores the smaller id comes first.  Repeated rows answer as often as they stand there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 5000
BITS = 256
ROUNDS = 20
NEAREST = 20
RECALL = 0.99
# A task searches one block of candidates for one block of queries.
CANDIDATES, QUERIES = 8192, 2048


@dataclass
class Coder:
    """Turns vectors into codes; ``longest`` is the largest length among the candidates."""

    rotation: np.ndarray
    longest: float
    radius: int = 0

    @classmethod
    def learn(cls, sample: np.ndarray, longest: float, bits: int = BITS, seed: int = 0) -> Coder:
        """Rotations that keep vectors near the corners of a cube, by alternating between
        the nearest corners and the rotation that fits them best."""
        draw = np.random.default_rng(seed)
        points, size = cls._lifted(sample, longest), sample.shape[1] + 1
        parts = []
        for _ in range(-(-bits // size)):
            turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
            for _ in range(ROUNDS):
                u, _, v = np.linalg.svd(points.T @ np.where(points @ turn > 0, 1.0, -1.0))
                turn = u @ v
            parts.append(turn)
        coder = cls(np.concatenate(parts, axis=1)[:, :bits], longest)
        coder.radius = coder._radius(sample)
        return coder

    def _radius(self, sample: np.ndarray) -> int:
        """The distance within which RECALL of the sample's nearest pairs lie."""
        asked = sample[:500]
        scores = asked @ sample.T
        scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
        near = np.argsort(-scores, axis=1)[:, :max(1, min(NEAREST, len(sample) - 1))]
        codes, answers = self.codes(asked, lift=False), self.codes(sample)
        return int(np.quantile(_distance(codes[:, None], answers[near]), RECALL))

    @staticmethod
    def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest]) / longest

    def codes(self, vectors: np.ndarray, lift: bool = True) -> np.ndarray:
        """One row of bytes for each vector; queries are not lifted."""
        points = self._lifted(vectors, self.longest) if lift else np.column_stack([vectors, np.zeros(len(vectors))])
        return np.packbits(points @ self.rotation > 0, axis=1)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int16)


def _near(column: np.ndarray, reach: int) -> np.ndarray:
    """For each value a byte can have, which entries of ``column`` are within ``reach`` bits of it, one bit for each entry."""
    values = np.arange(256, dtype=np.uint8)
    near = np.packbits(column == values[:, None], axis=1)
    for _ in range(reach):
        nearer = near.copy()
        for bit in range(8):
            near |= nearer[values ^ (1 << bit)]
    return near if reach >= 0 else np.zeros_like(near)


class MultiIndex:
    """Codes by the values near each of their bytes.

    What a byte of a query can find is worked out once for each of its 256 values and not for each
    query, so a query only merges one entry for each of its bytes.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        each, rest = divmod(radius, codes.shape[1])
        self.near = np.empty((codes.shape[1], 256, -(-len(codes) // 8)), np.uint8)
        for i, column in enumerate(codes.T):
            # The first rest + 1 bytes are probed to distance ``each``, the others to one less:
            # if all were further away, the codes would be beyond the radius.
            self.near[i] = _near(column, each if i <= rest else each - 1)

    def within(self, code: np.ndarray) -> np.ndarray:
        """Positions of all codes within the radius of ``code``."""
        found = np.bitwise_or.reduce(self.near[np.arange(len(code)), code])
        at = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        return at[_distance(self.codes[at], code) <= self.radius]


def usable(vector: Column) -> Column:
    """Whether a vector can take part: finite components only, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, asks: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            count: int = NEAREST) -> DataFrame:
    """For each row of ``vectors`` for which ``asks`` holds, the ``count`` best other rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(asks, F.lit(False)).alias("asks")).where(usable(F.col("v")) & F.col("id").isNotNull())
    lengths = rows.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("asked"),
        F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("square"))
    most = lengths.orderBy(F.desc("n"), "size").first()
    schema = f"query_id {rows.schema['id'].dataType.simpleString()}, vec_id {rows.schema['id'].dataType.simpleString()}, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    rows = rows.where(F.size("v") == most["size"])
    sample = rows.select("v", F.xxhash64("id").alias("at")).orderBy("at").limit(SAMPLE).toPandas()["v"]
    shared = rows.sparkSession.sparkContext.broadcast(Coder.learn(np.stack(sample.to_list()), most["square"] ** 0.5))

    blocks, askers = -(-most["n"] // CANDIDATES), max(1, -(-most["asked"] // QUERIES))
    mine = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    theirs = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(askers))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = rows.select("id", "v", F.lit(False).alias("asks"), mine.alias("block"), every(askers).alias("asker")).unionByName(
        rows.where("asks").select("id", "v", "asks", every(blocks).alias("block"), theirs.alias("asker")))

    def search(cell: pa.Table) -> pa.Table:
        coder = shared.value
        asked = cell["asks"].to_numpy()
        ids = cell["id"].to_numpy()
        values = cell["v"].combine_chunks()
        points = values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        own, candidates = ids[~asked], points[~asked]
        index = MultiIndex(coder.codes(candidates), coder.radius)
        bits = coder.rotation.shape[1]
        out = []
        for query, point, code in zip(ids[asked], points[asked], coder.codes(points[asked], lift=False)):
            found = index.within(code)
            found = found[own[found] != query]
            if len(found) < count:
                radius, distances = coder.radius, _distance(index.codes, code)
                while len(found) < count and radius < bits:
                    radius = min(bits, radius + 8)
                    found = np.flatnonzero((distances <= radius) & (own != query))
            scores = np.einsum("ij,j->i", candidates[found], point)
            best = np.lexsort((own[found], -scores))[:count]
            out.append((np.repeat(query, len(best)), own[found[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [ids[:0], ids[:0], np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = dealt.groupBy("block", "asker").applyInArrow(search, schema)
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one, among all others."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
