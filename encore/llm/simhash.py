"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint sums up the word shingles of a whole text in 64 bits.  Documents
whose fingerprints differ in few bits are linked, and linked documents form a
component.

Two fingerprints within r bits agree on at least b - r of b blocks of bits.  So
each distinct fingerprint goes to one shard for every choice of b - r blocks, and
a BK-tree in each shard (children keyed by their distance to the parent) finds
the neighbours: from a node at distance d only children at d - r to d + r can
lead to one.  A shard above ``SHARD`` fingerprints is dealt into parts; the tree of
each part is sent to every part of its shard, so that no task holds more than two
parts and no neighbour is missed.  What leaves a shard is one link for each
fingerprint, not every pair.

* A text without words, or null, has fingerprint 0, which links like any other.
* Repeated rows share a fingerprint and so a component.
* ``component_id`` is the smallest id that is not null; a component of null ids has null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected, dealt_cells, saved
from encore.llm.text_bytes import byte_table, find_words, map_texts, plain_name, text_bytes, with_own_names, with_plain_names

SHINGLE = 4
RADIUS = 4
SHARD = 1024
SEED = 42
_BLOCK = 1 << 15
LOWER = byte_table(range(256))
# Words end only at blanks, tabs and line ends.
WORD_BYTES = np.where(np.isin(np.arange(256), [32, *range(9, 14)]), 0, 1).astype(np.uint8)


def _majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row, the bits set in over half of its hashes; ``first`` as in Words."""
    counts = np.zeros((len(first) - 1, 64), np.int64)
    size = np.diff(first)
    full = np.flatnonzero(size)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        rows = full[(first[full] < at + len(bits)) & (first[full + 1] > at)]
        counts[rows] += np.add.reduceat(bits, np.maximum(first[rows] - at, 0), axis=0, dtype=np.int32)
    return np.packbits(2 * counts > size[:, None], axis=1).view(">u8").reshape(-1).astype(np.uint64)


def _fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    data, offsets = text_bytes(column)
    words = find_words(data, offsets, WORD_BYTES)
    n = len(words.start)
    # The words again, one blank after each.
    length = words.end - words.start
    start = np.cumsum(length + 1) - length - 1
    joined = np.full(int((length + 1).sum()), 32, np.uint8)
    joined[np.arange(int(length.sum())) + np.repeat(np.arange(n), length)] = LOWER[data[words.data > 0]]
    per_row = np.diff(words.first)
    shingles = np.where(per_row > 0, np.maximum(per_row - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    from_word = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    last_word = np.minimum(from_word + shingle, np.repeat(words.first[1:], shingles)) - 1
    text, digest = joined.tobytes(), xxhash.xxh64_intdigest
    begin, end = start[from_word].tolist(), (start[last_word] + length[last_word]).tolist()
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip(begin, end)), np.uint64, len(begin))
    return _majority_bits(hashes, first)


def fingerprints(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, shingle: int = SHINGLE) -> DataFrame:
    """The ``keep`` columns and ``fingerprint``, the 64-bit SimHash of each whole text, as a long."""
    return map_texts(docs, text_col, ["doc_id"] if keep is None else keep, "fingerprint long",
                     lambda: lambda column: [pa.array(_fingerprints(column, shingle).view(np.int64))])


class BKTree:
    """Integers by Hamming distance: each child is keyed by its distance to its parent."""

    def __init__(self):
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at = 0
        while self.values:
            distance = (self.values[at] ^ value).bit_count()
            if distance not in self.children[at]:
                self.children[at][distance] = len(self.values)
                break
            at = self.children[at][distance]
        self.values.append(value)
        self.children.append({})

    def near(self, value: int, radius: int) -> list[int]:
        """Positions, in order of insertion, of the values within ``radius`` bits."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            at = open_nodes.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            for edge, child in self.children[at].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)
        return found


def _shard_links(tree_part: list[int], other_part: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join whatever is within ``radius``: of ``tree_part`` with itself if
    ``other_part`` is empty, else of the two parts.  At most one for each fingerprint."""
    tree, parent = BKTree(), list(range(len(tree_part) + len(other_part)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    values = tree_part + other_part
    for i, value in enumerate(values):
        for j in tree.near(value, radius):
            parent[root(j)] = root(i)
        if i < len(tree_part):
            tree.add(value)
    return [(value, values[root(i)]) for i, value in enumerate(values) if root(i) != i]


def _block_masks(count: int, radius: int) -> list[int]:
    """Masks of the bits that shards agree on: few blocks for few fingerprints, else more."""
    blocks = radius + 1
    while count >> (64 * (blocks - radius) // blocks) > SHARD // 8 and blocks < 64:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def near_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``fingerprint`` values within ``radius`` bits.

    ``distinct`` holds each fingerprint once.  Not every near pair has a link of its
    own, but it is connected through others.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in _block_masks(distinct.count(), radius)]
    sharded = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(masks)])).alias("shard"))
    def run(batches):
        key, sides = None, ([], [])
        for batch in batches:
            # Rows come sorted by cell, so a cell ends where the next one begins.
            cell, asks, value = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            out = []
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a and cell[a] != key:
                    out += _shard_links(*sides, radius)
                    key, sides = cell[a], ([], [])
                for side, chosen in ((0, ~asks[a:b]), (1, asks[a:b])):
                    sides[side].extend(value[a:b][chosen].view(np.uint64).tolist())
            yield links(out)
        yield links(_shard_links(*sides, radius))

    def links(pairs):
        both = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    cells = dealt_cells(sharded, "shard", "fingerprint", SHARD)
    return cells.select("cell", "asks", "fingerprint").mapInArrow(run, "a long, b long")


def component_of(rows: DataFrame, order: list[str], radius: int = RADIUS) -> DataFrame:
    """For each distinct ``fingerprint`` of ``rows``, ``first``: the smallest ``order`` struct of its component."""
    smallest = F.min(F.struct(*[c for name in order for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]))
    distinct = saved(rows.groupBy("fingerprint").agg(smallest.alias("first")), "fingerprints")
    roots = connected(near_links(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    rooted = saved(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted")
    return rooted.select("fingerprint", "root").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root").drop("root")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row of ``docs``."""
    rows = saved(fingerprints(docs, text_col, [id_col], shingle), "document-fingerprints")
    return rows.join(component_of(rows, [id_col], radius), "fingerprint").select(
        id_col, "fingerprint", F.col(f"first.{id_col}").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, or any one of those that share it."""
    plain = with_plain_names(docs)
    marked = fingerprints(plain, plain_name(docs, text_col), plain.columns, shingle)
    rows = saved(marked.withColumn("row", F.monotonically_increasing_id()), "marked")
    keys = rows.select(F.col(plain_name(docs, id_col)).alias("id"), "row", "fingerprint")
    kept = component_of(keys, ["id", "row"], radius).select(F.col("first.row").alias("row")).distinct()
    return with_own_names(rows.join(kept, "row", "left_semi"), docs)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
