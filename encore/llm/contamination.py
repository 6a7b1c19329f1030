"""Benchmark passages in training documents, found by shared runs of words.

Every run of ``window`` consecutive words of a benchmark item goes into a set of
hashes that each task gets; an item with fewer words gives one shorter run.  A
task hashes all runs of its documents with numpy, looks them up, and compares the
words themselves wherever a hash is found.

The set is broadcast, so its size is checked: items are read in groups of at most
``GROUP_BYTES`` of text, each of which is broadcast and searched on its own.

* A null text has no words: nothing is found in it, and a null item finds nothing.
* Repeated documents are judged alike, and an item that is listed twice counts once.
* Other columns of the documents are carried only if named in ``keep``.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_bytes import (byte_table, find_words, list_array, map_texts, plain_name, span_hash,
                                   text_bytes, with_own_names, with_plain_names)
from encore.session import durable

WINDOW = 13
GROUP_BYTES = 32 << 20
# Words are runs of letters and digits; every byte of a character beyond ASCII counts as one.
WORD_BYTES = byte_table([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
SPAN = "array<struct<first_word: int, end_word: int, first_byte: int, end_byte: int>>"
FOUND = f"n_words long, items array<string>, spans {SPAN}"


def _windows(items: list[tuple], window: int) -> dict[int, dict[int, dict[tuple, set]]]:
    """For each run length: hash -> words -> items with that run."""
    out: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item, text in items:
        data, offsets = text_bytes(pa.array([text], pa.string()))
        words = find_words(data, offsets, WORD_BYTES)
        n = len(words.code)
        if not n:
            continue
        size = min(window, n)
        spelled = [words.data[a:b].tobytes() for a, b in zip(words.start, words.end)]
        at = np.arange(n - size + 1)
        for i, code in enumerate(span_hash(words.code, at, at + size).tolist()):
            out[size][code][tuple(spelled[i:i + size])].add(str(item))
    return {size: {code: dict(runs) for code, runs in found.items()} for size, found in out.items()}


def _scanner(windows: dict) -> callable:
    """A function from a piece of texts to the FOUND columns."""
    tables = []
    for size, found in sorted(windows.items()):
        codes = np.array(sorted(found), np.uint64)
        bits = max(16, (16 * len(codes)).bit_length())
        seen = np.zeros(1 << bits, bool)
        seen[codes >> np.uint64(64 - bits)] = True
        tables.append((size, found, codes, seen, np.uint64(64 - bits)))

    def scan(column: pa.Array) -> list:
        data, offsets = text_bytes(column)
        words = find_words(data, offsets, WORD_BYTES)
        n, rows = len(words.code), len(column)
        change = np.zeros(n + 1, np.int64)
        items: list[set] = [set() for _ in range(rows)]
        for size, found, codes, seen, shift in tables:
            at = np.arange(max(0, n - size + 1))
            code = span_hash(words.code, at, at + size)
            maybe = np.flatnonzero(seen[code >> shift])
            maybe = maybe[np.isin(code[maybe], codes)]
            row = np.searchsorted(words.first, maybe, "right") - 1
            inside = maybe + size <= words.first[row + 1]
            for i, r in zip(maybe[inside].tolist(), row[inside].tolist()):
                spelled = words.data[words.start[i]:words.end[i + size - 1]].tobytes().split(b"\0")
                run = found[int(code[i])].get(tuple(w for w in spelled if w))
                if run:
                    change[i] += 1
                    change[i + size] -= 1
                    items[r] |= run
        hit = np.cumsum(change[:-1]) > 0
        # Hit words next to each other in a row make one span.
        new_row = np.zeros(n + 1, bool)
        new_row[words.first] = True
        before, here = np.append(False, hit), np.append(hit, False)
        begins = np.flatnonzero(here & (~before | new_row))
        ends = np.flatnonzero(before & (~here | new_row))
        row = np.searchsorted(words.first, begins, "right") - 1
        fields = [begins - words.first[row], ends - words.first[row],
                  words.start[begins] - offsets[row], words.end[ends - 1] - offsets[row]]
        spans = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields],
                                           ["first_word", "end_word", "first_byte", "end_byte"])
        return [np.diff(words.first), [sorted(i) for i in items], list_array(spans, np.searchsorted(begins, words.first))]

    return scan


def _item_groups(benchmark: DataFrame, item_col: str, text_col: str) -> list[DataFrame]:
    """The items in groups whose texts are small enough to broadcast."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // GROUP_BYTES) or 1
    if groups == 1:
        return [items]
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(2 * groups)) == g) for g in range(2 * groups)]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", keep: list[str] | None = None,
                  item_col: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Where each whole document holds ``window`` words in a row of a benchmark item.

    Returns the ``keep`` columns, ``n_words``, ``n_hit`` (words inside found runs),
    ``items`` (ids of the items found, as text) and ``spans`` (each stretch of found
    words, by word and by byte; those of different item groups can overlap).
    """
    keep = ["doc_id"] if keep is None else keep
    spark = docs.sparkSession

    def search(frame: DataFrame, items: DataFrame, text: str, columns: list[str]) -> DataFrame:
        shared = spark.sparkContext.broadcast(_windows([tuple(r) for r in items.collect()], window))
        return map_texts(frame, text, columns, FOUND, lambda: _scanner(shared.value))

    groups = _item_groups(benchmark, item_col, item_text)
    if len(groups) == 1:
        found = search(docs, groups[0], text_col, keep)
    else:
        rows = durable(docs.select(*keep, F.col(text_col).alias("_searched"))).withColumn("_row", F.monotonically_increasing_id())
        parts = [search(rows, group, "_searched", ["_row"]) for group in groups]
        merged = reduce(DataFrame.unionByName, parts).groupBy("_row").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
        found = rows.drop("_searched").join(merged, "_row")
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'reached', 0), (so_far, s) -> named_struct(
        'n', so_far.n + greatest(0, s.end_word - greatest(s.first_word, so_far.reached)),
        'reached', greatest(so_far.reached, s.end_word))).n""")
    return found.select(*keep, "n_words", covered.alias("n_hit"), "items", "spans")


def is_contaminated(n_hit="n_hit", n_words="n_words"):
    """A document is contaminated if found runs cover at least a twentieth of its words."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    plain = with_plain_names(docs)
    found = find_passages(plain, benchmark, plain_name(docs, text_col), plain.columns)
    return with_own_names(found.where(~is_contaminated()), docs)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark items, and how much of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
