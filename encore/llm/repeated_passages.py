"""Passages that repeat across documents, found by content-defined chunks.

A rolling gear hash of the last ``WINDOW`` bytes decides where chunks end, so a
passage is cut alike wherever it stands, and text inserted before it moves no
boundary.  Chunks are compared by a 128-bit digest.  A chunk repeats if a document
with a smaller id holds it too; where such chunks follow one another over at least
``LEAST_BYTES``, they make a repeated passage.

* The first document (by id) that holds a passage keeps it.  Rows that share an id count as one document.
* Null and empty texts have no passages.  Rows with a null id neither repeat nor are repeated.
* A text without any boundary is cut every ``LONGEST`` bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.text_bytes import list_array, map_texts, mix, text_bytes

WINDOW = 16
BOUNDARY_BITS = 5
SHORTEST, LONGEST = 8, 1024
LEAST_BYTES = 100
# One random number for each byte value, by the rule that also spreads hashes.
GEAR = mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))).astype(np.uint16)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks end; every row's end is among them."""
    rolling = GEAR[data]
    for shift in (1, 2, 4, 8):
        # What the last 2 * shift bytes add up to, each shifted once for every byte after it.
        earlier = rolling[:-shift] << np.uint16(shift)
        rolling = rolling.copy()
        rolling[shift:] += earlier
    ends = np.flatnonzero(rolling >> np.uint16(WINDOW - BOUNDARY_BITS) == 0) + 1
    # A boundary needs a full window within its row, and some distance from the one before.
    row = np.searchsorted(offsets, ends - 1, "right") - 1
    ends = ends[ends - offsets[row] >= WINDOW]
    ends = ends[np.diff(ends, prepend=-SHORTEST) >= SHORTEST]
    ends = np.unique(np.concatenate([ends, offsets[1:]]))
    ends = ends[ends > 0]
    size = np.diff(ends, prepend=0)
    extra = (size - 1) // LONGEST
    if not extra.any():
        return ends
    begin = np.repeat(ends - size, extra)
    step = np.arange(len(begin)) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    return np.sort(np.concatenate([ends, begin + step * LONGEST]))


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each chunk: ``doc``, ``first_byte``, ``end_byte`` and the digest in ``high`` and ``low``."""
    def compute(column: pa.Array) -> list:
        data, offsets = text_bytes(column)
        ends = chunk_ends(data, offsets)
        begins = np.concatenate([[0], ends[:-1]])[:len(ends)]
        raw, digest = data.tobytes(), xxhash.xxh3_128_digest
        both = np.frombuffer(b"".join([digest(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]), np.int64).reshape(-1, 2)
        first = np.searchsorted(begins, offsets)
        base = np.repeat(offsets[:-1], np.diff(first))
        fields = [(begins - base).astype(np.int32), (ends - base).astype(np.int32), both[:, 0], both[:, 1]]
        return [list_array(pa.StructArray.from_arrays([pa.array(f) for f in fields], ["first_byte", "end_byte", "high", "low"]), first)]

    named = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    found = map_texts(named, text_col, [id_col], "chunks array<struct<first_byte: int, end_byte: int, high: long, low: long>>",
                      lambda: compute)
    return found.select(F.col(id_col).alias("doc"), F.inline("chunks"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``id_col``, ``first_byte`` and ``end_byte`` of every repeated passage, and ``first_doc``,
    the document with the smallest id that holds (a part of) it."""
    cut = chunks(docs, id_col, text_col)
    # Counted before the shuffle, so a chunk that a third of all documents hold is one row of each task.
    shared = cut.groupBy("high", "low").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last_doc")).where(
        "last_doc > first_doc").drop("last_doc")
    again = cut.join(shared, ["high", "low"]).where("doc > first_doc").select("doc", "first_byte", "end_byte", "first_doc")
    in_order = Window.partitionBy("doc").orderBy("first_byte", "end_byte")
    starts = F.coalesce(F.col("first_byte") > F.lag("end_byte").over(in_order), F.lit(True))
    runs = again.withColumn("starts", starts).withColumn("run", F.sum(F.col("starts").cast("int")).over(in_order))
    passages = runs.groupBy("doc", "run").agg(F.min("first_byte").alias("first_byte"), F.max("end_byte").alias("end_byte"),
                                              F.min("first_doc").alias("first_doc"))
    return passages.where(F.col("end_byte") - F.col("first_byte") >= least_bytes).select(
        F.col("doc").alias(id_col), "first_byte", "end_byte", "first_doc")


def cut_spans(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` without the ``first_byte`` to ``end_byte`` spans of their texts.

    Spans are ordered and may overlap; one that begins or ends within a character takes all of it.
    """
    kept = F.expr(f"""aggregate({spans_col}, named_struct('kept', binary(''), 'reached', 0), (so_far, s) -> named_struct(
        'kept', concat(so_far.kept, substring(binary({text_col}), so_far.reached + 1, greatest(0, s.first_byte - so_far.reached))),
        'reached', greatest(so_far.reached, s.end_byte)))""")
    text = F.expr(f"string(concat(_cut.kept, substring(binary({text_col}), _cut.reached + 1)))")
    return docs.withColumn("_cut", kept).withColumn(text_col, F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit(""))).drop("_cut")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut out of all documents but the first."""
    spans = repeated_passages(docs, id_col, text_col).groupBy(F.col(id_col).alias("_doc")).agg(
        F.array_sort(F.collect_list(F.struct("first_byte", "end_byte"))).alias("_spans"))
    found = docs.join(spans, F.col(id_col) == F.col("_doc"), "left").withColumn("_spans", F.coalesce("_spans", F.array()))
    return cut_spans(found, text_col, "_spans").select(*docs.columns)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with one of smaller id, with both ids."""
    passages = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return passages.select("doc_id", "first_doc", "first_byte", "end_byte", (F.col("end_byte") - F.col("first_byte")).alias("n_bytes"))
