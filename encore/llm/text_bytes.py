"""Texts as flat byte arrays, so that words are found and hashed with numpy.

A task gets its rows as Arrow batches.  Each batch is cut into pieces of about a
megabyte of text, which bounds a task's memory however many rows a batch holds;
a longer text stands alone.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PIECE_BYTES = 1 << 20
STRETCH_BYTES = 1 << 15
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        values = np.full(max(n, STRETCH_BYTES + 1), base, np.uint64)
        values[0] = 1
        _powers[base] = np.multiply.accumulate(values)
    return _powers[base][:n]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that any of their bits can pick a bucket."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


def span_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``, the same wherever the span stands; spans are in order.

    The bytes are hashed in stretches small enough for the processor's cache.
    """
    codes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        begin = start[at]
        to = max(at + 1, int(np.searchsorted(end, begin + STRETCH_BYTES, "right")))
        own = values[begin:end[to - 1]]
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(own * _power(_BASE, len(own)), out=sums[1:])
        first, last = start[at:to] - begin, end[at:to] - begin
        codes[at:to] = (sums[last] - sums[first]) * _power(_INVERSE, len(own) + 1)[first]
        at = to
    return mix(codes + (end - start).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each row starts (one more entry than rows)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    start: np.ndarray  # byte position of each word
    end: np.ndarray
    first: np.ndarray  # number of words before each row; one more entry than rows
    code: np.ndarray   # 64-bit hash of each word
    data: np.ndarray   # bytes after folding, 0 between words


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Maximal runs of word bytes within each row.

    ``letters`` maps each of the 256 byte values to the byte that counts in a
    word (for example its lower case), or to 0 where it separates words.
    """
    folded = letters[data]
    inside = np.zeros(len(data) + 2, bool)
    np.not_equal(folded, 0, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # A row that begins within a run of word bytes ends one word and begins another.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts < len(data)) & (np.diff(cuts, prepend=0) > 0)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        edges = np.insert(edges, np.repeat(np.searchsorted(edges, cuts), 2), np.repeat(cuts, 2))
    start, end = edges[::2], edges[1::2]
    return Words(start, end, np.searchsorted(start, offsets), span_hash(folded, start, end), folded)


def byte_table(keep: Iterable[int], lower: bool = True) -> np.ndarray:
    """A ``letters`` table that keeps the given bytes, with A-Z as a-z if ``lower``."""
    table = np.zeros(256, np.uint8)
    for b in keep:
        table[b] = b + 32 if lower and 65 <= b <= 90 else b
    return table


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the entries of each row; ``first`` as in Words."""
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return sums[first[1:]] - sums[first[:-1]]


def pieces(batch: pa.RecordBatch, text: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold at most ``limit`` bytes, or a single row."""
    ends = text_bytes(batch.column(text))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def map_texts(docs: DataFrame, text_col: str, keep: list[str], added: str,
              start: Callable[[], Callable[[pa.Array], list]], limit: int = PIECE_BYTES) -> DataFrame:
    """Columns ``keep`` of ``docs`` followed by columns computed from the texts.

    ``start`` runs once in each task and returns the function that turns a piece
    of the text column, of at most ``limit`` bytes or one text, into the ``added``
    columns (a DDL schema).  A text that is kept as well travels only once.
    """
    new = T.StructType.fromDDL(added)
    schema = T.StructType([docs.schema[c] for c in keep] + new.fields)
    arrow = to_arrow_schema(schema)
    width = len(keep)
    text = keep.index(text_col) if text_col in keep else width

    def run(batches):
        compute = start()
        for batch in batches:
            for piece in pieces(batch, text, limit):
                columns = [piece.column(i).cast(arrow.field(i).type) for i in range(width)]
                columns += [a if isinstance(a, pa.Array) else pa.array(a, arrow.field(width + i).type)
                            for i, a in enumerate(compute(piece.column(text)))]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(*keep, *([docs[text_col].alias("_text")] if text == width else [])).mapInArrow(run, schema)


def list_array(values: np.ndarray | pa.Array, first: np.ndarray) -> pa.Array:
    """An Arrow list column whose row i holds ``values[first[i]:first[i + 1]]``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), values)


def with_plain_names(docs: DataFrame) -> DataFrame:
    """``docs`` with columns named by position, so that added columns can't clash with them."""
    return docs.toDF(*[f"column_{i}" for i in range(len(docs.columns))])


def plain_name(docs: DataFrame, column: str) -> str:
    """The name that ``with_plain_names`` gives to ``column``."""
    return f"column_{docs.columns.index(column)}"


def with_own_names(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Only the columns of ``docs``, under their own names again."""
    return changed.select(*[f"column_{i}" for i in range(len(docs.columns))]).toDF(*docs.columns)


class WordValues:
    """A number for each word, kept from batch to batch in a table of fixed size.

    ``compute`` takes words and the positions of distinct ones among them, and
    returns their numbers.  A word is known by its 64-bit hash.
    """

    def __init__(self, compute: Callable[[Words, np.ndarray], np.ndarray], slots: int = 1 << 20):
        self.compute, self.mask = compute, np.uint64(slots - 1)
        self.keys = np.zeros(slots, np.uint64)
        self.values = np.zeros(slots, np.float64)

    def of(self, words: Words) -> np.ndarray:
        codes = words.code | np.uint64(1) << np.uint64(63)  # 0 marks an empty slot
        slot = (codes & self.mask).astype(np.int64)
        values = self.values[slot]
        missed = np.flatnonzero(self.keys[slot] != codes)
        if len(missed):
            _, one, back = np.unique(codes[missed], return_index=True, return_inverse=True)
            one = missed[one]
            found = self.compute(words, one)
            values[missed] = found[back]
            self.keys[slot[one]], self.values[slot[one]] = codes[one], found
        return values
