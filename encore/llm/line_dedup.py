"""Lines that repeat earlier ones, exactly or nearly, by a set-similarity join.

A line counts as the set of its words.  Two lines match if their sets have a Jaccard
similarity of ``SIMILARITY`` or more, and a line that matches an earlier one goes.

Words are ordered by how rare they are, the rarest first.  Matching lines must share
one of their first few words in that order (the prefix filter), be of similar size,
and leave room for enough common words after the shared one (the positional filter).
A 128-bit outline of each set rules out most other pairs; what remains is verified
on the sets themselves.

The words of all lines are found once, written, and read several times rather than
shuffled: each pass sends on only what the ones before left open.  What every task gets
for that are tables of fixed size, indexed by bits of a hash, that may let a line through
in vain but never hold one back.

* Lines are ordered by document id, then by their place in the text.
* Lines without words always stay.  Sets of few words match only equal ones, which their
  digests tell, so they take no part in the search.
* Scripts that put no blanks between words, such as Chinese, Japanese and Thai, count by
  runs of ``RUN`` characters, one from each character on.
* Null and empty texts have no lines to lose.  Rows with the same id and text count as one
  document, and rows with a null id are left as they are.
* Words are compared by 32 bits of a hash.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import saved
from encore.llm.text_bytes import (byte_table, find_words, list_array, mix, pieces, plain_name, span_hash, text_bytes,
                                   with_own_names, with_plain_names)

SIMILARITY = 0.8
RUN = 3
WORD_BYTES = byte_table([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
# By the first two bytes of a character: Thai, Lao and Tibetan; Burmese; Khmer; kana; Chinese characters; wide forms.
UNSPACED = np.zeros(1 << 16, bool)
for _from, _to in ((0xE00, 0x1000), (0x1000, 0x1080), (0x1780, 0x1800), (0x3000, 0x3100), (0x3400, 0xA000), (0xF900, 0xFB00),
                   (0xFF00, 0xFFC0), (0x20000, 0x32400)):
    UNSPACED[[int.from_bytes(chr(c).encode()[:2], "big") for c in range(_from, _to, 64)]] = True
# Bits of a hash that index the tables for all tasks.
SLOT_BITS = 22
# Lines that share a word meet in cells of about twice as many; a group of cells is one task's work.
CELL = 4096
GROUP = 1 << 18
# Bytes of text, and of words found in it, to work on at a time.
TEXT_BYTES = 1 << 18
PASS_BYTES = 1 << 20
_LINES = 1 << 16
# Counts of slots travel in stretches of this many slots.
STRETCH = 1 << 16
COUNT = np.dtype([("slot", "<i4"), ("n", "<i8")])
# What is kept of a line beside its words.
HEAD = np.dtype([("line", "<i4"), ("size", "<i4"), ("lone", "<i4"), ("high", "<i8"), ("low", "<i8")])
# A word of a line's prefix on its way to the lines that share it.  Should two cells of a group
# have the same 32 bits, they are searched as one, which finds no less.
ENTRY = np.dtype([("cell", "<u4"), ("low", "<i8"), ("outline", "<u8", 2), ("doc", "<i8"),
                  ("line", "<i4"), ("size", "<i4"), ("place", "<i4")])


class Lines(NamedTuple):
    """Lines with words; the words of line i are ``words[first[i]:first[i + 1]]``, rarest first."""

    row: np.ndarray
    line: np.ndarray
    high: np.ndarray     # 128-bit digest of the set
    low: np.ndarray
    lone: np.ndarray     # how many of the words stand nowhere else
    first: np.ndarray
    words: np.ndarray


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of words before each row (one more entry than rows), and the hash of each word."""
    at = np.flatnonzero(data[:-1] >= 0xE0)
    at = at[UNSPACED[data[at].astype(np.int32) << 8 | data[at + 1]]]
    if not len(at):
        found = find_words(data, offsets, WORD_BYTES)
        return found.first, found.code
    end = at + np.where(data[at] >= 0xF0, 4, 3)
    spaced = data.copy()
    for i in range(4):
        spaced[at[at + i < end] + i] = 32
    found = find_words(spaced, offsets, WORD_BYTES)
    row = np.searchsorted(offsets, at, "right")
    begins = np.flatnonzero(np.append(True, (at[1:] != end[:-1]) | (row[1:] != row[:-1])))
    size = np.diff(np.append(begins, len(at)))
    begin, last = np.repeat(begins, size), np.repeat(begins + size - 1, size)
    # A stretch shorter than a run counts as a whole.
    place = np.arange(len(at))
    place = place[(place + RUN - 1 <= last) | (place == begin)]
    code = span_hash(data, at[place], end[np.minimum(place + RUN - 1, last[place])])
    start = np.concatenate([found.start, at[place]])
    order = np.argsort(start, kind="stable")
    return np.searchsorted(start[order], offsets), np.concatenate([found.code, code])[order]


def _lines(data: np.ndarray, offsets: np.ndarray, rarity: np.ndarray) -> Lines:
    starts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    starts = starts[starts < len(data)]
    first_word, codes = _words(data, np.append(starts, len(data)))
    filled = np.flatnonzero(np.diff(first_word))
    row_line = np.searchsorted(starts, offsets)
    parts = []
    for at in range(0, len(filled), _LINES):
        chosen = filled[at:at + _LINES]
        count = np.diff(first_word)[chosen]
        code = codes[np.repeat(first_word[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        # One number sorts by line, then by rarity, then by word.
        key = (np.repeat(np.arange(len(chosen), dtype=np.uint64), count) << np.uint64(40)
               | rarity[_slot(code)].astype(np.uint64) << np.uint64(32) | code & np.uint64(0xFFFFFFFF))
        key.sort()
        key = key[np.diff(key, prepend=key[0] + np.uint64(1)) != 0]
        first = np.searchsorted(key >> np.uint64(40), np.arange(len(chosen) + 1, dtype=np.uint64))
        word = key & np.uint64(0xFFFFFFFF)
        lone = np.add.reduceat((key >> np.uint64(32) & np.uint64(255)) == 0, first[:-1], dtype=np.int32)
        high, low = (np.add.reduceat(mix(word * np.uint64(odd) + np.uint64(1)), first[:-1])
                     for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
        row = np.searchsorted(row_line, chosen, "right") - 1
        parts.append((row, chosen - row_line[row], high.view(np.int64), low.view(np.int64), lone, np.diff(first), word.astype(np.uint32)))
    kinds = [np.int64, np.int64, np.int64, np.int64, np.int32, np.int64, np.uint32]
    columns = [np.concatenate([*(p[i] for p in parts), np.zeros(0, kind)]).astype(kind) for i, kind in enumerate(kinds)]
    return Lines(*columns[:5], np.concatenate([[0], np.cumsum(columns[5])]), columns[6])


def _outlines(lines: Lines) -> np.ndarray:
    """Two numbers of 64 bits for each line, in which each of its words flips one bit."""
    if not len(lines.row):
        return np.zeros((0, 2), np.uint64)
    bit = mix(lines.words.astype(np.uint64)) >> np.uint64(57)
    flip = np.uint64(1) << (bit & np.uint64(63))
    second = bit > np.uint64(63)
    halves = (np.where(second, np.uint64(0), flip), np.where(second, flip, np.uint64(0)))
    return np.column_stack([np.bitwise_xor.reduceat(half, lines.first[:-1]) for half in halves])


def _prefixes(lines: Lines, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line, place in the line and hash of each prefix word that other lines can share."""
    size = np.diff(lines.first)
    end = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
    # A set that is too small to match one with another word matches only equal ones.
    count = np.where(size >= similarity * (size + 1) - 1e-9, np.maximum(end - lines.lone, 0), 0)
    line = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count) + lines.lone[line]
    return line, place, mix(lines.words[lines.first[line] + place].astype(np.uint64) + np.uint64(1))


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[cuts[i]:cuts[i + 1]]``."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _packed_lines(texts: DataFrame, rarity) -> DataFrame:
    """For each text ``doc``, ``version``, and its lines and their words as bytes; ``_unpacked`` reads them."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, 2, TEXT_BYTES):
                lines = _lines(*text_bytes(piece.column(2)), rarity.value)
                heads = np.zeros(len(lines.row), HEAD)
                heads["size"] = np.diff(lines.first)
                for name in ("line", "lone", "high", "low"):
                    heads[name] = getattr(lines, name)
                cuts = np.searchsorted(lines.row, np.arange(piece.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), piece.column(1), _binary(heads, cuts), _binary(lines.words, lines.first[cuts])],
                    ["doc", "version", "heads", "words"])

    return texts.select("doc", "version", "text").mapInArrow(run, "doc long, version long, heads binary, words binary")


def _unpacked(piece: pa.RecordBatch) -> Lines:
    (heads, ends), (words, _) = (text_bytes(piece.column(i)) for i in (2, 3))
    heads = heads.view(HEAD)
    row = np.repeat(np.arange(piece.num_rows), np.diff(ends) // HEAD.itemsize)
    line, size, lone, high, low = (np.ascontiguousarray(heads[name]) for name in HEAD.names)
    return Lines(row, line, high, low, lone, np.concatenate([[0], np.cumsum(size, dtype=np.int64)]), words.view(np.uint32))


def _pass(packed: DataFrame, schema: str, work: Callable[[Lines, np.ndarray, np.ndarray], list]) -> DataFrame:
    """Read all lines once; ``work`` gets them with the ids and versions of their documents and returns columns."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, 3, PASS_BYTES):
                lines = _unpacked(piece)
                doc, version = (piece.column(i).to_numpy(zero_copy_only=False)[lines.row] for i in range(2))
                columns = work(lines, doc, version)
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return packed.mapInArrow(run, schema)


def _slot_counts(rows: DataFrame, long_column: str, codes: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """For every slot, how many of the ``codes`` of all rows have it.

    Each task adds up its own rows and sends its counts on in stretches of slots.
    """
    at = rows.columns.index(long_column)

    def count(batches):
        sums = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for piece in pieces(batch, at, PASS_BYTES):
                np.add.at(sums, _slot(codes(piece)), 1)
        yield from packed(sums, np.arange(0, len(sums), STRETCH)).to_batches()

    def add(table: pa.Table) -> pa.Table:
        counts = np.frombuffer(b"".join(v.as_buffer() for v in table["counts"]), COUNT)
        begin = table["begin"][0].as_py()
        sums = np.zeros(STRETCH, np.int64)
        np.add.at(sums, counts["slot"] - begin, counts["n"])
        return packed(sums, np.zeros(1, np.int64), begin)

    def packed(sums: np.ndarray, begins: np.ndarray, shift: int = 0) -> pa.Table:
        used = np.flatnonzero(sums)
        counts = np.zeros(len(used), COUNT)
        counts["slot"], counts["n"] = used + shift, sums[used]
        cuts = np.searchsorted(used, [*begins, len(sums)])
        return pa.table({"begin": pa.array(begins + shift, pa.int32()),
                         "counts": pa.array([counts[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())})

    schema = "begin int, counts binary"
    found = rows.mapInArrow(count, schema).groupBy("begin").applyInArrow(add, schema).toArrow()
    counts = np.frombuffer(b"".join(v.as_buffer() for v in found["counts"]), COUNT)
    out = np.zeros(1 << SLOT_BITS, np.int64)
    out[counts["slot"]] = counts["n"]
    return out


def _rarity(texts: DataFrame) -> np.ndarray:
    """For every slot, the rounded logarithm of how many words have it; 0 for one word."""
    counts = _slot_counts(texts.select("text"), "text", lambda piece: _words(*text_bytes(piece.column(0)))[1])
    return np.minimum(np.ceil(2 * np.log2(np.maximum(counts, 1))), 127).astype(np.uint8)


def _marks(digests: DataFrame, column: str) -> np.ndarray:
    """A table that is true wherever one of the digests points."""
    slots = digests.select(F.shiftrightunsigned(column, 64 - SLOT_BITS).cast("int").alias("slot")).distinct().toArrow()
    marks = np.zeros(1 << SLOT_BITS, bool)
    marks[slots["slot"].to_numpy()] = True
    return marks


def _pairs(rows: np.ndarray, similarity: float, wants: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Entries that share a cell and pass all filters, as later and earlier ones.

    Without ``wants``, each later entry gets only the earlier one with the most similar
    outline; with it, all of them, but only for lines that it marks.
    """
    # Equal lines count once, where they stand first.  Within a cell, lines are in order of size.
    by_size = rows["cell"].astype(np.uint64) << np.uint64(32) | rows["size"].astype(np.uint64)
    rows = rows[np.lexsort((rows["line"], rows["doc"], rows["low"], by_size))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["cell"][1:] != rows["cell"][:-1]) | (rows["low"][1:] != rows["low"][:-1])
    rows = rows[new]
    cell, size, place, outline = (np.ascontiguousarray(rows[c]) for c in ("cell", "size", "place", "outline"))
    found = [(np.zeros(0, np.int64),) * 3]
    i, step = np.arange(len(cell)), 1
    least = np.ceil(similarity * size - 1e-9)
    # A line is done as soon as the next larger one is too large for it.
    while len(i := i[i + step < len(cell)]) and len(i := i[(cell[i] == cell[i + step]) & (size[i] >= least[i + step])]):
        j = i + step
        need = np.ceil(similarity / (1 + similarity) * (size[i] + size[j]) - 1e-9)
        apart = np.bitwise_count(outline[i] ^ outline[j]).sum(axis=1, dtype=np.int64)
        ok = (np.minimum(size[i] - place[i], size[j] - place[j]) >= need) & (apart <= size[i] + size[j] - 2 * need)
        found.append((i[ok], j[ok], apart[ok]))
        step += 1
    a, b, apart = (np.concatenate(c) for c in zip(*found))
    swap = (rows["doc"][a] > rows["doc"][b]) | (rows["doc"][a] == rows["doc"][b]) & (rows["line"][a] > rows["line"][b])
    later, earlier = np.where(swap, a, b), np.where(swap, b, a)
    if wants is None:
        order = np.lexsort((apart, later))
        chosen = order[np.diff(later[order], prepend=-1) != 0]
    else:
        chosen = np.flatnonzero(wants[_slot(rows["low"][later].view(np.uint64))])
    return rows[later[chosen]], rows[earlier[chosen]]


def _least_sizes(words: DataFrame, similarity: float) -> np.ndarray:
    """For every slot, the size from which a line can match one of the sets ``words`` whose prefix has a word there."""
    least = F.ceil(similarity * F.size("words") - 1e-9).cast("int")
    prefix = words.select(least.alias("least"), F.explode(F.slice("words", F.lit(1), F.size("words") - least + 1)).alias("word"))

    def slots(batches):
        for batch in batches:
            codes = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint32).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_slot(mix(codes + np.uint64(1))))], ["least", "slot"])

    found = prefix.groupBy("word").agg(F.min("least").alias("least")).select("least", "word").mapInArrow(slots, "least int, slot int")
    found = found.groupBy("slot").agg(F.min("least").alias("least")).toArrow()
    sizes = np.full(1 << SLOT_BITS, np.iinfo(np.int32).max, np.int32)
    sizes[found["slot"].to_numpy()] = found["least"].to_numpy()
    return sizes


def _candidates(packed: DataFrame, similarity: float, dealt, groups: int, wants=None, least_sizes=None) -> DataFrame:
    """Pairs of lines worth verifying, by half of their digests: ``low`` of the later and ``low_2`` of the earlier line.

    ``dealt`` holds the number of parts into which the lines of each prefix word are
    dealt, 0 for words that only one line has.  ``wants`` marks the later lines to search
    for, and ``least_sizes`` tells which lines can match them.
    """
    def send(lines, doc, version):
        line, place, code = _prefixes(lines, similarity)
        parts = dealt.value[_slot(code)]
        useful = parts > 0
        if least_sizes is not None:
            useful &= np.diff(lines.first)[line] >= least_sizes.value[_slot(code)]
        line, place, code, parts = (x[useful] for x in (line, place, code, parts))
        # Of equal lines in this piece, the first one speaks for all.
        order = np.lexsort((lines.line, doc, lines.low, lines.high))
        same = (np.diff(lines.high[order], prepend=0) == 0) & (np.diff(lines.low[order], prepend=0) == 0)
        same[:1] = False
        speaks = np.ones(len(order), bool)
        speaks[order[same]] = False
        line, place, code, parts = (x[speaks[line]] for x in (line, place, code, parts))
        # A word that many lines share is dealt into parts, and every two parts meet in a cell.
        part = (lines.high[line].view(np.uint64) % parts.astype(np.uint64)).astype(np.int64)
        other = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        line, place, code, part = (np.repeat(x, parts) for x in (line, place, code, part))
        meeting = np.minimum(part, other) << 32 | np.maximum(part, other)
        out = np.zeros(len(line), ENTRY)
        cell = mix(code + meeting.astype(np.uint64))
        out["cell"] = cell >> np.uint64(32)
        for name, column in (("low", lines.low), ("outline", _outlines(lines)), ("doc", doc), ("line", lines.line),
                             ("size", np.diff(lines.first))):
            out[name] = column[line]
        out["place"] = place
        group = ((cell & np.uint64(0xFFFFFFFF)) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        names, starts = np.unique(group[order], return_index=True)
        return [names, _binary(out[order], np.append(starts, len(order)))]

    def meet(table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(v.as_buffer() for v in table["entries"]), ENTRY)
        later, earlier = _pairs(rows, similarity, None if wants is None else wants.value)
        return pa.table({"low": later["low"], "low_2": earlier["low"]})

    sent = _pass(packed, "group int, entries binary", send)
    return sent.groupBy("group").applyInArrow(meet, "low long, low_2 long").distinct()


def later_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc`` and ``line`` (from 0) of every line that matches an earlier one.

    ``version``, a hash of the text, tells apart rows that share an id.
    """
    share = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).alias("text")).where("doc is not null and text is not null")
    rarity = share(_rarity(texts))
    packed = saved(_packed_lines(texts, rarity), "packed-lines")
    shared = _slot_counts(packed, "words", lambda piece: _prefixes(_unpacked(piece), similarity)[2])
    groups = max(16, int(shared.sum()) // GROUP)
    dealt = share(np.where(shared > 1, -(-shared // CELL), 0).astype(np.int32))

    def sets_of(pairs: DataFrame) -> DataFrame:
        """The words of every line in ``pairs``, and of some others."""
        marks = share(_marks(pairs.select("low").unionByName(pairs.select(F.col("low_2").alias("low"))), "low"))

        def sets(lines, *_):
            chosen = np.flatnonzero(marks.value[_slot(lines.low.view(np.uint64))])
            count = np.diff(lines.first)[chosen]
            at = np.repeat(lines.first[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
            return [lines.high[chosen], lines.low[chosen],
                    list_array(lines.words[at].view(np.int32), np.concatenate([[0], np.cumsum(count)]))]

        return saved(_pass(packed, "high long, low long, words array<int>", sets).dropDuplicates(["high", "low"]), "line-words")

    def verified(pairs: DataFrame, words: DataFrame) -> DataFrame:
        both = pairs.join(words.withColumnRenamed("words", "a"), "low").join(words.select(F.col("low").alias("low_2"), F.col("words").alias("b")), "low_2")
        common = F.size(F.array_intersect("a", "b"))
        return both.where(common >= F.lit(similarity) * (F.size("a") + F.size("b") - common) - 1e-9).select("high", "low").distinct()

    # Nearly every line with a match has it in its likeliest candidate; the others try all of theirs.
    likeliest = saved(_candidates(packed, similarity, dealt, groups), "line-pairs")
    words = sets_of(likeliest)
    matched = saved(verified(likeliest, words), "matched-lines")
    left = saved(likeliest.select("low").distinct().join(matched, "low", "left_anti"), "open-lines")
    if not left.isEmpty():
        least_sizes = share(_least_sizes(words.join(left, "low", "left_semi"), similarity))
        rest = _candidates(packed, similarity, dealt, groups, share(_marks(left, "low")), least_sizes).join(left, "low", "left_semi")
        rest = saved(rest.join(likeliest, ["low", "low_2"], "left_anti"), "line-pairs")
        if not rest.isEmpty():
            matched = matched.unionByName(verified(rest, sets_of(rest)))

    lines = saved(_pass(packed, "doc long, version long, line int, high long, low long",
                        lambda lines, doc, version: [doc, version, lines.line, lines.high, lines.low]), "lines")
    # The first of equal lines stays, unless it matches another one.
    first_doc = lines.groupBy("high", "low").agg(F.min("doc").alias("first_doc"), F.count("*").alias("n"))
    judged = first_doc.join(matched.withColumn("matched", F.lit(True)), ["high", "low"], "left").where("n > 1 or matched")
    again = lines.join(judged, ["high", "low"])
    in_first = again.where("doc = first_doc").groupBy("high", "low").agg(F.min("line").alias("first_line"))
    placed = again.join(in_first, ["high", "low"])
    return placed.where("matched or doc != first_doc or line != first_line").select("doc", "version", "line").distinct()


def remove_later_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the lines that match an earlier one."""
    gone = later_matches(docs, id_col, text_col, similarity).groupBy("doc", "version").agg(F.collect_set("line").alias("gone"))
    keyed = with_plain_names(docs)
    own, text = F.col(plain_name(docs, id_col)), F.col(plain_name(docs, text_col))
    found = keyed.join(gone, (own.cast("long") == F.col("doc")) & (F.xxhash64(text) == F.col("version")), "left")
    kept = F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("gone", i))
    return with_own_names(found.withColumn(
        plain_name(docs, text_col), F.when(F.col("gone").isNull(), text).otherwise(F.array_join(kept, "\n"))), docs)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it has, and which of them match an earlier line."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    gone = later_matches(docs).groupBy("doc", "version").agg(F.array_sort(F.collect_set("line")).alias("removed_lines"))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("own"), F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).cast("long").alias("n_lines"))
    found = sizes.join(gone, (F.col("doc_id") == F.col("doc")) & (F.col("own") == F.col("version")), "left")
    removed = F.coalesce("removed_lines", F.array().cast("array<int>"))
    return found.select("doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))
