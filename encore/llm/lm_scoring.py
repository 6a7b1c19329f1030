"""How much a text reads like target documents, by the difference of two cross-entropies.

Two word bigram models, one of the target documents and one of the background, share
one vocabulary and one way of smoothing.  Each token's loss under the target model is
compared with its loss under the background model; a document's score is the mean
difference, and the higher it is, the more the text resembles the target.  A document
never speaks for itself: its own words and pairs are taken off the counts that judge it.

With c the counts of a model, the chance of word w after word v is
``(c(v, w) + PRIOR * p(w)) / (c(v) + PRIOR)`` and ``p(w) = (c(w) + 1) / (N + V + 1)``
for N tokens and V words.  The boundary between texts counts as a word, before the
first word and after the last, so every word has as many pairs before it as after it.
This lets all that a token needs meet in one place: a word's pairs go to the bucket of
the word, and a document's losses come back as one sum from each bucket.

Words with more than ``MOST`` tokens (or a 2**20th of all) are held by every task with
their counts, and so are pairs as frequent; both are at most 2**20.  Pairs of such words
are dealt by both words, so no bucket depends on how often a word or pair occurs.

* A text without words, or null, has no tokens and score 0.
* Repeated rows count, and are scored, as often as they stand there; each takes off
  only itself, so copies of a text still speak for it.
* Without target or without background documents that model knows nothing but the
  vocabulary, and scores follow from the other one alone.
* A kept column named like a result stands before it under the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import saved
from encore.llm.text_bytes import byte_table, find_words, mix, pieces, text_bytes
from encore.operators.joins import bounded_broadcast

PRIOR = 50.0
MOST = 1 << 20
HELD = 1 << 21
# Pairs that a task gathers before it deals them to buckets.
SENT = 1 << 19
WORD_BYTES = byte_table([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
SIDES = ("background", "target")
# A document that is only scored belongs to neither side.
NEITHER = 2
BOUNDARY = 0

# What travels to a bucket, as flat arrays: pairs with their document's place in the row ...
PAIR_FIELDS = {"now": np.int64, "before": np.int64, "doc": np.int32, "n": np.int32, "n_now": np.int32}
# ... and documents, whose first bucket also gets the losses known before.
DOC_FIELDS = {"high": np.int64, "low": np.int64, "side": np.int8, "tokens": np.int64, "copies": np.int8,
              "background": np.float64, "target": np.float64}


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and word of each token, boundaries included, and the number of tokens of each row."""
    words = find_words(*text_bytes(texts), WORD_BYTES)
    n = np.diff(words.first)
    now = np.insert(words.code.view(np.int64), words.first[1:][n > 0], BOUNDARY)
    n = np.where(n > 0, n + 1, 0)
    return np.repeat(np.arange(len(n)), n), now, n


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Whether each row of sorted ``columns`` differs from the one before."""
    return np.any([np.append(np.ones(min(len(c), 1), bool), c[1:] != c[:-1]) for c in columns], axis=0)


def _side_sums(side: np.ndarray, n: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``n`` by side over the runs that begin at ``first``."""
    return np.column_stack([np.add.reduceat(np.where(side == s, n, 0), first, dtype=np.int64) for s in range(2)])


def _counts(docs: DataFrame, keys: Callable[[np.ndarray], tuple]) -> DataFrame:
    """How often each key stands on each side, and in all.

    ``keys`` takes the tokens of a piece and returns the places of those that count, and their keys.
    """
    def run(batches):
        held = []

        def counted():
            key, side = (np.concatenate(c) for c in zip(*held))
            held.clear()
            order = np.argsort(key, kind="stable")
            key, side = key[order], side[order]
            first = np.flatnonzero(_runs(key))
            sums = _side_sums(side, np.ones(len(side), np.int64), first)
            return pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(np.diff(np.append(first, len(key)))),
                                               pa.array(sums[:, 0]), pa.array(sums[:, 1])], ["key", "n", *SIDES])

        for batch in batches:
            for piece in pieces(batch, 1):
                row, now, _ = _tokens(piece.column(1))
                places, key = keys(now)
                if len(key):
                    held.append((key, piece.column(0).to_numpy()[row[places]]))
                if sum(len(h[0]) for h in held) > HELD:
                    yield counted()
        if held:
            yield counted()

    found = docs.select("side", "text").mapInArrow(run, "key long, n long, background long, target long")
    return found.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("n", *SIDES)))


@dataclass
class Known:
    """What every task holds: totals, and the counts of very frequent words and pairs in order of their keys."""

    totals: np.ndarray
    vocabulary: int
    words: np.ndarray
    word_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def word_places(self, words: np.ndarray) -> np.ndarray:
        return _places(self.words, words)

    def pair_keys(self, before: np.ndarray, now: np.ndarray) -> np.ndarray:
        """One number for a pair of held words, -1 for any other pair."""
        first, second = self.word_places(before), self.word_places(now)
        return np.where((first >= 0) & (second >= 0), first << 32 | second, -1)

    def losses(self, pair: np.ndarray, word: np.ndarray, n: np.ndarray, n_now: np.ndarray, side: np.ndarray,
               tokens: np.ndarray) -> np.ndarray:
        """What each pair adds to its document's loss under both models.

        ``pair`` and ``word`` are the counts of the pair and of its second word on both
        sides; ``n``, ``n_now`` and ``tokens`` are the document's own, which are taken off.
        """
        out = np.empty((len(n), 2))
        for s in range(2):
            own = side == s
            count = word[:, s] - n_now * own
            share = (count + 1) / (self.totals[s] - tokens * own + self.vocabulary + 1)
            # The second word is also the first of as many pairs, so its part as such is added here.
            out[:, s] = n * (np.log(count + PRIOR) - np.log(pair[:, s] - n * own + PRIOR * share))
        return out


def _places(known: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each of ``asked`` stands in sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(asked), -1, np.int64)
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return np.where(known[at] == asked, at, -1)


def _held(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow().sort_by("key")
    return table["key"].to_numpy(), np.column_stack([table[side].to_numpy() for side in SIDES])


def _document_pairs(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The distinct pairs of each text with their number, and the number of tokens of each text."""
    row, now, tokens = _tokens(texts)
    before = np.roll(now, 1)  # each text ends with the boundary, which also stands before the next
    order = np.lexsort((before, now, row))
    row, now, before = row[order], now[order], before[order]
    word = _runs(row, now)
    first = np.flatnonzero(word | _runs(before))
    n_word = np.diff(np.append(np.flatnonzero(word), len(row)))
    return {"now": now[first], "before": before[first], "doc": row[first], "n": np.diff(np.append(first, len(row))),
            "n_now": n_word[np.cumsum(word)[first] - 1]}, tokens


def _bucket_rows(pairs: dict[str, np.ndarray], docs: dict[str, np.ndarray], bucket: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket, with its pairs and the documents they come from."""
    n_docs = len(docs["side"])
    order = np.lexsort((pairs["before"], pairs["now"], bucket))
    bucket = bucket[order]
    pairs = {name: values[order] for name, values in pairs.items()}
    every = np.arange(n_docs)
    visits, place = np.unique(np.concatenate([(docs["high"] % buckets) * n_docs + every, bucket * n_docs + pairs["doc"]]), return_inverse=True)
    own = {name: values[visits % n_docs] for name, values in docs.items()}
    for name in ("copies", *SIDES):
        own[name] = np.zeros(len(visits), DOC_FIELDS[name])
        own[name][place[:n_docs]] = docs[name]
    used = np.unique(visits // n_docs)
    doc_cuts = np.append(np.searchsorted(visits, used * n_docs), len(visits))
    pair_cuts = np.append(np.searchsorted(bucket, used), len(bucket))
    pairs["doc"] = place[n_docs:] - np.repeat(doc_cuts[:-1], np.diff(pair_cuts))

    def packed(values, dtype, cuts):
        values = values.astype(dtype)
        return pa.array([pa.compress(values[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(cuts, cuts[1:])], pa.binary())

    return pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(np.diff(pair_cuts)), pa.array(np.diff(doc_cuts)),
         *(packed(pairs[name], dtype, pair_cuts) for name, dtype in PAIR_FIELDS.items()),
         *(packed(own[name], dtype, doc_cuts) for name, dtype in DOC_FIELDS.items())],
        ["bucket", "pairs", "docs", *(f"pair_{name}" for name in PAIR_FIELDS), *(f"doc_{name}" for name in DOC_FIELDS)])


def _bucket_losses(rows: pa.Table, known: Known) -> pa.Table:
    """The documents of a bucket with what its pairs add to their losses.

    Columns are unpacked, sorted and let go one at a time, since a bucket holds some two million pairs.
    """
    n_pairs, n_docs = rows["pairs"].to_pylist(), rows["docs"].to_pylist()

    def unpacked(name, dtype, sizes):
        size = np.dtype(dtype).itemsize
        return np.concatenate([np.frombuffer(pa.decompress(b.as_buffer(), n * size, "zstd"), dtype) for b, n in zip(rows[name], sizes)])

    docs = {name: unpacked(f"doc_{name}", dtype, n_docs) for name, dtype in DOC_FIELDS.items()}
    if sum(n_pairs):
        pairs = {name: unpacked(f"pair_{name}", dtype, n_pairs) for name, dtype in PAIR_FIELDS.items()}
        pairs["doc"] = pairs["doc"] + np.repeat(np.cumsum([0, *n_docs[:-1]], dtype=np.int32), n_pairs)
        order = np.lexsort((pairs["before"], pairs["now"]))
        for name in pairs:
            pairs[name] = pairs[name][order]
        del order
        side, new_word = docs["side"][pairs["doc"]], _runs(pairs["now"])
        new_pair = new_word | _runs(pairs.pop("before"))
        at = known.word_places(pairs.pop("now")[new_word])
        pair, word = (_side_sums(side, pairs["n"], np.flatnonzero(new)) for new in (new_pair, new_word))
        word[at >= 0] = known.word_counts[at[at >= 0]]
        of_pair, of_word = (np.cumsum(new, dtype=np.int32) - 1 for new in (new_pair, new_word))
        for a in range(0, len(side), SENT):
            part = slice(a, a + SENT)
            doc = pairs["doc"][part]
            losses = known.losses(pair[of_pair[part]], word[of_word[part]], pairs["n"][part], pairs["n_now"][part], side[part], docs["tokens"][doc])
            for s, name in enumerate(SIDES):
                docs[name] = docs[name] + np.bincount(doc, losses[:, s], len(docs["side"]))
    return pa.table({name: docs[name].astype(np.int64) if name == "copies" else docs[name] for name in DOC_FIELDS if name != "side"})


def _known(texts: DataFrame, most: int) -> tuple[Known, int]:
    """The frequent words and pairs of ``texts``, and the number of all tokens."""
    words = saved(_counts(texts, lambda now: (slice(None), now)), "word-counts")
    tokens, *totals, vocabulary = (v or 0 for v in words.agg(
        F.sum("n"), *(F.sum(side) for side in SIDES), F.count_if(F.col("background") + F.col("target") > 0)).first())
    frequent = F.col("n") > max(most, tokens >> 20)
    nothing = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
    known = Known(np.array(totals), vocabulary, *_held(words.where(frequent)), *nothing)
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def keys(now):
        key = shared.value.pair_keys(np.roll(now, 1), now)
        places = np.flatnonzero(key >= 0)
        return places, key[places]

    if len(known.words):
        known.pairs, known.pair_counts = _held(_counts(texts, keys).where(frequent))
    return known, tokens


def score(docs: DataFrame, target: Column, text_col: str = "text", keep: list[str] | None = None, most: int = MOST) -> DataFrame:
    """The ``keep`` columns, ``n_tokens`` (words), both mean losses and ``score``, their difference.

    Rows for which ``target`` is true make up the target model and those for which it is
    false the background model; those for which it is null are only scored.
    """
    kept = ["doc_id"] if keep is None else keep
    side, text = F.coalesce(target.cast("int"), F.lit(NEITHER)), F.coalesce(docs[text_col], F.lit(""))
    named = docs.select(*(docs[c].alias(f"kept_{i}") for i, c in enumerate(kept)), side.alias("side"), text.alias("text"))
    # Two hashes name a text and its side.
    named = named.withColumns({"high": F.xxhash64("side", "text"), "low": F.xxhash64("text", "side")})
    known, tokens = _known(named, most)
    shared, buckets = docs.sparkSession.sparkContext.broadcast(known), max(1, tokens // HELD)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs = [], 0

        def flushed():
            pairs, own, bucket = zip(*held)
            held.clear()
            return _bucket_rows(*({name: np.concatenate([part[name] for part in parts]) for name in parts[0]} for parts in (pairs, own)),
                                np.concatenate(bucket), buckets)

        for batch in batches:
            for piece in pieces(batch, 1):
                pairs, n = _document_pairs(piece.column(1))
                own = {name: piece.column(i).to_numpy() for name, i in (("side", 0), ("high", 2), ("low", 3))}
                own |= {"tokens": n, "copies": np.ones(len(n), np.int8)}
                at = _places(shared.value.pairs, shared.value.pair_keys(pairs["before"], pairs["now"]))
                here = np.flatnonzero(at >= 0)
                now, doc = shared.value.word_places(pairs["now"]), pairs["doc"]
                losses = shared.value.losses(shared.value.pair_counts[at[here]], shared.value.word_counts[now[here]], pairs["n"][here],
                                             pairs["n_now"][here], own["side"][doc[here]], n[doc[here]])
                own |= {name: np.bincount(doc[here], losses[:, s], len(n)) for s, name in enumerate(SIDES)}
                away = at < 0
                pairs, now = {name: values[away] for name, values in pairs.items()}, now[away]
                code = np.where(now < 0, pairs["now"], pairs["now"] ^ mix(pairs["before"].view(np.uint64)).view(np.int64))
                pairs["doc"] = pairs["doc"] + n_docs
                held.append((pairs, own, mix(code.view(np.uint64)).view(np.int64) % buckets))
                n_docs += len(n)
                if sum(len(h[2]) for h in held) > SENT or n_docs > SENT:
                    yield flushed()
                    n_docs = 0
        if held:
            yield flushed()

    packed = ", ".join(["bucket long, pairs long, docs long", *(f"pair_{name} binary" for name in PAIR_FIELDS), *(f"doc_{name} binary" for name in DOC_FIELDS)])
    dealt = named.select("side", "text", "high", "low").mapInArrow(deal, packed)
    parts = dealt.groupBy("bucket").applyInArrow(lambda rows: _bucket_losses(rows, shared.value),
                                                 "high long, low long, tokens long, copies long, background double, target double")
    sums = parts.groupBy("high", "low").agg(F.max("tokens").alias("tokens"), *(F.sum(c).alias(c) for c in ("copies", *SIDES)))
    # A text begins after a boundary, whose part as a first word came with its end.
    means = sums.select("high", "low", F.greatest(F.col("tokens") - 1, F.lit(0)).alias("n_tokens"),
                        *((F.col(s) / F.greatest("tokens", F.lit(1)) / F.col("copies")).alias(f"{s}_loss") for s in reversed(SIDES)))
    return named.drop("text", "side").join(means, ["high", "low"]).select(
        *(F.col(f"kept_{i}").alias(c) for i, c in enumerate(kept)), "n_tokens", "target_loss", "background_loss",
        (F.col("background_loss") - F.col("target_loss")).alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its likeness to the others that are labelled as of good quality."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1").select(
        F.col("doc_id").alias("good_id")).distinct()
    marked = docs.join(bounded_broadcast(good), F.col("doc_id") == F.col("good_id"), "left")
    return score(marked, F.col("good_id").isNotNull())
