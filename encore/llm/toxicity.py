"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary documents.

Both models spell words byte by byte, so an expression that was never seen, but is
built like known ones, still counts.  They differ only in their counts of full
n-grams; for shorter contexts both back off to the same continuation counts, which
come from all documents, so whatever is rare in both classes says nothing.  A
document's evidence is the difference of the two log-likelihoods for each byte, and
a logistic curve, fitted on documents that were kept out of the counts, turns it
into a probability.

* The models learn from at most ``SAMPLE`` labelled documents, chosen by a hash of
  their ids, and use whole texts.
* A text without letters, or null, gets the share of toxic documents in the sample.
* Labels that are null, or of ids without a document, teach nothing.  Repeated rows
  count as often as they stand there.
* Where the labels hold a single class, or none, every text gets that share of toxic labels (0 without labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_bytes import Words, WordValues, byte_table, find_words, map_texts, row_sums, text_bytes

SAMPLE = 20_000
ORDER = 5
DISCOUNT = 0.75
THRESHOLD = 0.3
LETTERS = byte_table([*range(65, 91), *range(97, 123), *range(128, 256)])


def spelled_grams(data: np.ndarray, start: np.ndarray, end: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each word, and the blank that ends it, with the ``order - 1`` bytes before.

    Returns the n-grams as integers, the last byte lowest, and the number of n-grams
    before each word.  Blanks stand before the first byte of a word.
    """
    length = end - start + 1
    first = np.concatenate([[0], np.cumsum(length)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], length)
    source = place + np.repeat(start, length)
    grams = np.zeros(first[-1], np.uint64)
    padded = np.append(data, 0)
    ends = np.repeat(end, length)
    for back in range(order):
        byte = np.where((place >= back) & (source - back < ends), padded[np.maximum(source - back, 0)], 32)
        grams |= byte.astype(np.uint64) << np.uint64(8 * back)
    return grams, first


@dataclass
class _Level:
    """Discounted shares of the n-grams of one length, and what their contexts leave to shorter ones."""

    grams: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> _Level:
        contexts, at = np.unique(grams >> np.uint64(8), return_inverse=True)
        total = np.bincount(at, counts)
        kinds = np.bincount(at, counts > 0)
        known = np.maximum(total, 1)
        share = np.maximum(counts - DISCOUNT, 0) / known[at]
        return cls(grams, share, contexts, np.where(total > 0, DISCOUNT * kinds / known, 1.0))

    def smooth(self, grams: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        return _find(self.grams, self.share, grams, 0.0) + _find(self.contexts, self.left, grams >> np.uint64(8), 1.0) * shorter


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


@dataclass
class ToxicityModel:
    order: int
    shared: list[_Level]
    toxic: _Level | None
    ordinary: _Level | None
    rate: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def of_counts(cls, grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray, order: int) -> ToxicityModel:
        """The model for counts of each distinct n-gram in the two classes."""
        by_value = np.argsort(grams)
        grams, toxic, ordinary = grams[by_value], toxic[by_value], ordinary[by_value]
        shared, longer = [], grams
        for length in range(order - 1, 0, -1):
            # A shorter n-gram counts once for each byte that stands before it.
            longer, counts = np.unique(longer & np.uint64((1 << 8 * length) - 1), return_counts=True)
            shared.insert(0, _Level.of(longer, counts))
        return cls(order, shared, _Level.of(grams, toxic), _Level.of(grams, ordinary))

    def evidence(self, words: Words, chosen: np.ndarray) -> np.ndarray:
        """For each chosen word, its log-likelihood as toxic less that as ordinary."""
        grams, first = spelled_grams(words.data, words.start[chosen], words.end[chosen], self.order)
        backoff = np.full(len(grams), 1 / 256)
        for length, level in enumerate(self.shared, 1):
            backoff = level.smooth(grams & np.uint64((1 << 8 * length) - 1), backoff)
        return row_sums(np.log(self.toxic.smooth(grams, backoff) / self.ordinary.smooth(grams, backoff)), first)

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logistic curve by Newton's steps, to targets just inside 0 and 1 so that it stays finite."""
        scale = float(np.abs(evidence).mean()) or 1.0
        x = np.column_stack([evidence / scale, np.ones(len(evidence))])
        n = toxic.sum()
        target = np.where(toxic > 0, (n + 1) / (n + 2), 1 / (len(toxic) - n + 2))
        weights = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            weights += np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * weights)
        self.slope, self.offset = float(weights[0]) / scale, float(weights[1])


def _gram_counts(texts: DataFrame, order: int) -> DataFrame:
    """Distinct n-grams of ``text``, with their numbers in toxic and in other rows."""
    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            words = find_words(data, offsets, LETTERS)
            grams, first = spelled_grams(words.data, words.start, words.end, order)
            toxic = np.repeat(batch.column(0).to_numpy(zero_copy_only=False) == 1, np.diff(first[words.first]))
            found, at = np.unique(grams, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))] + [
                pa.array(np.bincount(at, chosen, len(found)).astype(np.int64)) for chosen in (toxic, ~toxic)],
                ["gram", "toxic", "ordinary"])

    counts = texts.select("toxic", "text").mapInArrow(run, "gram long, toxic long, ordinary long")
    return counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def evidence(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns, ``n_bytes`` in words, and ``evidence``: the mean log-likelihood difference of a byte."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        values = WordValues(shared.value.evidence)

        def compute(column: pa.Array) -> list:
            data, offsets = text_bytes(column)
            words = find_words(data, offsets, LETTERS)
            size = row_sums(words.end - words.start + 1, words.first)
            return [size, row_sums(values.of(words), words.first) / np.maximum(size, 1)]

        return compute

    return map_texts(docs, text_col, ["doc_id"] if keep is None else keep, "n_bytes long, evidence double", start)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, order: int = ORDER) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) and their ``labels`` (doc_id, toxic)."""
    # Four of five documents are counted; the fifth fits the curve.
    part = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    grams, toxic, ordinary = (c.to_numpy() for c in _gram_counts(texts.where(~part), order).toArrow().columns)
    if not (toxic.any() and ordinary.any()):
        return ToxicityModel(order, [], None, None, float(toxic.any()))
    model = ToxicityModel.of_counts(grams.view(np.uint64), toxic, ordinary, order)
    model.rate = chosen.agg(F.avg("toxic")).first()[0]
    checked = evidence(texts.where(part), model, keep=["toxic"]).where("n_bytes > 0").toArrow()
    labels, found = checked["toxic"].to_numpy(), checked["evidence"].to_numpy()
    if len(np.unique(labels)) == 2:
        model.calibrate(found, labels)
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability that a whole text is toxic."""
    keep = ["doc_id"] if keep is None else keep
    if model.toxic is None:
        return docs.select(*keep, F.lit(model.rate).alias("score"))
    curve = 1 / (1 + F.exp(-(model.slope * F.col("evidence") + model.offset)))
    return evidence(docs, model, text_col, keep).select(
        *keep, F.when(F.col("n_bytes") > 0, curve).otherwise(model.rate).alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, by a model that learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
