"""Language of a text, by a small recurrent network that reads its bytes in both directions.

Two gated recurrent layers, one forwards and one backwards, give every byte of a
text a probability for each language; a document's probabilities are their mean.
Texts are read in stretches of ``STRETCH`` bytes side by side, which is what numpy
is fast at.  The network is trained in numpy by backpropagation through time.

* It learns from at most ``SAMPLE`` documents, chosen by a hash of their ids, and reads
  every byte of the documents that it labels.
* A text without any letter, or null, has language ``und`` and score 0.  So has every
  text if no document names a language.
* Of languages that are equally likely, the first in the alphabet wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_bytes import map_texts, plain_name, text_bytes, with_own_names, with_plain_names

SAMPLE = 4000
STRETCH = 64
HIDDEN = 8
STEPS = 500
BATCH = 256
SIDE_BY_SIDE = 2048


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's bytes in stretches: the bytes (STRETCH x n), which of them are new, and each stretch's row.

    The last stretch of a row ends where the row ends and so can repeat bytes of the
    one before; a shorter row is filled up with blanks.  Neither counts as new.
    """
    size = np.diff(offsets)
    count = -(-size // STRETCH)
    row = np.repeat(np.arange(len(size)), count)
    place = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STRETCH
    begin = np.clip(size[row] - STRETCH, 0, place)
    at = begin + np.arange(STRETCH)[:, None]
    inside = at < size[row]
    values = np.where(inside, data[np.minimum(at + offsets[row], len(data) - 1)], 32) if len(data) else inside
    return values, inside & (at >= place), row


UPDATE, RESET, CANDIDATE = range(3)


@dataclass
class Reader:
    """A gated recurrent layer over bytes.

    ``seen`` (3 x 256 x hidden) holds what each byte adds to the update gate, the reset
    gate and the candidate, and ``kept`` (3 x hidden x hidden) what the state adds.
    """

    seen: np.ndarray
    kept: np.ndarray

    def read(self, values: np.ndarray, steps: list | None = None) -> np.ndarray:
        """The state after each byte of each column (steps x n x hidden).

        What ``learn`` needs of each step is appended to ``steps``.
        """
        def gate(which):
            out = state @ self.kept[which]
            out += self.seen[which].take(byte, axis=0)
            out *= 0.5
            np.tanh(out, out=out)
            out *= 0.5
            out += 0.5
            return out

        states = np.empty((*values.shape, self.kept.shape[2]), np.float32)
        state = np.zeros_like(states[0])
        for t, byte in enumerate(values):
            update, reset = gate(UPDATE), gate(RESET)
            old = state @ self.kept[CANDIDATE]
            candidate = reset * old
            candidate += self.seen[CANDIDATE].take(byte, axis=0)
            np.tanh(candidate, out=candidate)
            if steps is not None:
                steps.append((state, update, reset, old, candidate))
            new = np.subtract(state, candidate, out=states[t])
            new *= update
            new += candidate
            state = new
        return states

    def learn(self, values: np.ndarray, steps: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``seen`` and ``kept`` for the gradients ``wanted`` of all states."""
        hidden = self.kept.shape[2]
        kept, later = np.zeros_like(self.kept), np.zeros_like(wanted[0])
        sums = np.empty((3, *wanted.shape), np.float32)
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, old, candidate = steps[t]
            out = wanted[t] + later
            inner = out * (1 - update) * (1 - candidate ** 2)
            sums[UPDATE, t] = out * (state - candidate) * update * (1 - update)
            sums[RESET, t] = inner * old * reset * (1 - reset)
            sums[CANDIDATE, t] = inner
            later = out * update
            for which, through in enumerate((sums[UPDATE, t], sums[RESET, t], inner * reset)):
                later += through @ self.kept[which].T
                kept[which] += state.T @ through
        byte = values.reshape(-1)
        flat = sums.reshape(3, -1, hidden)
        seen = np.stack([np.column_stack([np.bincount(byte, flat[g, :, i], 256) for i in range(hidden)]) for g in range(3)])
        return [seen.astype(np.float32), kept]


@dataclass
class LanguageModel:
    languages: list[str]
    forwards: Reader
    backwards: Reader
    weights: np.ndarray  # both states and one for a constant, by language

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 0) -> LanguageModel:
        draw = np.random.default_rng(seed)

        def matrix(*shape):
            return (draw.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)

        return cls(languages, Reader(matrix(3, 256, hidden), matrix(3, hidden, hidden)),
                   Reader(matrix(3, 256, hidden), matrix(3, hidden, hidden)), matrix(2 * hidden + 1, len(languages)))

    def positions(self, forwards: np.ndarray, backwards: np.ndarray) -> np.ndarray:
        """Language probabilities of each position (steps x n x languages) from the states of both readers."""
        h = forwards.shape[2]
        score = forwards.reshape(-1, h) @ self.weights[:h]
        score += np.ascontiguousarray(backwards).reshape(-1, h) @ self.weights[h:2 * h]
        # States lie within -1 and 1, so the weights bound the scores; 60 keeps exp finite.
        score += self.weights[2 * h]
        np.clip(score, -60, 60, out=score)
        np.exp(score, out=score)
        score /= score @ np.ones((score.shape[1],) * 2, np.float32)
        return score.reshape(*forwards.shape[:2], -1)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities of each row (rows x languages); 0 for an empty row."""
        values, new, row = _stretches(data, offsets)
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for at in range(0, len(row), SIDE_BY_SIDE):
            part, counts = values[:, at:at + SIDE_BY_SIDE], new[:, at:at + SIDE_BY_SIDE]
            labels = self.positions(self.forwards.read(part), self.backwards.read(part[::-1])[::-1])
            partial = np.flatnonzero(~counts.all(axis=0))
            labels[:, partial] *= counts[:, partial, None]
            np.add.at(total, row[at:at + SIDE_BY_SIDE], labels.sum(axis=0))
        return total / np.maximum(np.diff(offsets), 1)[:, None]

    def fit(self, values: np.ndarray, language: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Train on stretches (STRETCH x n) and the index of each one's language, with Adam."""
        draw = np.random.default_rng(seed)
        held = [self.forwards.seen, self.forwards.kept, self.backwards.seen, self.backwards.kept, self.weights]
        mean, spread = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held]
        for step in range(1, steps + 1):
            chosen = draw.integers(0, values.shape[1], BATCH)
            part, ahead_steps, back_steps = values[:, chosen], [], []
            ahead, back = self.forwards.read(part, ahead_steps), self.backwards.read(part[::-1], back_steps)
            error = self.positions(ahead, back[::-1])
            error[:, np.arange(BATCH), language[chosen]] -= 1
            error /= error.shape[0] * BATCH
            h = ahead.shape[2]
            flat = error.reshape(-1, error.shape[2])
            output = np.concatenate([ahead.reshape(-1, h).T @ flat, back[::-1].reshape(-1, h).T @ flat, flat.sum(axis=0)[None]])
            found = [*self.forwards.learn(part, ahead_steps, error @ self.weights[:h].T),
                     *self.backwards.learn(part[::-1], back_steps, (error @ self.weights[h:2 * h].T)[::-1]), output]
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for p, g, m, s in zip(held, found, mean, spread):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows without either teach nothing."""
    named = docs.where("lang is not null and text is not null and doc_id is not null")
    # The hashes of the sample bound it, so that no task holds more texts than the sample does.
    hashes = named.select(F.xxhash64("doc_id").alias("at")).orderBy("at").limit(sample)
    last = hashes.agg(F.max("at")).first()[0]
    if last is None:
        return LanguageModel.fresh([])
    rows = named.where(F.xxhash64("doc_id") <= last).select("lang", "text").limit(sample).collect()
    languages = sorted({r["lang"] for r in rows})
    values, _, row = _stretches(*text_bytes(pa.array([r["text"] for r in rows], pa.string())))
    model = LanguageModel.fresh(languages)
    if len(row):
        model.fit(values, np.array([languages.index(r["lang"]) for r in rows])[row])
    return model


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns, ``lang_pred`` and ``score``, the language's probability."""
    keep = ["doc_id"] if keep is None else keep
    if not model.languages:
        return docs.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value
        names = np.array(own.languages, object)

        def compute(column: pa.Array) -> list:
            found = own.documents(*text_bytes(column))
            best = found.argmax(axis=1)
            return [names[best], np.clip(found[np.arange(len(best)), best], 0, 1)]

        return compute

    # The texts are asked for a letter after the network has run, so that no text is read twice.
    read = text_col if text_col in keep else "_read"
    lettered = docs.select(*keep, *([] if read in keep else [F.col(text_col).alias(read)]),
                           F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letter"))
    found = map_texts(lettered, read, [*keep, "_letter"], "lang_pred string, score double", start)
    return found.select(*keep, F.when(F.col("_letter"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("_letter"), F.col("score")).otherwise(0.0).alias("score"))


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", least: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose texts are in one of the model's languages with probability ``least`` or more."""
    plain = with_plain_names(docs)
    found = predict(plain, model, plain_name(docs, text_col), plain.columns)
    return with_own_names(found.where((F.col("lang_pred") != "und") & (F.col("score") >= least)), docs)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that learned from two thirds of them.

    ``held_out`` marks the documents that it never learned from.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return predict(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
