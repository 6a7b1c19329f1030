"""Mined negatives against a plain ranking of all rows."""

import math

import numpy as np
from pyspark.sql import functions as F

from encore.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, id long, score double"


def ranked(rows):
    """Negatives by sorting all rows for every anchor."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0], -(r[2] or 0)))
            if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, vector) in rows.items():
        if anchor % 5:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in rows.items() if i != anchor and len(v) == len(vector))
        for positive, p in [s for s in scores if rows[s[1]][0] == label][:5]:
            fits = [s for s in scores if rows[s[1]][0] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:3]
            out += [(anchor, p, rank, n, -positive, -score) for rank, (score, n) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows):
    frame = spark.createDataFrame([(*row, "kept", 3, 0.5) for row in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % 5 == 0).collect()))


def test_negatives_match_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL", 100)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + draw.normal(size=6) * 0.6).tolist(), int(draw.integers(3)) if i % 3 else 0) for i in range(400)]
    rows += [(1000 + i, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0], i % 4) for i in range(40)]  # ties
    rows += [(2000, None, 1), (2005, [1.0] * 6, None), (2010, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (2015, [math.nan] * 6, 1), (None, [1.0] * 6, 1),
             (2020, [math.inf] * 6, 1), (2025, [], 1), (2030, [1.0, 2.0], 1), (2031, [1.0, 2.0], 1), (2032, [0.8, 1.5], 0), (2035, [0.0] * 6, 7)]
    rows += rows[:20] + rows[400:410]  # ids that stand there twice
    assert mined(spark, rows) == ranked(rows)


def test_large_components_stay_exact(spark):
    rows = [(i, [2.0 ** 20 + i, 2.0 ** 18 - i, float(i)], i % 2) for i in range(60)]
    rows += [(100 + i, [0.7 * 2.0 ** 20 + i, 2.0 ** 18, 1.0], i % 2) for i in range(60)]
    assert mined(spark, rows) == ranked(rows)


def test_no_vectors(spark):
    assert mined(spark, []) == []


def test_boxes_far_below_the_answers_stay_closed():
    """Of well separated clusters, only the leaves near the anchor are read."""
    draw = np.random.default_rng(2)
    centres = np.eye(8) * 1000
    vectors = np.concatenate([draw.normal(c, 5, (500, 8)) for c in centres]).astype(np.int64)
    tree = hard_negatives.RTree(np.arange(4000), np.zeros(4000, int), vectors)
    read = []
    labels = tree.labels

    class Watched:
        def __getitem__(self, at):
            read.append(at)
            return labels[at]

    tree.labels = Watched()
    found = tree.best(0, 0, True, vectors[0], [(-np.inf, np.inf)], 5)[0]
    scores = vectors @ vectors[0]
    assert [i for _, i in found] == [i for i in np.lexsort((np.arange(4000), -scores)) if i][:5]
    assert len(read) < tree.leaves / 3
