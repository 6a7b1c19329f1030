"""Mixes against targets computed one source at a time.  The texts are made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from encore.llm import source_mix

SCHEMA = "doc_id long, text string, source string, size string, target int"


def targets(sizes):
    """Share words by weight; give what is too much for a source to the others, until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: 1 + i % 3 for i, source in enumerate(order)}
    found, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * share > 3 * sizes[s]}
        found |= {s: 3 * sizes[s] if s in over else weight[s] * share for s in over or open_}
        left -= sum(3 * sizes[s] for s in over)
        open_ = open_ - over if over else set()
    return found


def check(rows, mixed, close):
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += words(text)
    want = targets(sizes)
    assert sorted((str(r["doc_id"]), r["size"]) for r in mixed) == sorted((str(i), words(text)) for i, text, *_ in rows)
    taken, largest = defaultdict(int), defaultdict(int)
    for row in mixed:
        source = row["source"]
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(want[source])
        rate = want[source] / sizes[source] if sizes[source] else 0
        assert int(rate) <= row["copies"] <= min(3, int(rate) + 1)
        taken[source] += row["copies"] * row["size"]
        largest[source] = max(largest[source], row["size"])
    for source in want:
        assert abs(taken[source] - want[source]) <= max(largest[source] * close, 1)


def made_up(draw):
    rows = []
    for source, docs in {"web": 900, "böcker": 60, "Code": 300, None: 40, "tiny": 1, "\U0001f600": 30, "￮": 30, "blank": 5}.items():
        for _ in range(docs):
            length = 0 if source == "blank" else int(draw.paretovariate(0.9)) % 3000
            rows.append((len(rows), draw.choice([" ", "\n", "\t "]).join(["wörd"] * length), source, "kept", 4))
    rows += [(None, "no id here", "web", None, None), (5000, None, "web", None, None), (5001, "   ", "web", None, None)]
    return rows + rows[:30]


def test_mix_meets_targets_in_one_round(spark):
    rows = made_up(random.Random(1))
    frame = spark.createDataFrame(rows, SCHEMA)
    mixed = source_mix.mix(frame.repartition(5)).collect()
    check(rows, mixed, 0.5)
    again = source_mix.mix(frame.repartition(2)).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))


def test_mix_meets_targets_through_a_tree_of_rounds(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "CELL", 8)
    rows = made_up(random.Random(2))
    check(rows, source_mix.mix(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect(), 0.5)


def test_trades_keep_words_and_favour_nobody():
    draw = random.Random(3)
    for a, a_size, b, b_size in [(30.0, 100, 2.5, 7), (5.0, 10, 5.0, 10), (1.0, 50, 49.0, 50), (0.25, 1, 900.0, 1000)]:
        ends = [source_mix.trade(a, a_size, b, b_size, draw.random()) for _ in range(20_000)]
        assert all(x + y == pytest.approx(a + b) and (x in (0, a_size) or y in (0, b_size)) for x, y in ends)
        assert sum(x for x, _ in ends) / len(ends) == pytest.approx(a, abs=0.03 * min(a_size, b_size))


def test_no_documents(spark):
    assert source_mix.mix(spark.createDataFrame([], SCHEMA)).collect() == []
