"""Small cases with known answers for the operators."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from encore.functions import uniform
from encore.operators import evaluation, features, profiling, recommendation, sampling
from encore.operators.ranking import global_index, positions_within, running_sums
from encore.sources import match_log


def test_uniform_matches_published_value(spark):
    df = spark.createDataFrame([("a",)], "k string")
    u = df.select(uniform("split", "k").alias("u")).first()["u"]
    assert u == pytest.approx(0.9796502969693393, abs=1e-15)


def test_report_parsing_keeps_names_and_flags_malformed(spark):
    # Report lines made up for the test.
    lines = [
        (1, "mismatches", 1, "ERROR: <SOAAAAAAAAAAAAAAAA TRAAAAAAAAAAAAAAAA> Band  -  Tide - Live  !=  band  -  Tide\r"),
        (2, "mismatches", 2, "ERROR: <SOBBBBBBBBBBBBBBBB TRBBBBBBBBBBBBBBBB> Кино  -  Звезда  !=  Кино  -  "),
        (3, "mismatches", 3, "ERROR: <SOCCCCCCCCCCCCCCCC TRCCCCCCCCCCCCCCCC> A  -  B  -  C  !=  D  -  E"),
        (4, "mismatches", 4, ""),
        (5, "accepted", 1, "12d11"),
        (6, "accepted", 2, "< ERROR: <SODDDDDDDDDDDDDDDD TRDDDDDDDDDDDDDDDD> X  -  Y  !=  X  -  Y"),
        (7, "accepted", 3, "> ERROR: <SOEEEEEEEEEEEEEEEE TREEEEEEEEEEEEEEEE> X  -  Y  !=  X  -  Y"),
    ]
    log = spark.createDataFrame(lines, "line_id long, source string, line_no int, line string")
    mm = {r["line_id"]: r for r in match_log.parse_mismatches(log).collect()}
    assert set(mm) == {1, 2, 3}
    assert mm[1]["song_title"] == "Tide - Live" and mm[1]["track_title"] == "Tide"
    assert mm[2]["song_artist"] == "Кино" and mm[2]["track_title"] == "" and mm[2]["well_formed"]
    assert not mm[3]["well_formed"] and mm[3]["song_artist"] is None and mm[3]["song_id"] == "SOCCCCCCCCCCCCCCCC"
    acc = match_log.parse_accepted(log).collect()
    assert [(r["line_id"], r["song_id"], r["track_id"]) for r in acc] == [(6, "SODDDDDDDDDDDDDDDD", "TRDDDDDDDDDDDDDDDD")]


def test_rap_flag(spark):
    df = spark.createDataFrame([("Rap",), ("Gangsta Rap",), ("rap",), (None,)], "g string")
    assert [r[0] for r in df.select(features.rap_flag("g")).collect()] == [1, 1, 0, 0]


def test_active_users_need_more_than_threshold(spark):
    rows = [("u26", f"s{i}", 1) for i in range(26)] + [("u27", f"s{i}", 1) for i in range(27)]
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int")
    kept = recommendation.keep_frequent(df, "user_id", 26)
    assert {r[0] for r in kept.select("user_id").distinct().collect()} == {"u27"}
    assert kept.columns == df.columns


def test_quantiles_and_histogram(spark):
    df = spark.createDataFrame([("m", i) for i in range(1, 11)], "measure string, value long")
    qs = [r["value"] for r in profiling.quantiles_by(df, "measure", "value").orderBy("p").collect()]
    assert qs == [1, 3, 5, 8, 10]
    h = profiling.histogram(spark.createDataFrame([(0,), (5,), (10,)], "v int"), "v", 2, "n").orderBy("bin")
    assert [r["n"] for r in h.collect()] == [1, 2]
    flat = profiling.histogram(spark.createDataFrame([(3,), (3,)], "v int"), "v", 4, "n").collect()
    assert sum(r["n"] for r in flat) == 2 and flat[0]["lower"] == 2.5


def test_stratified_split_sizes(spark):
    rows = [(f"g{n}", f"t{n}_{i}") for n in (1, 5, 10, 11) for i in range(n)]
    df = spark.createDataFrame(rows, "genre string, track_id string").repartition(5)
    out = sampling.stratified_split(df, "genre", ["track_id"], [F.col("track_id")], 0.8, "strat")
    counts = {r["genre"]: r["n"] for r in out.where("split = 'train'").groupBy("genre").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert counts.get("g1", 0) == 0 and counts["g5"] == 3 and counts["g10"] == 7 and counts["g11"] == 8


def test_cold_start_repair_moves_part_of_each_cold_user(spark):
    rows = ([("warm", f"s{i}", 1, "train") for i in range(3)] + [("warm", "s9", 1, "test")]
            + [("four", f"s{i}", 1, "test") for i in range(4)] + [("two", f"s{i}", 1, "test") for i in range(2)]
            + [("one", "s0", 1, "test")])
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int, split string")
    out = sampling.repair_cold_start(df, ["user_id", "song_id"], 0.7, "repair")
    assert out.count() == df.count()
    moved = {r["user_id"]: r["n"] for r in out.where("split = 'train'").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert moved == {"warm": 3, "four": 2, "two": 1}


def test_index_normalize_and_one_hot(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",)], "genre string")
    idx = {r["genre"]: r["genre_index"] for r in features.index_labels(df).collect()}
    assert idx == {"z": 0, "a": 1, "b": 2}
    vals = spark.createDataFrame([(0.0, 0.0), (-1.0, 3.0)], "a double, b double")
    got = [r[0] for r in vals.select(features.l1_normalized(["a", "b"])).collect()]
    assert got == [[0.0, 0.0], [-0.25, 0.75]]
    codes = features.one_hot(features.index_labels(spark.createDataFrame([("x",), ("x",), ("x",), ("y",), ("y",), ("w",)], "genre string")))
    assert sorted((r["genre_index"], r["one_hot"]) for r in codes.collect()) == [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 0.0])]


def test_binary_metrics_check_values(spark):
    counts = spark.createDataFrame([(84137, 3254, 18822, 901, 61160)], "total long, tp long, fp long, fn long, tn long")
    r = evaluation.with_rates(counts).first()
    assert round(r["precision"], 6) == 0.1474 and round(r["recall"], 6) == 0.783153
    assert round(r["f1"], 6) == 0.248103 and round(r["accuracy"], 6) == 0.765585


def test_auroc_counts_ties_half(spark):
    rows = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.6), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, score double")
    assert evaluation.auroc(df).first()["auroc"] == pytest.approx(5 / 6)
    one_class = spark.createDataFrame([(1, 0.5)], "label int, score double")
    assert evaluation.auroc(one_class).first()["auroc"] is None


def test_auroc_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rows = [(i % 3 == 0 and 1 or 0, float((i * 37) % 23)) for i in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    ours = evaluation.auroc(df).first()["auroc"]
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    theirs = ev.evaluate(df.withColumn("label", F.col("label").cast("double")))
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_weighted_metrics_check_values(spark):
    pairs = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 1), (1, 0), (2, 1)]
    df = spark.createDataFrame(pairs, "label int, prediction int")
    r = evaluation.weighted_metrics(df, "label", "prediction").first()
    assert round(r["accuracy"], 6) == 0.625 and round(r["weighted_precision"], 6) == 0.5625
    assert round(r["weighted_recall"], 6) == 0.625 and round(r["weighted_f1"], 6) == 0.589286
    assert round(r["weighted_f05"], 6) == 0.572368 and round(r["weighted_fpr"], 6) == 0.275


def test_ranking_metrics_check_values(spark):
    df = spark.createDataFrame([([1, 2, 3, 4, 5], [1, 3, 9]), ([7, 8], [8]), ([4, 5, 6], [9])],
                               "recommended array<int>, relevant array<int>")
    r = evaluation.ranking_metrics(df).first()
    assert round(r["precision_at_5"], 6) == 0.2
    assert round(r["ndcg_at_10"], 6) == 0.444949
    assert round(r["mean_average_precision"], 6) == 0.351852
    short = spark.createDataFrame([([1, 2], [1, 2, 3, 4])], "recommended array<int>, relevant array<int>")
    assert evaluation.ranking_metrics(short).first()["mean_average_precision"] == pytest.approx(0.5)


def test_global_index_is_a_dense_total_order(spark):
    rows = [(f"k{i:04d}", (i * 7919) % 13) for i in range(1000)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(7)
    got = {r["k"]: r["index"] for r in global_index(df, [F.desc("n"), F.asc("k")], partitions=5).collect()}
    want = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_positions_within_split_hot_group(spark):
    # One group holds most rows, so it is numbered across many blocks.
    rows = [("hot", i) for i in range(3000)] + [(f"g{i % 7}", i) for i in range(70)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(6)
    out = positions_within(df, ["g"], [F.col("v")], F.floor(F.col("v") / 97), "pos", "size").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["v"], r["pos"], r["size"]))
    for g, items in by_group.items():
        items.sort()
        assert [p for _, p, _ in items] == list(range(1, len(items) + 1))
        assert {s for _, _, s in items} == {len(items)}


def test_running_sums_match_brute_force(spark):
    rows = [(float(i), i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "s double, neg long")
    got = {r["s"]: r["below_neg"] for r in running_sums(df, "s", ["neg"], blocks=9).collect()}
    total = 0
    for s, n in sorted(rows):
        assert got[s] == total
        total += n


def test_popularity_top_k_matches_brute_force(spark):
    # A heavy listener who played nearly every song, and light listeners.
    songs = [f"s{i:03d}" for i in range(40)]
    train = [("other", s, 40 - i) for i, s in enumerate(songs)]
    train += [("heavy", s, 1) for s in songs[:37]]
    train += [("light", songs[3], 1), ("light", songs[0], 2)]
    test = [("heavy", songs[39], 1), ("light", songs[5], 1), ("nobody", songs[1], 1)]
    rows = [(u, s, p, "train") for u, s, p in train] + [(u, s, p, "test") for u, s, p in test]
    df = spark.createDataFrame(rows, "user_id string, song_id string, plays int, split string").repartition(4)
    got = {}
    for r in recommendation.popularity_top_k(df, 10, rank_block=4).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["song_id"]))
    score = {}
    for u, s, p in train:
        score[s] = score.get(s, 0) + p
    order = sorted(score, key=lambda s: (-score[s], s))
    for user in ("heavy", "light", "nobody"):
        seen = {s for u, s, _ in train if u == user}
        want = [s for s in order if s not in seen][:10]
        assert [s for _, s in sorted(got[user])] == want


def test_poisson_copies_follow_the_inverse_cdf(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (0.999999,)], "u double")
    ks = [r[0] for r in df.select(sampling.poisson_quantile(F.col("u"), 9.0)).collect()]
    cdf, p, total = [], math.exp(-9), 0.0
    for k in range(60):
        total += p
        cdf.append(total)
        p *= 9 / (k + 1)
    want = [next(k for k, c in enumerate(cdf) if c > u) for u in (0.0, 0.5, 0.999999)]
    assert ks == want


def test_correlation_treats_nulls_alike_at_any_width(spark):
    import random
    rnd = random.Random(7)
    cols = [f"c{i}" for i in range(70)]
    rows = [tuple(None if rnd.random() < 0.2 else rnd.gauss(0, 1) for _ in cols) for _ in range(60)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    wide = {(r["a"], r["b"]): (r["n"], r["r"]) for r in profiling.pairwise_correlation(df, cols).collect()}
    narrow = {(r["a"], r["b"]): (r["n"], r["r"]) for r in profiling.pairwise_correlation(df, cols[:10]).collect()}
    assert len(wide) == 70 * 69 // 2
    for pair, (n, r) in narrow.items():
        assert wide[pair] == (n, pytest.approx(r, abs=1e-12))


def test_correlation_needs_no_aggregate_for_each_pair(spark):
    import numpy as np
    values = np.random.default_rng(3).standard_normal((80, 26))
    values[:, 1] += values[:, 0]
    values[:, 2], values[:, 3] = 7.0, 1e6 + values[:, 0]
    present = np.random.default_rng(4).random(values.shape) < 0.8
    present[:, 4], present[:, 5] = False, [i == 0 for i in range(80)]
    names = [f"c{i}" for i in range(26)]
    rows = [tuple(float(x) if there else None for x, there in zip(*row)) for row in zip(values, present)]
    df = spark.createDataFrame(rows + rows[:1], ", ".join(f"{c} double" for c in names))
    values, present = np.vstack([values, values[:1]]), np.vstack([present, present[:1]])
    found = profiling.pairwise_correlation(df, names)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("covar_samp(") <= 2
    got = {(r["a"], r["b"]): (r["n"], r["r"]) for r in found.collect()}
    assert set(got) == {(a, b) for i, a in enumerate(names) for b in names[i + 1:]}
    for (a, b), (n, r) in got.items():
        i, j = int(a[1:]), int(b[1:])
        both = present[:, i] & present[:, j]
        x, y = values[both, i], values[both, j]
        assert n == both.sum()
        known = n >= 2 and np.ptp(x) > 0 and np.ptp(y) > 0
        assert r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9) if known else r is None
    none = profiling.pairwise_correlation(df.limit(0), names[:3]).collect()
    assert sorted(map(tuple, none)) == [("c0", "c1", 0, None), ("c0", "c2", 0, None), ("c1", "c2", 0, None)]


def test_ids_and_report_lines_end_exactly(spark):
    from encore.functions.ids import is_song_id, is_user_id
    from encore.sources.match_log import without_line_end
    df = spark.createDataFrame([("a" * 40, "SO" + "A" * 16, "x\r\r"), ("a" * 40 + "\n", "SO" + "A" * 16 + "\n", "x\r")], "u string, s string, line string")
    rows = df.select(is_user_id("u"), is_song_id("s"), without_line_end(F.col("line"))).collect()
    assert [tuple(r) for r in rows] == [(True, True, "x\r"), (False, False, "x")]


def test_correlation_is_null_for_constant_or_short_columns(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, None)], "a double, b double, c double")
    got = {(r["a"], r["b"]): (r["n"], r["r"]) for r in profiling.pairwise_correlation(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == (3, None)
    assert got[("a", "c")] == (1, None)
