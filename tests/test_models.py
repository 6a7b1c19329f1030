"""Quality floors and laws of the fitted models, on the medium-size tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from encore.operators import evaluation, recommendation
from encore.plans import classifier, queries, recommender


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.1")


@pytest.mark.parametrize("name,floor", [("rap_logistic_regression", 0.80), ("rap_random_forest", 0.78),
                                        ("rap_naive_bayes", 0.60)])
def test_rap_models_meet_their_floor(spark, sf01, name, floor):
    scored = getattr(queries, name)(spark, sf01)
    test = classifier.binary_inputs(spark, sf01).test
    if name == "rap_naive_bayes":
        test = test.where(~F.exists("features", lambda x: x < 0))
    assert scored.count() == test.count() > 0
    assert scored.columns == ["track_id", "is_rap", "probability", "prediction"]
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert scored.where("prediction != CAST(probability > 0.5 AS INT)").count() == 0
    if scored.where("is_rap = 1").count() >= 20:
        assert evaluation.auroc(scored, "is_rap", "probability").first()["auroc"] >= floor


def test_naive_bayes_leaves_out_negative_rows(spark, sf01):
    inp = classifier.binary_inputs(spark, sf01)
    scored = queries.rap_naive_bayes(spark, sf01)
    negative = inp.test.where(F.exists("features", lambda x: x < 0)).select("track_id")
    assert scored.join(negative, "track_id").count() == 0


def test_one_class_is_predicted_for_every_row(spark, sf0001):
    test = classifier.binary_inputs(spark, sf0001).test
    for name in ("rap_logistic_regression", "rap_random_forest", "rap_random_forest_large"):
        assert getattr(queries, name)(spark, sf0001).count() == test.count() > 0
    assert queries.rap_logistic_cv(spark, sf0001).count() == 1


def test_naive_bayes_scores_or_quarantines_every_test_row(spark, sf01):
    inp = classifier.binary_inputs(spark, sf01)
    removed = classifier.negative_rows(inp).where("split = 'test'").count()
    assert removed > 0
    assert classifier.binary_model(inp, "naive_bayes")[1].count() + removed == inp.test.count()


def test_forest_does_not_depend_on_shuffle_partitions(spark, sf01):
    inp = classifier.binary_inputs(spark, sf01)
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append({r["track_id"]: r["probability"] for r in classifier.binary_model(inp, "forest")[1].collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_rap_job_needs_no_plays_and_refuses_bad_sets_first(spark, sf0001, tmp_path):
    from encore.sources.attributes import InvalidFeatureSet
    data, out = tmp_path / "data", tmp_path / "out"
    data.mkdir()
    for table in ("mom_features", "timbre_features", "track_genres", "match_log"):
        (data / f"{table}.parquet").symlink_to(os.path.join(sf0001, f"{table}.parquet"))
    lines = spark.read.parquet(os.path.join(sf0001, "feature_attributes.parquet"))
    lines.withColumn("attr_line", F.lit("wrong,real")).write.parquet(f"{data}/feature_attributes.parquet")
    with pytest.raises(InvalidFeatureSet):
        classifier.run_binary(spark, str(data), str(out))
    assert not out.exists()
    lines.write.mode("overwrite").parquet(f"{data}/feature_attributes.parquet")
    assert classifier.run_binary(spark, str(data), str(out)).count() == 4


@pytest.mark.parametrize("name", ["genre_softmax", "genre_one_vs_rest"])
def test_genre_models_meet_their_floor(spark, sf01, name):
    scored = getattr(queries, name)(spark, sf01)
    rows = scored.count()
    assert rows > 0
    if rows >= 500:
        acc = scored.where("genre = predicted_genre").count() / rows
        assert acc >= 0.45


def test_als_scores_are_factor_dot_products_and_lists_are_ordered(spark):
    data = os.path.join(data_root(), "sf0.01")
    inp = recommender.inputs(spark, data)
    model = recommender.fit(inp)
    scored = recommender.scored_test(model, inp)
    assert scored.where(F.isnan("prediction")).count() == 0
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    idx = recommender.indexed(scored, inp.users, inp.songs).limit(50).collect()
    for r in idx:
        assert r["prediction"] == pytest.approx(float(users[r["user_index"]] @ items[r["song_index"]]), rel=1e-4, abs=1e-5)
    recs = recommender.recommend_selected(model, inp).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"], r["song_id"]))
    for items_ in by_user.values():
        items_.sort()
        assert len({s for _, _, s in items_}) == len(items_) <= 10
        assert all((-a[1], a[2]) < (-b[1], b[2]) for a, b in zip(items_, items_[1:]))


def test_factorization_blocks_grow_with_the_ratings():
    assert [recommendation.block_count(n) for n in (1, 20_000_000, 20_000_001)] == [10, 10, 11]


def test_unseen_recommendations_beat_popularity(spark):
    data = os.path.join(data_root(), "sf0.01")
    als = queries.als_unseen_quality(spark, data).first()
    pop = queries.ranking_metrics(spark, data).first()
    assert als["precision_at_5"] >= pop["precision_at_5"]
    assert als["ndcg_at_10"] >= pop["ndcg_at_10"]


def test_approximate_listeners_stay_within_bounds(spark, sf001):
    approx = queries.approx_song_listeners(spark, sf001)
    from encore.sources.tables import read_table
    raw = read_table(spark, sf001, "play_counts").where("song_id IS NOT NULL AND user_id IS NOT NULL")
    exact = raw.groupBy("song_id").agg(F.count_distinct("user_id").alias("exact"))
    both = approx.join(exact, "song_id", "full")
    assert both.where("listeners IS NULL OR exact IS NULL").count() == 0
    assert both.where("abs(listeners - exact) > 0.05 * exact + 2").count() == 0


def test_quantiles_stay_within_rank_error(spark, sf001):
    from encore.operators import profiling
    qs = queries.activity_quantiles(spark, sf001).collect()
    values = profiling.measures(queries.clean_interactions(spark, sf001)).collect()
    by_measure = {}
    for r in values:
        by_measure.setdefault(r["measure"], []).append(r["value"])
    for r in qs:
        vals = sorted(by_measure[r["measure"]])
        n = len(vals)
        positions = [i for i, v in enumerate(vals) if v == r["value"]]
        assert positions and min(abs(i - r["p"] * n) for i in positions) <= 0.05 * n + 1
        if r["p"] == 0.0:
            assert r["value"] == vals[0]
        if r["p"] == 1.0:
            assert r["value"] == vals[-1]


def test_als_ranks_held_out_songs_above_unplayed_ones(spark):
    data = os.path.join(data_root(), "sf0.01")
    inp = recommender.inputs(spark, data)
    model = recommender.fit(inp)
    users = {r["id"]: np.array(r["features"]) for r in model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in model.itemFactors.collect()}
    rows = recommender.indexed(inp.repaired, inp.users, inp.songs).select(
        "user_index", "song_index", "split").collect()
    played, test = {}, {}
    for r in rows:
        played.setdefault(r["user_index"], set()).add(r["song_index"])
        if r["split"] == "test":
            test.setdefault(r["user_index"], set()).add(r["song_index"])
    known = set(items)
    aucs = []
    for u, held in test.items():
        if u not in users:
            continue
        pos = [float(users[u] @ items[s]) for s in held if s in items]
        neg = [float(users[u] @ items[s]) for s in known - played[u]]
        if not pos or not neg:
            continue
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        aucs.append(wins / (len(pos) * len(neg)))
    assert aucs and sum(aucs) / len(aucs) >= 0.6
