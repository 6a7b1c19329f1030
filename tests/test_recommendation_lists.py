"""Recommendation lists and similar songs against plain searches over all songs."""

import os
import random
from collections import defaultdict

import numpy as np
from conftest import data_root
from pyspark.sql import functions as F

from encore.operators import profiling
from encore.plans import queries, recommender


def searched(pairs):
    listeners = defaultdict(set)
    for user, song in pairs:
        listeners[song].add(user)
    out = []
    for song, own in listeners.items():
        met = [(-len(own & other) / len(own | other), name, len(own & other)) for name, other in listeners.items() if name != song and own & other]
        out += [(song, rank, name, common, -score) for rank, (score, name, common) in enumerate(sorted(met)[:10], 1)]
    return sorted(out)


def test_every_listener_gets_ten_songs_close_to_their_own(spark):
    """Lists hold no played song, and the model's are closer to what its listeners play than the most played songs."""
    data = os.path.join(data_root(), "sf0.1")
    clean = queries.clean_interactions(spark, data)
    lists = queries.recommend_all_listeners(spark, data).persist()
    users = clean.select("user_id").distinct().count()
    assert lists.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("last")).where("n = 10 AND last = 10").count() == users
    assert lists.join(clean, ["user_id", "song_id"], "left_semi").isEmpty()
    assert lists.select("user_id", "song_id").distinct().count() == 10 * users
    pruned = recommender.inputs(spark, data).pruned.toPandas()
    songs = {song: i for i, song in enumerate(pruned["song_id"].unique())}
    matrix = np.zeros((pruned["user_id"].nunique(), len(songs)))
    index = {user: i for i, user in enumerate(pruned["user_id"].unique())}
    matrix[pruned["user_id"].map(index), pruned["song_id"].map(songs)] = 1
    common, size = matrix.T @ matrix, matrix.sum(axis=0)
    closeness = common / (size[:, None] + size - common)
    plays = pruned.groupby("song_id")["plays"].sum()
    popular = [songs[s] for s in plays.sort_values(ascending=False).index]
    by_model, by_plays = [], []
    model = lists.where("source = 'model'").toPandas()
    played = {user: set(group) for user, group in clean.join(F.broadcast(lists.where("source = 'model'").select("user_id").distinct()), "user_id")
              .toPandas().groupby("user_id")["song_id"]}
    names = list(songs)
    for user, own in model.groupby("user_id")["song_id"]:
        row = matrix[index[user]] > 0
        by_model.append(closeness[[songs[s] for s in own]][:, row].mean())
        by_plays.append(closeness[[s for s in popular if names[s] not in played[user]][:10]][:, row].mean())
    assert len(by_model) >= 1000 and np.mean(by_model) > np.mean(by_plays)
    lists.unpersist()


def test_more_factors_rank_no_worse_than_popularity(spark):
    data = os.path.join(data_root(), "sf0.01")
    sweep = {row["factors"]: row for row in queries.als_rank_sweep(spark, data).collect()}
    popular = queries.ranking_metrics(spark, data).first()
    assert sorted(sweep) == [10, 20, 50] and len({row["users"] for row in sweep.values()}) == 1
    for factors in (10, 20):
        assert sweep[factors]["precision_at_5"] >= popular["precision_at_5"]
        assert sweep[factors]["ndcg_at_10"] >= popular["ndcg_at_10"]


def test_profile_of_pruned_interactions(spark):
    data = os.path.join(data_root(), "sf0.01")
    pruned = recommender.inputs(spark, data).pruned.toPandas()
    columns = {f"{key}_{name}": getattr(pruned.groupby(f"{key}_id")["plays"], how)() for key in ("user", "song")
               for name, how in (("play_count", "sum"), ("song_count" if key == "user" else "user_count", "count"))}
    got = {row["measure"]: row for row in queries.pruned_interaction_profile(spark, data).collect()}
    assert got.keys() == columns.keys()
    for measure, values in columns.items():
        row, ordered = got[measure], np.sort(values.to_numpy())
        assert (row["n"], row["total"], row["min"], row["max"]) == (len(ordered), ordered.sum(), ordered[0], ordered[-1])
        assert np.allclose([row["mean"], row["stddev"]], [ordered.mean(), ordered.std(ddof=1)])
        for name, share in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            places = np.flatnonzero(ordered == row[name]) + 1
            assert np.abs(places - share * len(ordered)).min() <= 0.05 * len(ordered) + 1


def test_profile_of_nothing_has_four_rows(spark):
    nothing = spark.createDataFrame([], "user_id string, song_id string, plays int")
    rows = profiling.distributions(profiling.measures(nothing)).collect()
    assert len(rows) == 4 and all((r["n"], r["total"], r["mean"], r["q25"], r["max"]) == (0, 0, None, None, None) for r in rows)
