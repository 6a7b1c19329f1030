"""The recommender job: prune, encode, split, repair cold starts, fit implicit
ALS, score the held-out rows, recommend and evaluate."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import evaluation, recommendation as rec, sampling
from encore.operators.recommendation import indexed
from encore.plans import cleaning as cleaning_job
from encore.session import durable

USER_THRESHOLD = 26
SONG_THRESHOLD = 26
TRAIN_FRACTION = 0.7
USER_PATTERN = "25[0-5]"
TOP_K = 10


class RecommenderInputs:
    """The recommender stages of one pruned table, each built on first use.

    Stages that later steps read many times (the repaired split) are
    checkpointed when ``materialize`` is set, so each is computed once.
    """

    def __init__(self, pruned: DataFrame, materialize: bool = True):
        self.pruned = pruned
        self.materialize = materialize
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def _encode(self):
        encoded, users, songs = rec.encode(self.pruned)
        self._cache.update(encoded=encoded, users=users, songs=songs)
        return encoded

    @property
    def encoded(self) -> DataFrame:
        return self._get("encoded", self._encode)

    @property
    def users(self) -> DataFrame:
        self.encoded
        return self._cache["users"]

    @property
    def songs(self) -> DataFrame:
        self.encoded
        return self._cache["songs"]

    @property
    def split(self) -> DataFrame:
        return self._get("split", lambda: sampling.key_split(
            self.pruned, ["user_id", "song_id"], TRAIN_FRACTION, "split"))

    @property
    def repaired(self) -> DataFrame:
        def build():
            out = sampling.repair_cold_start(self.split, ["user_id", "song_id"], TRAIN_FRACTION, "repair")
            return durable(out, keep_dealt=True) if self.materialize else out
        return self._get("repaired", build)

    @property
    def train(self) -> DataFrame:
        """(user_index, song_index, plays) of the training rows, built once for all models and lists."""
        return self._get("train", lambda: durable(
            indexed(self.repaired.where(F.col("split") == "train"), self.users, self.songs).select("user_index", "song_index", "plays"),
            keep_dealt=True))


def inputs(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> RecommenderInputs:
    """All recommender stages of a data folder; the pruned table is checkpointed."""
    clean = clean if clean is not None else cleaning_job.plan(spark, data_dir).clean_plays
    return from_pruned(durable(rec.prune(clean, USER_THRESHOLD, SONG_THRESHOLD), keep_dealt=True))


def from_pruned(pruned: DataFrame, materialize: bool = True) -> RecommenderInputs:
    """Encode, split and repair an already pruned interaction table."""
    return RecommenderInputs(pruned, materialize)


def test_rows(inp: RecommenderInputs) -> DataFrame:
    return indexed(inp.repaired.where(F.col("split") == "test"), inp.users, inp.songs)


SCORED_SCHEMA = "user_id string, song_id string, plays int, prediction float"
RECS_SCHEMA = "user_id string, rank int, song_id string, score float"
FACTORS_SCHEMA = "entity string, key string, index int, factors array<float>"


def fit(inp: RecommenderInputs, rank: int = 10) -> ALSModel | None:
    """The factorization model with ``rank`` factors, or None when pruning left no training rows."""
    ratings = inp.train.count()
    if not ratings:
        return None
    return rec.fit_als(inp.train, rank, blocks=rec.block_count(ratings))


def _empty(inp: RecommenderInputs, schema: str) -> DataFrame:
    return inp.pruned.sparkSession.createDataFrame([], schema)


def named(lists: DataFrame, inp: RecommenderInputs) -> DataFrame:
    """Lists by user_id."""
    return lists.join(inp.users, "user_index").select("user_id", "rank", "song_id", "score")


def factors(model: ALSModel | None, inp: RecommenderInputs) -> DataFrame:
    return _empty(inp, FACTORS_SCHEMA) if model is None else rec.factors(model, inp.users, inp.songs)


def scored_test(model: ALSModel | None, inp: RecommenderInputs) -> DataFrame:
    if model is None:
        return _empty(inp, SCORED_SCHEMA)
    scored = rec.score_pairs(model, test_rows(inp))
    return (scored.where(~F.isnan("prediction"))
            .select("user_id", "song_id", "plays", "prediction")
            .orderBy("user_id", "song_id", F.desc("prediction")))


def recommend_selected(model: ALSModel, inp: RecommenderInputs) -> DataFrame:
    """Top ten songs, seen ones included, for pattern-selected users with train rows.

    Songs with equal scores are listed by song_id.
    """
    if model is None:
        return _empty(inp, RECS_SCHEMA)
    selected = rec.users_matching(inp.users, USER_PATTERN)
    users = selected.join(inp.train.select("user_index"), "user_index", "left_semi")
    return named(rec.top_songs(model, users, inp.songs, TOP_K), inp)


def recommend_unseen(model: ALSModel, inp: RecommenderInputs) -> DataFrame:
    """Top ten unplayed songs for every user with test and train rows."""
    if model is None:
        return _empty(inp, RECS_SCHEMA)
    tested = inp.repaired.where(F.col("split") == "test").select("user_id").distinct()
    users = inp.users.join(tested, "user_id", "left_semi").select("user_index").join(
        inp.train.select("user_index").distinct(), "user_index", "left_semi")
    return named(rec.top_songs(model, users, inp.songs, TOP_K, inp.train.select("user_index", "song_index")), inp)


def rank_sweep(inp: RecommenderInputs, ranks: tuple[int, ...]) -> DataFrame:
    """Ranking quality of lists of unplayed songs, by number of factors; all models see the same split."""
    relevant = durable(rec.relevant_items(inp.repaired))
    rows = [evaluation.ranking_metrics(rec.align(recommend_unseen(fit(inp, rank), inp), relevant)).select(F.lit(rank).alias("factors"), "*")
            for rank in ranks]
    return reduce(DataFrame.unionByName, rows).select("factors", "users", "precision_at_5", "ndcg_at_10", "mean_average_precision")


def recommend_all(clean: DataFrame) -> DataFrame:
    """Ten songs without a row in ``clean`` for every listener, with their ``source``.

    Listeners who are left after pruning get the best pruned songs of a model fitted to all
    pruned rows (``model``); for the others it knows nothing, so they get the songs with most plays (``popular``).
    """
    inp = from_pruned(durable(rec.prune(clean, USER_THRESHOLD, SONG_THRESHOLD).drop(rec.ACTIVITY), keep_dealt=True))
    ratings = inp.pruned.count()
    every = clean.select("user_id").distinct()
    others = every.join(inp.users, "user_id", "left_anti") if ratings else every
    lists = rec.most_played_unplayed(clean, others, TOP_K).withColumn("source", F.lit("popular"))
    if ratings:
        model = rec.fit_als(inp.encoded, blocks=rec.block_count(ratings))
        played = indexed(clean.select("user_id", "song_id"), inp.users, inp.songs)
        best = named(rec.top_songs(model, inp.users, inp.songs, TOP_K, played), inp).withColumn("source", F.lit("model"))
        lists = best.unionByName(lists)
    return lists.select("user_id", "rank", "song_id", "source", F.col("score").cast("double").alias("score"))


def run_all(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``recommendations`` for every listener below ``out_dir``, replacing an earlier run."""
    clean = durable(rec.with_activity(cleaning_job.plan(spark, data_dir).clean_plays), keep_dealt=True)
    return cleaning_job.write_table(recommend_all(clean), f"{out_dir}/recommendations")


def metrics_table(scored: DataFrame, selected_recs: DataFrame, unseen_recs: DataFrame,
                  relevant: DataFrame) -> DataFrame:
    """One (metric, value, users) row per reported metric."""
    err = evaluation.rmse(scored, "plays", "prediction")
    sel = evaluation.ranking_metrics(rec.align(selected_recs, relevant))
    uns = evaluation.ranking_metrics(rec.align(unseen_recs, relevant))
    rows = err.select(F.lit("rmse").alias("metric"), F.col("rmse").alias("value"), F.col("rows").alias("users"))
    for name, col in [("precision_at_5", "precision_at_5"), ("ndcg_at_10", "ndcg_at_10"),
                      ("map", "mean_average_precision")]:
        rows = rows.unionByName(sel.select(F.lit(name).alias("metric"), F.col(col).alias("value"), "users"))
    rows = rows.unionByName(uns.select(F.lit("unseen_precision_at_5").alias("metric"),
                                       F.col("precision_at_5").alias("value"), "users"))
    return rows


def run(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Run the recommender end to end, writing every stage below ``out_dir``."""
    write = cleaning_job.write_table
    clean = cleaning_job.run(spark, data_dir, f"{out_dir}/cleaning")["clean_play_counts"]
    out = {}
    out["pruned"] = write(rec.prune(clean, USER_THRESHOLD, SONG_THRESHOLD), f"{out_dir}/pruned")
    inp = from_pruned(out["pruned"], materialize=False)
    out["encoded"] = write(inp.encoded, f"{out_dir}/encoded")
    users = write(inp.users, f"{out_dir}/user_index")
    songs = write(inp.songs, f"{out_dir}/song_index")
    repaired = write(inp.repaired, f"{out_dir}/split")
    out["train"] = write(repaired.where(F.col("split") == "train"), f"{out_dir}/train")
    out["test"] = write(repaired.where(F.col("split") == "test"), f"{out_dir}/test")
    inp = RecommenderInputs(out["pruned"], materialize=False)
    inp._cache.update(encoded=out["encoded"], users=users, songs=songs, split=repaired, repaired=repaired)
    model = fit(inp)
    if model is not None:
        model.write().overwrite().save(f"{out_dir}/als_model")
    out["scored_test"] = write(scored_test(model, inp), f"{out_dir}/scored_test")
    out["recommendations"] = write(recommend_selected(model, inp), f"{out_dir}/recommendations")
    out["unseen_recommendations"] = write(recommend_unseen(model, inp), f"{out_dir}/unseen_recommendations")
    relevant = rec.relevant_items(repaired)
    out["metrics"] = write(metrics_table(out["scored_test"], out["recommendations"],
                                         out["unseen_recommendations"], relevant), f"{out_dir}/metrics")
    return out
