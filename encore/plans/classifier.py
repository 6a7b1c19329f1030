"""The genre classification jobs.

Binary: label the methods-of-moments rows as Rap or not, L1-normalize them,
split 80:20 within each genre, halve the non-Rap training rows, double the Rap
rows, weight the classes, then fit and evaluate logistic regression, a random
forest, naive Bayes and a cross-validated logistic regression.

Multiclass: split labelled rows 70:30, thin the two largest genres, oversample
the four rarest, then fit and evaluate softmax and one-vs-rest models.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import uniform
from encore.operators import classification as clf
from encore.operators import evaluation, features, sampling
from encore.operators.similar_tracks import track_means, usable
from encore.plans import cleaning as cleaning_job
from encore.session import durable
from encore.sources.attributes import load_feature_set
from encore.sources.tables import MOM_FEATURES, read_table

TRAIN_SHARE = 0.8
MULTICLASS_TRAIN_SHARE = 0.7
NON_RAP_KEEP = 0.5
RAP_COPIES = 2
LARGEST_KEEP = (0.1, 0.5)
RARE_GENRES = 4
OVERSAMPLE_RATE = 9.0


def labelled(spark: SparkSession, data_dir: str, validated: bool = False) -> DataFrame:
    """Distinct feature rows with their clean genre and Rap flag."""
    mom = (load_feature_set(spark, data_dir, "methods-of-moments").toDF(*MOM_FEATURES, "track_ref")
           if validated else read_table(spark, data_dir, "mom_features"))
    genres = cleaning_job.clean_labels(spark, data_dir)
    return features.label_features(mom, genres, MOM_FEATURES)


@dataclass
class BinaryInputs:
    normalized: DataFrame
    quarantine: DataFrame
    split: DataFrame
    downsampled: DataFrame
    duplicated: DataFrame
    weighted: DataFrame

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def stratified(normalized: DataFrame) -> DataFrame:
    return sampling.stratified_split(normalized, "genre", ["track_id"], [F.col("track_id"), F.col("features")],
                                     TRAIN_SHARE, "strat")


def class_weights(rows: DataFrame) -> DataFrame:
    """Rap rows weigh b = negatives / total, other rows 1 - b (copies counted)."""
    b = rows.agg((F.count_if(F.col("is_rap") == 0) / F.count(F.lit(1))).alias("b")).first()["b"]
    b = 0.0 if b is None else float(b)
    return rows.withColumn("weight", F.when(F.col("is_rap") == 1, F.lit(b)).otherwise(F.lit(1.0 - b)))


def binary_inputs(spark: SparkSession, data_dir: str, validated: bool = False) -> BinaryInputs:
    normalized, quarantine = features.normalize_rows(labelled(spark, data_dir, validated), MOM_FEATURES,
                                                     ["track_id", "genre", "is_rap"])
    split = durable(stratified(normalized))
    train = split.where(F.col("split") == "train").drop("split")
    down = sampling.sample_by_key(train, ["track_id"], "down",
                                  F.when(F.col("is_rap") == 1, F.lit(2.0)).otherwise(F.lit(NON_RAP_KEEP)))
    dup = sampling.duplicate_rows(down, F.col("is_rap") == 1, RAP_COPIES, "copy")
    weighted = durable(class_weights(dup))
    return BinaryInputs(normalized, quarantine, split, down, dup, weighted)


def nonnegative(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without a negative feature value, quarantine of the others).

    The features of removed rows are also zeroed, so a model never sees a
    negative value even if the optimizer evaluates a later expression before
    this filter.
    """
    neg = clf.has_negative("features")
    safe = F.when(neg, F.transform("features", lambda x: F.lit(0.0))).otherwise(F.col("features"))
    return rows.where(~neg).withColumn("features", safe), rows.where(neg)


def negative_rows(inp: BinaryInputs) -> DataFrame:
    """Training and test rows that naive Bayes cannot take, for its quarantine."""
    parts = [nonnegative(rows)[1].select("track_id", "is_rap", "features", F.lit(split).alias("split"))
             for split, rows in (("train", inp.weighted), ("test", inp.test))]
    return parts[0].unionByName(parts[1])


def binary_model(inp: BinaryInputs, name: str):
    """(fitted model, scored test rows, extra info) of one binary model.

    Where the training rows hold one class, no model is fitted (None) and every
    test row gets that class.
    """
    train, test = (inp.duplicated if name.startswith("forest") else inp.weighted), inp.test
    if name == "naive_bayes":
        train, test = nonnegative(train)[0], nonnegative(test)[0]
    constant = clf.only_class(train, "is_rap")
    if constant is not None:
        return None, clf.score_constant(test, constant), {"best": None, "cv_auroc": None}
    if name == "logistic_cv":
        model, best, cv_auc = clf.tune_logistic(train)
        return model, clf.score_binary(model, test, threshold=best["threshold"]), {"best": best, "cv_auroc": cv_auc}
    fits = {"logistic": clf.fit_logistic, "naive_bayes": clf.fit_naive_bayes, "forest": clf.fit_forest,
            "forest_large": lambda rows: clf.fit_forest(rows, preset="large")}
    model = fits[name](train)
    return model, clf.score_binary(model, test), {}


BINARY_MODELS = ["logistic", "forest", "naive_bayes", "logistic_cv"]


def score_models(inp: BinaryInputs) -> dict[str, tuple]:
    """Fit every binary model; returns name -> (model, scored test rows, extra info)."""
    return {name: binary_model(inp, name) for name in BINARY_MODELS}


def binary_report(scored: DataFrame) -> DataFrame:
    metrics = evaluation.binary_metrics(scored, "is_rap", "prediction", "probability")
    return metrics.select("tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy", "auroc")


@dataclass
class MulticlassInputs:
    genres: DataFrame
    split: DataFrame
    training: DataFrame

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")


def multiclass_inputs(spark: SparkSession, data_dir: str) -> MulticlassInputs:
    rows = labelled(spark, data_dir)
    genres = durable(features.index_labels(rows))
    complete = rows.where(~features.has_nulls(MOM_FEATURES)).select(
        "track_id", "genre", features.feature_array(MOM_FEATURES).alias("features"))
    split = sampling.key_split(complete, ["track_id"], MULTICLASS_TRAIN_SHARE, "bsplit")
    training = rebalance(split.where(F.col("split") == "train").drop("split"), genres)
    return MulticlassInputs(genres, split, durable(training))


def rebalance(train: DataFrame, genres: DataFrame) -> DataFrame:
    """Thin the two largest genres and oversample the four rarest (Poisson copies)."""
    k = F.count(F.lit(1)).over(Window.partitionBy())
    # One row per genre.
    ranks = genres.select("genre", "genre_index", (F.col("genre_index") >= k - RARE_GENRES).alias("_rare"))
    rows = train.join(F.broadcast(ranks), "genre")
    keep = (F.when(F.col("genre_index") == 0, F.lit(LARGEST_KEEP[0]))
            .when(F.col("genre_index") == 1, F.lit(LARGEST_KEEP[1])).otherwise(F.lit(2.0)))
    kept = rows.where(uniform("mdown", "track_id") < keep)
    extra = sampling.poisson_quantile(uniform("over", "track_id"), OVERSAMPLE_RATE)
    copies = F.when(F.col("_rare"), 1 + extra).otherwise(F.lit(1))
    return kept.select("track_id", "genre", "features", copies.cast("int").alias("copies"), "genre_index")


def multiclass_model(inp: MulticlassInputs, name: str):
    """(fitted model, scored test rows) of the softmax or one-vs-rest model.

    Where the training rows hold one genre, no model is fitted (None) and it is predicted for all.
    """
    only = clf.only_class(inp.training, "genre")
    if only is not None:
        return None, inp.test.select("track_id", "genre", F.lit(only).alias("predicted_genre"))
    model = clf.fit_softmax(inp.training) if name == "softmax" else clf.fit_one_vs_rest(inp.training)
    return model, clf.score_multiclass(model, inp.test, inp.genres)


def multiclass_models(inp: MulticlassInputs) -> dict[str, tuple]:
    return {name: multiclass_model(inp, name) for name in ("softmax", "one_vs_rest")}


def run_binary(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The Rap job: refuses invalid feature sets, writes every stage, returns the metrics."""
    write = cleaning_job.write_table
    inp = binary_inputs(spark, data_dir, validated=True)  # fails here, before anything is written, if a set is invalid
    write(cleaning_job.clean_labels(spark, data_dir), f"{out_dir}/clean_track_genres")
    write(negative_rows(inp), f"{out_dir}/naive_bayes_quarantine")
    write(labelled(spark, data_dir, validated=True), f"{out_dir}/labelled_features")
    split = write(inp.split, f"{out_dir}/split")
    write(inp.weighted, f"{out_dir}/weighted_training")
    inp = BinaryInputs(inp.normalized, inp.quarantine, split, inp.downsampled, inp.duplicated, inp.weighted)
    report = None
    for name, (model, scored, _) in score_models(inp).items():
        if model is not None:
            model.write().overwrite().save(f"{out_dir}/models/{name}")
        scored = write(scored, f"{out_dir}/scored/{name}")
        one = binary_report(scored).select(F.lit(name).alias("model"), "*")
        report = one if report is None else report.unionByName(one)
    return write(report, f"{out_dir}/metrics")


def run_multiclass(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The multiclass job: writes scored rows per model and the metrics table."""
    write = cleaning_job.write_table
    load_feature_set(spark, data_dir, "methods-of-moments")
    inp = multiclass_inputs(spark, data_dir)
    report = None
    for name, (model, scored) in multiclass_models(inp).items():
        if model is not None:
            model.write().overwrite().save(f"{out_dir}/models/{name}")
        scored = write(scored, f"{out_dir}/scored/{name}")
        one = evaluation.weighted_metrics(scored, "genre", "predicted_genre").select(F.lit(name).alias("model"), "*")
        report = one if report is None else report.unionByName(one)
    return write(report, f"{out_dir}/metrics")


def fit_catalogue_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit the softmax model to the rebalanced training rows and store it as a pipeline, replacing an earlier one."""
    inp = multiclass_inputs(spark, data_dir)
    # One row per genre.
    genres = [row["genre"] for row in inp.genres.orderBy("genre_index").collect()]
    clf.genre_pipeline(clf.fit_softmax(inp.training), MOM_FEATURES, genres).write().overwrite().save(model_dir)


def predict_catalogue(spark: SparkSession, data_dir: str, out_dir: str, model_dir: str | None = None) -> DataFrame:
    """A genre for every track with usable features, labelled or not.

    Uses the stored model of ``model_dir``, or fits one below ``out_dir`` if none is given.
    Rows with an unusable feature go to ``quarantine``; the predictions are written and returned.
    """
    if model_dir is None:
        model_dir = f"{out_dir}/model"
        fit_catalogue_model(spark, data_dir, model_dir)
    table = read_table(spark, data_dir, "mom_features")
    cleaning_job.write_table(table.where(~usable(MOM_FEATURES)), f"{out_dir}/quarantine")
    predicted = clf.predict_genres(PipelineModel.load(model_dir), track_means(table, MOM_FEATURES))
    labels = cleaning_job.clean_labels(spark, data_dir).select("track_id").distinct().withColumn("labelled", F.lit(True))
    out = predicted.join(labels, "track_id", "left").withColumn("labelled", F.coalesce("labelled", F.lit(False)))
    return cleaning_job.write_table(out, f"{out_dir}/predictions")
