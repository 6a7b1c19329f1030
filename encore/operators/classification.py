"""Genre classifiers on audio features, built from Spark ML estimators.

Feature arrays are turned into ML vectors with ``array_to_vector`` and scores
back into doubles with ``vector_to_array``; both run inside the JVM.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (LogisticRegression, NaiveBayes, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Search space of the tuned Rap model: thresholds, elastic-net mixes and
# iteration limits, all without a penalty.
CV_THRESHOLDS = [0.45, 0.52, 0.60, 0.43, 0.72]
CV_ELASTIC_NET = [0.0, 1.0, 0.3]
CV_MAX_ITER = [10, 20, 50]

# A second random forest preset: more trees, fewer bins, another seed.
FOREST_PRESETS = {
    "default": {"numTrees": 10, "maxDepth": 5, "maxBins": 32, "seed": 42},
    "large": {"numTrees": 20, "maxDepth": 5, "maxBins": 30, "seed": 100},
}


# A forest draws its samples by partition and row order, so the layout of training rows follows
# from the rows alone and is alike in every session.
ROWS_PER_PARTITION = 100_000
LEAST_PARTITIONS = 16


def only_class(train: DataFrame, label: str):
    """The class of all training rows if there is just one, else None.

    Such rows give no model to fit, but they do say what to predict.
    """
    found = [r[0] for r in train.select(label).distinct().limit(2).collect()]
    if not found:
        raise ValueError("there are no training rows")
    return found[0] if len(found) == 1 else None


def score_constant(rows: DataFrame, value: int, label: str = "is_rap") -> DataFrame:
    """Binary scores of ``rows`` where training knew only class ``value``."""
    return rows.select("track_id", label, F.lit(float(value)).alias("probability"), F.lit(int(value)).alias("prediction"))


def with_vectors(df: DataFrame, features: str = "features", label: str | None = None) -> DataFrame:
    out = df.withColumn("_vec", array_to_vector(F.col(features)))
    if label:
        out = out.withColumn("_label", F.col(label).cast("double"))
    return out


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("probability", F.get(vector_to_array(F.col("_prob")), 1))


def fit_logistic(train: DataFrame, label: str = "is_rap", weight: str | None = "weight",
                 max_iter: int = 20) -> Model:
    lr = LogisticRegression(featuresCol="_vec", labelCol="_label", maxIter=max_iter, regParam=0.0,
                            elasticNetParam=0.0, family="binomial", probabilityCol="_prob",
                            rawPredictionCol="_raw", predictionCol="_pred")
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(with_vectors(train, label=label))


def fit_forest(train: DataFrame, label: str = "is_rap", preset: str = "default") -> Model:
    rf = RandomForestClassifier(featuresCol="_vec", labelCol="_label", impurity="gini",
                                probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred",
                                **FOREST_PRESETS[preset])
    partitions = max(LEAST_PARTITIONS, -(-train.count() // ROWS_PER_PARTITION))
    placed = train.repartition(partitions, "track_id").sortWithinPartitions("track_id", label, "features")
    return rf.fit(with_vectors(placed, label=label))


def has_negative(features: str = "features"):
    return F.exists(F.col(features), lambda x: x < 0)


def fit_naive_bayes(train: DataFrame, label: str = "is_rap", weight: str | None = "weight",
                    smoothing: float = 1.0) -> Model:
    """Multinomial naive Bayes; rows with a negative value must be removed first."""
    nb = NaiveBayes(featuresCol="_vec", labelCol="_label", modelType="multinomial", smoothing=smoothing,
                    probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred")
    if weight:
        nb = nb.setWeightCol(weight)
    return nb.fit(with_vectors(train, label=label))


def score_binary(model: Model, rows: DataFrame, label: str = "is_rap", threshold: float = 0.5) -> DataFrame:
    """(track_id, label, probability of class 1, prediction = probability > threshold)."""
    scored = positive_probability(model.transform(with_vectors(rows)))
    return scored.select("track_id", F.col(label), "probability",
                         F.when(F.col("probability") > threshold, 1).otherwise(0).alias("prediction"))


def fold_column(key: str, folds: int) -> F.Column:
    """A fold number from a hash of the key, so copies of a row share a fold."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(folds)).cast("int")


def tune_logistic(train: DataFrame, label: str = "is_rap", weight: str = "weight", folds: int = 10,
                  thresholds=CV_THRESHOLDS, mixes=CV_ELASTIC_NET, iterations=CV_MAX_ITER,
                  parallelism: int = 4):
    """Grid search by mean fold AUROC, then a refit on all training rows.

    Without a penalty the elastic-net mix does not change the fitted model,
    and the decision threshold does not change the ranking that AUROC scores.
    So grid points that differ only in those two values share one fit: the
    search fits one model per iteration limit per fold and gives every grid
    point the AUROC of its fit.  Ties go to the first point in grid order.
    Returns (refitted model, best grid point, best mean AUROC).  Where training
    rows fill fewer than two folds there is nothing to compare: the first grid
    point is fitted and its AUROC is None.
    """
    lr = LogisticRegression(featuresCol="_vec", labelCol="_label", weightCol=weight, regParam=0.0,
                            family="binomial", probabilityCol="_prob", rawPredictionCol="_raw",
                            predictionCol="_pred")
    grid = ParamGridBuilder().addGrid(lr.maxIter, list(iterations)).build()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_raw", labelCol="_label",
                                              metricName="areaUnderROC", numBins=0)
    data = with_vectors(train, label=label).withColumn("_fold", fold_column("track_id", folds))
    filled = sorted(r["_fold"] for r in data.select("_fold").distinct().collect())
    if len(filled) < 2:
        first = {"threshold": thresholds[0], "elastic_net": mixes[0], "max_iter": iterations[0]}
        return lr.copy({lr.maxIter: iterations[0]}).fit(data), first, None
    if len(filled) < folds:  # few tracks can leave folds empty
        folds = len(filled)
        data = data.withColumn("_fold", (F.array_position(F.lit(filled), F.col("_fold")) - 1).cast("int"))
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                        foldCol="_fold", parallelism=parallelism, seed=42)
    cv_model = cv.fit(data)
    by_iter = {pm[lr.maxIter]: m for pm, m in zip(grid, cv_model.avgMetrics)}
    points = [(t, e, i) for t, e, i in product(thresholds, mixes, iterations)]
    best = max(points, key=lambda p: (by_iter[p[2]], -points.index(p)))
    refit = lr.copy({lr.maxIter: best[2], lr.elasticNetParam: best[1], lr.threshold: best[0]}).fit(data)
    return refit, {"threshold": best[0], "elastic_net": best[1], "max_iter": best[2]}, by_iter[best[2]]


def fit_softmax(train: DataFrame, label: str = "genre_index", weight: str | None = "copies",
                max_iter: int = 20) -> Model:
    """Multinomial logistic regression; a row's weight counts it that many times."""
    lr = LogisticRegression(featuresCol="_vec", labelCol="_label", maxIter=max_iter, regParam=0.0,
                            family="multinomial", probabilityCol="_prob", rawPredictionCol="_raw",
                            predictionCol="_pred")
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(with_vectors(train, label=label))


def fit_one_vs_rest(train: DataFrame, label: str = "genre_index", weight: str | None = "copies",
                    max_iter: int = 20) -> Model:
    """One binary logistic regression per class; the highest score wins."""
    base = LogisticRegression(maxIter=max_iter, featuresCol="_vec", labelCol="_label")
    ovr = OneVsRest(classifier=base, featuresCol="_vec", labelCol="_label", predictionCol="_pred",
                    parallelism=4)
    if weight:
        ovr = ovr.setWeightCol(weight)
    return ovr.fit(with_vectors(train, label=label))


def score_multiclass(model: Model, rows: DataFrame, genres: DataFrame) -> DataFrame:
    """(track_id, genre, predicted_genre) using the genre index table."""
    scored = model.transform(with_vectors(rows)).select("track_id", "genre", F.col("_pred").cast("int").alias("_p"))
    names = genres.select(F.col("genre_index").alias("_p"), F.col("genre").alias("predicted_genre"))
    return scored.join(F.broadcast(names), "_p", "left").select("track_id", "genre", "predicted_genre")


def genre_pipeline(model: Model, columns: list[str], genres: list[str]) -> PipelineModel:
    """A softmax model with the steps around it, from feature ``columns`` to the name of the genre.

    ``genres`` are the names in the order of their indexes.  The pipeline can be stored, and
    applied to any table with these columns.
    """
    assemble = VectorAssembler(inputCols=columns, outputCol="_vec")
    names = IndexToString(inputCol="_pred", outputCol="predicted_genre", labels=genres)
    return PipelineModel([assemble, model, names])


def predict_genres(pipeline: PipelineModel, tracks: DataFrame) -> DataFrame:
    """(track_id, predicted_genre, probability) of every row of ``tracks``, whose features must be usable."""
    return pipeline.transform(tracks).select("track_id", "predicted_genre", F.array_max(vector_to_array("_prob")).alias("probability"))
