"""Evaluation of scored tables: confusion counts, binary and multiclass metrics,
exact AUROC, regression error and ranking quality.

Every metric is computed from the table passed in with DataFrame aggregations,
so the scored rows never leave the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ranking import running_sums


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     classes=(0, 1)) -> DataFrame:
    """Counts per (label, prediction) over ``classes`` x ``classes``, zeros included."""
    counts = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label int, prediction int")
    return (grid.join(F.broadcast(counts), ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def auroc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact area under the ROC curve; tied scores count one half.

    Rows are first reduced to one row per distinct score with its positive and
    negative counts; the negatives below each score come from a block-wise
    running sum, so no step needs all scores in one task.
    """
    by_score = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    with_below = running_sums(by_score, "_s", ["neg"])
    wins = F.col("pos") * (F.col("below_neg") + 0.5 * F.col("neg"))
    totals = with_below.agg(F.sum(wins).alias("w"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return totals.select(F.when((F.col("p") > 0) & (F.col("n") > 0),
                                F.col("w") / (F.col("p") * F.col("n"))).alias("auroc"))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def binary_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    lab, pred = F.col(label), F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == 1).alias("actual_pos"), F.count_if(lab != 1).alias("actual_neg"),
        F.count_if(pred == 1).alias("pred_pos"), F.count_if(pred != 1).alias("pred_neg"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"), F.count_if((lab != 1) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred != 1)).alias("fn"), F.count_if((lab != 1) & (pred != 1)).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and accuracy; NULL where a divisor is 0."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = _safe_ratio(tp, tp + fp)
    recall = _safe_ratio(tp, tp + fn)
    out = counts.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).withColumn("accuracy", _safe_ratio(tp + tn, F.col("total").cast("double")))


def binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                   score: str = "score") -> DataFrame:
    """Class totals, confusion counts, precision, recall, F1, accuracy and AUROC in one row."""
    rates = with_rates(binary_counts(df, label, prediction))
    return one_row_join(rates, auroc(df, label, score))


def one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put the columns of two one-row tables side by side."""
    key = F.lit(1).alias("_k")
    return a.select(key, "*").join(F.broadcast(b.select(key, "*")), "_k").drop("_k")


def multiclass_accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    ok = F.col(label) == F.col(prediction)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("correct")).select(
        "rows", "correct", _safe_ratio(F.col("correct").cast("double"), F.col("rows").cast("double")).alias("accuracy"))


def _f_beta(p: Column, r: Column, beta: float) -> Column:
    b2 = beta * beta
    den = b2 * p + r
    return F.when(p + r == 0, F.lit(0.0)).otherwise((1 + b2) * p * r / den)


def weighted_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-true-class precision, recall, F1, F0.5 and FPR averaged by class share.

    The per-class tables have one row per class; the whole-table totals use a
    window over that small table.
    """
    ok = F.col(label) == F.col(prediction)
    truth = df.groupBy(F.col(label).alias("c")).agg(F.count(F.lit(1)).alias("n_c"), F.count_if(ok).alias("correct"))
    predicted = df.groupBy(F.col(prediction).alias("c")).agg(F.count(F.lit(1)).alias("pred_c"))
    per = truth.join(predicted, "c", "left").withColumn("pred_c", F.coalesce("pred_c", F.lit(0)))
    every = Window.partitionBy()
    per = per.withColumn("n", F.sum("n_c").over(every)).withColumn("all_correct", F.sum("correct").over(every))
    p = F.when(F.col("pred_c") == 0, F.lit(0.0)).otherwise(F.col("correct") / F.col("pred_c"))
    r = F.col("correct") / F.col("n_c")
    fpr = F.when(F.col("n") == F.col("n_c"), F.lit(0.0)).otherwise(
        (F.col("pred_c") - F.col("correct")) / (F.col("n") - F.col("n_c")))
    per = per.select("n_c", "n", "all_correct", p.alias("p"), r.alias("r"), fpr.alias("fpr"))
    w = F.col("n_c") / F.col("n")
    return per.agg(
        F.first(F.col("all_correct") / F.col("n")).alias("accuracy"),
        F.sum(w * F.col("p")).alias("weighted_precision"),
        F.sum(w * F.col("r")).alias("weighted_recall"),
        F.sum(w * _f_beta(F.col("p"), F.col("r"), 1.0)).alias("weighted_f1"),
        F.sum(w * _f_beta(F.col("p"), F.col("r"), 0.5)).alias("weighted_f05"),
        F.sum(w * F.col("fpr")).alias("weighted_fpr"),
    )


def rmse(df: DataFrame, label: str, prediction: str) -> DataFrame:
    err = F.pow(F.col(label).cast("double") - F.col(prediction).cast("double"), 2)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err)).alias("rmse"))


def ranking_metrics(aligned: DataFrame, recommended: str = "recommended", relevant: str = "relevant",
                    k_precision: int = 5, k_ndcg: int = 10) -> DataFrame:
    """Mean precision@k, NDCG@k and average precision over users.

    Precision@k divides by k even for shorter lists; average precision divides
    by the whole relevant-set size.  Each user's lists are short arrays, so all
    per-user work is array expressions on one row.
    """
    rec, rel = F.col(recommended), F.col(relevant)
    hit = lambda x: F.array_contains(rel, x)
    prec = F.size(F.array_intersect(F.slice(rec, 1, k_precision), rel)) / F.lit(float(k_precision))
    idx_rec = F.transform(rec, lambda x, i: F.struct(x.alias("x"), (i + 1).alias("i")))
    dcg = F.aggregate(F.filter(F.slice(idx_rec, 1, k_ndcg), lambda s: hit(s["x"])), F.lit(0.0),
                      lambda acc, s: acc + F.lit(1.0) / F.log2(s["i"] + 1))
    ideal_n = F.least(F.size(rel), F.lit(k_ndcg))
    idcg = F.aggregate(F.sequence(F.lit(1), F.greatest(ideal_n, F.lit(1))), F.lit(0.0),
                       lambda acc, i: acc + F.lit(1.0) / F.log2(i + 1))
    ndcg = F.when(ideal_n > 0, dcg / idcg).otherwise(F.lit(0.0))
    hits_upto = F.transform(idx_rec, lambda s: F.struct(
        s["i"].alias("i"), hit(s["x"]).alias("h"),
        F.size(F.filter(F.slice(rec, 1, s["i"]), hit)).alias("n")))
    ap_sum = F.aggregate(F.filter(hits_upto, lambda s: s["h"]), F.lit(0.0),
                         lambda acc, s: acc + s["n"] / s["i"])
    ap = F.when(F.size(rel) > 0, ap_sum / F.size(rel)).otherwise(F.lit(0.0))
    per_user = aligned.select(prec.alias("p"), ndcg.alias("g"), ap.alias("a"))
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("p").alias("precision_at_5"),
                        F.avg("g").alias("ndcg_at_10"), F.avg("a").alias("mean_average_precision"))
