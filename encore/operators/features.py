"""Feature preparation for the genre classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import strip_quotes


def rap_flag(genre: Column | str, text: str = "Rap") -> Column:
    """1 when the label contains ``text`` (case-sensitive), else 0 (also for NULL)."""
    g = F.col(genre) if isinstance(genre, str) else genre
    return F.when(g.contains(text), F.lit(1)).otherwise(F.lit(0))


def label_features(features: DataFrame, labels: DataFrame, feature_cols: list[str],
                   ref_col: str = "track_ref") -> DataFrame:
    """Distinct feature rows joined to their (clean) labels on the unquoted track id."""
    rows = features.select(*feature_cols, ref_col).distinct()
    rows = rows.select(strip_quotes(ref_col).alias("track_id"), *feature_cols)
    joined = rows.join(labels.select("track_id", "genre"), "track_id")
    return joined.select("track_id", *feature_cols, "genre", rap_flag("genre").alias("is_rap"))


def has_nulls(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def feature_array(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def l1_normalized(cols: list[str]) -> Column:
    """The values divided by the sum of their absolute values; all zeros stay zero."""
    arr = feature_array(cols)
    norm = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.when(norm == 0, arr).otherwise(F.transform(arr, lambda x: x / norm))


def normalize_rows(labelled: DataFrame, cols: list[str], keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with an L1-normalized ``features`` array, quarantine of rows with a null)."""
    bad = has_nulls(cols)
    good = labelled.where(~bad).select(*keep, l1_normalized(cols).alias("features"))
    return good, labelled.where(bad)


def index_labels(df: DataFrame, label: str = "genre", index: str = "genre_index") -> DataFrame:
    """Number labels 0..k-1 by rows descending, ties by label in binary order.

    The window runs over one row per distinct label after the aggregation.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.desc("rows"), F.asc(label))
    return counts.select(label, "rows", (F.row_number().over(order) - 1).cast("int").alias(index))


def one_hot(indexed: DataFrame, index: str = "genre_index", out: str = "one_hot") -> DataFrame:
    """k-1 slots with 1.0 at the index; the last index is all zeros."""
    k = F.count(F.lit(1)).over(Window.partitionBy())
    slots = F.array_repeat(F.lit(0.0), (k - 1).cast("int"))
    code = F.transform(slots, lambda x, i: F.when(i == F.col(index), F.lit(1.0)).otherwise(F.lit(0.0)))
    return indexed.withColumn(out, code)


def assemble(df: DataFrame, cols: list[str], out: str = "features_vec") -> DataFrame:
    """Pack columns into an ML vector in column order (NULL is an error in Spark ML)."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


def feature_pipeline(df: DataFrame, cols: list[str], label: str = "genre"):
    """Fit label indexing, vector assembly and L1 normalization once as a PipelineModel.

    The fitted model applies the same steps to any table with these columns.
    Label indexes follow frequency order with ties in label order, as
    :func:`index_labels` does.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import Normalizer, StringIndexer, VectorAssembler
    stages = [
        StringIndexer(inputCol=label, outputCol=f"{label}_index", stringOrderType="frequencyDesc"),
        VectorAssembler(inputCols=cols, outputCol="features_vec", handleInvalid="error"),
        Normalizer(inputCol="features_vec", outputCol="normalized_vec", p=1.0),
    ]
    return Pipeline(stages=stages).fit(df)
