"""Profiles of the interactions and the feature tables.

All statistics are single aggregation passes with map-side partial aggregation,
so a hot key (a hit song, a crawler account) is reduced before the shuffle.
Only fixed-size results (min and max, quantile cut points) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import durable


def user_counts(interactions: DataFrame) -> DataFrame:
    """Per listener: songs played (rows) and total plays."""
    return interactions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("song_count"),
        F.sum("plays").cast("bigint").alias("play_count"),
    )


def song_counts(interactions: DataFrame) -> DataFrame:
    """Per song: listeners (rows) and total plays."""
    return interactions.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.sum("plays").cast("bigint").alias("play_count"),
    )


def top_n(df: DataFrame, by: str, key: str, n: int = 10) -> DataFrame:
    """The n leading rows by ``by`` descending, ties by ``key``, with a 1-based rank.

    Planned as a per-partition top-n and a merge of n rows per partition
    (TakeOrderedAndProject), never a full sort.
    """
    leaders = df.orderBy(F.desc(by), F.asc(key)).limit(n)
    return leaders.withColumn(
        "rank", F.row_number().over(_single_window(by, key)).cast("int"))


def _single_window(by: str, key: str):
    from pyspark.sql import Window
    # Runs over at most n rows produced by the limit above.
    return Window.orderBy(F.desc(by), F.asc(key))


def most_active(interactions: DataFrame) -> DataFrame:
    """The listener with the largest total plays (ties: smallest id)."""
    totals = user_counts(interactions)
    return (totals.orderBy(F.desc("play_count"), F.asc("user_id")).limit(1)
            .select("user_id", F.col("play_count").alias("total_plays"),
                    F.col("song_count").alias("distinct_songs")))


def measures(interactions: DataFrame) -> DataFrame:
    """Long table (measure, value) of the four activity and popularity measures."""
    def both(counts: DataFrame, **names: str) -> DataFrame:
        # Both measures of a row at once, so that listeners and songs are counted once each.
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(measure).alias("measure"), F.col(column).alias("value")) for measure, column in names.items()])))

    return both(user_counts(interactions), user_song_count="song_count", user_play_count="play_count").unionByName(
        both(song_counts(interactions), song_user_count="user_count", song_play_count="play_count"))


MEASURES = ["user_song_count", "user_play_count", "song_user_count", "song_play_count"]


def distributions(values: DataFrame) -> DataFrame:
    """Size, total, mean, spread, range and approximate quartiles of each of MEASURES, from ``measures``."""
    spread = values.groupBy("measure").agg(
        F.count("value").alias("n"), F.sum("value").cast("long").alias("total"), F.avg(F.col("value").cast("double")).alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], 1000).alias("quartiles"))
    every = values.sparkSession.createDataFrame([(name,) for name in MEASURES], "measure string")
    return every.join(spread, "measure", "left").select(
        "measure", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "total")), "mean", "stddev", F.col("min").cast("long").alias("min"),
        *(F.get("quartiles", F.lit(i)).cast("long").alias(name) for i, name in enumerate(("q25", "median", "q75"))),
        F.col("max").cast("long").alias("max"))


def summary_by(df: DataFrame, group: str, value: str) -> DataFrame:
    """n, mean, sample stddev, min and max of ``value`` per ``group``."""
    v = F.col(value)
    return df.groupBy(group).agg(
        F.count(v).alias("n"),
        F.avg(v.cast("double")).alias("mean"),
        F.stddev_samp(v.cast("double")).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def quantiles_by(df: DataFrame, group: str, value: str,
                 probs=(0.0, 0.25, 0.5, 0.75, 1.0), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, rank error 1/accuracy).

    The ends are exact: p = 0 and p = 1 give the minimum and maximum.
    """
    v = F.col(value)
    approx = F.percentile_approx(v, list(probs), accuracy)
    per_group = df.groupBy(group).agg(approx.alias("qs"), F.min(v).alias("lo"), F.max(v).alias("hi"))
    rows = per_group.select(group, "lo", "hi", F.posexplode("qs").alias("i", "q"))
    p = F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("i") + 1)
    value_col = (F.when(p == 0.0, F.col("lo")).when(p == 1.0, F.col("hi")).otherwise(F.col("q")))
    return rows.select(group, p.alias("p"), value_col.cast("bigint").alias("value"))


def histogram(values: DataFrame, value: str, bins: int = 60, count_name: str = "count") -> DataFrame:
    """Equal-width histogram over [min, max]; the last bin also holds the max.

    When all values are equal the range is widened by 0.5 on each side.  The
    values are computed once, for the range and for the bins.  Only the minimum and maximum come to the driver; binning and counting run on the
    executors, and the empty bins are filled from a generated range of ``bins``
    rows.
    """
    spark = values.sparkSession
    values = durable(values.select(value))
    stats = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        lo, hi = 0.0, 0.0
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col(value).cast("double") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = values.where(F.col(value).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("upper"),
    )
    return (edges.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, one row per column.

    One aggregation pass computes every statistic of every column; the single
    result row is turned into rows with ``inline``.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__sd").alias("stddev"), F.col(f"{c}__min").alias("min"),
                        F.col(f"{c}__max").alias("max")) for c in columns]
    return wide.select(F.inline(F.array(*structs)))


def pairwise_correlation(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every column pair (a before b), pairwise complete.

    n counts rows where both values are present; r is NULL when n < 2 or either
    column is constant over those rows.  Each row meets every pair of columns and is summed up
    by pair before the shuffle: four aggregates then do for tables of any width, while four for each
    pair would make an aggregation too large to be compiled.
    """
    last = len(columns) - 1
    names = F.array(*[F.lit(c) for c in columns])
    pairs = df.sparkSession.range(last + 1).select(F.col("id").cast("int").alias("i")).select(
        "i", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("j")).where("i < j")
    values = df.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("v"))
    both = values.crossJoin(F.broadcast(pairs)).select("i", "j", F.get("v", "i").alias("x"), F.get("v", "j").alias("y"))
    sums = both.where("x IS NOT NULL AND y IS NOT NULL").groupBy("i", "j").agg(
        F.count("*").alias("n"), F.covar_samp("x", "y").alias("c"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    # Rounding noise can push |r| a hair past 1.  The clamp sits inside the
    # guard because least/greatest skip NULLs.
    r = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.greatest(F.least(F.try_divide("c", F.col("sx") * F.col("sy")), F.lit(1.0)), F.lit(-1.0)))
    return pairs.join(sums, ["i", "j"], "left").select(
        F.get(names, "i").alias("a"), F.get(names, "j").alias("b"), F.coalesce("n", F.lit(0)).alias("n"), r.alias("r"))


def distinct_counts(df: DataFrame, stage: str) -> DataFrame:
    """Rows and exact distinct non-null listeners and songs of one stage.

    Each column is reduced to its values on its own: counting both in one aggregation would
    shuffle every row twice.
    """
    users = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("user_id").alias("users"))
    songs = df.select("song_id").distinct().agg(F.count("song_id").alias("songs"))
    return users.join(F.broadcast(songs)).select(F.lit(stage).alias("stage"), "rows", "users", "songs")


def stage_counts(spark: SparkSession, stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """One (stage, row_count) row per named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")
             for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The set of values of a column (for example the class labels)."""
    return df.select(col).distinct()


def class_distribution(df: DataFrame, col: str, count_col: str | None = None) -> DataFrame:
    """Rows (or non-null ``count_col`` values) per class, the data behind a bar chart."""
    counted = F.count(F.col(count_col)) if count_col else F.count(F.lit(1))
    return df.groupBy(col).agg(counted.alias("count"))


def class_balance(df: DataFrame, label: str = "is_rap") -> DataFrame:
    """Total, positives, negatives, positive percentage and negative share in one pass."""
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("positives"),
                  F.count_if(F.col(label) != 1).alias("negatives")).select(
        "total", "positives", "negatives",
        F.when(F.col("total") > 0, 100.0 * F.col("positives") / F.col("total")).alias("positive_pct"),
        F.when(F.col("total") > 0, F.col("negatives") / F.col("total")).alias("negative_share"))
