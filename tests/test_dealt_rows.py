"""Checkpointed rows stay dealt by key, so later steps by that key don't shuffle them."""

from pyspark.sql import functions as F

from encore.operators import recommendation as rec
from encore.plans import recommender
from encore.session import durable


def _plays(spark, users=200, songs=40):
    return spark.range(users * songs).select(
        F.concat(F.lit("u"), (F.col("id") / songs).cast("int")).alias("user_id"), F.concat(F.lit("s"), F.col("id") % songs).alias("song_id"),
        (F.col("id") % 5 + 1).cast("int").alias("plays"))


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_dealt_rows_are_not_shuffled_again(spark):
    for dealt in (_plays(spark).repartition(13, "user_id"), _plays(spark).groupBy("user_id", "song_id").agg(F.sum("plays").alias("plays")),
                  _plays(spark).groupBy("user_id").agg(F.sum("plays").alias("plays"))):
        kept = durable(dealt, keep_dealt=True)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert _shuffles(kept.groupBy(*[c for c in ("user_id", "song_id") if c in kept.columns]).count()) == 0
        for parts in (3, 8, 13):  # the other side of a join finds its rows, however it is dealt
            other = spark.range(200).select(F.concat(F.lit("u"), "id").alias("user_id")).repartition(parts, "user_id")
            assert kept.join(other.hint("merge"), "user_id").count() == dealt.count()


def test_pruned_and_training_rows_stay_dealt_by_listener(spark):
    pruned = durable(rec.prune(_plays(spark).repartition(13, "user_id")), keep_dealt=True)
    inp = recommender.from_pruned(pruned)
    assert pruned.count() == 200 * 40
    for rows in (pruned, inp.repaired):
        assert _shuffles(rows.groupBy("user_id").count()) == 0
    assert inp.train.count() == inp.repaired.where("split = 'train'").count()
