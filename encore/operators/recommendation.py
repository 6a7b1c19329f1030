"""Song recommendation from implicit play counts.

Interactions are pruned, users and songs get dense integer indexes, and two
recommenders are built: a popularity baseline and implicit-feedback matrix
factorization (alternating least squares, Hu, Koren and Volinsky, 2008) from
Spark ML.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.factor_search import best_songs
from encore.operators.joins import bounded_broadcast
from encore.operators.ranking import global_index, positions_within
from encore.session import durable

# Global song ranks up to this depth are broadcast when looking songs up by rank.
HEAD_RANKS = 100_000
# Ratings that one block of the factorization holds, and the fewest blocks.
RATINGS_PER_BLOCK = 2_000_000
LEAST_BLOCKS = 10
# The column of with_activity.
ACTIVITY = "rows_of_user"


def keep_frequent(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Rows whose ``key`` has more than ``threshold`` rows.

    The counts are a partial aggregation; the surviving keys are joined back
    with a semi join.  Adaptive execution measures the key table at run time
    and broadcasts it when it is small, otherwise it shuffles both sides and
    splits the partitions of hot keys.
    """
    return df.join(frequent_keys(df, key, threshold), key, "left_semi").select(*df.columns)


def frequent_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """The values of ``key`` with more than ``threshold`` rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold).select(key)


def keep_active(df: DataFrame, threshold: int) -> DataFrame:
    """Rows of users with more than ``threshold`` rows, in one pass.

    A user has one row per song at most, so a window over a user's rows stays small;
    rows that are dealt by user already aren't shuffled.
    """
    return with_activity(df.where(F.col("user_id").isNotNull())).where(F.col(ACTIVITY) > threshold).select(*df.columns)


def with_activity(df: DataFrame) -> DataFrame:
    """``df`` with the number of rows of each row's user, unless it has that column."""
    return df if ACTIVITY in df.columns else df.withColumn(ACTIVITY, F.count(F.lit(1)).over(Window.partitionBy("user_id")))


def prune(df: DataFrame, user_threshold: int = 26, song_threshold: int = 26) -> DataFrame:
    """Drop inactive users, then (counting the kept rows) unpopular songs, in one pass.

    Only the rows of active users are kept in between.  They stay dealt by user.
    """
    active = durable(keep_active(df, user_threshold), keep_dealt=True)
    frequent = durable(frequent_keys(active, "song_id", song_threshold))
    return active.join(bounded_broadcast(frequent), "song_id", "left_semi").select(*df.columns)


def frequency_index(df: DataFrame, key: str, index: str) -> DataFrame:
    """(key, index): keys numbered 0.. by rows descending, ties by key (binary order)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    indexed = global_index(counts, [F.desc("_n"), F.asc(key)], "_i")
    return indexed.select(key, F.col("_i").cast("int").alias(index))


def encode(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add ``user_index`` and ``song_index``; also return the two lookup tables."""
    users = frequency_index(df, "user_id", "user_index")
    songs = frequency_index(df, "song_id", "song_index")
    return indexed(df, users, songs).select("user_id", "song_id", "plays", "user_index", "song_index"), users, songs


def indexed(rows: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Attach user_index and song_index to (user_id, song_id, ...) rows; hit songs stay spread over all tasks."""
    return rows.join(users, "user_id").join(bounded_broadcast(songs), "song_id")


def users_matching(encoded_users: DataFrame, pattern: str = "25[0-5]") -> DataFrame:
    """Users whose decimal index contains the (unanchored) pattern."""
    return encoded_users.where(F.col("user_index").cast("string").rlike(pattern)).select(
        "user_index", "user_id").distinct()


def relevant_items(split_df: DataFrame, user: str = "user_id", item: str = "song_id") -> DataFrame:
    """Per user with test rows: sorted list of test items and its length."""
    test = split_df.where(F.col("split") == "test")
    return test.groupBy(user).agg(F.sort_array(F.collect_list(item)).alias("songs")).select(
        user, "songs", F.size("songs").alias("n_songs"))


def popularity_top_k(split_df: DataFrame, k: int = 10, rank_block: int = 4096) -> DataFrame:
    """For each user with test rows, the k most-played training songs they have not played."""
    train = split_df.where(F.col("split") == "train")
    test_users = split_df.where(F.col("split") == "test").select("user_id").distinct()
    return most_played_unplayed(train, test_users, k, rank_block)


def most_played_unplayed(plays: DataFrame, users: DataFrame, k: int = 10, rank_block: int = 4096) -> DataFrame:
    """For each of the distinct ``users``, the k songs with most ``plays`` among those they have no row for.

    Songs are ranked once globally (score desc, song_id).  For a user whose
    training songs have global ranks e_1 < e_2 < ..., the j-th unplayed song
    has rank j + #{i : e_i - i < j}; only e_i - i < k matters.  So the result
    comes from per-user counts of e_i - i, computed with a block-wise per-user
    numbering, without listing candidate songs per user or capping how many
    songs a user may have played.
    """
    scores = plays.groupBy("song_id").agg(F.sum("plays").cast("bigint").alias("score"))
    ranked = global_index(scores, [F.desc("score"), F.asc("song_id")], "_r").withColumn("rank_g", F.col("_r") + 1)
    ranked = ranked.select("song_id", "score", "rank_g")
    own = with_activity(plays).join(users, "user_id", "left_semi").select("user_id", "song_id", ACTIVITY)
    # With n songs of their own, a user gets none ranked beyond k + n, so only played songs up to there matter.
    played = own.join(bounded_broadcast(ranked.select("song_id", "rank_g")), "song_id").where(
        F.col("rank_g") <= F.col(ACTIVITY) + k).drop(ACTIVITY)
    numbered = positions_within(played, ["user_id"], [F.col("rank_g")], F.floor(F.col("rank_g") / rank_block),
                                "_i", "_c")
    gaps = (numbered.select("user_id", (F.col("rank_g") - F.col("_i")).alias("d")).where(F.col("d") < k)
            .groupBy("user_id", "d").agg(F.count(F.lit(1)).alias("cnt")))
    per_user = gaps.groupBy("user_id").agg(F.collect_list(F.struct("d", "cnt")).alias("gaps"))
    slots = users.join(per_user, "user_id", "left").select(
        "user_id", F.coalesce("gaps", F.array().cast("array<struct<d:bigint,cnt:bigint>>")).alias("gaps"),
        F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank"))
    shift = F.aggregate(F.filter("gaps", lambda g: g["d"] < F.col("rank")), F.lit(0).cast("bigint"),
                        lambda acc, g: acc + g["cnt"])
    wanted = slots.select("user_id", F.col("rank").cast("int").alias("rank"), (F.col("rank") + shift).alias("rank_g"))
    # Nearly every user asks for the first few global ranks, so those ranks are
    # hot join keys: the head of the ranking (a fixed number of rows) is
    # broadcast, and only the rare deep ranks go through a shuffle join.
    head = F.col("rank_g") <= HEAD_RANKS
    near = wanted.where(head).join(F.broadcast(ranked.where(head)), "rank_g")
    deep = wanted.where(~head).join(ranked.where(~head), "rank_g")
    return near.unionByName(deep).select("user_id", "rank", "song_id", "score")


def ranked_lists(recs: DataFrame, user: str = "user_id", item: str = "song_id") -> DataFrame:
    """(user, recommended) with items in rank order; at most k items per user."""
    return recs.groupBy(user).agg(F.sort_array(F.collect_list(F.struct("rank", item))).alias("_l")).select(
        user, F.transform("_l", lambda s: s[item]).alias("recommended"))


def align(recs: DataFrame, relevant: DataFrame) -> DataFrame:
    """Recommended lists next to held-out songs, for users present in both."""
    return ranked_lists(recs).join(relevant.select("user_id", F.col("songs").alias("relevant")), "user_id")


def song_mean_predictions(split_df: DataFrame) -> DataFrame:
    """Test rows scored by the mean training plays of their song."""
    means = split_df.where(F.col("split") == "train").groupBy("song_id").agg(
        F.avg(F.col("plays").cast("double")).alias("prediction"))
    test = split_df.where(F.col("split") == "test")
    return test.join(means, "song_id")


def block_count(ratings: int) -> int:
    """User and item blocks that keep a block of the factorization within one task's memory."""
    return max(LEAST_BLOCKS, -(-ratings // RATINGS_PER_BLOCK))


def fit_als(train: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01, alpha: float = 1.0,
            seed: int = 42, blocks: int | None = None) -> ALSModel:
    """Implicit-feedback factorization; confidence is 1 + alpha * plays."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True,
              userCol="user_index", itemCol="song_index", ratingCol="plays", coldStartStrategy="drop",
              seed=seed, nonnegative=False)
    if blocks:
        als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return als.fit(train.select("user_index", "song_index", F.col("plays").cast("float").alias("plays")))


def factors(model: ALSModel, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Long table of learned factors: (entity, id, index, factors)."""
    uf = model.userFactors.join(users, F.col("id") == F.col("user_index")).select(
        F.lit("user").alias("entity"), F.col("user_id").alias("key"), F.col("user_index").alias("index"),
        F.col("features").alias("factors"))
    sf = model.itemFactors.join(songs, F.col("id") == F.col("song_index")).select(
        F.lit("song").alias("entity"), F.col("song_id").alias("key"), F.col("song_index").alias("index"),
        F.col("features").alias("factors"))
    return uf.unionByName(sf)


def score_pairs(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Model score for each (user_index, song_index) pair; unknown ids are dropped."""
    return model.transform(pairs)


def top_songs(model: ALSModel, users: DataFrame, songs: DataFrame, k: int, played: DataFrame | None = None) -> DataFrame:
    """(user_index, rank, song_id, score): the k best songs of each of ``users``, without their ``played`` ones if given."""
    wanted = model.userFactors.select(F.col("id").alias("user_index"), F.col("features").alias("factors")).join(
        users.select("user_index").distinct(), "user_index", "left_semi")
    known = model.itemFactors.select(F.col("id").alias("song_index"), F.col("features").alias("factors")).join(songs, "song_index")
    return best_songs(wanted, known, k, played)
