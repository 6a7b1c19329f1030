"""Named queries over a data folder.

Every function takes ``(spark, data_dir)``, reads the raw tables of
``data_dir`` and returns one DataFrame.  Queries whose job writes tables write
them to a fresh folder below the session's work root and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import clip_text, strip_quotes
from encore.operators import (catalog, cleaning, evaluation, features, moments, profiling,
                              recommendation, sampling, sql_views)
from encore.operators.joins import bounded_broadcast
from encore.plans import classifier
from encore.plans import cleaning as cleaning_job
from encore.plans import recommender
from encore.session import durable, fresh_dir
from encore.sources import attributes, match_log
from encore.sources.tables import FEATURE_SET_TABLES, MOM_FEATURES, TIMBRE_FEATURES, read_table


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean interactions as a lazy plan (no write)."""
    return cleaning_job.plan(spark, data_dir).clean_plays


# ----------------------------------------------------------------- cleaning

def ingest_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid (user, song, plays) pairs; invalid rows go to a quarantine table."""
    p = cleaning_job.plan(spark, data_dir)
    out = fresh_dir(spark, "ingest")
    cleaning_job.write_table(p.quarantine, f"{out}/play_quarantine")
    return cleaning_job.write_table(p.valid_pairs, f"{out}/valid_pairs")


def parse_mismatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the automatic mismatch report, malformed ones flagged."""
    log = read_table(spark, data_dir, "match_log")
    return cleaning_job.write_table(match_log.parse_mismatches(log), f"{fresh_dir(spark, 'mismatches')}/records")


def parse_accepted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the manually accepted match listing."""
    log = read_table(spark, data_dir, "match_log")
    return cleaning_job.write_table(match_log.parse_accepted(log), f"{fresh_dir(spark, 'accepted')}/records")


def unaccepted_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The block list: mismatch records whose song was never accepted."""
    return cleaning_job.plan(spark, data_dir).unaccepted


def clean_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the cleaning job and returns the clean interactions it wrote."""
    return cleaning_job.run(spark, data_dir, fresh_dir(spark, "cleaning"))["clean_play_counts"]


def clean_track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels without tracks named in unaccepted mismatch records."""
    p = cleaning_job.plan(spark, data_dir)
    return cleaning_job.write_table(p.clean_genres, f"{fresh_dir(spark, 'genres')}/clean_track_genres")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each cleaning stage.

    Raw and invalid rows are counted where they are read; only the valid
    pairs are shuffled, once for both of their stages.  The report and label
    stages are counts over small tables.
    """
    p = cleaning_job.plan(spark, data_dir)
    read = p.raw_plays.select(cleaning.first_failure(cleaning.triplet_checks()).alias("reason")).agg(
        F.count(F.lit(1)).alias("raw_play_rows"), F.count("reason").alias("quarantined_play_rows"))
    blocked = p.blocked.select("song_id", F.lit(True).alias("_blocked"))
    blocked = F.broadcast(blocked) if p.reports_small else blocked
    pairs = p.valid_pairs.join(blocked, "song_id", "left").agg(
        F.count(F.lit(1)).alias("valid_pairs"), F.count_if(F.col("_blocked").isNull()).alias("clean_play_rows"))
    plays = evaluation.one_row_join(read, pairs)
    names = ["raw_play_rows", "quarantined_play_rows", "valid_pairs", "clean_play_rows"]
    play_rows = plays.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("stage"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("row_count"))
        for n in names])))
    others = profiling.stage_counts(spark, [
        ("mismatch_records", p.mismatches),
        ("malformed_mismatch_records", p.mismatches.where(~F.col("well_formed"))),
        ("accepted_records", p.accepted),
        ("blocked_songs", p.blocked),
        ("genre_rows", p.raw_genres),
        ("clean_genre_rows", p.clean_genres),
    ])
    return play_rows.unionByName(others)


def distinct_users_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct listeners and distinct songs before and after cleaning."""
    p = cleaning_job.plan(spark, data_dir)
    return profiling.distinct_counts(p.raw_plays, "raw").unionByName(
        profiling.distinct_counts(p.clean_plays, "clean"))


def match_log_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, records and skipped lines of each match report."""
    return match_log.report_line_counts(read_table(spark, data_dir, "match_log"))


# ------------------------------------------------------- listening profiles

def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.user_counts(clean_interactions(spark, data_dir))


def song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.song_counts(clean_interactions(spark, data_dir))


def user_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per listener, written in Spark SQL over a temporary view."""
    return sql_views.user_play_totals(clean_interactions(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.user_counts(clean_interactions(spark, data_dir)).select("user_id", "song_count")


def song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.song_counts(clean_interactions(spark, data_dir)).select("song_id", "play_count")


def top_listeners_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest listeners of the clean interactions."""
    users = profiling.user_counts(clean_interactions(spark, data_dir))
    return profiling.top_n(users, "play_count", "user_id", 10).select(
        "rank", "user_id", "song_count", "play_count")


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listener with the most plays and their distinct songs, in Spark SQL."""
    return sql_views.most_active_user(clean_interactions(spark, data_dir))


def interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, stddev, min and max of listener activity and song popularity."""
    m = profiling.measures(clean_interactions(spark, data_dir))
    return profiling.summary_by(m, "measure", "value").select(
        "measure", "n", "mean", "stddev", F.col("min").cast("bigint").alias("min"),
        F.col("max").cast("bigint").alias("max"))


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    m = profiling.measures(clean_interactions(spark, data_dir))
    return profiling.quantiles_by(m, "measure", "value")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    users = profiling.user_counts(clean_interactions(spark, data_dir))
    return profiling.histogram(users, "song_count", 60, "users")


def song_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = profiling.song_counts(clean_interactions(spark, data_dir))
    return profiling.histogram(songs, "play_count", 60, "songs")


def approx_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per song of the raw triplets.

    The sketches (error below 1%) stay small for songs with few listeners, as most have.
    """
    raw = read_table(spark, data_dir, "play_counts").where(
        F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
    return raw.groupBy("song_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(15))).alias("listeners"))


# ------------------------------------------------------------ track metadata

def metadata_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is song_id a key of the track metadata?  Rows, distinct ids and shared songs."""
    md = read_table(spark, data_dir, "song_metadata")
    shared = (md.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.count_if(F.col("n") > 1).alias("shared_songs")))
    totals = md.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("track_id").alias("distinct_tracks"),
                    F.count_distinct("song_id").alias("distinct_songs"))
    return evaluation.one_row_join(totals, shared)


def validate_song_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid metadata rows (year 0 as NULL, names trimmed); failures go to a quarantine."""
    valid, quarantine = cleaning.validate_metadata(read_table(spark, data_dir, "song_metadata"))
    out = fresh_dir(spark, "metadata")
    cleaning_job.write_table(quarantine, f"{out}/metadata_quarantine")
    return cleaning_job.write_table(valid, f"{out}/song_metadata")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten metadata rows by track id, every value as display text."""
    md = read_table(spark, data_dir, "song_metadata")
    first = md.orderBy("track_id").limit(10)
    return first.select(*[clip_text(c, 40).alias(c) for c in md.columns])


def song_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per song: its first track's data, genres, audio features, listening, and whether it is blocked."""
    p = cleaning_job.plan(spark, data_dir)
    songs = catalog.song_table(
        read_table(spark, data_dir, "song_metadata"), p.clean_plays, p.blocked, p.clean_genres,
        {name: read_table(spark, data_dir, table).select(strip_quotes("track_ref").alias("track_id"))
         for name, table in (("has_moments", "mom_features"), ("has_timbre", "timbre_features"))})
    return cleaning_job.write_table(songs, f"{fresh_dir(spark, 'catalogue')}/songs")


def mismatch_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrongly matched songs in the order in which accepting them would bring back most plays."""
    p = cleaning_job.plan(spark, data_dir)
    return cleaning.review_queue(p.unaccepted, p.valid_pairs, p.reports_small)


def _song_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_metadata").select("song_id", "track_id", "artist_id").where(
        F.col("song_id").isNotNull())


def artist_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and songs per artist of the clean interactions."""
    plays = clean_interactions(spark, data_dir)
    song_artists = _song_tracks(spark, data_dir).select("song_id", "artist_id").where(
        F.col("artist_id").isNotNull()).distinct()
    return catalog.listening_by(plays, song_artists, "artist_id")


def genre_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and songs per genre (NULL genre for songs without a label)."""
    p = cleaning_job.plan(spark, data_dir)
    song_genres = (_song_tracks(spark, data_dir).join(p.clean_genres, "track_id")
                   .select("song_id", "genre").distinct())
    return catalog.listening_by(p.clean_plays, song_genres, "genre", keep_unmatched=True)


def top_songs_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-played clean songs with the title and artist of their first track."""
    songs = profiling.song_counts(clean_interactions(spark, data_dir))
    top = durable(profiling.top_n(songs, "play_count", "song_id", 10))
    md = read_table(spark, data_dir, "song_metadata")
    first_track = md.join(F.broadcast(top.select("song_id")), "song_id", "left_semi").groupBy("song_id").agg(
        F.min_by(F.struct("title", "artist_name"), "track_id").alias("t"))
    return (top.join(first_track, "song_id", "left")
            .select("rank", "song_id", "play_count", F.col("user_count").alias("listeners"),
                    F.col("t.title").alias("title"), F.col("t.artist_name").alias("artist_name")))


# ----------------------------------------------------------- feature tables

def attribute_types(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = read_table(spark, data_dir, "feature_attributes")
    return attrs.select(attributes.raw_type_token(F.col("attr_line")).alias("type_token")).distinct()


def validate_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attribute line against the feature table column at its position."""
    return attributes.validate_sets(spark, data_dir)


def feature_set_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, numeric columns, rows and distinct tracks of every feature set."""
    attrs = attributes.parse_attributes(read_table(spark, data_dir, "feature_attributes"))
    per_set = attrs.groupBy("set_name").agg(
        F.count(F.lit(1)).cast("int").alias("columns"),
        F.count_if(F.col("declared_type") == "double").cast("int").alias("feature_columns"))
    sizes = None
    for set_name, table in FEATURE_SET_TABLES.items():
        t = read_table(spark, data_dir, table)
        one = t.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct(strip_quotes("track_ref")).alias("distinct_tracks")).select(
            F.lit(set_name).alias("set_name"), "rows", "distinct_tracks")
        sizes = one if sizes is None else sizes.unionByName(one)
    return per_set.join(sizes, "set_name", "left").select(
        "set_name", "columns", "feature_columns", "rows", "distinct_tracks")


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = cleaning_job.plan(spark, data_dir)
    return features.label_features(read_table(spark, data_dir, "mom_features"), p.clean_genres, MOM_FEATURES)


def label_track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct methods-of-moments rows with their clean genre and Rap flag."""
    return labelled_features(spark, data_dir)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(read_table(spark, data_dir, "mom_features"), MOM_FEATURES)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.pairwise_correlation(read_table(spark, data_dir, "mom_features"), MOM_FEATURES)


def combined_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation across both feature sets joined on track (distinct rows of each)."""
    mom = read_table(spark, data_dir, "mom_features").distinct().select(
        strip_quotes("track_ref").alias("track_id"), *MOM_FEATURES)
    tim = read_table(spark, data_dir, "timbre_features").distinct().select(
        F.col("track_ref").alias("track_id"), *TIMBRE_FEATURES)
    both = mom.join(tim, "track_id")
    return profiling.pairwise_correlation(both, MOM_FEATURES + TIMBRE_FEATURES)


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks and share of all clean labels per genre."""
    labels = cleaning_job.plan(spark, data_dir).clean_genres
    per = labels.groupBy("genre").agg(F.count(F.lit(1)).alias("tracks"))
    # One row per genre, so the total is a window over a small table.
    total = F.sum("tracks").over(Window.partitionBy())
    return per.select("genre", "tracks", (F.col("tracks") / total).alias("share"))


def rap_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_balance(labelled_features(spark, data_dir), "is_rap")


def index_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.index_labels(labelled_features(spark, data_dir))


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an L1-normalized feature array; rows with a null feature are quarantined."""
    good, quarantine = features.normalize_rows(labelled_features(spark, data_dir), MOM_FEATURES,
                                               ["track_id", "genre", "is_rap"])
    out = fresh_dir(spark, "normalized")
    cleaning_job.write_table(quarantine, f"{out}/null_feature_rows")
    return cleaning_job.write_table(good, f"{out}/normalized_features")


def one_hot_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot(index_genres(spark, data_dir)).select("genre", "genre_index", "one_hot")


# ---------------------------------------------------- rule-scored evaluation

def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows scored by a fixed rule on mom_sd_2, for checking the metrics."""
    rows = labelled_features(spark, data_dir).where(F.col("mom_sd_2") > 0)
    score = F.floor(20 * F.ln("mom_sd_2")).cast("double")
    return rows.select("genre", F.col("is_rap").alias("label"), score.alias("score")).withColumn(
        "prediction", F.when(F.col("score") >= 50, 1).otherwise(0)).withColumn(
        "predicted", F.when(F.col("score") >= 50, "Rap").otherwise("Pop_Rock"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_rule_scored(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.binary_metrics(_rule_scored(spark, data_dir))


def auroc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.auroc(_rule_scored(spark, data_dir))


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.multiclass_accuracy(_rule_scored(spark, data_dir), "genre", "predicted")


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.weighted_metrics(_rule_scored(spark, data_dir), "genre", "predicted")


def genre_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _rule_scored(spark, data_dir)
    return scored.groupBy("genre", "predicted").agg(F.count(F.lit(1)).alias("count"))


# -------------------------------------------------------------- recommender

def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean interactions of listeners with more than 26 songs."""
    return recommendation.keep_active(clean_interactions(spark, data_dir), recommender.USER_THRESHOLD)


def prune_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender's training data: active users, then popular songs, one pass."""
    pruned = recommender.inputs(spark, data_dir).pruned
    return cleaning_job.write_table(pruned, f"{fresh_dir(spark, 'pruned')}/pruned")


def pruned_interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of listener activity and song popularity in the recommender's data."""
    return profiling.distributions(profiling.measures(recommender.inputs(spark, data_dir).pruned))


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommender.inputs(spark, data_dir).encoded


def random_split_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommender.inputs(spark, data_dir).split


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.cold_rows(recommender.inputs(spark, data_dir).split)


def repair_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split row after the cold-start repair; written once, as the folders split=train and split=test."""
    repaired = recommender.inputs(spark, data_dir).repaired
    out = f"{fresh_dir(spark, 'repair')}/interactions"
    repaired.write.partitionBy("split").parquet(out)
    return spark.read.schema(repaired.schema).parquet(out).select(repaired.columns)


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation.relevant_items(recommender.inputs(spark, data_dir).repaired)


def select_users_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation.users_matching(recommender.inputs(spark, data_dir).users, recommender.USER_PATTERN)


def popularity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommendation.popularity_top_k(recommender.inputs(spark, data_dir).repaired, recommender.TOP_K)


def align_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = recommender.inputs(spark, data_dir)
    recs = recommendation.popularity_top_k(inp.repaired, recommender.TOP_K)
    return recommendation.align(recs, recommendation.relevant_items(inp.repaired))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.ranking_metrics(align_rankings(spark, data_dir))


def song_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = recommendation.song_mean_predictions(recommender.inputs(spark, data_dir).repaired)
    return evaluation.rmse(scored, "plays", "prediction")


def _fitted(spark: SparkSession, data_dir: str):
    inp = recommender.inputs(spark, data_dir)
    return inp, recommender.fit(inp)


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned listener and song factors, one row per entity."""
    inp, model = _fitted(spark, data_dir)
    return recommender.factors(model, inp)


def als_score_test(spark: SparkSession, data_dir: str) -> DataFrame:
    inp, model = _fitted(spark, data_dir)
    return recommender.scored_test(model, inp)


def als_recommend_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    inp, model = _fitted(spark, data_dir)
    return recommender.recommend_selected(model, inp)


def als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.rmse(als_score_test(spark, data_dir), "plays", "prediction")


def als_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    inp, model = _fitted(spark, data_dir)
    recs = recommender.recommend_selected(model, inp)
    return evaluation.ranking_metrics(recommendation.align(recs, recommendation.relevant_items(inp.repaired)))


def als_unseen_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    inp, model = _fitted(spark, data_dir)
    recs = recommender.recommend_unseen(model, inp)
    return evaluation.ranking_metrics(recommendation.align(recs, recommendation.relevant_items(inp.repaired)))


def recommend_all_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed songs for every listener: by the model where it knows them, else the most played."""
    return recommender.run_all(spark, data_dir, fresh_dir(spark, "recommend-all"))


def als_rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality of models with 10, 20 and 50 factors on one split."""
    return recommender.rank_sweep(recommender.inputs(spark, data_dir), (10, 20, 50))


def recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole recommender job and returns its metrics table."""
    return recommender.run(spark, data_dir, fresh_dir(spark, "recommender"))["metrics"]


# ----------------------------------------------------------- classification

def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80:20 split within each genre in hashed order."""
    normalized, _ = features.normalize_rows(classifier.labelled(spark, data_dir), MOM_FEATURES,
                                            ["track_id", "genre", "is_rap"])
    return classifier.stratified(normalized)


def downsample_non_rap(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.binary_inputs(spark, data_dir).downsampled


def duplicate_rap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.binary_inputs(spark, data_dir).duplicated


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted training table (written)."""
    weighted = classifier.binary_inputs(spark, data_dir).weighted.select(
        "track_id", "is_rap", "features", "copy", "weight")
    return cleaning_job.write_table(weighted, f"{fresh_dir(spark, 'weights')}/weighted_training")


def bernoulli_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.multiclass_inputs(spark, data_dir).split


def multiclass_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.multiclass_inputs(spark, data_dir).training.select("track_id", "genre", "features", "copies")


def _binary_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inp = classifier.binary_inputs(spark, data_dir)
    model, scored, _ = classifier.binary_model(inp, name)
    if model is not None:
        model.write().overwrite().save(f"{fresh_dir(spark, 'model')}/{name}")
    if name == "naive_bayes":
        cleaning_job.write_table(classifier.negative_rows(inp), f"{fresh_dir(spark, 'quarantine')}/naive_bayes")
    return scored


def rap_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _binary_model(spark, data_dir, "logistic")


def rap_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _binary_model(spark, data_dir, "forest")


def rap_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _binary_model(spark, data_dir, "naive_bayes")


def rap_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning grid point, its cross-validated AUROC and the refit's test AUROC."""
    inp = classifier.binary_inputs(spark, data_dir)
    model, scored, info = classifier.binary_model(inp, "logistic_cv")
    if model is not None:
        model.write().overwrite().save(f"{fresh_dir(spark, 'model')}/logistic_cv")
    best = info["best"] or {"threshold": None, "elastic_net": None, "max_iter": None}
    return evaluation.auroc(scored, "is_rap", "probability").select(
        F.lit(best["threshold"]).cast("double").alias("best_threshold"),
        F.lit(best["elastic_net"]).cast("double").alias("best_elastic_net"),
        F.lit(best["max_iter"]).cast("int").alias("best_max_iter"),
        F.lit(info["cv_auroc"]).cast("double").alias("cv_auroc"),
        F.col("auroc").alias("test_auroc"))


def _genre_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    model, scored = classifier.multiclass_model(classifier.multiclass_inputs(spark, data_dir), name)
    if model is not None:
        model.write().overwrite().save(f"{fresh_dir(spark, 'model')}/{name}")
    return scored


def genre_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    return _genre_model(spark, data_dir, "softmax")


def genre_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _genre_model(spark, data_dir, "one_vs_rest")


def rap_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.run_binary(spark, data_dir, fresh_dir(spark, "rap-job"))


def genre_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.run_multiclass(spark, data_dir, fresh_dir(spark, "genre-job"))


def predict_catalogue_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """A genre for every track with audio features, by a stored model."""
    return classifier.predict_catalogue(spark, data_dir, fresh_dir(spark, "catalogue-genres"))


def genre_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each normalized feature by genre, against all other genres."""
    rows, _ = features.normalize_rows(labelled_features(spark, data_dir), MOM_FEATURES, ["genre"])
    return moments.separation(rows, "genre", "features", MOM_FEATURES)


# ------------------------------------------------------------ snapshot feed


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users and songs of the recommender data at each split stage.

    Stages: pruned, train and test before the cold-start repair, cold rows, and
    train and test after the repair; the repair conserves rows and leaves no
    cold user.
    """
    inp = recommender.inputs(spark, data_dir)
    stages = [
        ("pruned", inp.pruned),
        ("train_before_repair", inp.split.where(F.col("split") == "train")),
        ("test_before_repair", inp.split.where(F.col("split") == "test")),
        ("cold_before_repair", sampling.cold_rows(inp.split)),
        ("train_after_repair", inp.repaired.where(F.col("split") == "train")),
        ("test_after_repair", inp.repaired.where(F.col("split") == "test")),
        ("cold_after_repair", sampling.cold_rows(inp.repaired)),
    ]
    parts = [profiling.distinct_counts(df, name) for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rap_random_forest_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Rap forest with the second preset: 20 trees, 30 bins, another seed."""
    return _binary_model(spark, data_dir, "forest_large")


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listener's plays by genre; songs without a label count for genre NULL.

    A song with several genres counts fully for each of them.
    """
    p = cleaning_job.plan(spark, data_dir)
    song_genres = _song_tracks(spark, data_dir).join(p.clean_genres, "track_id").select("song_id", "genre").distinct()
    by_genre = p.clean_plays.join(bounded_broadcast(durable(song_genres)), "song_id", "left").groupBy("user_id", "genre").agg(
        F.count("*").alias("songs"), F.sum("plays").cast("long").alias("plays"))
    # At most one row per genre and listener.
    everything = F.sum("plays").over(Window.partitionBy("user_id"))
    return by_genre.withColumn("share", F.col("plays") / everything)
