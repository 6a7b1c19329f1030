"""Cleaning of listening triplets, genre labels and track metadata.

Invalid rows are never silently dropped: each validator returns the good rows and
a quarantine with the name of the first check the row failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import is_artist_id, is_song_id, is_track_id, is_user_id, strip_quotes
from encore.operators.joins import anti_join, by_key
from encore.operators.ranking import global_index


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check in order, NULL when all pass."""
    expr = None
    for name, ok in reversed(checks):
        expr = F.when(~ok, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def triplet_checks(plays_col: str = "plays") -> list[tuple[str, Column]]:
    plays = F.col(plays_col)
    return [
        ("bad_user", is_user_id("user_id")),
        ("bad_song", is_song_id("song_id")),
        ("bad_plays", F.coalesce(plays >= 1, F.lit(False))),
    ]


def split_valid(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantine rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", first_failure(checks))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def ingest_triplets(raw: DataFrame, rows: int = 0) -> tuple[DataFrame, DataFrame]:
    """Validate raw (user, song, plays) rows and keep one row per pair.

    A pair's plays is the largest plays among its valid rows, so exact repeats
    count once.  Pairs are near-unique, so aggregating them before the shuffle
    would only fill memory: the rows are dealt by listener first, and later steps
    by listener need no shuffle of their own.  ``rows``, about the number of
    raw rows, keeps what one task holds within ROWS_PER_TASK.
    """
    valid, quarantine = split_valid(raw.select("user_id", "song_id", "plays"), triplet_checks())
    clean = by_key(valid, "user_id", rows).groupBy("user_id", "song_id").agg(F.max("plays").alias("plays"))
    return clean, quarantine


def unaccepted_mismatches(mismatches: DataFrame, accepted: DataFrame, small: bool | None = None) -> DataFrame:
    """Mismatch records whose song was never manually accepted (match on song only)."""
    return anti_join(mismatches, accepted, "song_id", small=small)


def blocked_songs(unaccepted: DataFrame) -> DataFrame:
    return unaccepted.select("song_id").where(F.col("song_id").isNotNull()).distinct()


def remove_blocked_songs(interactions: DataFrame, blocked: DataFrame, small: bool | None = None) -> DataFrame:
    """Drop every interaction of a blocked song.

    The block list comes from a report a person reads, so it is small; it is
    broadcast when its checked size allows, which also keeps a hit song that
    holds a large share of all rows from landing in one shuffle partition.
    """
    return anti_join(interactions, blocked, "song_id", small=small)


def clean_genres(genres: DataFrame, unaccepted: DataFrame, small: bool | None = None) -> DataFrame:
    """Distinct (track, genre) labels without the tracks of unaccepted mismatches."""
    bad_tracks = unaccepted.select("track_id")
    labels = genres.select("track_id", "genre").distinct()
    return anti_join(labels, bad_tracks, "track_id", small=small)


def metadata_checks() -> list[tuple[str, Column]]:
    year = F.col("year")
    return [
        ("bad_track_id", is_track_id("track_id")),
        ("bad_song_id", is_song_id("song_id")),
        ("bad_artist_id", is_artist_id("artist_id")),
        ("bad_duration", F.coalesce(F.col("duration") > 0, F.lit(False))),
        ("bad_year", F.coalesce((year == 0) | year.between(1900, 2100), F.lit(False))),
    ]


_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trim_space(col: str) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(F.col(col), _EDGE_SPACE, "")


def validate_metadata(metadata: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check metadata rows; valid rows get year 0 as NULL and trimmed names."""
    valid, quarantine = split_valid(metadata, metadata_checks())
    valid = valid.select(
        "track_id", "song_id", "artist_id",
        trim_space("artist_name").alias("artist_name"),
        trim_space("title").alias("title"),
        "release",
        F.when(F.col("year") != 0, F.col("year")).alias("year"),
        "duration", "tempo", "loudness", "song_hotness", "artist_familiarity",
    )
    return valid, quarantine


def track_id_of(ref_col: str = "track_ref") -> Column:
    return strip_quotes(ref_col)


# Letters, combining marks and digits of any script; all else separates words.
_NO_WORD = r"[^\p{L}\p{M}\p{Nd}]+"


def words_of(*names: str) -> Column:
    """The distinct lower-case words of several columns together."""
    text = F.lower(F.concat_ws(" ", *names))
    return F.array_distinct(F.filter(F.split(text, _NO_WORD), lambda word: word != ""))


def review_queue(unaccepted: DataFrame, plays: DataFrame, small: bool = False) -> DataFrame:
    """Blocked songs by the plays that cleaning removes: rank, song_id, records, listeners, plays, name_agreement.

    ``name_agreement`` is the share of words that the names on both sides of a record have in
    common, at its best record.  ``small`` states that the reports are small enough to broadcast.
    """
    song, track = words_of("song_artist", "song_title"), words_of("track_artist", "track_title")
    every = F.size(F.array_union(song, track))
    agreement = F.when(F.col("well_formed") & (every > 0), F.size(F.array_intersect(song, track)) / every)
    songs = unaccepted.where("song_id IS NOT NULL").groupBy("song_id").agg(F.count("*").alias("records"), F.max(agreement).alias("name_agreement"))
    blocked = songs.select("song_id")
    lost = plays.join(F.broadcast(blocked) if small else blocked, "song_id", "left_semi").groupBy("song_id").agg(
        F.count("*").alias("listeners"), F.sum("plays").cast("long").alias("plays"))
    rows = songs.join(lost, "song_id", "left").na.fill(0, ["listeners", "plays"])
    return global_index(rows, [F.desc("plays"), F.col("song_id")], "place").select(
        (F.col("place") + 1).cast("int").alias("rank"), "song_id", "records", "listeners", "plays", "name_agreement")
