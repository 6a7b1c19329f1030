"""Listening totals rolled up through the track metadata (artists, genres)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import bounded_broadcast


def listening_by(interactions: DataFrame, song_groups: DataFrame, group: str,
                 keep_unmatched: bool = False) -> DataFrame:
    """Plays, distinct listeners and distinct songs per group of songs.

    ``song_groups`` maps songs to groups (a song may be in several).  Plays and
    song counts are first summed per song, so the join that fans songs out to
    groups carries one row per song rather than one per play.  Distinct
    listeners need the (group, user) pairs; that count is planned as a
    partial aggregation on (group, user) before the shuffle by group, so a large
    group is spread over many tasks.  The song-to-group map is broadcast when
    its checked size allows, which keeps a hit song out of a single join task.
    """
    groups = bounded_broadcast(song_groups)
    per_song = interactions.groupBy("song_id").agg(F.sum("plays").cast("bigint").alias("plays"))
    how = "left" if keep_unmatched else "inner"
    totals = per_song.join(groups, "song_id", how).groupBy(group).agg(
        F.sum("plays").cast("bigint").alias("plays"), F.count_distinct("song_id").alias("songs"))
    listeners = (interactions.select("user_id", "song_id").join(groups, "song_id", how)
                 .groupBy(group).agg(F.count_distinct("user_id").alias("listeners")))
    if keep_unmatched:
        return _null_safe_join(totals, listeners, group)
    return totals.join(listeners, group).select(group, "plays", "listeners", "songs")


def _null_safe_join(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    joined = a.join(b, a[key].eqNullSafe(b[key]))
    return joined.select(a[key].alias(key), "plays", "listeners", "songs")


def song_table(metadata: DataFrame, plays: DataFrame, blocked: DataFrame, genres: DataFrame, features: dict[str, DataFrame]) -> DataFrame:
    """One row for each song that has a track or a listener.

    A song is described by its track with the smallest id.  ``features`` maps a column name
    to the track_id of all rows of a feature set: the column tells whether any of the song's tracks is there.
    """
    tracks = metadata.select("song_id", "track_id", "title", "artist_id", "artist_name", F.nullif("year", F.lit(0)).alias("year")).where(
        "song_id IS NOT NULL").distinct()
    labels = genres.groupBy("track_id").agg(F.collect_set("genre").alias("labels"))
    tracks = tracks.join(labels, "track_id", "left")
    for name, table in features.items():
        tracks = tracks.join(table.distinct().withColumn(name, F.lit(True)), "track_id", "left")
    first = F.min_by(F.struct("title", "artist_id", "artist_name", "year"), "track_id")
    described = tracks.groupBy("song_id").agg(
        F.count_distinct("track_id").alias("tracks"), first.alias("first"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("genres"),
        *(F.bool_or(name).alias(name) for name in features))
    listened = plays.groupBy("song_id").agg(F.count("*").alias("listeners"), F.sum("plays").cast("long").alias("plays"))
    songs = described.join(listened, "song_id", "full").join(blocked.select("song_id", F.lit(True).alias("blocked")), "song_id", "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    known = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    return songs.select("song_id", number("tracks"), "first.title", "first.artist_id", "first.artist_name", "first.year",
                        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"), *map(known, features),
                        number("listeners"), number("plays"), known("blocked"))
