"""Parser for the song-to-track mismatch reports.

A record line looks like::

    ERROR: <SONG_ID TRACK_ID> SONG ARTIST  -  SONG TITLE  !=  TRACK ARTIST  -  TRACK TITLE

The automatic report starts records with ``ERROR: ``; the list of manually
accepted matches is a diff listing whose records start ``< ERROR: ``, so every
position moves right by two.  Other lines (diff markers, ``> ERROR: `` lines,
blank lines) are skipped.  The parse is a set of column expressions over the
report lines, so it runs in parallel on any number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Record prefix of each report, as it appears at the start of a line.
RECORD_PREFIX = {"mismatches": "ERROR: ", "accepted": "< ERROR: "}

NAME_SEPARATOR = "  !=  "
PART_SEPARATOR = "  -  "

RECORD_COLUMNS = ["line_id", "song_id", "track_id", "song_artist", "song_title",
                  "track_artist", "track_title", "well_formed"]


def without_line_end(col):
    """Remove one trailing carriage return."""
    return F.regexp_replace(col, r"\r\z", "")


def is_record(line_col, source: str):
    return F.startswith(line_col, F.lit(RECORD_PREFIX[source]))


def parse_report(log: DataFrame, source: str) -> DataFrame:
    """Parse the record lines of one report of ``match_log``.

    Returns one row per record keyed by ``line_id``.  Names are split on the two
    separators; a record whose names part does not split into exactly two
    (artist, title) pairs keeps its ids, gets NULL names and ``well_formed``
    false, so malformed records are flagged rather than dropped.
    """
    shift = len(RECORD_PREFIX[source]) - len(RECORD_PREFIX["mismatches"])
    line = without_line_end(F.col("line"))
    records = (log.where(F.col("source") == source)
               .select("line_id", line.alias("line"))
               .where(is_record(F.col("line"), source)))
    sides = F.split(F.substring(F.col("line"), 48 + shift, 1 << 30), NAME_SEPARATOR, -1)
    song = F.split(F.get(sides, 0), PART_SEPARATOR, -1)
    track = F.split(F.get(sides, 1), PART_SEPARATOR, -1)
    ok = (F.size(sides) == 2) & (F.size(song) == 2) & (F.size(track) == 2)
    parsed = records.select(
        "line_id",
        F.substring("line", 9 + shift, 18).alias("song_id"),
        F.substring("line", 28 + shift, 18).alias("track_id"),
        ok.alias("well_formed"),
        song.alias("_song"), track.alias("_track"),
    )
    name = lambda arr, i: F.when(F.col("well_formed"), F.get(F.col(arr), i))
    return parsed.select(
        "line_id", "song_id", "track_id",
        name("_song", 0).alias("song_artist"), name("_song", 1).alias("song_title"),
        name("_track", 0).alias("track_artist"), name("_track", 1).alias("track_title"),
        "well_formed",
    )


def parse_mismatches(log: DataFrame) -> DataFrame:
    return parse_report(log, "mismatches")


def parse_accepted(log: DataFrame) -> DataFrame:
    return parse_report(log, "accepted")


def report_line_counts(log: DataFrame) -> DataFrame:
    """Lines, record lines and skipped lines of each report."""
    line = without_line_end(F.col("line"))
    record = F.when(F.col("source") == "mismatches", F.startswith(line, F.lit(RECORD_PREFIX["mismatches"]))) \
              .when(F.col("source") == "accepted", F.startswith(line, F.lit(RECORD_PREFIX["accepted"]))) \
              .otherwise(F.lit(False))
    counts = log.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(record).alias("records"),
    )
    return counts.select("source", "lines", "records", (F.col("lines") - F.col("records")).alias("skipped"))
