"""The cleaning job: valid, de-duplicated listening triplets without the plays
of wrongly matched songs, and genre labels without wrongly matched tracks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.operators import cleaning
from encore.operators.joins import BROADCAST_ROW_LIMIT
from encore.sources import match_log
from encore.sources.tables import read_table


@dataclass
class CleaningPlan:
    """Lazy DataFrames of every cleaning stage."""

    raw_plays: DataFrame
    raw_rows: int
    valid_pairs: DataFrame
    quarantine: DataFrame
    mismatches: DataFrame
    accepted: DataFrame
    unaccepted: DataFrame
    blocked: DataFrame
    clean_plays: DataFrame
    raw_genres: DataFrame
    clean_genres: DataFrame
    reports_small: bool


def plan(spark: SparkSession, data_dir: str) -> CleaningPlan:
    raw = read_table(spark, data_dir, "play_counts")
    log = read_table(spark, data_dir, "match_log")
    genres = read_table(spark, data_dir, "track_genres")
    rows = raw.count()  # from the footers of the files
    valid, quarantine = cleaning.ingest_triplets(raw, rows)
    mismatches = match_log.parse_mismatches(log)
    accepted = match_log.parse_accepted(log)
    # Every key table below comes from the report lines, so the line count
    # bounds all of them: one cheap count decides every broadcast.
    small = log.count() <= BROADCAST_ROW_LIMIT
    unaccepted = cleaning.unaccepted_mismatches(mismatches, accepted, small)
    blocked = cleaning.blocked_songs(unaccepted)
    clean_plays = cleaning.ingest_triplets(cleaning.remove_blocked_songs(raw, blocked, small), rows)[0]
    clean_genres = cleaning.clean_genres(genres, unaccepted, small)
    return CleaningPlan(raw, rows, valid, quarantine, mismatches, accepted, unaccepted, blocked,
                        clean_plays, genres, clean_genres, small)


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels without wrongly matched tracks; reads the reports and the labels only."""
    log = read_table(spark, data_dir, "match_log")
    small = log.count() <= BROADCAST_ROW_LIMIT
    unaccepted = cleaning.unaccepted_mismatches(match_log.parse_mismatches(log), match_log.parse_accepted(log), small)
    return cleaning.clean_genres(read_table(spark, data_dir, "track_genres"), unaccepted, small)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing an earlier run, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Run the whole cleaning job and write every stage below ``out_dir``.

    The small report tables are written first.  The interactions are read once
    for the quarantine and once for the clean table: blocked songs leave before
    the de-duplication, so their plays are never shuffled.
    """
    p = plan(spark, data_dir)
    out = {}
    out["mismatch_records"] = write_table(p.mismatches, f"{out_dir}/mismatch_records")
    out["accepted_records"] = write_table(p.accepted, f"{out_dir}/accepted_records")
    out["unaccepted_mismatches"] = write_table(
        cleaning.unaccepted_mismatches(out["mismatch_records"], out["accepted_records"]),
        f"{out_dir}/unaccepted_mismatches")
    blocked = cleaning.blocked_songs(out["unaccepted_mismatches"])
    out["play_quarantine"] = write_table(p.quarantine, f"{out_dir}/play_quarantine")
    allowed = cleaning.remove_blocked_songs(p.raw_plays, blocked, p.reports_small)
    out["clean_play_counts"] = write_table(cleaning.ingest_triplets(allowed, p.raw_rows)[0], f"{out_dir}/clean_play_counts")
    out["clean_track_genres"] = write_table(
        cleaning.clean_genres(p.raw_genres, out["unaccepted_mismatches"]), f"{out_dir}/clean_track_genres")
    return out
