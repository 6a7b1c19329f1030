"""Typed readers for the project's tables.

Each table is read with a fixed schema, so a scan never infers types and only the
columns a query uses are read (Parquet column pruning).  ``data_dir`` holds one
``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAY_COUNTS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("plays", T.IntegerType()),
])

PLAY_UPDATES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("plays", T.IntegerType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

SONG_METADATA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("song_hotness", T.DoubleType()),
    T.StructField("artist_familiarity", T.DoubleType()),
])

MATCH_LOG = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

TRACK_GENRES = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("genre", T.StringType()),
])

FEATURE_ATTRIBUTES = T.StructType([
    T.StructField("set_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("attr_line", T.StringType()),
])

# The two audio feature sets and the tables that hold them.
FEATURE_SET_TABLES = {
    "methods-of-moments": "mom_features",
    "timbre-summary": "timbre_features",
}

MOM_FEATURES = [f"mom_sd_{i}" for i in range(1, 6)] + [f"mom_avg_{i}" for i in range(1, 6)]
TIMBRE_FEATURES = [f"tim_mean_{i:02d}" for i in range(1, 9)] + [f"tim_var_{i:02d}" for i in range(1, 9)]

SCHEMAS = {
    "play_counts": PLAY_COUNTS,
    "play_updates": PLAY_UPDATES,
    "song_metadata": SONG_METADATA,
    "match_log": MATCH_LOG,
    "track_genres": TRACK_GENRES,
    "feature_attributes": FEATURE_ATTRIBUTES,
    "mom_features": T.StructType(
        [T.StructField(c, T.DoubleType()) for c in MOM_FEATURES] + [T.StructField("track_ref", T.StringType())]),
    "timbre_features": T.StructType(
        [T.StructField("track_ref", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in TIMBRE_FEATURES]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_counts")


def read_delimited_triplets(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Headerless delimited listening triplets (any compression Spark detects)."""
    return spark.read.csv(path, schema=PLAY_COUNTS, sep=sep, header=False, mode="PERMISSIVE")


def read_delimited_genres(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Headerless (track, genre) label lines; labels are kept untrimmed."""
    return spark.read.csv(path, schema=TRACK_GENRES, sep=sep, header=False,
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Delimited text with a header line, types inferred from the data (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True)
