"""Delimited text and report files that give every value back unchanged.

Quotes, separators, line breaks, padding, carriage returns and doubles of any kind survive, and a
null differs from empty text: null is written as nothing, empty text as two quotes.
A record may span lines, so each file is read by one task: large tables need many files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """How a table is written as text."""

    sep: str = ","
    header: bool = False
    compression: str = "gzip"


LAYOUTS = {
    "play_counts": Layout(sep="\t"),
    "track_genres": Layout(sep="\t", compression="none"),
    "song_metadata": Layout(header=True),
    "mom_features": Layout(),
    "timbre_features": Layout(),
}

# A quote within a value is doubled; only a line feed ends a record.
_OPTIONS = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# What the reader puts in place of two quotes, since it takes empty text for null.
_EMPTY = "\x00empty text\x00"


def write_delimited(table: DataFrame, path: str, layout: Layout) -> None:
    table.write.csv(path, sep=layout.sep, header=layout.header, compression=layout.compression, **_OPTIONS)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, layout: Layout) -> DataFrame:
    """Text files as a table with the columns of ``schema``, in the order in which they are written."""
    raw = spark.read.csv(path, schema=schema, sep=layout.sep, header=layout.header, multiLine=True, maxCharsPerColumn=-1,
                         emptyValue=_EMPTY, **_OPTIONS)
    text = lambda name: F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name)).alias(name)
    return raw.select(*[text(f.name) if isinstance(f.dataType, T.StringType) else f.name for f in schema])


def write_reports(log: DataFrame, path: str) -> None:
    """One text file for each ``source`` of ``log``, with its lines in order."""
    ordered = log.select("source", "line_no", "line").repartition("source").sortWithinPartitions("source", "line_no")
    ordered.select("source", "line").write.partitionBy("source").text(path, lineSep="\n")


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the report files below ``path``: ``line_id``, ``source`` and ``line``.

    Only a line feed ends a line.  Ids are unique, but say nothing about the order of lines.
    """
    lines = spark.read.schema("value string, source string").text(path, lineSep="\n")
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "source", F.col("value").alias("line"))
