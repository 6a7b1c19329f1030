"""Line counts of the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_counts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines per file of text files (decompressed; an unterminated last line counts)."""
    lines = spark.read.text(paths)
    return lines.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("lines"))
