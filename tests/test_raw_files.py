"""Text files give back the tables they were written from, and jobs on them the same results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.__main__ import main
from encore.plans import queries, raw_files
from encore.session import fresh_dir
from encore.sources.delimited import LAYOUTS, Layout, read_delimited, read_reports, write_delimited, write_reports
from encore.sources.tables import SCHEMAS, read_table

# Made-up text that collides with everything the format uses.
PARTS = ['"', '""', ",", "\t", "\n", "\r", "\r\n", " ", "\\", "a", "é", "漢", "#", "NULL", "\\N", "'", "\x85", " ", "\xa0", "﻿", "\x00b"]


@pytest.mark.parametrize("layout", [Layout(), Layout(header=True), Layout(sep="\t", compression="none")])
def test_awkward_values_survive(spark, layout):
    draw = random.Random(4)
    text = lambda: None if draw.random() < 0.1 else "".join(draw.choices(PARTS, k=draw.randint(0, 4)))
    numbers = [None, 1.5, float("nan"), float("inf"), float("-inf"), -0.0, 1e-320, 0.1 + 0.2]
    rows = [(text(), text(), draw.choice(numbers), draw.choice([None, -5])) for _ in range(5000)] + [(None,) * 4, ("", "", None, None)] * 3
    table = spark.createDataFrame(rows, "a string, b string, c double, d int")
    path = fresh_dir(spark, "awkward")
    write_delimited(table, path, layout)
    back = read_delimited(spark, path, table.schema, layout)
    assert back.dtypes == table.dtypes
    assert Counter(map(repr, map(tuple, back.collect()))) == Counter(map(repr, rows))


def test_only_a_line_feed_ends_a_report_line(spark):
    lines = [("mismatches", 1, "first\r"), ("mismatches", 2, ""), ("mismatches", 3, "two\nlines"), ("accepted", 1, " \x85  \t")]
    path = fresh_dir(spark, "reports")
    write_reports(spark.createDataFrame(lines, "source string, line_no int, line string"), path)
    back = read_reports(spark, path).collect()
    assert len({row["line_id"] for row in back}) == 5
    assert sorted((row["source"], row["line"]) for row in back) == [
        ("accepted", " \x85  \t"), ("mismatches", ""), ("mismatches", "first\r"), ("mismatches", "lines"), ("mismatches", "two")]


def written(spark, data_dir):
    folder = fresh_dir(spark, "raw")
    for table, layout in LAYOUTS.items():
        write_delimited(read_table(spark, data_dir, table), f"{folder}/{table}", layout)
    write_reports(read_table(spark, data_dir, "match_log"), f"{folder}/match_log")
    return folder


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_jobs_on_text_equal_jobs_on_tables(spark, odd):
    folder, out = written(spark, odd), fresh_dir(spark, "out")
    main(["raw", "--data", folder, "--attributes", f"{odd}/feature_attributes.parquet", "--out", out, "--shuffle-partitions", "8"])
    for table in LAYOUTS:
        assert same(read_table(spark, f"{out}/tables", table), read_table(spark, odd, table))
    for name in ("clean_play_counts", "clean_track_genres"):
        assert same(spark.read.parquet(f"{out}/cleaning/{name}"), getattr(queries, name)(spark, odd))
    assert same(queries.label_track_features(spark, f"{out}/tables"), queries.label_track_features(spark, odd))
    audit = {(r["dataset"], r["column_name"]): r for r in spark.read.parquet(f"{out}/audit").collect()}
    plays = read_table(spark, odd, "play_counts")
    assert audit["play_counts", "plays"]["null_count"] == plays.where("plays IS NULL").count()
    assert len(audit) == sum(len(SCHEMAS[t]) for t in LAYOUTS) + 2 + 3 + 2


def test_a_feature_set_unlike_its_attribute_lines_is_refused(spark, sf0001):
    lines = read_table(spark, sf0001, "feature_attributes")
    wrong = lines.withColumn("attr_line", F.when((F.col("set_name") == "timbre-summary") & (F.col("position") == 3), "Tim_Mean_02,integer")
                             .otherwise(F.col("attr_line")))
    tables = raw_files.load(spark, written(spark, sf0001), wrong, fresh_dir(spark, "tables"))
    assert "timbre_features" not in tables and tables["mom_features"].count() == read_table(spark, sf0001, "mom_features").count()
