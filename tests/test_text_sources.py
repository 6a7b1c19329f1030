"""Delimited text inputs written by Spark read back equal to the tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from encore.operators import features, relational
from encore.sources import attributes, files
from encore.sources.tables import (MOM_FEATURES, read_csv_inferred, read_delimited_genres,
                                   read_delimited_triplets, read_table)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gzip_triplets_and_genres_round_trip(spark, sf001):
    folder = tempfile.mkdtemp(prefix="encore-text-")
    plays = read_table(spark, sf001, "play_counts")
    plays.write.csv(f"{folder}/triplets", sep="\t", compression="gzip", nullValue="")
    back = read_delimited_triplets(spark, f"{folder}/triplets")
    assert _same(back.where("song_id IS NOT NULL"), plays.where("song_id IS NOT NULL"))
    genres = read_table(spark, sf001, "track_genres")
    genres.write.csv(f"{folder}/genres", sep="\t", ignoreTrailingWhiteSpace=False, ignoreLeadingWhiteSpace=False)
    got = read_delimited_genres(spark, f"{folder}/genres")
    assert _same(got, genres)
    assert got.where("genre = 'Musical '").count() == genres.where("genre = 'Musical '").count()
    counts = files.line_counts(spark, [f"{folder}/genres"]).agg(F.sum("lines")).first()[0]
    assert counts == genres.count()


def test_header_csv_and_sidecar_typed_features(spark, sf001):
    folder = tempfile.mkdtemp(prefix="encore-text-")
    md = read_table(spark, sf001, "song_metadata").select("track_id", "year", "duration")
    md.write.csv(f"{folder}/metadata", header=True)
    back = read_csv_inferred(spark, f"{folder}/metadata")
    assert dict(back.dtypes) == {"track_id": "string", "year": "int", "duration": "double"}
    mom = read_table(spark, sf001, "mom_features").where("mom_sd_1 IS NOT NULL")
    mom.write.csv(f"{folder}/mom")
    lines = [r["attr_line"] for r in read_table(spark, sf001, "feature_attributes")
             .where("set_name = 'methods-of-moments'").orderBy("position").collect()]
    typed = attributes.read_delimited_features(spark, f"{folder}/mom", lines)
    assert [t for _, t in typed.dtypes] == ["double"] * 10 + ["string"]
    assert typed.count() == mom.count()
    spark.createDataFrame([(ln,) for ln in lines], "value string").coalesce(1).write.text(f"{folder}/attrs")
    from_file = attributes.read_features(spark, f"{folder}/mom", f"{folder}/attrs")
    assert from_file.columns == typed.columns and from_file.count() == typed.count()
    with pytest.raises(attributes.InvalidFeatureSet):
        attributes.read_delimited_features(spark, f"{folder}/mom", ["a,real", "b,integer"])


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "x", 2.0), (2, "y", 3.0)], "a int, b string, c double")
    assert relational.project(df, exclude=["b"], aliases={"c": "value"}).columns == ["a", "value"]
    assert relational.rename_features(df).columns == ["feature_0000", "feature_0001", "track_id"]
    assert relational.filter_rows(df, "a > 1").count() == 1
    assert relational.filter_rows(df, F.col("b") == "x").count() == 1
    assert relational.union_all(df, df, df).count() == 6
    assert relational.holdout(df, df.where("a = 1"), ["a"]).collect()[0]["a"] == 2
    labels = spark.createDataFrame([("0",), ("1",), ("x",)], "s string")
    assert [r[0] for r in labels.select(relational.cast_label("s")).collect()] == [0, 1, None]


def test_feature_pipeline_agrees_with_expressions(spark, sf001):
    from pyspark.ml.functions import vector_to_array
    from encore.plans import queries
    rows = queries.labelled_features(spark, sf001).where(~features.has_nulls(MOM_FEATURES))
    model = features.feature_pipeline(rows, MOM_FEATURES)
    out = model.transform(rows).select("track_id", "genre", "genre_index",
                                       vector_to_array("normalized_vec").alias("v"),
                                       features.l1_normalized(MOM_FEATURES).alias("w"))
    for r in out.collect():
        assert r["v"] == pytest.approx(r["w"], rel=1e-12, abs=1e-15)
    ours = {r["genre"]: r["genre_index"] for r in features.index_labels(rows).collect()}
    theirs = {r["genre"]: int(r["genre_index"]) for r in out.select("genre", "genre_index").distinct().collect()}
    assert ours == theirs
