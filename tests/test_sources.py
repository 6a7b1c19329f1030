"""Feature-set validation, file listings and plan shapes."""

import os
import shutil
import tempfile

import pytest

from encore.plans import queries
from encore.sources import attributes


def test_valid_sets_load_with_declared_schema(spark, sf001):
    df = attributes.load_feature_set(spark, sf001, "methods-of-moments")
    assert [f.dataType.simpleString() for f in df.schema.fields][:10] == ["double"] * 10
    checks = queries.validate_feature_sets(spark, sf001).collect()
    assert all(r["matches"] for r in checks)


def test_a_mismatching_set_is_refused(spark, sf001):
    # A copy of the tables whose attribute lines disagree with the feature table.
    folder = tempfile.mkdtemp(prefix="encore-attrs-")
    for name in ("mom_features", "timbre_features"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    attrs = spark.read.parquet(os.path.join(sf001, "feature_attributes.parquet"))
    from pyspark.sql import functions as F
    broken = attrs.withColumn("attr_line", F.when(F.col("position") == 2, F.lit("Other_Name,real"))
                              .otherwise(F.col("attr_line")))
    broken.coalesce(1).write.parquet(os.path.join(folder, "feature_attributes.parquet"))
    with pytest.raises(attributes.InvalidFeatureSet):
        attributes.load_feature_set(spark, folder, "methods-of-moments")


@pytest.mark.parametrize("name", ["user_counts", "clean_play_counts", "encode_ids", "popularity_recommendations",
                                  "label_track_features"])
def test_plans_run_without_python_workers(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = queries.user_activity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:string,song_id:string,plays:int>" in plan
