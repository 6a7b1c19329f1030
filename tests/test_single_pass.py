"""Jobs read and de-duplicate the listening triplets once."""

import pytest

from encore.operators import profiling
from encore.plans import queries, recommender
from encore.plans import cleaning as cleaning_job
from encore.session import durable


@pytest.mark.parametrize("name", ["prune_interactions", "filter_active_users", "user_activity_histogram", "song_popularity_histogram"])
def test_triplets_are_scanned_once(spark, sf0001, monkeypatch, name):
    """All later steps read what the first one kept, so no plan but the first scans the table."""
    scans = []
    plan = cleaning_job.plan

    def watched(session, data_dir):
        found = plan(session, data_dir)
        rows = found.clean_plays
        counted = session.sparkContext.accumulator(0)
        scans.append((counted, found.clean_plays.count()))

        def passed(batches):
            for batch in batches:
                counted.add(batch.num_rows)
                yield batch

        found.clean_plays = rows.mapInArrow(passed, rows.schema)
        return found

    monkeypatch.setattr(cleaning_job, "plan", watched)
    getattr(queries, name)(spark, sf0001).collect()
    assert scans and all(counted.value == rows for counted, rows in scans)


def test_repaired_split_is_written_by_part(spark, sf0001):
    repaired = queries.repair_cold_start(spark, sf0001)
    assert {row["split"] for row in repaired.select("split").distinct().collect()} <= {"train", "test"}
    assert repaired.columns == recommender.inputs(spark, sf0001).repaired.columns


def planned(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name, times", [("user_counts", 1), ("user_genre_profile", 1), ("interaction_profile", 2), ("activity_quantiles", 2), ("cleaning_audit", 1)])
def test_plays_are_dealt_by_listener_once(spark, sf0001, name, times):
    """Nothing is aggregated by pair before the shuffle, and no later step deals the plays by listener again.

    Profiles read the same shuffle for listeners and for songs.
    """
    plan = planned(getattr(queries, name)(spark, sf0001))
    before = plan.split("Exchange hashpartitioning(user_id")[1:]
    assert len(before) == times
    assert "keys=[user_id" not in before[-1]


def test_stages_are_counted_without_copies_of_their_rows(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), (None, None)], "user_id string, song_id string")
    counts = profiling.distinct_counts(rows, "all")
    assert "Expand" not in planned(counts)
    assert [tuple(row) for row in counts.collect()] == [("all", 4, 2, 2)]
    assert [tuple(row) for row in profiling.distinct_counts(rows.limit(0), "none").collect()] == [("none", 0, 0, 0)]


def test_rows_are_computed_once_without_a_cache(spark):
    computed = spark.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100).repartition(4, "id").mapInArrow(passed, "id long")
    kept = durable(rows, cached=False)
    assert computed.value == 100
    assert sorted(r["id"] for r in kept.collect()) == list(range(100)) and computed.value == 100
