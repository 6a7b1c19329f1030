"""Predicted genres, charts and separation against known answers."""

import os

import numpy as np
import pytest

from encore.operators import moments
from encore.plans import queries


def test_separation_of_nearly_constant_features(spark):
    """Values that differ only in their last digits keep their spread."""
    draw = np.random.default_rng(1)
    rows = [(f"g{i % 5 if i < 999 else 'single'}", [1e9 + draw.normal() * 1e-3 * (i % 5), float(i % 5), 1.0]) for i in range(1000)]
    got = moments.separation(spark.createDataFrame(rows, "genre string, v array<double>").repartition(7), "genre", "v", ["x", "y", "z"]).collect()
    assert len(got) == 6 * 3
    for row in got:
        values = np.array([v["xyz".index(row["feature"])] for g, v in rows if g == row["genre"]], np.longdouble)
        others = np.array([v["xyz".index(row["feature"])] for g, v in rows if g != row["genre"]], np.longdouble)
        assert (row["n"], row["other_n"]) == (len(values), len(others))
        assert row["other_mean"] == pytest.approx(float(others.mean()), rel=1e-12)
        assert row["other_stddev"] == pytest.approx(float(others.std(ddof=1)), rel=1e-4)
        if len(values) == 1:
            assert row["stddev"] is None and row["separation"] is None
        else:
            assert row["stddev"] == pytest.approx(float(values.std(ddof=1)), rel=1e-4, abs=1e-9)
        if row["feature"] == "z":
            assert row["separation"] is None
