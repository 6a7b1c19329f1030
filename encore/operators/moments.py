"""How far features of one group lie from those of all other groups.

Each group is summed up once as its size, mean and sum of squared differences from the mean.  Such moments
can be merged, so those of "all others" come from the other groups' and not by subtracting from a total, which
would lose the digits that matter where a feature hardly changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _merged(a, b):
    """Moments of two disjoint sets of values together."""
    n = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    return F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / F.greatest(n, F.lit(1))).alias("mean"),
                    (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / F.greatest(n, F.lit(1))).alias("squares"))


def separation(rows: DataFrame, group: str, values: str, names: list[str]) -> DataFrame:
    """One row per group and feature: its moments, those of all other groups, and the distance between the means.

    ``values`` is an array with one number for each of ``names``.  ``separation`` is the difference of the means by the
    root of the mean variance, null where a spread is unknown or both are 0.
    """
    measures = [f for i in range(len(names)) for f in (
        F.avg(F.col(values)[i]).alias(f"mean_{i}"), F.var_pop(F.col(values)[i]).alias(f"variance_{i}"))]
    each = rows.groupBy(group).agg(F.count("*").alias("n"), *measures).select(group, F.inline(F.array(*[
        F.struct(F.lit(i).alias("at"), F.struct("n", F.col(f"mean_{i}").alias("mean"), (F.col(f"variance_{i}") * F.col("n")).alias("squares")).alias("own"))
        for i in range(len(names))])))
    # One entry per group for each feature.
    lists = each.groupBy("at").agg(F.collect_list(F.struct(group, "own")).alias("groups"))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    one = lists.select("at", "groups", F.explode("groups").alias("one")).select(
        "at", F.col("one")[group].alias(group), F.col("one.own").alias("own"),
        F.aggregate(F.filter("groups", lambda g: ~g[group].eqNullSafe(F.col("one")[group])), nothing,
                    lambda total, g: _merged(total, g["own"])).alias("other"))
    deviation = lambda m: F.when(F.col(f"{m}.n") > 1, F.sqrt(F.col(f"{m}.squares") / (F.col(f"{m}.n") - 1)))
    spread = F.sqrt((F.col("stddev") * F.col("stddev") + F.col("other_stddev") * F.col("other_stddev")) / 2)
    return one.select(
        group, F.get(F.array(*map(F.lit, names)), F.col("at")).alias("feature"), F.col("own.n").alias("n"), F.col("own.mean").alias("mean"),
        deviation("own").alias("stddev"), F.col("other.n").alias("other_n"), F.when(F.col("other.n") > 0, F.col("other.mean")).alias("other_mean"),
        deviation("other").alias("other_stddev")).withColumn("separation", (F.col("mean") - F.col("other_mean")) / F.nullif(spread, F.lit(0.0)))
