"""Small relational helpers: projections, renames, filters, unions, hold-outs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: list[str] | None = None, exclude: list[str] | None = None,
            aliases: dict[str, str] | None = None) -> DataFrame:
    """Select ``keep`` (default: all) minus ``exclude``, renaming per ``aliases``, in one projection."""
    cols = keep if keep is not None else df.columns
    cols = [c for c in cols if c not in set(exclude or [])]
    aliases = aliases or {}
    return df.select(*[F.col(c).alias(aliases.get(c, c)) for c in cols])


def rename_features(df: DataFrame, id_name: str = "track_id") -> DataFrame:
    """Name columns feature_0000, feature_0001, ... by position, and the last one ``id_name``."""
    n = len(df.columns) - 1
    return df.toDF(*[f"feature_{i:04d}" for i in range(n)], id_name)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows meeting a Column predicate or a SQL condition text."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def holdout(df: DataFrame, taken: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose (single or composite) key is absent from ``taken``."""
    return df.join(taken.select(*keys).distinct(), keys, "left_anti").select(*df.columns)


def cast_label(col: Column | str) -> Column:
    """A "0"/"1" text label as an integer; other text becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def sort_predictions(df: DataFrame, user: str = "user_id", item: str = "song_id",
                     score: str = "prediction") -> DataFrame:
    """Total order of scored pairs: user and item ascending, score descending."""
    return df.orderBy(F.asc(user), F.asc(item), F.desc(score))
