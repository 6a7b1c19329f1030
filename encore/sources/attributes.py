"""Schemas of the audio feature sets, built from their attribute lines.

Each feature set comes with ``name,type`` lines, one per column in column
order.  The lines are checked against the columns of the feature table, and a
set whose lines do not match its table is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.tables import FEATURE_SET_TABLES, read_table, table_path

# Type tokens (compared trimmed and ignoring case) and the Spark type they mean.
TYPE_TOKENS = {"numeric": "double", "real": "double", "string": "string"}


def raw_type_token(line: Column) -> Column:
    """Text after the first comma, untrimmed."""
    return F.get(F.split(line, ",", 2), 1)


def attribute_name(line: Column) -> Column:
    return F.trim(F.get(F.split(line, ",", 2), 0))


def declared_type(token: Column) -> Column:
    t = F.lower(F.trim(token))
    expr = F.lit(None).cast("string")
    for name, spark_type in TYPE_TOKENS.items():
        expr = F.when(t == name, F.lit(spark_type)).otherwise(expr)
    return expr


def parse_attributes(attributes: DataFrame) -> DataFrame:
    """(set_name, position, attr_name, declared_type) per attribute line."""
    line = F.col("attr_line")
    return attributes.select(
        "set_name", "position", attribute_name(line).alias("attr_name"),
        declared_type(raw_type_token(line)).alias("declared_type"))


def column_list(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """(set_name, position, table_column, table_type) from the schema of each set's table."""
    rows = [(set_name, i, field.name, field.dataType.simpleString())
            for set_name, schema in schemas.items() for i, field in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(rows, "set_name string, position int, table_column string, table_type string")


def match_lines(attributes: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per attribute line with the matching table column and a verdict."""
    joined = parse_attributes(attributes).join(columns, ["set_name", "position"], "left")
    matches = F.coalesce(
        (F.lower(F.col("attr_name")) == F.lower(F.col("table_column")))
        & (F.col("declared_type") == F.col("table_type")), F.lit(False))
    return joined.select("set_name", "position", "attr_name", "declared_type", "table_column", "table_type",
                         matches.alias("matches"))


def validate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``match_lines`` for the stored feature tables, of which only the schemas are read."""
    schemas = {name: spark.read.parquet(table_path(data_dir, table)).schema for name, table in FEATURE_SET_TABLES.items()}
    return match_lines(read_table(spark, data_dir, "feature_attributes"), column_list(spark, schemas))


class InvalidFeatureSet(ValueError):
    """A feature table does not match its attribute lines."""


def checked_schema(checks: DataFrame, set_name: str, columns: int) -> T.StructType:
    """The schema that attribute lines declare, in the order of their table of ``columns`` columns; a mismatch is refused."""
    lines = checks.where(F.col("set_name") == set_name).orderBy("position").collect()
    if not lines:
        raise InvalidFeatureSet(f"no attribute lines for feature set {set_name!r}")
    bad = [r["position"] for r in lines if not r["matches"]]
    if bad or columns != len(lines):
        raise InvalidFeatureSet(f"feature set {set_name!r} does not match its attribute lines: {bad} (table has {columns} columns)")
    kinds = {"double": T.DoubleType(), "string": T.StringType()}
    return T.StructType([T.StructField(r["table_column"], kinds[r["declared_type"]]) for r in lines])


def feature_schema(spark: SparkSession, data_dir: str, set_name: str) -> T.StructType:
    """The schema the attribute lines declare, after checking it against the table."""
    columns = len(spark.read.parquet(table_path(data_dir, FEATURE_SET_TABLES[set_name])).columns)
    return checked_schema(validate_sets(spark, data_dir), set_name, columns)


def load_feature_set(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read a feature table with the schema its attribute lines declare; refuse a mismatch."""
    schema = feature_schema(spark, data_dir, set_name)
    return spark.read.schema(schema).parquet(table_path(data_dir, FEATURE_SET_TABLES[set_name]))


def read_delimited_features(spark: SparkSession, path: str, attribute_lines: list[str], sep: str = ",") -> DataFrame:
    """Headerless delimited feature rows typed by their ``name,type`` attribute lines.

    The attribute lines are the (small) column list of the set, in column
    order; unknown type tokens are refused.
    """
    fields = []
    kinds = {"double": T.DoubleType(), "string": T.StringType()}
    for line in attribute_lines:
        name, _, token = line.partition(",")
        kind = TYPE_TOKENS.get(token.strip().lower())
        if kind is None:
            raise InvalidFeatureSet(f"unknown type token {token!r} for column {name.strip()!r}")
        fields.append(T.StructField(name.strip(), kinds[kind]))
    return spark.read.csv(path, schema=T.StructType(fields), sep=sep, header=False)


def load_feature_sets(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Every named feature set, validated and read lazily."""
    return {name: load_feature_set(spark, data_dir, name) for name in (names or list(FEATURE_SET_TABLES))}


def read_features(spark: SparkSession, path: str, attributes_path: str, sep: str = ",") -> DataFrame:
    """Headerless delimited feature rows typed by a ``name,type`` sidecar text file.

    The sidecar is read whole (its line order is the column order) and is
    small: one line per column.
    """
    text = spark.read.text(attributes_path, wholetext=True).first()["value"]
    lines = [ln.rstrip("\r") for ln in text.split("\n") if ln.strip()]
    return read_delimited_features(spark, path, lines, sep)
