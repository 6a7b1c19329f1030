"""Starts from raw files: delimited text tables and the text files of the match reports.

The raw folder holds one folder of text files for each table in ``delimited.LAYOUTS``, and
``match_log`` with one folder ``source=NAME`` for each report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import cleaning
from encore.sources import attributes as attrs
from encore.sources.delimited import LAYOUTS, read_delimited, read_reports
from encore.sources.match_log import RECORD_PREFIX
from encore.sources.tables import FEATURE_SET_TABLES, SCHEMAS, table_path


def load(spark: SparkSession, raw_dir: str, attributes: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the raw files as the tables that all jobs read, and return these by name.

    Feature files have no header: their attribute lines name and type the columns.  A
    feature set that doesn't match its lines is refused and has no table.
    """
    schemas = {table: SCHEMAS[table] for table in LAYOUTS}
    checks = attrs.match_lines(attributes, attrs.column_list(spark, {name: schemas[t] for name, t in FEATURE_SET_TABLES.items()}))
    for set_name, table in FEATURE_SET_TABLES.items():
        try:
            schemas[table] = attrs.checked_schema(checks, set_name, len(schemas[table]))
        except attrs.InvalidFeatureSet:
            del schemas[table]
    write = lambda df, name: cleaning.write_table(df, table_path(out_dir, name))
    tables = {table: write(read_delimited(spark, f"{raw_dir}/{table}", schema, LAYOUTS[table]), table) for table, schema in schemas.items()}
    tables["match_log"] = write(read_reports(spark, f"{raw_dir}/match_log"), "match_log")
    write(attributes, "feature_attributes")
    return tables


def audit_columns(dataset: str, table: DataFrame) -> DataFrame:
    """Rows, nulls and distinct values of every column, in one aggregation."""
    measures = [F.count("*").alias("rows")]
    for i, name in enumerate(table.columns):
        measures += [F.count(table[name]).alias(f"filled_{i}"), F.count_distinct(table[name]).alias(f"distinct_{i}")]
    columns = [F.struct(F.lit(dataset).alias("dataset"), F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                        F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled_{i}")).alias("null_count"),
                        F.col(f"distinct_{i}").alias("distinct_count")) for i, f in enumerate(table.schema)]
    return table.agg(*measures).select(F.inline(F.array(*columns)))


def run(spark: SparkSession, raw_dir: str, attributes: DataFrame, out_dir: str) -> DataFrame:
    """Load the raw files, clean listening and labels, and audit every column.

    ``out_dir`` receives the loaded ``tables``, which all other jobs accept as their data
    folder, the results of the cleaning job in ``cleaning``, and the ``audit`` that is returned.
    """
    tables = load(spark, raw_dir, attributes, f"{out_dir}/tables")
    log = tables.pop("match_log")
    tables |= {report: log.where(F.col("source") == report).select("line") for report in RECORD_PREFIX}
    cleaned = cleaning.run(spark, f"{out_dir}/tables", f"{out_dir}/cleaning")
    tables |= {name: cleaned[name] for name in ("clean_play_counts", "clean_track_genres")}
    audits = [audit_columns(dataset, table) for dataset, table in tables.items()]
    return cleaning.write_table(reduce(DataFrame.unionByName, audits), f"{out_dir}/audit")
