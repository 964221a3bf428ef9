"""Delimited text inputs: headed CSV files with cleaned column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoharmony.functions.text import clean_names


def scan_csv(
    spark: SparkSession,
    path: str,
    encoding: str | None = None,
    infer_schema: bool = False,
    null_value: str | None = "NA",
    schema: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV files (a file, folder or glob) and turn headers into unique snake_case names.

    Columns are read as text unless ``infer_schema`` or ``schema`` is given,
    so measures holding missing-value codes survive. ``encoding`` decodes,
    for example, Latin-1 registers while scanning. Files are split and read
    in parallel by Spark, unless ``multi_line`` says that quoted fields may
    hold line breaks; then each file is read by one task.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    if encoding:
        reader = reader.option("encoding", encoding)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    df = reader.csv(path)
    return df.toDF(*clean_names(df.columns))
