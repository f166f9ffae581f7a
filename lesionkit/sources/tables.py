"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``.
Readers always pass the declared schema, so scans never infer types and the
same schema drives the streaming readers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lesionkit.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder`` with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def normalise_header(name: str) -> str:
    """A sheet header as a column name: stripped, lower-cased, spaces as '_'."""
    return "_".join(name.strip().lower().split(" "))


def read_manifest(spark: SparkSession, path: str, fmt: str = "csv", schema=None) -> DataFrame:
    """Read a metadata sheet export (CSV with a header row, or Parquet) with normalised headers.

    With a schema, its field names are matched to the normalised headers; all
    values stay text so typed parsing happens in the cleaning operators.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
    df = reader.load(path)
    df = df.toDF(*[normalise_header(c) for c in df.columns])
    if schema is not None:
        from pyspark.sql import functions as F

        df = df.select(
            *[
                (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in schema.fields
            ]
        )
    return df
