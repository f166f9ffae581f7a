"""Writers for job outputs.

Partitioned tables are written with dynamic partition overwrite, so writing
one run or one split replaces only that partition and re-running a job is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> str:
    """Write ``df`` partitioned by columns, replacing only the partitions it holds."""
    (
        df.write.format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(*partition_by)
        .save(path)
    )
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a whole table, replacing an earlier version."""
    df.write.format(fmt).mode("overwrite").save(path)
    return path


def write_splits(df: DataFrame, path: str, fmt: str = "parquet", split: str = "split") -> str:
    """Write kept rows with every column, one folder per split."""
    return write_partitioned(df, path, [split], fmt)


def write_run(tables: dict[str, DataFrame], path: str, run_col: str = "run_id") -> dict[str, str]:
    """Write a run's tables (predictions, curves, report...) partitioned by run.

    Each table goes to ``path/<name>``; only the partitions of the runs present
    are replaced, so other runs' outputs stay.
    """
    out = {}
    for name, df in tables.items():
        out[name] = write_partitioned(df, f"{path}/{name}", [run_col])
    return out
