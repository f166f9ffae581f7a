"""Curated tables kept current by idempotent upserts.

A curated table holds the current row per key, in buckets by a hash of the key.
Each merge writes the buckets it touches to a new version folder ``v=<n>``, which
Spark's job commit marks with ``_SUCCESS``; readers take every bucket from the
highest committed version that holds it. A merge that stops half-way leaves an
uncommitted folder that readers ignore, so a restart simply merges again.
Because "keep the row with the greatest version per key" is associative,
commutative and idempotent, merging the same exports again, a superset of
them, or the same exports split into other batches gives the same table.

Folders are listed through the Hadoop file system API, so the table may live
on any shared file system the cluster can write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionkit.operators.manifest import latest_rows

VERSION_PREFIX = "v="
BUCKET = "_bucket"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def committed_versions(spark: SparkSession, target: str) -> list[int]:
    """Version numbers of ``target`` whose write committed, ascending."""
    fs, root, jvm = _fs_and_path(spark, target)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def _all_versions(spark: SparkSession, target: str) -> list[int]:
    fs, root, _ = _fs_and_path(spark, target)
    if not fs.exists(root):
        return []
    return [
        int(s.getPath().getName()[len(VERSION_PREFIX):])
        for s in fs.listStatus(root)
        if s.isDirectory() and s.getPath().getName().startswith(VERSION_PREFIX)
    ]


def _current_buckets(spark: SparkSession, target: str) -> dict[int, str]:
    """The folder that holds the current rows of each bucket."""
    folders = {}
    for version in committed_versions(spark, target):
        root = f"{target}/{VERSION_PREFIX}{version:08d}"
        fs, path, _ = _fs_and_path(spark, root)
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith(f"{BUCKET}="):
                folders[int(name.split("=")[1])] = f"{root}/{name}"
    return folders


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The current rows of a curated table, or None if it has none."""
    folders = _current_buckets(spark, target)
    return spark.read.parquet(*folders.values()) if folders else None


def upsert_latest(batch: DataFrame, target: str, key: str, version: str, buckets: int = 64) -> DataFrame:
    """Merge ``batch`` into the curated table at ``target``; return the new current table.

    Only buckets with a key of the batch are read and written again. Per key, the
    row with the greatest ``version`` stays; rows equal in (key, version) must be
    identical, so ties cannot disagree. Spark spreads a large bucket over several
    tasks and files. ``buckets`` must stay the same for a table.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    held = _current_buckets(spark, target)
    rows = batch
    if held:
        touched = [r[0] for r in batch.select(bucket).distinct().collect()]
        folders = [held[b] for b in touched if b in held]
        if folders:
            rows = spark.read.parquet(*folders).select(*batch.columns).unionByName(batch)
    merged = latest_rows(rows, key, version).select(*batch.columns, bucket.alias(BUCKET))
    number = max(_all_versions(spark, target), default=0) + 1
    path = f"{target}/{VERSION_PREFIX}{number:08d}"
    merged.hint("rebalance", BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
    current = read_current(spark, target)
    return batch.limit(0) if current is None else current.select(*batch.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly shared) file system."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its (possibly shared) file system."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
