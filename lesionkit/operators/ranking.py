"""Exact global ranks and order statistics without a single-task window.

An unpartitioned window (``Window.orderBy(...)`` with no partition) moves every
row into one task. These helpers instead cut the sort key into runs whose
order agrees with the key order, total each run, turn the totals into
offsets, and rank rows inside their run only. Runs are either fixed-width
buckets of a uniform keyed draw, or contiguous ranges found by Spark's
sampled range partitioner (checkpointed so they stay fixed). Every step is a
partitioned aggregate or window, so the work spreads over the cluster; the
totals table has one row per (group, run).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.session import checkpoint_root

# Target number of rows ranked by one task.
ROWS_PER_BUCKET = 200_000
# Buckets of a keyed draw in which single ranks are looked up.
LOOKUP_BUCKETS = 65_536
# Lower bound on buckets, so even small inputs are ranked in parallel tasks.
MIN_BUCKETS = 16


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET, min_buckets: int = MIN_BUCKETS) -> int:
    """Buckets needed so one bucket holds about ``rows_per_bucket`` rows."""
    return max(min_buckets, math.ceil(rows / rows_per_bucket))


def uniform_bucket(u: Column, buckets: int) -> Column:
    """Bucket of a draw uniform on (0, 1); monotone in the draw."""
    return F.least(F.floor(u * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def range_runs(df: DataFrame, cols: list[str], out: str = "_run") -> DataFrame:
    """Tag rows with a run number monotone in ``cols``, with balanced runs.

    Spark's sampled range partitioner cuts the rows into contiguous ranges of
    ``cols``; each row records its partition id as its run. The result is
    checkpointed so the runs are fixed for every later use (a range
    partitioner samples again on each execution).
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*cols).withColumn(out, F.spark_partition_id()).checkpoint()


def rank_in_buckets(
    df: DataFrame,
    bucket_col: str,
    order_cols: list[str],
    by: list[str] | None = None,
    out: str = "rank",
) -> DataFrame:
    """0-based rank of each row within ``by`` in ``order_cols`` order.

    ``bucket_col`` must be monotone in the order within each group. Ties in
    ``order_cols`` are broken arbitrarily, so callers pass a unique order.
    """
    by = list(by or [])
    totals = df.groupBy(*by, bucket_col).agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*by).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_in = Window.partitionBy(*by, bucket_col).orderBy(*order_cols)
    ranked = df.join(F.broadcast(offsets), on=by + [bucket_col], how="inner")
    return ranked.withColumn(out, (F.col("_offset") + F.row_number().over(w_in) - 1).cast("long")).drop(
        "_offset"
    )


def kth_smallest_uniform(
    df: DataFrame, u_col: str, key_col: str, ranks: list[int], buckets: int = LOOKUP_BUCKETS
) -> list[tuple[float, object]]:
    """The (u, key) pairs at 0-based ``ranks`` in ascending (u, key) order.

    ``u_col`` is uniform on (0, 1), so fixed-width buckets hold about equal
    rows. One aggregate totals the buckets; one more job ranks only the
    buckets holding the requested ranks, each in its own small window.
    """
    if not ranks:
        return []
    bucket = uniform_bucket(F.col(u_col), buckets)
    counts = {
        r["_b"]: r["_n"]
        for r in df.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect()
    }
    starts, acc = {}, 0
    for b in sorted(counts):
        starts[b] = acc
        acc += counts[b]
    wanted = {}
    for k in ranks:
        if k < 0 or k >= acc:
            raise ValueError(f"rank {k} outside 0..{acc - 1}")
        b = max(x for x in starts if starts[x] <= k)
        wanted[k] = (b, k - starts[b] + 1)
    spark = df.sparkSession
    targets = spark.createDataFrame([(b, r) for b, r in set(wanted.values())], "_b int, _r int")
    w = Window.partitionBy("_b").orderBy(u_col, key_col)
    rows = (
        df.select(u_col, key_col, bucket.alias("_b"))
        .join(F.broadcast(targets.select("_b").distinct()), "_b", "left_semi")
        .withColumn("_r", F.row_number().over(w))
        .join(F.broadcast(targets), ["_b", "_r"])
        .collect()
    )
    found = {(r["_b"], r["_r"]): (r[u_col], r[key_col]) for r in rows}
    return [found[wanted[k]] for k in ranks]
