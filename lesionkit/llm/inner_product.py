"""Exact top results by inner product, with the threshold algorithm.

Vectors are dealt to shards by a hash of their id. A shard sorts its vectors
once per dimension and reads all these lists from both ends in step: large
components serve queries that weigh a dimension positively, small ones the
others. A vector is scored when any list first shows it. What no list has shown
yet can reach a query's score only within the values at the reading points; once
this bound is below the query's last result, its search in the shard ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.session import ship_package

# Vectors in a shard (64 MB at 64 dimensions), the least worth a task of its own, and queries per block.
SHARD_ROWS, LEAST_ROWS, QUERY_BLOCK = 131_072, 4096, 2048
# Vectors scored between two looks at the bound.
CHUNK = 1024
NONE = np.iinfo(np.int64).min
EXACT_DOUBLES = 2**53


def to_integers(vector: str, scale: int) -> Column:
    """floor(scale * x) for every component, in double precision; null where one is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def sort_shard(table: pa.Table) -> pa.Table:
    """One row for a shard: its vectors in the order in which the sorted lists show them.

    ``low`` and ``high`` have, for each chunk, the components at the reading
    points before it: the range of all that is still unread.
    """
    dim = table.column("dim")[0].as_py()
    ids = table.column("id").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dim)
    count = len(ids)
    depth = np.full(count, count)
    lists = np.sort(vectors, axis=0)
    for d in range(dim):
        order = np.argsort(vectors[:, d], kind="stable")
        depth[order] = np.minimum(depth[order], np.minimum(np.arange(count), np.arange(count)[::-1]))
    order = np.argsort(depth, kind="stable")
    reached = depth[order[::CHUNK]]
    return pa.table(
        {
            "dim": pa.array([dim], pa.int32()),
            "shard": table.column("shard")[:1],
            "members": pa.array([ids[order].tobytes()]),
            "vectors": pa.array([vectors[order].tobytes()]),
            "low": pa.array([lists[reached].tobytes()]),
            "high": pa.array([lists[count - 1 - reached].tobytes()]),
        }
    )


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray, queries: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query's place, id, score) of the best ``count`` of a shard's vectors for each query."""
    best = np.full((len(queries), count), NONE)
    found = np.full((len(queries), count), NONE)
    largest = lambda table: max(int(table.max()), -int(table.min()))
    size = queries.shape[1] * largest(queries) * largest(vectors)
    # Sums of integers below 2^53 are exact in doubles, whose products are much faster.
    number = np.float64 if size < EXACT_DOUBLES else np.int64
    queries = queries.astype(number)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    open_rows = np.arange(len(queries))
    for chunk, start in enumerate(range(0, len(ids), CHUNK)):
        bound = up[open_rows] @ high[chunk].astype(number) + down[open_rows] @ low[chunk].astype(number)
        # An unread vector that ties with the last result may have a smaller id.
        open_rows = open_rows[best[open_rows, -1] <= bound]
        if not len(open_rows):
            break
        some = ids[start : start + CHUNK]
        score = (queries[open_rows] @ vectors[start : start + CHUNK].T.astype(number)).astype(np.int64)
        score[some[None, :] == own[open_rows][:, None]] = NONE
        last = best[open_rows, -1]
        if len(some) > count and (last == NONE).any():
            last = np.maximum(last, np.partition(score, -count, axis=1)[:, -count])
        row, at = np.nonzero((score >= last[:, None]) & (score != NONE))
        changed = np.unique(row)
        old = np.repeat(changed, count)
        rows = np.concatenate([old, row])
        scores = np.concatenate([best[open_rows[changed]].ravel(), score[row, at]])
        names = np.concatenate([found[open_rows[changed]].ravel(), some[at]])
        order = np.lexsort((names, ~scores, rows))
        rows, scores, names = rows[order], scores[order], names[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top = place < count
        best[open_rows[rows[top]], place[top]] = scores[top]
        found[open_rows[rows[top]], place[top]] = names[top]
    row, at = np.nonzero(best != NONE)
    return row, found[row, at], best[row, at]


def top_products(vectors: DataFrame, queries: DataFrame, count: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` largest integer inner products of each query.

    Exact over all ``vectors``; a query's own id is no result, and ties go to
    the smaller id. Both tables have integer components. Rows whose id or vector
    is null, or holds a null, take no part, nor do vectors without components;
    vectors of another length than the query's are no candidates. Repeated rows
    count once. Scores must fit a long.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
        whole = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0)
        return df.where(whole).distinct().withColumn("dim", F.size("vector"))

    rows, asked = usable(vectors), usable(queries)
    total, n_asked = rows.count(), asked.count()
    shards = max(1, math.ceil(total / SHARD_ROWS), min(spark.sparkContext.defaultParallelism, total // LEAST_ROWS))
    index = (
        rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        .groupBy("dim", "shard")
        .applyInArrow(sort_shard, "dim int, shard int, members binary, vectors binary, low binary, high binary")
    )
    blocks = max(1, math.ceil(n_asked / QUERY_BLOCK))
    asked = asked.groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("asked")
    )
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                dim = batch.column("dim")[i].as_py()
                read = lambda name: np.frombuffer(batch.column(name)[i].as_buffer(), np.int64)
                table = lambda name: read(name).reshape(-1, dim)
                block = batch.column("asked")[i].values
                own, points = block.field("id").to_numpy(), block.field("vector").flatten().to_numpy().reshape(-1, dim)
                row, ids, scores = search_shard(
                    read("members"), table("vectors"), table("low"), table("high"), own, points, count
                )
                yield pa.RecordBatch.from_pydict({"query_id": own[row], "vec_id": ids, "score": scores})

    found = asked.join(index, ["dim", "shard"]).mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
