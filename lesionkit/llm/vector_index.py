"""Nearest neighbours by cosine, from small-world graphs built shard by shard.

Vectors are dealt to shards of bounded size by a hash of their id. Each shard
gets a hierarchical graph: every layer holds the first so many vectors of the
shard and links each to near and diverse neighbours, in one flat array with a
fixed number of places per vector. A search enters at the smallest layer and
walks down, keeping the best candidates seen. All searches of a batch take
their steps together, as array operations. The shards' results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.session import checkpoint_root, ship_package

# Vectors are dealt to this many shards, unless these would be smaller or larger than the limits. A
# large shard holds as many vectors as fit this many components, so that a task has room for it.
SHARDS, SMALL_SHARD, SHARD_COMPONENTS = 16, 8192, 2**21
QUERY_BLOCK = 4096
# Links per vector, candidates kept while building and while searching, and searches per batch.
LINKS, BUILD_WIDTH, SEARCH_WIDTH, BATCH = 32, 48, 128, 256
# Each layer holds one in so many vectors of the layer below; the smallest is searched whole.
LAYER_RATIO, TOP_LAYER = 16, 64


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The nodes nearest to each query that a best-first walk along ``links`` finds, nearest first.

    ``starts`` has the nodes where each walk begins. Missing results are -1.
    """
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True
    beam = np.full((len(queries), width), -1, np.int32)
    near = np.full((len(queries), width), -np.inf, np.float32)
    taken = min(width, starts.shape[1])
    beam[:, :taken] = starts[:, :taken]
    near[:, :taken] = np.einsum("qd,qsd->qs", queries, vectors[starts[:, :taken]])
    near[beam < 0] = -np.inf
    seen[rows[:, None], starts] = True
    fresh = beam >= 0
    while len(rows):
        at = np.where(fresh[rows], near[rows], -np.inf).argmax(axis=1)
        open_rows = fresh[rows, at]
        rows, at = rows[open_rows], at[open_rows]
        fresh[rows, at] = False
        found = links[beam[rows, at]]
        new = ~seen[rows[:, None], found]
        seen[rows[:, None], found] = True
        score = np.where(new, np.einsum("qd,qsd->qs", queries[rows], vectors[found]), -np.inf)
        all_near = np.concatenate([near[rows], score], axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[rows] = np.take_along_axis(all_near, best, 1)
        beam[rows] = np.take_along_axis(np.concatenate([beam[rows], found], axis=1), best, 1)
        fresh[rows] = np.take_along_axis(np.concatenate([fresh[rows], new], axis=1), best, 1)
    order = np.argsort(-near, axis=1)
    return np.where(np.take_along_axis(near, order, 1) > -np.inf, np.take_along_axis(beam, order, 1), -1)


def choose_links(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int = LINKS) -> np.ndarray:
    """``count`` of each node's candidates (-1: none): first those nearer to it than to any chosen one."""
    candidates = np.where(candidates == nodes[:, None], -1, candidates)
    near = np.einsum("nd,ncd->nc", vectors[nodes], vectors[candidates])
    near[candidates < 0] = -np.inf
    order = np.argsort(-near, axis=1)
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    points = vectors[candidates]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for k in range(candidates.shape[1]):
        rival = np.where(chosen, between[:, k], -np.inf).max(axis=1)
        chosen[:, k] = (near[:, k] > rival) & (candidates[:, k] >= 0)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :count]
    links = np.full((len(nodes), count), -1, np.int32)
    links[:, : order.shape[1]] = np.take_along_axis(candidates, order, 1)
    return links


def descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int = 8) -> np.ndarray:
    """Nodes near each query, found through ``layers`` from the smallest on."""
    top = vectors[: min(TOP_LAYER, len(vectors))]
    starts = np.argsort(-(queries @ top.T), axis=1)[:, :width].astype(np.int32)
    for links in layers:
        starts = walk(vectors, links, queries, starts, width)
    return starts


def build_layer(vectors: np.ndarray, above: list[np.ndarray]) -> np.ndarray:
    """Links among all ``vectors``, added batch by batch; ``above`` has the smaller layers."""
    count = len(vectors)
    links = np.full((count, LINKS), -1, np.int32)
    done = 0
    while done < count:
        batch = np.arange(done, min(count, done + max(TOP_LAYER, min(BATCH, done))), dtype=np.int32)
        within = vectors[batch] @ vectors[batch].T
        np.fill_diagonal(within, -np.inf)
        candidates = batch[np.argsort(-within, axis=1)[:, : 16 if done else LINKS]]
        if done:
            ready = above if above and done >= len(above[-1]) else []
            starts = descend(vectors[:done], ready, vectors[batch])
            found = walk(vectors[:done], links[:done], vectors[batch], starts, BUILD_WIDTH)
            candidates = np.concatenate([found, candidates], axis=1)
        links[batch] = choose_links(vectors, batch, candidates)
        # Chosen neighbours link back, and choose again among old and new links.
        source, place = np.nonzero(links[batch] >= 0)
        target, source = links[batch][source, place], batch[source]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, first, size = np.unique(target, return_index=True, return_counts=True)
        for low in range(0, len(nodes), BATCH):
            some = slice(low, low + BATCH)
            back = np.full((len(nodes[some]), min(size[some].max(), 2 * LINKS)), -1, np.int32)
            for k in range(back.shape[1]):
                has = size[some] > k
                back[has, k] = source[first[some][has] + k]
            old = links[nodes[some]]
            back[(back[:, :, None] == old[:, None, :]).any(axis=2)] = -1
            links[nodes[some]] = choose_links(vectors, nodes[some], np.concatenate([old, back], axis=1))
        done = int(batch[-1]) + 1
    return links


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The layers' links, smallest layer first, for unit vectors in any random order."""
    sizes = [len(vectors)]
    while sizes[-1] > TOP_LAYER * LAYER_RATIO:
        sizes.append(sizes[-1] // LAYER_RATIO)
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        layers.append(build_layer(vectors[:size], layers))
    return layers


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in single precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def usable(column: str) -> Column:
    """Whether a vector has a direction: neither null nor zero, with finite components only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def to_matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Lists of ``dim`` numbers as rows, in double precision."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def index_shard(table: pa.Table, copies: int) -> pa.Table:
    """The graph of one shard in one row.

    Equal vectors share a node, which keeps their ``copies`` smallest ids: no
    query can have use for more.
    """
    dim = table.column("dim")[0].as_py()
    ids, vectors = table.column("id").to_numpy(), to_matrix(table.column("vector"), dim)
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.r_[first, len(ids)]))
    node = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(ids)]))
    members = np.full((len(first), copies), np.iinfo(np.int64).min)
    members[node[place < copies], place[place < copies]] = ids[place < copies]
    shuffled = np.random.default_rng(3).permutation(len(first))
    members, vectors = members[shuffled], vectors[first][shuffled]
    return pa.table(
        {
            "dim": pa.array([dim], pa.int32()),
            "shard": table.column("shard")[:1],
            "members": pa.array([members.tobytes()]),
            "vectors": pa.array([vectors.tobytes()]),
            "layers": pa.array([[links.tobytes() for links in build_graph(unit(vectors))]]),
        }
    )


def shard_count(rows: int, dim: int) -> int:
    """How many shards ``rows`` vectors of up to ``dim`` components need.

    Each query visits every shard, so shards grow with the data before their number does.
    """
    most = max(SMALL_SHARD, SHARD_COMPONENTS // max(dim, 1))
    return max(1, math.ceil(rows / min(most, max(SMALL_SHARD, math.ceil(rows / SHARDS)))))


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", copies: int = 6) -> DataFrame:
    """One row per shard: (dim, shard, members, vectors, layers), arrays in binary columns.

    Every usable vector is indexed; null and zero vectors and those with null or
    non-finite components are left out. Vectors of different length go to
    different shards.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.where(usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("dim")
    )
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max("dim").alias("dim")).first()
    shards = shard_count(size["rows"], size["dim"] or 0)
    return (
        rows.distinct()
        .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
        .groupBy("dim", "shard")
        .applyInArrow(
            lambda table: index_shard(table, copies),
            "dim int, shard int, members binary, vectors binary, layers array<binary>",
        )
    )


def search_index(index: DataFrame, queries: DataFrame, count: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest vectors that the index finds per query.

    A query's own id is no result. Scores are cosines of the original vectors in
    double precision; ties go to the smaller id. Queries without direction have
    no results. The index must keep at least ``count`` + 1 copies.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)
    index = index.checkpoint()
    asked = queries.where(usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("dim")
    )
    asked = asked.distinct()
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    asked = asked.groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("points")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield search_shard(batch.slice(row, 1), count)

    shards = index.agg(F.max("shard")).first()[0]
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards or 0))))
    found = asked.join(index, ["dim", "shard"]).mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_shard(row: pa.RecordBatch, count: int) -> pa.RecordBatch:
    """The ``count`` best results of one block of queries in one shard."""
    dim = row.column("dim")[0].as_py()
    ids = row.column("ids")[0].values.to_numpy()
    queries = row.column("points")[0].values.to_numpy().reshape(-1, dim)
    vectors = np.frombuffer(row.column("vectors")[0].as_buffer()).reshape(-1, dim)
    members = np.frombuffer(row.column("members")[0].as_buffer(), np.int64).reshape(len(vectors), -1)
    layers = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, LINKS) for x in row.column("layers")[0].values]
    points, out = unit(vectors), []
    for low in range(0, len(ids), BATCH):
        asked, own = queries[low : low + BATCH], ids[low : low + BATCH]
        starts = descend(points, layers[:-1], unit(asked))
        near = walk(points, layers[-1], unit(asked), starts, SEARCH_WIDTH)[:, : 2 * count + 2]
        for i, nodes in enumerate(near):
            nodes = nodes[nodes >= 0]
            score = vectors[nodes] @ asked[i] / (np.linalg.norm(vectors[nodes], axis=1) * np.linalg.norm(asked[i]))
            found, score = members[nodes].ravel(), np.repeat(score, members.shape[1])
            real = (found != np.iinfo(np.int64).min) & (found != own[i])
            found, score = found[real], score[real]
            best = np.lexsort((found, -score))[:count]
            out.append((np.full(len(best), own[i]), found[best], score[best]))
    arrays = [pa.array(np.concatenate(x)) for x in zip(*out)]
    return pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])
