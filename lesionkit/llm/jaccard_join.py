"""Near-duplicate search: documents whose sets of word n-grams are similar.

The join follows chosen paths. In each run, sets are split on a sampled token
that similar sets share with the probability of their similarity (the smallest
n-gram under a random order). Buckets that stay large are split again, small
ones are compared pair by pair. A pair at the threshold survives ``d`` splits
with probability threshold ** d; runs repeat until the chance to meet at least
once reaches the target recall at the deepest split.

Documents with equal sets count once in all this. Pairs are counted where they
meet, never written out: a bucket reports each set's number of links and one
edge towards the rest of its group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lesionkit.llm.components import connected_components
from lesionkit.llm.memory import give_back
from lesionkit.llm.quality_rules import words
from lesionkit.session import checkpoint_root, ship_package

# Tokens on which every bucket is split at least, and at most.
FIRST_SPLITS, MAX_SPLITS = 2, 4
# Largest bucket compared as a whole; a larger one that can't be split is compared block by block.
BUCKET = 400


def runs_needed(threshold: float, recall: float, splits: int = MAX_SPLITS) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**splits))


def row_key(key: str, text: str) -> Column:
    """A digest of a document's key and text; only repeated rows share it."""
    return F.unhex(F.md5(F.concat_ws("\x00", F.coalesce(F.col(key).cast("string"), F.lit("null")), F.col(text))))


def ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct n-grams of hashed words as sorted 64-bit numbers; shorter texts have one, of all words."""
    if not len(hashes):
        return hashes.astype(np.uint64)
    h, width = hashes.view(np.uint64), min(width, len(hashes))
    grams = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - width + 1 + k]
    grams ^= grams >> np.uint64(32)
    return np.unique(grams * np.uint64(0xD6E8FEB86659FD93))


def sketch_sets(docs: DataFrame, width: int, orders: int, key: str, text: str) -> DataFrame:
    """(key, row, set, firsts) per document: digests of row and n-gram set, and the set's sampled tokens."""
    ship_package(docs.sparkSession)
    factors = np.random.default_rng(11).integers(1, 2**62, orders, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    hashed = F.transform(words(F.coalesce(F.col(text), F.lit(""))), lambda w: F.xxhash64(w))
    df = docs.select(key, row_key(key, text).alias("row"), hashed.alias("hashes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, firsts = [], []
            for row, hashes in zip(batch.column("row"), batch.column("hashes")):
                grams = ngrams(hashes.values.to_numpy(), width)
                # A text without words equals no other document.
                sets.append(hashlib.blake2b(grams.tobytes() or row.as_py(), digest_size=16).digest())
                firsts.append((grams * factors[:, None]).min(axis=1).view(np.int64) if len(grams) else None)
            arrays = [batch.column(key), batch.column("row"), pa.array(sets), pa.array(firsts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=[key, "row", "set", "firsts"])
        give_back()

    schema = docs.select(key).schema.add("row", "binary").add("set", "binary").add("firsts", ArrayType(LongType()))
    return df.mapInArrow(run, schema)


def split_buckets(sets: DataFrame, runs: int, bucket: int = BUCKET) -> DataFrame:
    """(path, set, n) for sets that share a bucket of ``n`` with others, of each run's final buckets."""
    start = F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)),
        lambda r: F.struct(r.alias("run"), F.slice("firsts", r * MAX_SPLITS + 1, MAX_SPLITS).alias("tokens")),
    )
    nodes = sets.where("firsts is not null").select("set", F.inline(start))
    nodes = nodes.withColumn("path", F.xxhash64("run", *[F.get("tokens", F.lit(k)) for k in range(FIRST_SPLITS)]))
    done = []
    for depth in range(FIRST_SPLITS, MAX_SPLITS + 1):
        sizes = nodes.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        nodes = nodes.join(sizes, "path").checkpoint()
        small = F.lit(True) if depth == MAX_SPLITS else F.col("n") <= bucket
        done.append(nodes.where(small).select("path", "run", "set", "n"))
        nodes = nodes.where(~small).drop("n").withColumn("path", F.xxhash64("path", F.get("tokens", F.lit(depth))))
        if depth == MAX_SPLITS or nodes.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.union(more)
    return found


def distinct_buckets(buckets: DataFrame) -> DataFrame:
    """``buckets`` without those that hold the same sets as another one."""
    members = buckets.groupBy("path", "n").agg(
        F.bit_xor(F.xxhash64("set")).alias("x"), F.sum(F.shiftright(F.xxhash64(F.lit(1), "set"), 24)).alias("y")
    )
    return buckets.join(members.groupBy("x", "y", "n").agg(F.min("path").alias("path")).select("path"), "path")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    keep = shared[gram]
    owner, gram = owner[keep], column[gram[keep]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    for low in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(gram, (low, low + 8192))
        part = np.zeros((len(sets), min(8192, int(shared.sum()) - low)), np.float32)
        part[owner[a:b], gram[a:b] - low] = 1
        common += part @ part.T
    return common


def compare_bucket(table: pa.Table, width: int, threshold: float) -> pa.Table:
    """Links of each set in one bucket (or two blocks of it), and an edge to its group's smallest set.

    A pair that meets in several buckets is counted in the one of smallest path.
    """
    path = table.column("path")[0].as_py()
    names, block = table.column("set").to_pylist(), table.column("block").to_numpy()
    paths = np.array(table.column("paths").to_pylist(), dtype=np.int64)
    sets = [ngrams(h.values.to_numpy(), width) for h in table.column("hashes")]
    size = np.array([len(s) for s in sets])
    common = common_counts(sets)
    near = common >= threshold * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(near, False)
    if block.min() < block.max():
        near &= block[:, None] != block
    a, b = np.nonzero(near)
    # Paths differ between runs, so equal ones stand in the same column; absent ones are the largest number.
    meet = np.where(paths[a] == paths[b], paths[a], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
    links = np.bincount(a[meet == path], minlength=len(names))
    rank = np.argsort(np.argsort(np.array(names, dtype=object)))
    group = rank.copy()
    while len(a):
        lower = group.copy()
        np.minimum.at(lower, a, group[b])
        if (lower == group).all():
            break
        group = lower
    by_rank = np.argsort(rank)
    linked = np.unique(a)
    return pa.table(
        {
            "a": pa.array([names[i] for i in linked], pa.binary()),
            "b": pa.array([names[by_rank[group[i]]] for i in linked], pa.binary()),
            "links": pa.array(links[linked], pa.int64()),
        }
    )


def near_duplicate_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """One row per document: its class of near duplicates and its links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word n-grams is at least ``threshold``; classes are the connected
    groups. Returns the key, row (see ``row_key``), class_set (names the class, also
    where keys repeat), class_id (the smallest key in the class), n_links (other n-gram sets within the threshold) and n_copies
    (documents with the same set, itself included). Texts of fewer words have one n-gram of
    all their words; null and empty texts, and those without words, form classes of
    their own. Every row stays, repeated ones too.
    """
    checkpoint_root(docs.sparkSession)
    runs = runs_needed(threshold, recall)
    rows = sketch_sets(docs, width, runs * MAX_SPLITS, key, text).checkpoint()
    sets = rows.groupBy("set").agg(
        F.min("row").alias("row"), F.min(key).alias("first"), F.count(F.lit(1)).alias("n_copies"), F.first("firsts").alias("firsts")
    )
    buckets = distinct_buckets(split_buckets(sets.select("set", "firsts"), runs)).checkpoint()

    # Each set's paths by run, then its words, which are read again for sets in a bucket only.
    by_run = F.map_from_entries(F.collect_list(F.struct("run", "path")))
    none = F.lit(2**63 - 1)
    met = buckets.groupBy("set").agg(by_run.alias("by_run"))
    met = met.select("set", F.array(*[F.coalesce(F.try_element_at("by_run", F.lit(r)), none) for r in range(runs)]).alias("paths"))
    wanted = met.join(sets.select("set", "row"), "set")
    hashed = F.transform(words(F.coalesce(F.col(text), F.lit(""))), lambda w: F.xxhash64(w))
    texts = docs.select(row_key(key, text).alias("row"), F.col(text).alias("text")).join(wanted, "row").dropDuplicates(["row"])
    texts = texts.select("set", "paths", hashed.alias("hashes"))

    blocks = F.ceil(F.col("n") / BUCKET).cast("int")
    members = buckets.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.select("path", "set", "block", other.alias("other"))
    members = members.select(
        "path", "set", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    compared = (
        members.join(texts, "set")
        .groupBy("path", "low", "high")
        .applyInArrow(lambda table: compare_bucket(table, width, threshold), "a binary, b binary, links bigint")
        .checkpoint()
    )
    links = compared.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("n_links"))
    groups = connected_components(compared).withColumnRenamed("node", "set")
    named = groups.join(sets.select("set", "first"), "set")
    names = named.groupBy("component").agg(F.min("first").alias("class_id"))
    classes = groups.join(names, "component").join(links, "set")
    classes = sets.select("set", "first", "n_copies").join(classes, "set", "left")
    classes = classes.select(
        "set",
        F.coalesce("component", "set").alias("class_set"),
        F.coalesce("class_id", "first").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_copies",
    )
    return rows.select(key, "row", "set").join(classes, "set").drop("set")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with the smallest key of each near-duplicate class; of repeated rows, one."""
    found = near_duplicate_classes(docs, key, text, **options)
    order = F.struct(F.col(key).isNull().alias("unnamed"), key, "row")
    first = found.groupBy("class_set").agg(F.min(order).alias("first")).select("first.row")
    return docs.withColumn("_row", row_key(key, text)).join(
        first.withColumnRenamed("row", "_row"), "_row", "left_semi"
    ).dropDuplicates(["_row"]).drop("_row")
