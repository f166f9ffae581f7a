"""Mixing a corpus to target weights over a tree such as domain, language, source.

A budget of tokens flows down the tree: each node shares its budget among its
children by weight. What a child can't supply goes to its siblings first; only
what all of them can't take goes to the branches above. A leaf fills its
budget with whole epochs of its documents, and then with a prefix of one more
epoch. Each epoch has a seeded order of its own.

The tree has one row per leaf and is planned in one place. Documents are only
filtered: every leaf's prefix ends at a cutoff in the order of its epoch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.llm.quality_rules import words
from lesionkit.session import checkpoint_root

# Leaves up to which the plan is sent to every executor; larger plans are joined by shuffling.
BROADCAST_LEAVES = 100_000

Path = tuple[str | None, ...]


@dataclass
class Node:
    """A branch of the tree: what it can supply at most, and what it is to give."""

    weight: float = 1.0
    supply: int = 0
    capacity: float = 0.0
    budget: float = 0.0
    children: dict[str | None, Node] = field(default_factory=dict)


def share_budget(node: Node, budget: float) -> None:
    """Give ``node`` its budget and pass it down, by weight and within each child's capacity."""
    node.budget = budget = min(budget, node.capacity)
    open_children, given = list(node.children.values()), {}
    while open_children:
        unit = max(0.0, budget - sum(given.values())) / sum(c.weight for c in open_children)
        full = [c for c in open_children if c.capacity <= unit * c.weight]
        if not full:
            given |= {id(c): unit * c.weight for c in open_children}
            break
        given |= {id(c): c.capacity for c in full}
        open_children = [c for c in open_children if id(c) not in given]
    for child in node.children.values():
        share_budget(child, given[id(child)])


def plan_budgets(
    supplies: dict[Path, int], weights: dict[Path, float], total: float, max_epochs: int, temper: float
) -> dict[Path, float]:
    """Tokens that each leaf is to give.

    ``weights`` holds the weights of nodes by path, relative to their siblings. A
    node without one gets its part of the siblings' supplies, each to the power
    ``temper``; siblings with weights share the rest. No leaf gives more than
    ``max_epochs`` times its supply.
    """
    root, nodes = Node(), {}
    for path, supply in supplies.items():
        node = root
        for depth in range(len(path) + 1):
            if depth:
                node = node.children.setdefault(path[depth - 1], Node())
            node.supply += supply
            node.capacity += supply * max_epochs
            nodes[path[:depth]] = node
    for path, node in nodes.items():
        tempered = {(*path, name): child.supply**temper for name, child in node.children.items()}
        listed = [p for p in tempered if p in weights]
        # Brings supplies to the scale of the siblings' weights.
        scale = sum(weights[p] for p in listed) / (sum(tempered[p] for p in listed) or 1) or 1
        for p, size in tempered.items():
            nodes[p].weight = max(weights.get(p, size * scale), 1e-12)
    share_budget(root, total)
    return {path: nodes[path].budget for path in supplies}


def epoch_order(seed: int, epoch: Column | str) -> Column:
    """The place of a document in the order of an epoch, as a 64-bit number."""
    return F.xxhash64(F.lit(seed), F.col(epoch) if isinstance(epoch, str) else epoch, "_key")


def mix_documents(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[Path, float],
    total_share: float = 1.0,
    max_epochs: int = 4,
    temper: float = 0.7,
    seed: int = 17,
    size: Column | None = None,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """``docs`` mixed to the weights of a tree, with column epoch (from 0).

    ``levels`` names the tree's levels from the top, as columns of ``docs``; null is
    a value like any other. The mix holds ``total_share`` times the corpus's
    tokens (words, unless ``size`` says otherwise), or less if the leaves can't
    supply it. A document may appear once per epoch. Its leaf's last
    document may exceed the budget. Documents without tokens stay once, since
    no budget applies to them. Repeated rows are taken or left together.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    size = F.size(words(F.coalesce(F.col(text), F.lit("")))) if size is None else size
    leaf = F.to_json(F.struct(*[c.cast("string").alias(name) for name, c in levels.items()]))
    marked = docs.withColumn("_leaf", leaf).withColumn("_key", F.xxhash64(key, text))
    names = F.struct(*[c.cast("string").alias(name) for name, c in levels.items()])
    lean = docs.select(leaf.alias("_leaf"), names.alias("path"), F.xxhash64(key, text).alias("_key"), size.alias("tokens"))
    lean = lean.where("tokens > 0").checkpoint()

    leaves = lean.groupBy("_leaf").agg(F.first("path").alias("path"), F.sum("tokens").alias("tokens")).collect()
    supplies = {tuple(r["path"]): r["tokens"] for r in leaves}
    budgets = plan_budgets(supplies, weights, total_share * sum(supplies.values()), max_epochs, temper)
    plan = []
    for r in leaves:
        whole, part = divmod(budgets[tuple(r["path"])], r["tokens"])
        plan.append((r["_leaf"], int(whole), float(part)))

    def joined(df: DataFrame, rows: list, schema: str, how: str = "inner") -> DataFrame:
        table = spark.createDataFrame(rows, schema)
        return df.join(F.broadcast(table) if len(rows) <= BROADCAST_LEAVES else table, "_leaf", how)

    # The prefix's end: first the slice of the order that it lies in, then the document.
    ordered = joined(lean, plan, "_leaf string, whole int, part double")
    ordered = ordered.withColumn("place", epoch_order(seed, "whole")).withColumn("slice", F.shiftright("place", 52))
    slices = ordered.groupBy("_leaf", "part", "slice").agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy("_leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    last = slices.where("before < part").groupBy("_leaf").agg(F.max(F.struct("slice", "before")).alias("last"))
    last = last.select("_leaf", "last.slice", "last.before").collect()
    inside = joined(ordered, [tuple(r) for r in last], "_leaf string, last_slice long, start long")
    inside = inside.where("slice = last_slice")
    before = Window.partitionBy("_leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("before", F.col("start") + F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    ends = {r[0]: r[1] for r in inside.where("before < part").groupBy("_leaf").agg(F.max("place")).collect()}

    final = joined(marked, [(n, w, ends.get(n)) for n, w, _ in plan], "_leaf string, _whole int, _end long", "left")
    extra = F.coalesce(epoch_order(seed, "_whole") <= F.col("_end"), F.lit(False)).cast("int")
    times = F.when(F.coalesce(size, F.lit(0)) > 0, F.col("_whole") + extra).otherwise(1)
    final = final.withColumn("_times", times).where("_times > 0")
    kept = [c for c in docs.columns if c != "epoch"]
    return final.select(*kept, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))
