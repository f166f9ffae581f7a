"""Splitting, weighting and sampling of labelled photos.

Randomness is keyed (see ``lesionkit.functions.keyed_random``), so results do
not depend on partitioning. Exact counts come from ranks computed with the
bucketed helpers of ``lesionkit.operators.ranking``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.functions.keyed_random import uniform, uniform_int
from lesionkit.operators.ranking import (
    ROWS_PER_BUCKET,
    bucket_count,
    kth_smallest_uniform,
    range_runs,
    rank_in_buckets,
    uniform_bucket,
)


# Rows that a task gathers in one place, to draw examples from them.
POOL_ROWS = 8192


def split_cutoffs(groups: DataFrame, group: str, holdout: float, test_share: float, seed: int):
    """Cutoff keys of a group split over distinct groups.

    Groups are ordered by (u, group) with u a keyed draw. The first
    ceil(test_share * m) of the first m = ceil(holdout * G) groups are test,
    the rest of the m are val. Returns (G, test cutoff, val cutoff), each cutoff
    the (u, group) of the last group of its split, or None when it is empty.
    """
    g = groups.count()
    m = math.ceil(holdout * g - 1e-12)
    t = math.ceil(test_share * m - 1e-12)
    ranks = [r for r in (t - 1, m - 1) if r >= 0]
    buckets = bucket_count(g)
    picked = kth_smallest_uniform(groups, "_u", group, sorted(set(ranks)), buckets) if ranks else []
    by_rank = dict(zip(sorted(set(ranks)), picked))
    return g, by_rank.get(t - 1), by_rank.get(m - 1)


def split_assigner(
    df: DataFrame,
    group: str = "record_id",
    holdout: float = 0.30,
    test_share: float = 0.50,
    seed: int = 42,
):
    """Fit a group split on the groups of ``df``; returns ``assign(frame, out)``.

    Only distinct groups are shuffled (with map-side de-duplication, so a huge
    group costs one row). The two cutoffs are found from bucket totals, and a
    row's split is a comparison of its group's keyed draw with the cutoffs: no
    join back to a group table, so a group holding a third of all rows cannot
    skew a task. ``assign`` can label other frames with the same split.
    """
    u = uniform(seed, "split", group)
    groups = df.select(group).filter(F.col(group).isNotNull()).distinct().withColumn("_u", u).persist()
    _, test_cut, val_cut = split_cutoffs(groups, group, holdout, test_share, seed)
    groups.unpersist()
    group_type = df.schema[group].dataType

    def assign(frame: DataFrame, out: str = "split") -> DataFrame:
        key = F.struct(u.alias("u"), F.col(group).alias("g"))

        def at_most(cut):
            if cut is None:
                return F.lit(False)
            return key <= F.struct(F.lit(cut[0]).alias("u"), F.lit(cut[1]).cast(group_type).alias("g"))

        return frame.withColumn(out, F.when(at_most(test_cut), "test").when(at_most(val_cut), "val").otherwise("train"))

    return assign


def group_split(
    df: DataFrame,
    group: str = "record_id",
    holdout: float = 0.30,
    test_share: float = 0.50,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Assign whole groups to train, val and test with exact group counts.

    ceil(holdout * G) groups are held out and ceil(test_share * held out) of
    those are test. See ``split_assigner``.
    """
    return split_assigner(df, group, holdout, test_share, seed)(df, out)


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per-class loss weights: balanced N/(K n_c) and 1/n_c scaled to sum to K."""
    counts = class_counts(df, label)
    whole = Window.partitionBy()
    n = F.sum("rows").over(whole)
    k = F.count(F.lit(1)).over(whole)
    inv_sum = F.sum(F.lit(1.0) / F.col("rows")).over(whole)
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("rows").cast("long"),
        (n / (k * F.col("rows"))).alias("balanced"),
        ((F.lit(1.0) / F.col("rows")) / inv_sum * k).alias("sum_to_k"),
    )


def sample_weights(df: DataFrame, label: str = "label", strength: float = 0.7, key: str = "photo_id") -> DataFrame:
    """Row weight s/n_c + (1 - s)/N, not normalised.

    The per-class table has one row per class, so the join back is a broadcast
    of a table whose size is the number of classes.
    """
    counts = class_counts(df, label)
    n = F.sum("rows").over(Window.partitionBy())
    per_class = counts.select(
        label,
        (F.lit(strength) / F.col("rows") + F.lit(1.0 - strength) / n).alias("weight"),
    )
    return df.join(F.broadcast(per_class), label).select(key, F.col(label).cast("int"), "weight")


def weighted_resample(
    weighted: DataFrame,
    fraction: float = 1.0,
    epochs: int = 3,
    seed: int = 42,
    key: str = "photo_id",
    weight: str = "weight",
    carry: tuple[str, ...] = ("label",),
    first_epoch: int = 1,
    stretch_rows: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Exactly floor(fraction N) draws with replacement per epoch, by weight.

    Rows stand on a line, each as long as its weight; a draw is a point on the
    line and takes the row there. Rows are lined up by the size class of their
    weight, within a factor of two, and each class is cut into stretches of equal
    length: enough of them that none has many more rows or draws than
    ``stretch_rows``, whatever the weights. A point's stretch follows from its
    place by arithmetic; a row stands in every stretch that it reaches into.
    Weights are rounded to whole steps, whose sums are exact in any order. Rows
    without a positive weight are never drawn.
    """
    spark = weighted.sparkSession
    stats = weighted.agg(F.count(F.lit(1)).alias("n"), F.max(weight).alias("top")).first()
    per_epoch = int(math.floor(fraction * stats["n"] + 1e-9))
    steps = F.floor(F.col(weight) / F.lit(stats["top"] or 1.0) * F.lit(2.0**52 / max(stats["n"], 1))).cast("long")
    rows = weighted.select(key, *carry, steps.alias("_steps")).filter(F.col("_steps") > 0)
    # The number of binary digits; at most 53 classes.
    rows = rows.withColumn("_class", F.length(F.bin("_steps")))
    classes = rows.groupBy("_class").agg(F.sum("_steps").alias("steps"), F.count(F.lit(1)).alias("n")).orderBy("_class").collect()
    if not classes:
        return weighted.select(F.lit(0).alias("epoch"), F.lit(0).cast("long").alias("draw"), key, *carry).limit(0)
    total = sum(r["steps"] for r in classes)
    table, start = [], 0
    for r in classes:
        draws = epochs * per_epoch * r["steps"] / total
        width = math.ceil(r["steps"] / max(1, math.ceil(max(r["n"], draws) / stretch_rows)))
        table.append((r["_class"], start, start + r["steps"], width))
        start += r["steps"]
    limits = F.array(*[F.struct(*[F.lit(v).cast("long").alias(k) for k, v in zip(("class", "start", "end", "width"), t)]) for t in table])

    def stretch(at: Column, of: Column) -> Column:
        return F.floor((at - of["start"]) / of["width"])

    # Where each row starts: the steps of the buckets before its own, then of the rows before it there.
    buckets = bucket_count(stats["n"], stretch_rows)
    rows = rows.withColumn("_u", uniform(seed, "resample:order", key)).withColumn("_b", uniform_bucket(F.col("_u"), buckets))
    sums = rows.groupBy("_class", "_b").agg(F.sum("_steps").alias("_sum"))
    earlier = Window.partitionBy("_class").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_class", "_b", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    before = Window.partitionBy("_class", "_b").orderBy("_u", key).rowsBetween(Window.unboundedPreceding, -1)
    mine = F.filter(limits, lambda t: t["class"] == F.col("_class"))[0]
    placed = rows.join(sums, ["_class", "_b"]).withColumn("_of", mine).withColumn(
        "_at", F.col("_of.start") + F.col("_before") + F.coalesce(F.sum("_steps").over(before), F.lit(0))
    )
    reached = F.sequence(stretch(F.col("_at"), F.col("_of")), stretch(F.col("_at") + F.col("_steps") - 1, F.col("_of")))
    placed = placed.withColumn("_stretch", F.explode(reached)).select(
        F.col("_class").cast("long"), "_stretch", "_at", F.struct(key, *carry).alias("_row"),
        F.lit(None).cast("int").alias("epoch"), F.lit(None).cast("long").alias("draw"),
    )

    ids, size = spark.range(0, epochs * per_epoch), F.lit(max(per_epoch, 1))
    draws = ids.select((F.floor(F.col("id") / size) + first_epoch).cast("int").alias("epoch"), (F.col("id") % size).alias("draw"))
    draws = draws.withColumn("_at", F.floor(uniform(seed, "resample:point", "epoch", "draw") * F.lit(float(total))).cast("long"))
    draws = draws.withColumn("_of", F.filter(limits, lambda t: F.col("_at") < t["end"])[0])
    draws = draws.select("epoch", "draw", "_at", F.col("_of.class").alias("_class"), stretch(F.col("_at"), F.col("_of")).alias("_stretch"))

    below = Window.partitionBy("_class", "_stretch").orderBy("_at", F.col("draw").isNotNull())
    met = placed.unionByName(draws, allowMissingColumns=True)
    met = met.withColumn("_row", F.last("_row", ignorenulls=True).over(below.rowsBetween(Window.unboundedPreceding, 0)))
    return met.filter(F.col("draw").isNotNull()).select("epoch", "draw", "_row.*")


def number_by_label(rows: DataFrame, key: str = "photo_id", label: str = "label") -> tuple[DataFrame, dict[int, int]]:
    """``rows`` with their ``place`` among those of their label, from 0, and the number of rows per label."""
    placed = rank_in_buckets(range_runs(rows, [key], "_b"), "_b", [key], by=[label], out="place").drop("_b").checkpoint()
    return placed, {r[label]: r["n"] for r in placed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def pool_count(sizes: dict[int, int]) -> int:
    """How many pools hold the rows of ``number_by_label``."""
    return max(1, math.ceil(sum(sizes.values()) / POOL_ROWS))


def deal_to_pools(placed: DataFrame, sizes: dict[int, int], label: str = "label") -> DataFrame:
    """``placed`` with the ``pool`` of each row and its ``slot`` there, for ``gather_batches`` by pool.

    Every pool gets an equal part of each label, to one row. A label with fewer rows
    than there are pools lends each row to several of them, so that none is without.
    """
    pools = pool_count(sizes)
    step = F.lit(pools)
    for c, n in sizes.items():
        step = F.when(F.col(label) == c, F.lit(min(n, pools))).otherwise(step)
    first = F.col("place") % F.lit(pools)
    dealt = placed.withColumn("pool", F.explode(F.sequence(first, F.lit(pools - 1).cast("long"), step.cast("long"))))
    return dealt.withColumn("slot", F.struct(F.col(label).alias("label"), "place"))


def draw_examples(
    pools: DataFrame, sizes: dict[int, int], epoch: int, batch_rows: int, strength: float = 0.7, seed: int = 42
) -> DataFrame:
    """An epoch's batches (epoch, batch, members): as many draws with replacement as ``sizes`` has rows.

    The chances are those of ``sample_weights``. As these only depend on the label, a
    draw picks a label first and then one of its rows. ``pools`` has the rows of
    ``deal_to_pools``, gathered by pool. The batches take turns at the pools and draw
    all their members there, so that rows move once, not in every epoch.
    """
    total, labels, count = sum(sizes.values()), sorted(sizes), pool_count(sizes)
    share = {c: (strength + (1.0 - strength) * sizes[c] / total) / (strength * len(labels) + 1.0 - strength) for c in labels}
    # Rows of each label in a pool, and where they start among its members.
    here = [F.greatest(F.lit(1), F.ceil((F.lit(sizes[c]) - F.col("pool")) / count)) for c in labels]
    starts = [sum(here[:k], F.lit(0)) for k in range(len(labels))]
    drawn = pools.withColumns({
        "epoch": F.lit(epoch), "_sizes": F.array(*[n.cast("long") for n in here]), "_starts": F.array(*[n.cast("long") for n in starts])
    })
    carry = [f for f in pools.schema["members"].dataType.elementType.names if f != "slot"]

    def member(draw: Column, slot: Column) -> Column:
        u, picked = uniform(seed, "draw:label", "epoch", draw), F.lit(len(labels) - 1)
        for k in reversed(range(len(labels) - 1)):
            picked = F.when(u < sum(share[c] for c in labels[: k + 1]), k).otherwise(picked)
        place = uniform_int(seed, "draw:place", F.get("_sizes", picked), "epoch", draw)
        row = F.get("members", (F.get("_starts", picked) + place).cast("int"))
        return F.struct(slot.cast("int").alias("slot"), row.alias("row"))

    def batch(number: Column) -> Column:
        slots = F.sequence(F.lit(0), F.least(F.lit(batch_rows), F.lit(total) - number * batch_rows).cast("int") - 1)
        return F.struct(number.alias("batch"), F.transform(slots, lambda s: member(number * batch_rows + s, s)).alias("drawn"))

    last = math.ceil(total / batch_rows) - 1
    numbers = F.when(F.col("pool") <= last, F.sequence("pool", F.lit(last).cast("long"), F.lit(count).cast("long")))
    batches = drawn.select("epoch", F.inline(F.transform(numbers, batch)))
    members = F.transform("drawn", lambda d: F.struct(d["slot"].alias("slot"), *[d["row"][c].alias(c) for c in carry]))
    return batches.select("epoch", "batch", members.alias("members"))


def epoch_batches(
    df: DataFrame,
    batch_size: int = 16,
    key: str = "photo_id",
    carry: tuple[str, ...] = ("label",),
    order: str = "key",
    seed: int = 42,
    epoch: int = 1,
) -> DataFrame:
    """Number photos from 0 and cut them into fixed-size batches.

    ``order`` is "key" (ascending key) or "shuffled" (a keyed random order
    that changes with ``epoch``). The global row number comes from range
    runs of the order: run totals give offsets and rows are numbered inside
    their run only.
    """
    rows = df.select(key, *carry)
    if order == "key":
        ranked = rank_in_buckets(range_runs(rows, [key], "_b"), "_b", [key], out="_r")
    elif order == "shuffled":
        u = uniform(seed, f"batches:{epoch}", key)
        runs = range_runs(rows.withColumn("_u", u), ["_u", key], "_b")
        ranked = rank_in_buckets(runs, "_b", ["_u", key], out="_r").drop("_u")
    else:
        raise ValueError(f"unknown order {order}")
    return ranked.select(
        key,
        *carry,
        F.floor(F.col("_r") / F.lit(batch_size)).cast("long").alias("batch"),
        (F.col("_r") % F.lit(batch_size)).cast("int").alias("slot"),
    )


def sample_rows(df: DataFrame, k: int, seed: int = 42, key: str = "path", tag: str = "sample") -> DataFrame:
    """min(k, n) distinct rows chosen uniformly at random, as a keyed top-k.

    Each row gets a keyed draw and the k smallest draws win; Spark plans this
    as a per-partition top-k followed by one small merge.
    """
    return df.withColumn("_u", uniform(seed, tag, key)).orderBy("_u", key).limit(k).drop("_u")
