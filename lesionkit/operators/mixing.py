"""Batch-level mixing plans: CutMix and MixUp as table operations.

The examples of a batch are gathered into one row, where partners are a
permutation of its array and vectors are blended with those of the partners.
Gathering is the only shuffle: epochs that reuse a batch are made from the
gathered row. A batch's decision, its box and its mixing weight are keyed
draws of (seed, epoch, batch), so they do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionkit.functions.keyed_random import beta_symmetric, uniform


def gather_batches(rows: DataFrame, *carry: str, by: tuple[str, ...] = ("batch",)) -> DataFrame:
    """One row per batch, with the ``carry`` columns of its examples as ``members``, in slot order."""
    return rows.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("slot", *carry))).alias("members"))


def pair_places(
    batches: DataFrame,
    start_epoch: int = 6,
    p_cutmix: float = 0.5,
    p_mixup: float = 0.3,
    seed: int = 42,
    label: str = "label",
) -> DataFrame:
    """Gathered batches with their ``mode`` and, in step with ``members``, the ``places`` of their partners there.

    A batch is eligible from ``start_epoch`` on when it holds a label 1; an
    eligible batch draws cutmix with p_cutmix, mixup with p_mixup, else clean.
    Partners are the members in the order of a keyed draw, so that one can be
    its own partner.
    """
    eligible = (F.col("epoch") >= start_epoch) & F.exists("members", lambda m: m[label] == 1)
    draw = uniform(seed, "mix:mode", "epoch", "batch")
    mode = (
        F.when(~eligible, F.lit("clean"))
        .when(draw < F.lit(p_cutmix), F.lit("cutmix"))
        .when(draw < F.lit(p_cutmix + p_mixup), F.lit("mixup"))
        .otherwise(F.lit("clean"))
    )
    places = F.transform("members", lambda m, i: F.struct(uniform(seed, "mix:perm", "epoch", "batch", m["slot"]).alias("u"), i.alias("i")))
    return batches.withColumns({"mode": mode, "places": F.transform(F.sort_array(places), lambda p: p["i"])})


def pair_members(batches: DataFrame, *args, **kwargs) -> DataFrame:
    """``pair_places`` with the ``partners`` themselves instead of their places."""
    paired = pair_places(batches, *args, **kwargs)
    return paired.withColumn("partners", F.transform("places", lambda i: F.get("members", i))).drop("places")


def mix_plan(
    batches: DataFrame,
    epochs: int = 10,
    start_epoch: int = 6,
    p_cutmix: float = 0.5,
    p_mixup: float = 0.3,
    seed: int = 42,
    key: str = "photo_id",
    label: str = "label",
) -> DataFrame:
    """The same batches in every epoch, each with a mode and a partner for every slot; see ``pair_members``."""
    gathered = gather_batches(batches, key, label).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    paired = pair_members(gathered, start_epoch, p_cutmix, p_mixup, seed, label)
    rows = F.zip_with(
        "members",
        "partners",
        lambda m, p: F.struct(
            m["slot"].cast("int").alias("slot"),
            m[key].alias(key),
            m[label].cast("int").alias(label),
            p[key].alias(f"partner_{key}"),
            p[label].cast("int").alias(f"partner_{label}"),
        ),
    )
    rows = paired.select(F.col("epoch").cast("int"), F.col("batch").cast("long"), "mode", F.inline(rows))
    return rows.select("epoch", "batch", "slot", key, label, "mode", f"partner_{key}", f"partner_{label}")


def cutmix_box(lam: Column, cx: Column, cy: Column, size: int) -> dict[str, Column]:
    """Box corners and mixing weight for one draw (lambda, centre) on an S x S image.

    Side floor(S sqrt(1 - lambda)); corners centre -/+ floor(side / 2),
    clamped to [0, S]; weight 1 - box area / S^2.
    """
    side = F.floor(F.lit(float(size)) * F.sqrt(F.lit(1.0) - lam)).cast("int")
    half = F.floor(side / 2).cast("int")

    def clamp(c):
        return F.least(F.greatest(c, F.lit(0)), F.lit(size)).cast("int")

    x1, y1, x2, y2 = clamp(cx - half), clamp(cy - half), clamp(cx + half), clamp(cy + half)
    mix = F.lit(1.0) - (x2 - x1) * (y2 - y1) / F.lit(float(size * size))
    return {"x1": x1, "y1": y1, "x2": x2, "y2": y2, "mix": mix}


def drawn_box(size: int, seed: int) -> tuple[Column, dict[str, Column]]:
    """The lambda and box that a CutMix batch draws."""
    lam = uniform(seed, "cutmix:lambda", "epoch", "batch")
    cx = F.least(F.floor(uniform(seed, "cutmix:cx", "epoch", "batch") * size), F.lit(size - 1)).cast("int")
    cy = F.least(F.floor(uniform(seed, "cutmix:cy", "epoch", "batch") * size), F.lit(size - 1)).cast("int")
    return lam, cutmix_box(lam, cx, cy, size)


def cutmix_boxes(plan: DataFrame, size: int = 224, seed: int = 42, label: str = "label") -> DataFrame:
    """Box, recomputed mixing weight and soft label for every CutMix row.

    lambda ~ U(0, 1) per (epoch, batch) and the centre is a uniform integer
    pixel; the box is shared by the batch. The weight is 1 minus the pasted
    share of the image.
    """
    lam, box = drawn_box(size, seed)
    boxed = plan.filter(F.col("mode") == "cutmix").select("*", lam.alias("lambda"), *[c.alias(n) for n, c in box.items()])
    return boxed.withColumn(
        "soft_label", F.col("mix") * F.col(label) + (F.lit(1.0) - F.col("mix")) * F.col(f"partner_{label}")
    )


def mixup_weight(alpha: float, seed: int) -> Column:
    """max(lambda, 1 - lambda) with lambda ~ Beta(alpha, alpha) per (epoch, batch)."""
    lam = beta_symmetric(seed, "mixup:lambda", alpha, "epoch", "batch")
    return F.greatest(lam, F.lit(1.0) - lam)


def mix_weight(size: int = 224, alpha: float = 0.4, seed: int = 42) -> Column:
    """The part of a blend that an example keeps, as its CutMix or MixUp batch draws it; 1 in clean batches."""
    return (
        F.when(F.col("mode") == "cutmix", drawn_box(size, seed)[1]["mix"])
        .when(F.col("mode") == "mixup", mixup_weight(alpha, seed))
        .otherwise(F.lit(1.0))
    )


def blend_members(
    paired: DataFrame, mix: Column, *carry: str, key: str = "photo_id", label: str = "label", vector: str = "embedding"
) -> DataFrame:
    """One row per example: ``mix`` parts of its own vector and label, and the rest of its partner's.

    The members of ``paired`` batches hold key, label, vector and the ``carry`` columns, which stay as they are.
    """

    def blended(m: Column, p: Column) -> Column:
        kept, given = F.col("mix"), F.lit(1.0) - F.col("mix")
        return F.struct(
            m["slot"].cast("int").alias("slot"),
            m[key].alias(key),
            p[key].alias(f"partner_{key}"),
            (kept * m[label] + given * p[label]).alias("soft_label"),
            F.zip_with(m[vector], p[vector], lambda a, b: (kept * a + given * b).cast("float")).alias(vector),
            *[m[c].alias(c) for c in carry],
        )

    rows = paired.withColumn("mix", mix).select(
        F.col("epoch").cast("int"), F.col("batch").cast("long"), "mix", F.inline(F.zip_with("members", "partners", blended))
    )
    return rows.select("epoch", "batch", "slot", key, f"partner_{key}", "mix", "soft_label", vector, *carry)


def blend_arrays(batch: pa.RecordBatch, *carry: str, label: str = "label", vector: str = "embedding") -> tuple[np.ndarray, np.ndarray]:
    """The soft labels of ``blend_members``, and its vectors with the ``carry`` ones behind them, one row per example.

    For use inside a task, on rows of ``pair_places`` with their ``mix``: blending whole
    columns at a time costs far less than an expression for every element.
    """
    lists = batch.column("members")
    lengths = lists.value_lengths().to_numpy()
    rows = lists.flatten()
    fields = dict(zip([f.name for f in rows.type], rows.flatten()))
    numbers = lambda column: column.to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = lambda name: numbers(fields[name].flatten()).reshape(len(rows), -1)
    partner = np.repeat(np.cumsum(lengths) - lengths, lengths) + batch.column("places").flatten().to_numpy()
    mix = np.repeat(numbers(batch.column("mix")), lengths)

    def blended(own: np.ndarray, kept: np.ndarray) -> np.ndarray:
        return kept * own + (1.0 - kept) * own[partner]

    vectors = blended(matrix(vector), mix[:, None]).astype(np.float32)
    return blended(numbers(fields[label]), mix), np.hstack([vectors, *[matrix(c) for c in carry]])
