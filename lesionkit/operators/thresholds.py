"""Threshold grids, sweeps and operating-point selection.

A sweep never rescans the scores per grid point. Each score is mapped once to
the index of the highest grid point at or below it (checked against the grid
value itself, so float rounding cannot misplace a score), counts are
aggregated per (group, index, label), and a reverse cumulative window over at
most a few hundred rows per group yields the counts at every grid point.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """Grid points k/denominator for k = first, first+step, ..., last."""

    name: str
    denominator: int
    first: int
    last: int
    step: int
    keep_empty: bool

    @property
    def scale(self) -> int:
        return self.denominator // self.step

    @property
    def offset(self) -> int:
        return self.first // self.step

    @property
    def size(self) -> int:
        return (self.last - self.first) // self.step + 1

    def value(self, j: int) -> float:
        return (self.first + j * self.step) / self.denominator


# Threshold grids: f1 is 0.05..0.95 by 0.01 (91 points), coarse 0.05..0.94 by
# 0.01 (90), fine 0.050..0.955 by 0.005 (182). Coarse and fine leave out points
# that predict no positive.
GRIDS = {
    "f1": Grid("f1", 100, 5, 95, 1, True),
    "coarse": Grid("coarse", 100, 5, 94, 1, False),
    "fine": Grid("fine", 1000, 50, 955, 5, False),
}


def grid_index(score: Column, grid: Grid) -> Column:
    """Index of the highest grid point <= score; -1 below the grid.

    The estimate floor(score * scale) is corrected by comparing the score with
    the grid values themselves (m / scale as a double equals k / denominator
    rounded once).
    """
    scale = float(grid.scale)
    m = F.floor(score * F.lit(scale))
    m = F.when(m / F.lit(scale) > score, m - 1).otherwise(m)
    m = F.when((m + 1) / F.lit(scale) <= score, m + 1).otherwise(m)
    j = m - F.lit(grid.offset)
    return F.when(j < 0, F.lit(-1)).otherwise(F.least(j, F.lit(grid.size - 1))).cast("int")


def grid_value(j: Column, grid: Grid) -> Column:
    """Grid point j as a double: the integer k = first + j step divided once by the denominator."""
    return (F.lit(grid.first) + j * F.lit(grid.step)).cast("double") / F.lit(float(grid.denominator))


def threshold_sweep(
    df: DataFrame,
    grid: str | Grid = "fine",
    by: tuple[str, ...] = ("run_id",),
    label: str = "true_label",
    score: str = "score",
    keep_empty: bool | None = None,
) -> DataFrame:
    """Confusion counts, precision and recall at every grid point per group."""
    g = GRIDS[grid] if isinstance(grid, str) else grid
    keep = g.keep_empty if keep_empty is None else keep_empty
    by = list(by)
    counts = (
        df.select(*by, grid_index(F.col(score), g).alias("_j"), F.col(label).alias("_y"))
        .groupBy(*by, "_j")
        .agg(F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") != 1).alias("_neg"))
    )
    totals = counts.groupBy(*by).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    spine = totals.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(g.size - 1)))).withColumn(
        "threshold", grid_value(F.col("_j"), g)
    )
    w = Window.partitionBy(*by).orderBy(F.col("_j").desc()).rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        spine.join(counts, [*by, "_j"], "left")
        .withColumn("tp", F.sum(F.coalesce("_pos", F.lit(0))).over(w))
        .withColumn("fp", F.sum(F.coalesce("_neg", F.lit(0))).over(w))
        .withColumn("fn", F.col("_P") - F.col("tp"))
        .withColumn("tn", F.col("_N") - F.col("fp"))
    )
    if not keep:
        swept = swept.filter(F.col("tp") + F.col("fp") > 0)
    return swept.select(
        *by,
        "threshold",
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        _ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        _ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
    )


def _ratio(num, den: Column) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    return F.when(den == 0, F.lit(0.0)).otherwise(n / den)


def best_f_threshold(sweep: DataFrame, beta: float = 1.0, by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Grid point with the highest F-beta per group; ties to the lowest threshold."""
    b2 = float(beta) ** 2
    den = F.lit(1.0 + b2) * F.col("tp") + F.lit(b2) * F.col("fn") + F.col("fp")
    f = F.when(den == 0, F.lit(0.0)).otherwise(F.lit(1.0 + b2) * F.col("tp") / den)
    w = Window.partitionBy(*by).orderBy(F.col("f").desc(), F.col("threshold").asc())
    return (
        sweep.withColumn("f", f)
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select(*by, "threshold", "f", "precision", "recall", "tp", "fp", "fn")
    )


def recall_at_precision(
    df: DataFrame,
    floor: float = 0.40,
    relax: tuple[float, ...] = (0.01, 0.02),
    default: float = 0.5,
    by: tuple[str, ...] = ("run_id",),
    label: str = "true_label",
    score: str = "score",
    grid: str = "fine",
) -> DataFrame:
    """Highest-recall grid point whose precision meets a floor, relaxing it.

    Precision is compared in integers (10000 tp >= f (tp + fp), f the floor
    in units of 1e-4), so a precision of exactly the floor qualifies. Each
    point gets the strictest floor tier it meets; the strictest tier that any
    point meets is used, and within it the highest recall (highest tp) wins,
    ties to the lowest threshold. Without any candidate the default threshold
    is used with a null floor. Returns the counts at the chosen threshold.
    """
    by = list(by)
    full = threshold_sweep(df, grid, by, label, score, keep_empty=True)
    floors = [floor] + [floor - r for r in relax]
    tier = F.lit(None).cast("int")
    for i in reversed(range(len(floors))):
        f_units = int(round(floors[i] * 10000))
        meets = F.lit(10000) * F.col("tp") >= F.lit(f_units) * (F.col("tp") + F.col("fp"))
        tier = F.when(meets, F.lit(i)).otherwise(tier)
    floor_of = F.lit(None).cast("double")
    for i in reversed(range(len(floors))):
        floor_of = F.when(F.col("_tier") == i, F.lit(round(floors[i], 6))).otherwise(floor_of)
    cands = full.filter((F.col("tp") > 0) & (F.col("tp") + F.col("fp") > 0)).withColumn("_tier", tier)
    cands = cands.filter(F.col("_tier").isNotNull())
    w_tier = Window.partitionBy(*by)
    cands = cands.withColumn("_best_tier", F.min("_tier").over(w_tier)).filter(F.col("_tier") <= F.col("_best_tier"))
    w = Window.partitionBy(*by).orderBy(F.col("tp").desc(), F.col("threshold").asc())
    picked = (
        cands.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .withColumn("_tier", F.col("_best_tier"))
        .select(*by, F.col("threshold").alias("_picked"), floor_of.alias("floor_used"))
    )
    chosen = full.select(*by).distinct().join(picked, by, "left").select(
        *by, F.coalesce("_picked", F.lit(float(default))).alias("threshold"), "floor_used"
    )
    return chosen.join(full, [*by, "threshold"], "left").select(
        *by, "threshold", "floor_used", "precision", "recall", "tp", "fp", "fn", "tn"
    )


def counts_at(df: DataFrame, thresholds: DataFrame, by: tuple[str, ...] = ("run_id",), label: str = "true_label", score: str = "score") -> DataFrame:
    """Confusion counts and metrics at a per-group threshold table (by, threshold)."""
    by = list(by)
    t = thresholds.select(*by, F.col("threshold").alias("_t"))
    pred = F.col(score) >= F.col("_t")
    pos = F.col(label) == 1
    agg = (
        df.join(F.broadcast(t), by)
        .groupBy(*by, "_t")
        .agg(
            F.count_if(pred & pos).alias("tp"),
            F.count_if(pred & ~pos).alias("fp"),
            F.count_if(~pred & pos).alias("fn"),
            F.count_if(~pred & ~pos).alias("tn"),
        )
        .withColumnRenamed("_t", "threshold")
    )
    return with_rates(agg)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and accuracy to confusion counts; 0 on a zero denominator."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return counts.select(
        *[c for c in counts.columns if c not in ("tp", "fp", "fn", "tn")],
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        _ratio("tp", tp + fp).alias("precision"),
        _ratio("tp", tp + fn).alias("recall"),
        _ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
        _ratio(tp + tn, n).alias("accuracy"),
    )


def transfer_threshold(
    val: DataFrame,
    test: DataFrame,
    floor: float = 0.40,
    modes: tuple[str, ...] = ("frozen", "fallback", "retune"),
    by: tuple[str, ...] = ("run_id",),
) -> DataFrame:
    """Carry a validation threshold to test: frozen, precision fallback, or retuned.

    In frozen mode only validation labels influence the threshold. Fallback
    keeps the validation threshold when test precision at it meets the floor
    (compared in integers; 0 without a true positive), else uses the test-tuned one.
    A run without validation or without test scores gets 0.5 in place of that side's threshold.
    """
    by = list(by)
    runs = val.select(*by).union(test.select(*by)).distinct()
    from_val = recall_at_precision(val, floor, by=by).select(*by, F.col("threshold").alias("_tv"))
    from_test = recall_at_precision(test, floor, by=by).select(*by, F.col("threshold").alias("_tt"))
    plan = runs.join(from_val, by, "left").join(from_test, by, "left").fillna(0.5, ["_tv", "_tt"])
    test_full = threshold_sweep(test, "fine", by, keep_empty=True)
    at_val = test_full.select(*by, F.col("threshold").alias("_tv"), "tp", "fp")
    f_units = int(round(floor * 10000))
    keeps = (F.col("tp") > 0) & (F.lit(10000) * F.col("tp") >= F.lit(f_units) * (F.col("tp") + F.col("fp")))
    plan = plan.join(at_val, [*by, "_tv"], "left").select(*by, "_tv", "_tt", F.coalesce(keeps, F.lit(False)).alias("_keeps"))
    rows = []
    for mode in modes:
        if mode == "frozen":
            t, src = F.col("_tv"), F.lit("val")
        elif mode == "retune":
            t, src = F.col("_tt"), F.lit("test")
        elif mode == "fallback":
            t = F.when(F.col("_keeps"), F.col("_tv")).otherwise(F.col("_tt"))
            src = F.when(F.col("_keeps"), F.lit("val")).otherwise(F.lit("test"))
        else:
            raise ValueError(f"unknown mode {mode}")
        rows.append(plan.select(*by, F.lit(mode).alias("mode"), t.alias("threshold"), src.alias("source")))
    chosen = rows[0]
    for r in rows[1:]:
        chosen = chosen.unionByName(r)
    counts = test_full.select(*by, "threshold", "tp", "fp", "fn", "tn")
    counted = chosen.join(counts, [*by, "threshold"], "left").fillna(0, ["tp", "fp", "fn", "tn"])
    rated = with_rates(counted)
    return rated.select(
        *by, "mode", "threshold", "source", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )
