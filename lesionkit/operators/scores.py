"""Score tables: cleanup, view averaging, thresholding and ensembling.

Scores are a long table keyed by (run, photo, view). Every operator here is a
column expression or one keyed aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEUTRAL_SCORE = 0.5


def is_finite(col: Column | str) -> Column:
    """True for a number that is neither NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def sanitize_scores(df: DataFrame, score: str = "score", fill: float = NEUTRAL_SCORE, flag: str | None = "replaced") -> DataFrame:
    """Replace NaN and infinite scores with ``fill``; optionally flag each replacement."""
    ok = is_finite(score)
    out = df
    if flag:
        out = out.withColumn(flag, ~ok)
    return out.withColumn(score, F.when(ok, F.col(score)).otherwise(F.lit(fill)))


def distinct_scores(view_scores: DataFrame) -> DataFrame:
    """Drop repeated score rows; rows equal in (run, photo, view) are copies."""
    return view_scores.dropDuplicates(["run_id", "photo_id", "view"])


def clean_view_scores(view_scores: DataFrame) -> DataFrame:
    """Distinct score rows with non-finite scores set to the neutral 0.5."""
    return sanitize_scores(distinct_scores(view_scores), flag=None)


def view_average(view_scores: DataFrame, by: tuple[str, ...] = ("run_id", "photo_id")) -> DataFrame:
    """Mean probability over each photo's distinct views, per run.

    Rows are hash-partitioned once on (run, photo); the de-duplication on
    (run, photo, view) and the average both reuse that partitioning, so the
    plan has a single exchange. The label is the clean view's label.
    """
    keyed = view_scores.repartition(*by)
    clean = sanitize_scores(keyed.dropDuplicates([*by, "view"]), flag=None)
    return clean.groupBy(*by).agg(
        F.min_by("true_label", "view").alias("true_label"),
        F.count(F.lit(1)).alias("views"),
        F.avg("score").alias("score"),
    )


def clean_view(view_scores: DataFrame, view: int = 0) -> DataFrame:
    """One row per (run, photo) holding the given view's cleaned score."""
    return clean_view_scores(view_scores.filter(F.col("view") == view)).select(
        "run_id", "photo_id", "true_label", "score"
    )


def apply_threshold(
    df: DataFrame,
    threshold: float | DataFrame = 0.5,
    mode: str = "threshold",
    score: str = "score",
    by: str = "run_id",
    out: str = "pred",
) -> DataFrame:
    """Predict 1 when score >= t (threshold mode) or score > 0.5 (argmax mode).

    ``threshold`` is a number or a table (by, threshold); a table is joined
    with a broadcast hint, as it holds one row per run.
    """
    if mode == "argmax":
        return df.withColumn(out, (F.col(score) > F.lit(0.5)).cast("int"))
    if isinstance(threshold, DataFrame):
        t = threshold.select(by, F.col("threshold").alias("_t"))
        joined = df.join(F.broadcast(t), by, "left")
        return joined.withColumn(out, (F.col(score) >= F.col("_t")).cast("int")).drop("_t")
    return df.withColumn(out, (F.col(score) >= F.lit(float(threshold))).cast("int"))


def ensemble(
    averaged: DataFrame, run_a: str, run_b: str, weight_a: float = 0.5, weight_b: float = 0.5
) -> DataFrame:
    """Weighted sum of two runs' view-averaged scores per photo, not renormalised.

    Both runs are read in one pass and pivoted by a keyed aggregate on photo;
    photos missing from either run are left out.
    """
    both = averaged.filter(F.col("run_id").isin(run_a, run_b))
    is_a = F.col("run_id") == run_a
    per_photo = both.groupBy("photo_id").agg(
        F.max(F.when(is_a, F.col("true_label"))).alias("label"),
        F.max(F.when(is_a, F.col("score"))).alias("score_a"),
        F.max(F.when(~is_a, F.col("score"))).alias("score_b"),
    )
    per_photo = per_photo.filter(F.col("score_a").isNotNull() & F.col("score_b").isNotNull())
    combined = F.lit(weight_a) * F.col("score_a") + F.lit(weight_b) * F.col("score_b")
    return per_photo.select(
        "photo_id",
        F.col("label").cast("int"),
        "score_a",
        "score_b",
        combined.alias("score"),
        (combined >= F.lit(0.5)).cast("int").alias("pred"),
    )
