"""Classification metrics over score tables, grouped by run or any key.

Curves and the exact AUC need running sums over scores in order. Running sums
are taken in two levels so no group's scores meet in one task: fixed-width
score buckets are totalled, the bucket totals give offsets, and the final
running sum runs inside each (group, bucket) only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.operators.thresholds import _ratio, with_rates

# Fixed-width score buckets used to split running sums; scores are clamped
# into [0, 1] for bucketing only, which keeps buckets monotone in the score.
SCORE_BUCKETS = 65_536
# Values that a sketch keeps per level; its rank error is then about 0.1 %.
SKETCH_SIZE = 1600


def _score_bucket(score: Column, buckets: int = SCORE_BUCKETS) -> Column:
    clamped = F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0))
    return F.least(F.floor(clamped * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def confusion_matrix(df: DataFrame, by=("run_id",), label: str = "true_label", pred: str = "pred") -> DataFrame:
    """TN, FP, FN, TP per group in one aggregate; all four always present."""
    pos = F.col(label) == 1
    p = F.col(pred) == 1
    return df.groupBy(*by).agg(
        F.count_if(~pos & ~p).cast("long").alias("tn"),
        F.count_if(~pos & p).cast("long").alias("fp"),
        F.count_if(pos & ~p).cast("long").alias("fn"),
        F.count_if(pos & p).cast("long").alias("tp"),
    )


def binary_metrics(df: DataFrame, threshold: float = 0.5, by=("run_id",), label: str = "true_label", score: str = "score") -> DataFrame:
    """Accuracy, precision, recall and F1 at score >= threshold; 0 on a zero denominator."""
    pred = df.withColumn("pred", (F.col(score) >= F.lit(float(threshold))).cast("int"))
    m = with_rates(confusion_matrix(pred, by, label))
    return m.select(*by, F.lit(float(threshold)).alias("threshold"), "accuracy", "precision", "recall", "f1")


def classification_report(df: DataFrame, by=("run_id",), label: str = "true_label", pred: str = "pred") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows."""
    by = list(by)
    cm = confusion_matrix(df, by, label, pred)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def f1(p: Column, r: Column) -> Column:
        return F.when(p + r == 0, F.lit(0.0)).otherwise(F.lit(2.0) * p * r / (p + r))

    p1, r1 = _ratio("tp", tp + fp), _ratio("tp", tp + fn)
    p0, r0 = _ratio("tn", tn + fn), _ratio("tn", tn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)
    wide = cm.select(
        *by,
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        acc.alias("acc"), n.alias("n"),
    )
    rows = [
        ("0", "p0", "r0", "f0", "s0"),
        ("1", "p1", "r1", "f1", "s1"),
        ("accuracy", "acc", "acc", "acc", "n"),
    ]
    parts = [
        wide.select(*by, F.lit(name).alias("row"), F.col(p).alias("precision"), F.col(r).alias("recall"), F.col(f).alias("f1"), F.col(s).cast("long").alias("support"))
        for name, p, r, f, s in rows
    ]
    macro = wide.select(
        *by, F.lit("macro").alias("row"),
        ((F.col("p0") + F.col("p1")) / 2).alias("precision"),
        ((F.col("r0") + F.col("r1")) / 2).alias("recall"),
        ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
        F.col("n").cast("long").alias("support"),
    )

    def wmean(a: str, b: str) -> Column:
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    weighted = wide.select(
        *by, F.lit("weighted").alias("row"),
        wmean("p0", "p1").alias("precision"), wmean("r0", "r1").alias("recall"), wmean("f0", "f1").alias("f1"),
        F.col("n").cast("long").alias("support"),
    )
    out = parts[0]
    for p in parts[1:] + [macro, weighted]:
        out = out.unionByName(p)
    return out


def _clamp(p: Column, eps: float = 1e-7) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def cross_entropy(
    df: DataFrame,
    smoothing: float = 0.0,
    w0: float = 1.0,
    w1: float = 1.0,
    by=("run_id",),
    label: str = "true_label",
    score: str = "score",
) -> DataFrame:
    """Mean weighted binary cross-entropy with label smoothing, averaged over rows."""
    p = _clamp(F.col(score))
    t = F.col(label).cast("double")
    ts = t * F.lit(1.0 - smoothing) + F.lit(smoothing / 2.0)
    w = (F.lit(1.0) - t) * F.lit(w0) + t * F.lit(w1)
    loss = -(ts * F.log(p) + (F.lit(1.0) - ts) * F.log(F.lit(1.0) - p)) * w
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("rows"), F.avg(loss).alias("loss"))


def focal_loss(
    df: DataFrame,
    alpha: tuple[float, float] = (0.38, 0.62),
    gamma: float = 1.5,
    smoothing: float = 0.03,
    by=("run_id",),
    label: str = "true_label",
    score: str = "score",
) -> DataFrame:
    """Mean focal loss alpha_y (1 - p_y)^gamma CE, smoothing 1 - s on the true class."""
    p1 = _clamp(F.col(score))
    p0 = F.lit(1.0) - p1
    y1 = F.col(label) == 1
    py = F.when(y1, p1).otherwise(p0)
    po = F.when(y1, p0).otherwise(p1)
    a = F.when(y1, F.lit(alpha[1])).otherwise(F.lit(alpha[0]))
    ce = -(F.lit(1.0 - smoothing) * F.log(py) + F.lit(smoothing) * F.log(po))
    loss = a * F.pow(F.lit(1.0) - py, F.lit(gamma)) * ce
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("rows"), F.avg(loss).alias("loss"))


def equal_bin(score: Column, bins: int) -> Column:
    """The bin b with b/bins <= score < (b+1)/bins; a score of 1 falls into the last.

    Rounding in the product can miss the bin by one next to an edge, so the
    score is compared with the edges themselves.
    """
    near = F.floor(score * F.lit(bins))
    low, high = near / F.lit(float(bins)), (near + 1) / F.lit(float(bins))
    exact = F.when(score < low, near - 1).when(score >= high, near + 1).otherwise(near)
    return F.least(exact, F.lit(bins - 1)).cast("int")


def score_histogram(df: DataFrame, bins: int = 40, by=("run_id",), label: str = "true_label", score: str = "score") -> DataFrame:
    """Per-class density on equal bins over [0, 1]; every bin of both classes appears."""
    by = list(by)
    b = equal_bin(F.col(score), bins)
    counts = df.groupBy(*by, F.col(label).alias("label"), b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    totals = df.groupBy(*by).agg(
        F.count_if(F.col(label) == 0).alias("_n0"), F.count_if(F.col(label) == 1).alias("_n1")
    )
    grid = totals.withColumn("label", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    out = grid.join(counts, [*by, "label", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    class_total = F.when(F.col("label") == 1, F.col("_n1")).otherwise(F.col("_n0"))
    width = 1.0 / bins
    return out.select(
        *by,
        F.col("label").cast("int"),
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        "count",
        F.when(class_total == 0, F.lit(None).cast("double")).otherwise(F.col("count") / (class_total * F.lit(width))).alias("density"),
    )


def score_counts(df: DataFrame, by=("run_id",), label: str = "true_label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score, with running totals from the top.

    Adds ``cum_pos`` and ``cum_neg``: rows with score >= this score. Running
    sums use bucket offsets, so each window covers one (group, bucket).
    """
    by = list(by)
    per_score = df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    ).withColumn("_b", _score_bucket(F.col("score")))
    bucket_totals = per_score.groupBy(*by, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    w_above = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_totals.select(
        *by, "_b",
        F.coalesce(F.sum("_bp").over(w_above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(w_above), F.lit(0)).alias("_on"),
    )
    w_in = Window.partitionBy(*by, "_b").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_score.join(offsets, [*by, "_b"])
        .withColumn("cum_pos", F.col("_op") + F.sum("pos").over(w_in))
        .withColumn("cum_neg", F.col("_on") + F.sum("neg").over(w_in))
        .drop("_b", "_op", "_on")
    )


def roc_auc(df: DataFrame, by=("run_id",), label: str = "true_label", score: str = "score") -> DataFrame:
    """Exact AUC: pairs where the positive scores higher, ties counted half, over P*N.

    Null when a class is absent.
    """
    return auc_from_counts(score_counts(df, by, label, score), by)


def auc_from_counts(c: DataFrame, by=("run_id",)) -> DataFrame:
    """AUC from positives and negatives per score, with the positives at or above it in ``cum_pos``.

    Pairs are counted in double precision: their number outgrows 64-bit integers.
    """
    by = list(by)
    above = F.col("cum_pos") - F.col("pos")
    agg = c.groupBy(*by).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("neg") * (above.cast("double") + F.col("pos") * F.lit(0.5))).alias("_wins"),
    )
    pn = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(
        *by,
        F.col("positives").cast("long"),
        F.col("negatives").cast("long"),
        F.when(pn == 0, F.lit(None).cast("double")).otherwise(F.col("_wins") / pn).alias("auc"),
    )


def approx_roc_auc(df: DataFrame, by=("run_id",), label: str = "true_label", score: str = "score", buckets: int = 1 << 20) -> DataFrame:
    """AUC from fixed-size score summaries: counts per (group, score bucket).

    Pairs in the same bucket count as ties, so the error is at most half the
    share of pairs that fall within 1/buckets of each other. Memory is bounded
    by groups x buckets whatever the number of rows.
    """
    by = list(by)
    b = _score_bucket(F.col(score), buckets)
    return roc_auc(df.select(*by, F.col(label), (b / F.lit(float(buckets))).alias(score)), by, label, score)


def summarise_scores(df: DataFrame, by: list[str], label: str = "true_label", score: str = "score") -> DataFrame:
    """Per group and class, the number of scores and a quantile sketch of them, of bounded size.

    Sketches of different rows can be merged, so that later scores add to a stored summary.
    """
    return df.groupBy(*by, (F.col(label) == 1).alias("positive")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(F.col(score).cast("double"), SKETCH_SIZE).alias("sketch")
    )


def auc_from_summaries(summaries: DataFrame, by: list[str], points: int = 256) -> DataFrame:
    """(positives, negatives, auc) per group from one summary per class: exact counts, AUC within 0.01.

    The AUC is that of ``points`` scores of each class at even ranks, ties counting
    half. Null when a class is absent.
    """
    side = lambda positive, c: F.max(F.when((F.col("positive") == positive) & (F.col("n") > 0), F.col(c)))
    wide = summaries.groupBy(*by).agg(
        F.coalesce(side(True, "n"), F.lit(0)).alias("positives"),
        F.coalesce(side(False, "n"), F.lit(0)).alias("negatives"),
        side(True, "sketch").alias("_high"),
        side(False, "sketch").alias("_low"),
    )
    ranks = F.lit([(i + 0.5) / points for i in range(points)])
    wide = wide.withColumns({c: F.kll_sketch_get_quantile_double(c, ranks) for c in ("_high", "_low")})

    def wins(high: Column) -> Column:
        below = F.filter("_low", lambda s: s <= high)
        return F.size(below) - 0.5 * F.size(F.filter(below, lambda s: s == high))

    auc = F.aggregate("_high", F.lit(0.0), lambda total, s: total + wins(s)) / float(points**2)
    return wide.select(*by, "positives", "negatives", F.when((F.col("positives") > 0) & (F.col("negatives") > 0), auc).alias("auc"))


def roc_curve(df: DataFrame, by=("run_id",), label: str = "true_label", score: str = "score") -> DataFrame:
    """FPR and TPR at every distinct score, descending, with a first point at +inf."""
    return roc_points(score_counts(df, by, label, score), by)


def roc_points(c: DataFrame, by=("run_id",)) -> DataFrame:
    """``roc_curve`` from the rows of ``score_counts``."""
    by = list(by)
    totals = c.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pts = c.join(totals, by).select(
        *by,
        F.col("score").alias("threshold"),
        F.when(F.col("_N") == 0, F.lit(None).cast("double")).otherwise(F.col("cum_neg") / F.col("_N")).alias("fpr"),
        F.when(F.col("_P") == 0, F.lit(None).cast("double")).otherwise(F.col("cum_pos") / F.col("_P")).alias("tpr"),
    )
    origin = totals.select(
        *by,
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("_N") == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") == 0, F.lit(None).cast("double")).otherwise(F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(pts)


def pr_curve(df: DataFrame, by=("run_id",), label: str = "true_label", score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score, with prevalence and step-wise average precision."""
    return precision_points(score_counts(df, by, label, score), by)


def precision_points(c: DataFrame, by=("run_id",)) -> DataFrame:
    """``pr_curve`` from the rows of ``score_counts``."""
    by = list(by)
    totals = c.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    pts = c.join(totals, by).select(
        *by,
        F.col("score").alias("threshold"),
        "pos",
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.when(F.col("_P") == 0, F.lit(None).cast("double")).otherwise(F.col("cum_pos") / F.col("_P")).alias("recall"),
        (F.col("_P") / (F.col("_P") + F.col("_N"))).alias("prevalence"),
        "_P",
    )
    # (recall - previous recall) at a score is pos(score) / P, so the step sum
    # needs no ordering: average precision = sum(pos * precision) / P.
    ap = pts.groupBy(*by).agg(
        F.when(F.first("_P") == 0, F.lit(None).cast("double"))
        .otherwise(F.sum(F.col("pos") * F.col("precision")) / F.first("_P"))
        .alias("average_precision")
    )
    return pts.join(ap, by).select(*by, "threshold", "precision", "recall", "prevalence", "average_precision")
