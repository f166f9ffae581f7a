"""Evaluation jobs over the scores that training runs write.

Each job reads ``view_scores`` (and run settings or the sheet where needed)
from a data folder and returns a DataFrame. Scores are de-duplicated on
(run, photo, view) and non-finite scores count as the neutral 0.5 throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lesionkit.functions.text import label_code, strip
from lesionkit.operators import intervals, metrics, resolve, scores, thresholds
from lesionkit.operators.history import early_stopping as stop_epochs
from lesionkit.operators.manifest import latest_rows
from lesionkit.session import ship_package, work_dir
from lesionkit.sources.sinks import write_run
from lesionkit.sources.tables import read_table

HEADLINE_RUN = "r12"
BASELINE_RUN = "r01"
ENSEMBLE_RUNS = ("r04", "r12")


def _view_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_scores")


def _averaged(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.view_average(_view_scores(spark, data_dir))


def sanitize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct score rows with NaN and infinite scores set to 0.5 and flagged."""
    df = scores.distinct_scores(_view_scores(spark, data_dir))
    return scores.sanitize_scores(df).select("run_id", "photo_id", "view", "true_label", "score", "replaced")


def predict_at_threshold(spark: SparkSession, data_dir: str, threshold: float | DataFrame = 0.5, mode: str = "threshold") -> DataFrame:
    """Predicted class of each run's clean-view score at a threshold."""
    clean = scores.clean_view(_view_scores(spark, data_dir), 0)
    return scores.apply_threshold(clean, threshold, mode).select("run_id", "photo_id", "true_label", "score", "pred")


def view_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability over each photo's views, per run."""
    return _averaged(spark, data_dir).select("run_id", "photo_id", "true_label", F.col("views").cast("long"), "score")


def report_scores(averaged: DataFrame, counts: DataFrame, floor: float = 0.40) -> DataFrame:
    """One row per run: AUC, the threshold tuned for recall at a precision, and the counts and metrics there.

    ``counts`` are the rows of ``metrics.score_counts``.
    """
    pick = thresholds.recall_at_precision(averaged, floor)
    report = metrics.auc_from_counts(counts).join(pick, "run_id").withColumn("photos", F.col("positives") + F.col("negatives"))
    columns = ["run_id", "photos", "positives", "auc", "threshold", "tn", "fp", "fn", "tp"]
    return thresholds.with_rates(report.select(columns)).select(*columns, "precision", "recall", "f1", "accuracy")


def evaluate_scores(averaged: DataFrame, counts: DataFrame, floor: float = 0.40) -> dict[str, DataFrame]:
    """Report row, predictions, curves and histogram for view-averaged scores of some runs."""
    report = report_scores(averaged, counts, floor)
    predictions = scores.apply_threshold(averaged, report.select("run_id", "threshold"))
    return {
        "report": report,
        "predictions": predictions.select("run_id", "photo_id", "true_label", "score", "pred"),
        "roc": metrics.roc_points(counts),
        "pr": metrics.precision_points(counts),
        "histogram": metrics.score_histogram(averaged),
    }


def evaluate_run(spark: SparkSession, data_dir: str, run_id: str = HEADLINE_RUN, out_dir: str | None = None) -> DataFrame:
    """One report row for a run: AUC, tuned threshold, counts and summary metrics.

    Also writes the run's predictions, ROC, precision-recall and histogram
    tables and the report, partitioned by run so only this run is replaced.
    """
    vs = _view_scores(spark, data_dir).filter(F.col("run_id") == run_id)
    averaged = scores.view_average(vs).persist()
    counts = metrics.score_counts(averaged).persist()
    tables = evaluate_scores(averaged, counts)
    target = out_dir or work_dir(spark, "evaluate_run")
    write_run(tables, target)
    counts.unpersist()
    averaged.unpersist()
    return spark.read.parquet(f"{target}/report").filter(F.col("run_id") == run_id).select(
        *tables["report"].columns
    )


def evaluate_by_lesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run judged by lesion: the mean score of a lesion's photos, which is positive when any of them is.

    Photos without a lesion record are lesions of their own.
    """
    records = latest_rows(read_table(spark, data_dir, "photo_manifest")).select("photo_id", "record_id")
    photos = _averaged(spark, data_dir).join(records, "photo_id", "left")
    alone = F.when(F.col("record_id").isNull(), F.col("photo_id"))
    lesions = photos.groupBy("run_id", "record_id", alone.alias("alone")).agg(
        F.round(F.avg("score"), 9).alias("score"), F.max("true_label").alias("true_label"), F.count(F.lit(1)).alias("photos")
    )
    report = report_scores(lesions, metrics.score_counts(lesions)).withColumnRenamed("photos", "lesions")
    sizes = lesions.groupBy("run_id").agg(F.sum("photos").alias("photos"))
    return report.join(sizes, "run_id").select(
        "run_id", "photos", "lesions", "positives", "auc", "threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f1"
    )


def ensemble_two_runs(spark: SparkSession, data_dir: str, run_a: str = ENSEMBLE_RUNS[0], run_b: str = ENSEMBLE_RUNS[1], weights=(0.5, 0.5)) -> DataFrame:
    """Weighted sum of two runs' view-averaged scores per photo both scored."""
    return scores.ensemble(_averaged(spark, data_dir), run_a, run_b, *weights)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """TN, FP, FN, TP per run at score >= threshold on view-averaged scores."""
    pred = scores.apply_threshold(_averaged(spark, data_dir), threshold)
    return metrics.confusion_matrix(pred)


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 per run at a threshold."""
    return metrics.binary_metrics(_averaged(spark, data_dir), threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class and summary rows of precision, recall, F1 and support per run."""
    pred = scores.apply_threshold(_averaged(spark, data_dir), threshold)
    return metrics.classification_report(pred)


def cross_entropy_loss(spark: SparkSession, data_dir: str, smoothing: float = 0.0, w0: float = 1.0, w1: float = 1.0) -> DataFrame:
    """Mean binary cross-entropy of each run's clean-view scores."""
    return metrics.cross_entropy(scores.clean_view(_view_scores(spark, data_dir), 0), smoothing, w0, w1)


def focal_loss(spark: SparkSession, data_dir: str, alpha=(0.38, 0.62), gamma: float = 1.5, smoothing: float = 0.03) -> DataFrame:
    """Mean focal loss of each run's clean-view scores."""
    return metrics.focal_loss(scores.clean_view(_view_scores(spark, data_dir), 0), alpha, gamma, smoothing)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Per-class score density on equal bins for each run."""
    return metrics.score_histogram(_averaged(spark, data_dir), bins)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per run at every distinct view-averaged score."""
    return metrics.roc_curve(_averaged(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per run, ties counted half."""
    return metrics.roc_auc(_averaged(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per run from bounded-size score summaries."""
    return metrics.approx_roc_auc(_averaged(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per run with prevalence and average precision."""
    return metrics.pr_curve(_averaged(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str, grid: str = "fine") -> DataFrame:
    """Confusion counts, precision and recall per run at every grid point."""
    return thresholds.threshold_sweep(_averaged(spark, data_dir), grid)


def best_f1_threshold(spark: SparkSession, data_dir: str, beta: float = 1.0) -> DataFrame:
    """Per run, the f1-grid point with the highest F-beta; ties to the lowest."""
    sweep = thresholds.threshold_sweep(_averaged(spark, data_dir), "f1")
    return thresholds.best_f_threshold(sweep, beta)


def recall_at_precision_threshold(spark: SparkSession, data_dir: str, floor: float = 0.40) -> DataFrame:
    """Per run, the fine-grid point with the highest recall at precision >= floor."""
    pick = thresholds.recall_at_precision(_averaged(spark, data_dir), floor)
    return pick.select("run_id", "threshold", "floor_used", "precision", "recall", "tp", "fp")


def transfer_threshold(spark: SparkSession, data_dir: str, floor: float = 0.40) -> DataFrame:
    """Validation threshold carried to test in frozen, fallback and retune modes.

    The held-out photos are split by photo_id parity: even is val, odd test.
    """
    avg = _averaged(spark, data_dir)
    val = avg.filter(F.col("photo_id") % 2 == 0)
    test = avg.filter(F.col("photo_id") % 2 == 1)
    return thresholds.transfer_threshold(val, test, floor)


def _auc_and_pick(df: DataFrame, by: list[str]) -> DataFrame:
    auc = metrics.roc_auc(df, by)
    pick = thresholds.recall_at_precision(df, 0.40, by=by)
    return auc.join(pick, by)


def multi_view_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and tuned recall of view averaging against the clean view, per multi-view run."""
    vs = _view_scores(spark, data_dir)
    views = vs.groupBy("run_id").agg(F.countDistinct("view").alias("views")).filter(F.col("views") > 1)
    multi_runs = vs.join(F.broadcast(views.select("run_id")), "run_id", "left_semi")
    single = scores.clean_view(multi_runs, 0).withColumn("scoring", F.lit("single"))
    multi = scores.view_average(multi_runs).select("run_id", "photo_id", "true_label", "score").withColumn(
        "scoring", F.lit("multi")
    )
    both = _auc_and_pick(single.unionByName(multi), ["run_id", "scoring"])

    def pick(col: str, scoring: str):
        return F.max(F.when(F.col("scoring") == scoring, F.col(col)))

    wide = both.groupBy("run_id").agg(
        pick("auc", "single").alias("auc_single"),
        pick("auc", "multi").alias("auc_multi"),
        pick("threshold", "single").alias("threshold_single"),
        pick("threshold", "multi").alias("threshold_multi"),
        pick("recall", "single").alias("recall_single"),
        pick("recall", "multi").alias("recall_multi"),
        pick("tp", "single").alias("tp_single"),
        pick("tp", "multi").alias("tp_multi"),
    )
    return wide.join(views, "run_id").select(
        "run_id",
        F.col("views").cast("long"),
        "auc_single",
        "auc_multi",
        (F.col("auc_multi") - F.col("auc_single")).alias("auc_gain"),
        "threshold_single",
        "threshold_multi",
        "recall_single",
        "recall_multi",
        (F.col("tp_multi") - F.col("tp_single")).cast("long").alias("tp_gain"),
    )


def _metric_rows(df: DataFrame, by: list[str]) -> DataFrame:
    """AUC and precision, recall, F1 at 0.5 per group, as (by..., metric, value) rows."""
    auc = metrics.roc_auc(df, by).select(*by, "auc")
    at_half = metrics.binary_metrics(df, 0.5, by).select(*by, "precision", "recall", "f1")
    wide = auc.join(at_half, by)
    return wide.select(
        *by,
        F.expr("stack(4, 'auc', auc, 'precision', precision, 'recall', recall, 'f1', f1) as (metric, value)"),
    )


def compare_runs(spark: SparkSession, data_dir: str, baseline: str = BASELINE_RUN) -> DataFrame:
    """Metric deltas against a baseline run and of multi-view over single-pass scoring."""
    vs = _view_scores(spark, data_dir)
    single = scores.clean_view(vs, 0).withColumn("scoring", F.lit("single"))
    multi = scores.view_average(vs).select("run_id", "photo_id", "true_label", "score").withColumn("scoring", F.lit("multi"))
    long = _metric_rows(single.unionByName(multi), ["run_id", "scoring"])
    base = long.filter(F.col("run_id") == baseline).select("scoring", "metric", F.col("value").alias("_base"))
    w = Window.partitionBy("run_id", "metric")
    multi_v = F.max(F.when(F.col("scoring") == "multi", F.col("value"))).over(w)
    single_v = F.max(F.when(F.col("scoring") == "single", F.col("value"))).over(w)
    return long.join(F.broadcast(base), ["scoring", "metric"], "left").select(
        "run_id",
        "scoring",
        "metric",
        "value",
        (F.col("value") - F.col("_base")).alias("delta_baseline"),
        (multi_v - single_v).alias("delta_multi"),
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by view-averaged AUC, with settings and tuned operating point."""
    per_run = _auc_and_pick(_averaged(spark, data_dir), ["run_id"])
    configs = read_table(spark, data_dir, "run_configs").select("run_id", "backbone", "fusion", "policy")
    w = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("run_id").asc())
    return per_run.join(configs, "run_id", "left").select(
        "run_id",
        F.row_number().over(w).cast("int").alias("rank"),
        "backbone",
        "fusion",
        "policy",
        "auc",
        "threshold",
        "precision",
        "recall",
    )


def ensemble_gain_report(spark: SparkSession, data_dir: str, run_a: str = ENSEMBLE_RUNS[0], run_b: str = ENSEMBLE_RUNS[1]) -> DataFrame:
    """The two-run ensemble against the better member on AUC, precision, recall, F1."""
    ens = scores.ensemble(_averaged(spark, data_dir), run_a, run_b)
    long = ens.select(
        "photo_id",
        F.col("label").alias("true_label"),
        F.expr(f"stack(3, 'ensemble', score, '{run_a}', score_a, '{run_b}', score_b) as (model, score)"),
    )
    rows = _metric_rows(long, ["model"])
    is_a, is_b = F.col("model") == run_a, F.col("model") == run_b
    wide = rows.groupBy("metric").agg(
        F.max(F.when(F.col("model") == "ensemble", F.col("value"))).alias("ensemble"),
        F.max(F.when(is_a, F.col("value"))).alias("_a"),
        F.max(F.when(is_b, F.col("value"))).alias("_b"),
    )
    b_wins = F.col("_b") > F.col("_a")
    return wide.select(
        "metric",
        "ensemble",
        F.when(b_wins, F.col("_b")).otherwise(F.col("_a")).alias("best_member"),
        F.when(b_wins, F.lit(run_b)).otherwise(F.lit(run_a)).alias("best_run"),
        (F.col("ensemble") - F.when(b_wins, F.col("_b")).otherwise(F.col("_a"))).alias("delta"),
    )


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best epoch and the epoch patience ran out, per run with history."""
    history = read_table(spark, data_dir, "run_history")
    configs = read_table(spark, data_dir, "run_configs")
    return stop_epochs(history, configs)


def predict_with_run_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions at the threshold each run stored at its best epoch."""
    history = read_table(spark, data_dir, "run_history").dropDuplicates(["run_id", "epoch"])
    stops = early_stopping(spark, data_dir).select("run_id", F.col("best_epoch").alias("epoch"))
    stored = history.join(stops, ["run_id", "epoch"]).select("run_id", "threshold")
    avg = _averaged(spark, data_dir).join(F.broadcast(stored), "run_id")
    return avg.select(
        "run_id",
        "photo_id",
        "true_label",
        "score",
        "threshold",
        (F.col("score") >= F.col("threshold")).cast("int").alias("pred"),
    )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and skin type: photos, positives, AUC, precision and recall at 0.5."""
    latest = latest_rows(read_table(spark, data_dir, "photo_manifest")).select("photo_id", "fitzpatrick")
    kind = F.upper(strip("fitzpatrick"))
    avg = _averaged(spark, data_dir).join(latest, "photo_id", "left").withColumn(
        "fitzpatrick", F.when(kind.isNull() | (kind == ""), F.lit("missing")).otherwise(kind)
    )
    by = ["run_id", "fitzpatrick"]
    auc = metrics.roc_auc(avg, by)
    at_half = metrics.binary_metrics(avg, 0.5, by)
    return auc.join(at_half, by).select(
        *by,
        (F.col("positives") + F.col("negatives")).cast("long").alias("photos"),
        "positives",
        "auc",
        "precision",
        "recall",
    )


def label_agreement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, how many scored labels agree with the sheet's current labels."""
    vs = scores.distinct_scores(_view_scores(spark, data_dir))
    stored = vs.groupBy("run_id", "photo_id").agg(F.min_by("true_label", "view").alias("stored"))
    current = latest_rows(read_table(spark, data_dir, "photo_manifest")).select(
        "photo_id", label_code("melanoma").alias("current")
    )
    joined = stored.join(current, "photo_id", "left")
    return joined.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("photos"),
        F.count_if(F.col("current").isNotNull() & (F.col("current") == F.col("stored"))).cast("long").alias("agree"),
        F.count_if(F.col("current").isNotNull() & (F.col("current") != F.col("stored"))).cast("long").alias("disagree"),
        F.count_if(F.col("current").isNull()).cast("long").alias("unmapped"),
    )


def calibration_report(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability per run and score bin: mean score against observed positive rate.

    Bin b covers [b/bins, (b+1)/bins), a score of 1 in the last bin. Each row
    also carries the run's expected calibration error: the photo-weighted mean
    of |mean score - positive rate| over its bins.
    """
    avg = _averaged(spark, data_dir)
    b = metrics.equal_bin(F.col("score"), bins)
    per_bin = avg.groupBy("run_id", b.alias("bin")).agg(
        F.count(F.lit(1)).cast("long").alias("photos"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("true_label").cast("double")).alias("positive_rate"),
    )
    per_bin = per_bin.withColumn("gap", F.abs(F.col("mean_score") - F.col("positive_rate")))
    run = Window.partitionBy("run_id")
    ece = F.sum(F.col("photos") * F.col("gap")).over(run) / F.sum("photos").over(run)
    return per_bin.select("run_id", "bin", "photos", "mean_score", "positive_rate", "gap", ece.alias("ece"))


def view_disagreement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and photo with several views: score spread across views and whether they straddle 0.5."""
    clean = scores.clean_view_scores(_view_scores(spark, data_dir))
    per_photo = clean.groupBy("run_id", "photo_id").agg(
        F.count(F.lit(1)).cast("long").alias("views"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.stddev_pop("score").alias("spread"),
    )
    return per_photo.filter(F.col("views") > 1).withColumn(
        "flips", (F.col("min_score") < F.lit(0.5)) & (F.col("max_score") >= F.lit(0.5))
    )


def missed_melanoma_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Melanomas that more than half of the runs called benign, with file and lesion record, for clinicians."""
    called = predict_with_run_threshold(spark, data_dir).filter("true_label = 1")
    missed = called.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("pred") == 0).alias("missed"), F.avg("score").alias("mean_score")
    ).filter(F.col("missed") * 2 > F.col("runs"))
    latest = latest_rows(read_table(spark, data_dir, "photo_manifest")).join(missed.select("photo_id"), "photo_id", "left_semi")
    located = resolve.resolve_candidate_paths(
        latest, read_table(spark, data_dir, "file_listing"), keep=("record_id", "impression_1")
    )
    return missed.join(located, "photo_id", "left").select(
        "photo_id", "record_id", "impression_1", "image_path", "runs", "missed", "mean_score"
    )


def run_difference_intervals(
    spark: SparkSession, data_dir: str, baseline: str = BASELINE_RUN, resamples: int = 1000
) -> DataFrame:
    """AUC of each run and its lead over a baseline run, with intervals that draw whole lesion records."""
    ship_package(spark)
    records = latest_rows(read_table(spark, data_dir, "photo_manifest")).select("photo_id", "record_id")
    group = F.when(F.col("record_id").isNotNull(), F.xxhash64(F.lit("record"), "record_id")).otherwise(
        F.xxhash64(F.lit("photo"), "photo_id")
    )
    rows = _averaged(spark, data_dir).join(records, "photo_id", "left").select(
        "run_id", group.alias("group"), F.col("true_label").alias("label"), "score"
    )
    return intervals.auc_intervals(rows, baseline, resamples)
