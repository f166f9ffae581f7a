"""Training history: early stopping over epoch rows and epoch roll-ups of batch logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.operators.scores import is_finite

# Running-best start per stop metric: F1 starts below any value, AUC at 0.
METRIC_START = {"val_f1": -1.0, "val_auc": 0.0}


def early_stopping(history: DataFrame, configs: DataFrame) -> DataFrame:
    """Best epoch by strict improvement and the epoch patience ran out, per run.

    The metric and patience come from each run's settings. A run's epochs are
    scanned in order with windows partitioned by run; the running best is the
    max of earlier values (or the metric's start value), an epoch improves when
    it beats it strictly, and the stop epoch is the first at which ``patience``
    epochs have passed since the last improving one.
    """
    hist = history.dropDuplicates(["run_id", "epoch"])
    cfg = configs.select("run_id", F.col("stop_metric").alias("metric"), F.col("patience"))
    value = F.lit(None).cast("double")
    start = F.lit(None).cast("double")
    for name, init in METRIC_START.items():
        value = F.when(F.col("metric") == name, F.col(name)).otherwise(value)
        start = F.when(F.col("metric") == name, F.lit(init)).otherwise(start)
    rows = hist.join(F.broadcast(cfg), "run_id").withColumn("_v", value).withColumn("_start", start)
    order = Window.partitionBy("run_id").orderBy("epoch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        rows.withColumn("_pos", F.row_number().over(order))
        .withColumn("_prev_best", F.greatest(F.col("_start"), F.coalesce(F.max("_v").over(before), F.col("_start"))))
        .withColumn("_improves", F.col("_v") > F.col("_prev_best"))
        .withColumn("_last_pos", F.coalesce(F.max(F.when(F.col("_improves"), F.col("_pos"))).over(upto), F.lit(0)))
        .withColumn("_stops", (F.col("_pos") - F.col("_last_pos")) >= F.col("patience"))
    )
    per_run = rows.groupBy("run_id", "metric", "patience").agg(
        F.min(F.when(F.col("_stops"), F.col("epoch"))).alias("stop_epoch"),
        F.max("epoch").alias("last_epoch"),
    )
    scan = rows.join(per_run.select("run_id", "stop_epoch"), "run_id").filter(
        F.col("stop_epoch").isNull() | (F.col("epoch") <= F.col("stop_epoch"))
    )
    best = scan.filter(F.col("_improves")).groupBy("run_id").agg(
        F.max_by("epoch", "epoch").alias("best_epoch"), F.max_by("_v", "epoch").alias("best_value")
    )
    return per_run.join(best, "run_id", "left").select(
        "run_id",
        "metric",
        F.col("patience").cast("int"),
        F.col("best_epoch").cast("int"),
        "best_value",
        F.col("stop_epoch").cast("int"),
        F.col("last_epoch").cast("int"),
    )


def epoch_summary_aggs():
    """Aggregates of one (run, epoch) over de-duplicated batch lines.

    Lines with a non-finite loss or no batch size only add to ``skipped``.
    """
    kept = is_finite("loss") & F.col("batch_size").isNotNull()
    n = F.when(kept, F.col("batch_size"))
    return [
        F.count_if(kept).alias("batches"),
        F.count_if(~kept).alias("skipped"),
        F.sum(n).alias("examples"),
        F.sum(F.when(kept, F.col("loss") * F.col("batch_size"))).alias("_loss_sum"),
        F.sum(F.when(kept, F.col("correct"))).alias("_correct"),
        F.sum(F.when(kept, F.col("positives"))).alias("_positives"),
    ]


def finish_epoch_summary(agg: DataFrame) -> DataFrame:
    """Turn summed batch figures into size-weighted means; null when no examples."""
    ex = F.col("examples")

    def per_example(c: str):
        return F.when(F.coalesce(ex, F.lit(0)) == 0, F.lit(None).cast("double")).otherwise(F.col(c) / ex)

    return agg.select(
        "run_id",
        F.col("epoch").cast("int"),
        F.col("batches").cast("long"),
        F.col("skipped").cast("long"),
        F.coalesce(ex, F.lit(0)).cast("long").alias("examples"),
        per_example("_loss_sum").alias("mean_loss"),
        per_example("_correct").alias("accuracy"),
        per_example("_positives").alias("positive_share"),
    )


def epoch_summary(batches: DataFrame) -> DataFrame:
    """One history row per (run, epoch) from batch logs, each batch_id once."""
    agg = batches.dropDuplicates(["batch_id"]).groupBy("run_id", "epoch").agg(*epoch_summary_aggs())
    return finish_epoch_summary(agg)
