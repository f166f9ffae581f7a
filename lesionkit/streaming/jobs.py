"""Streaming versions of intake, catalog and monitoring jobs.

Each job reads a table as a file stream with its declared schema, keeps
its progress and state in a checkpoint folder, and writes every micro-batch
to a folder named after the batch id with overwrite. A batch that is
replayed after a failure therefore rewrites the same folder: nothing is lost
or doubled, and a restart from the checkpoint resumes where it stopped.

Late rows are never dropped: de-duplication uses state without an event-time
watermark. At large scale the state store should be the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
executor disks instead of the JVM heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lesionkit.functions.paths import basename, extension, is_image_name, stem
from lesionkit.functions.text import label_code, strip
from lesionkit.operators import metrics
from lesionkit.operators.history import epoch_summary_aggs, finish_epoch_summary
from lesionkit.operators.scores import is_finite
from lesionkit.session import work_dir
from lesionkit.sources.curated import is_directory, path_exists, read_current, upsert_latest
from lesionkit.sources.schemas import TABLES
from lesionkit.sources.tables import table_path


def _stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``source``: a folder of Parquet files, or one Parquet file.

    A single file is streamed through its folder with a file-name filter, as
    file streams watch folders.
    """
    reader = spark.readStream.schema(TABLES[table]).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, source):
        return reader.load(source)
    folder, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).load(folder)


def _per_batch_writer(target: str, partition_by: list[str] | None = None):
    """foreachBatch writer: each batch id owns one folder, overwritten on replay."""

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.write.mode("overwrite")
        if partition_by:
            out = out.partitionBy(*partition_by)
        out.parquet(os.path.join(target, f"batch={batch_id:010d}"))

    return write


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_batches(spark: SparkSession, target: str, schema) -> DataFrame:
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", target).parquet(os.path.join(target, "batch=*"))


# --- manifest intake ------------------------------------------------------------------


def intake_reason() -> F.Column:
    """First failing check of a sheet row, or null when the row is valid."""
    name = strip("file_name")
    return (
        F.when(F.col("record_id").isNull(), F.lit("no_record"))
        .when(name.isNull() | (name == ""), F.lit("no_file"))
        .when(label_code("melanoma").isNull(), F.lit("bad_label"))
    )


def start_manifest_intake(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Start the intake stream: validate, quarantine, keep each row version once."""
    rows = (
        _stream(spark, source, "photo_manifest", max_files)
        .dropDuplicates(["photo_id", "exported_at"])
        .withColumn("reason", intake_reason())
        .withColumn("label", label_code("melanoma"))
    )
    valid_dir, bad_dir = os.path.join(out_dir, "valid"), os.path.join(out_dir, "quarantine")

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        df.filter(F.col("reason").isNull()).select(
            "photo_id", "exported_at", "record_id", "label", "file_name"
        ).write.mode("overwrite").parquet(os.path.join(valid_dir, f"batch={batch_id:010d}"))
        df.filter(F.col("reason").isNotNull()).drop("label").write.mode("overwrite").parquet(
            os.path.join(bad_dir, f"batch={batch_id:010d}")
        )
        df.unpersist()

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def stream_manifest_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid sheet rows, each (photo_id, exported_at) once, from the sheet read as a stream."""
    out_dir = out_dir or work_dir(spark, "manifest_intake")
    _run(start_manifest_intake(spark, table_path(data_dir, "photo_manifest"), out_dir))
    schema = "photo_id bigint, exported_at timestamp, record_id bigint, label int, file_name string"
    return _read_batches(spark, os.path.join(out_dir, "valid"), schema).select(
        "photo_id", "exported_at", "record_id", "label", "file_name"
    )


# --- score monitor ----------------------------------------------------------------------


def start_score_monitor(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Start the score stream: distinct score rows stored by run and UTC day."""
    rows = (
        _stream(spark, source, "view_scores", max_files)
        .dropDuplicates(["run_id", "photo_id", "view"])
        .withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("scored_at") / 86400).cast("int")))
    )
    return (
        rows.writeStream.foreachBatch(_per_batch_writer(os.path.join(out_dir, "rows")))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def monitor_report(rows: DataFrame) -> DataFrame:
    """Per run and day: rows, photos, bad scores, mean finite score, share >= 0.5."""
    ok = is_finite("score")
    finite = F.count_if(ok)
    return rows.groupBy("run_id", "day").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("photo_id").cast("long").alias("photos"),
        F.count_if(~ok).cast("long").alias("bad"),
        F.avg(F.when(ok, F.col("score"))).alias("mean_score"),
        F.when(finite == 0, F.lit(None).cast("double"))
        .otherwise(F.count_if(ok & (F.col("score") >= 0.5)) / finite)
        .alias("high_share"),
    )


def stream_score_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score monitor over view_scores read as a stream."""
    out_dir = out_dir or work_dir(spark, "score_monitor")
    _run(start_score_monitor(spark, table_path(data_dir, "view_scores"), out_dir))
    schema = T.StructType(TABLES["view_scores"].fields + [T.StructField("day", T.DateType(), True)])
    return monitor_report(_read_batches(spark, os.path.join(out_dir, "rows"), schema))


# --- epoch summary ----------------------------------------------------------------------


def start_epoch_summary(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Start the batch-log stream: a running (run, epoch) aggregate over distinct batch ids.

    The aggregate is small (one row per run and epoch), so complete mode
    rewrites it whole after every micro-batch.
    """
    sums = (
        _stream(spark, source, "train_batches", max_files)
        .dropDuplicates(["batch_id"])
        .groupBy("run_id", "epoch")
        .agg(*epoch_summary_aggs())
    )
    target = os.path.join(out_dir, "summary")

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(target)

    return (
        sums.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def stream_epoch_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One history row per run and epoch from batch logs read as a stream."""
    out_dir = out_dir or work_dir(spark, "epoch_summary")
    _run(start_epoch_summary(spark, table_path(data_dir, "train_batches"), out_dir))
    return finish_epoch_summary(spark.read.parquet(os.path.join(out_dir, "summary")))


# --- catalog updates -------------------------------------------------------------------


def start_catalog_updates(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Start the listing stream: image files of each micro-batch are merged into the catalog by path.

    A batch that is replayed merges the same rows again, which changes nothing.
    """
    files = _stream(spark, source, "file_listing", max_files).filter(is_image_name(basename("path")))

    def write(df: DataFrame, batch_id: int) -> None:
        upsert_latest(df, os.path.join(out_dir, "catalog"), key="path", version="modified_at")

    return (
        files.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def catalog_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current catalog with name keys."""
    current = read_current(spark, os.path.join(out_dir, "catalog"))
    if current is None:
        current = spark.createDataFrame([], TABLES["file_listing"])
    name = F.lower(basename("path"))
    return current.select(
        "path",
        name.alias("name_lc"),
        stem(name).alias("stem_lc"),
        extension(name).alias("ext"),
        "size_bytes",
        "modified_at",
    )


def stream_catalog_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The image catalog kept current from the store listing read as a stream."""
    out_dir = out_dir or work_dir(spark, "catalog_updates")
    _run(start_catalog_updates(spark, table_path(data_dir, "file_listing"), out_dir))
    return catalog_table(spark, out_dir)


# --- AUC by day ----------------------------------------------------------------------------


def start_auc_summaries(spark: SparkSession, source: str, out_dir: str, max_files: int | None = None) -> StreamingQuery:
    """Start the score stream: one summary of clean-view scores per batch, run, UTC day and class.

    A batch that is replayed writes its summaries to the same place again.
    """
    ok = is_finite("score")
    rows = (
        _stream(spark, source, "view_scores", max_files)
        .filter("view = 0")
        .dropDuplicates(["run_id", "photo_id", "view"])
        .withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("scored_at") / 86400).cast("int")))
        .withColumn("score", F.when(ok, F.col("score")).otherwise(0.5))
    )

    def write(df: DataFrame, batch_id: int) -> None:
        summaries = metrics.summarise_scores(df, ["run_id", "day"])
        summaries.write.mode("overwrite").parquet(os.path.join(out_dir, "summaries", f"batch={batch_id:010d}"))

    return (
        rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def daily_auc(summaries: DataFrame) -> DataFrame:
    """Each run's AUC over its scores up to each day, from summaries per day and class."""
    days = summaries.groupBy("run_id", "day", "positive").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", metrics.SKETCH_SIZE).alias("sketch")
    )
    # Every class has a row on every day of its run, so that running totals reach days with one class only.
    grid = days.select("run_id", "day").distinct().withColumn("positive", F.explode(F.array(F.lit(True), F.lit(False))))
    days = grid.join(days, ["run_id", "day", "positive"], "left")
    so_far = Window.partitionBy("run_id", "positive").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(
        "run_id", "day", "positive",
        F.sum("n").over(so_far).alias("n"),
        F.kll_merge_agg_double("sketch", metrics.SKETCH_SIZE).over(so_far).alias("sketch"),
    )
    return metrics.auc_from_summaries(running, ["run_id", "day"])


def stream_run_auc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each run's AUC day by day, from view_scores read as a stream; earlier scores are not read again."""
    out_dir = out_dir or work_dir(spark, "run_auc")
    _run(start_auc_summaries(spark, table_path(data_dir, "view_scores"), out_dir))
    schema = "run_id string, day date, positive boolean, n bigint, sketch binary"
    return daily_auc(_read_batches(spark, os.path.join(out_dir, "summaries"), schema))
