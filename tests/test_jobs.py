"""Laws of the jobs: restarts, idempotent merges, partition independence,
approximation bounds, model round trips and image invariants."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lesionkit.functions.keyed_random import uniform
from lesionkit.operators import  manifest, metrics, scores
from lesionkit.plans import evaluation, preparation, training
from lesionkit.sources.curated import read_current, upsert_latest
from lesionkit.sources.tables import read_table, table_path
from lesionkit.streaming import jobs as streaming


def _split_files(src: str, folder: str, parts: int, order_by: str, descending: bool = True, write: int | None = None):
    """Cut a table into ``parts`` Parquet files, newest rows first, to mimic late arrivals.

    Writes the first ``write`` parts (all by default) and returns a function
    that writes part i later.
    """
    table = pq.read_table(src).sort_by([(order_by, "descending" if descending else "ascending")])
    size = math.ceil(table.num_rows / parts)

    def write_part(i: int) -> None:
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))

    for i in range(parts if write is None else write):
        write_part(i)
    return write_part


def _same_rows(a, b) -> bool:
    """Equal as sets of rows with equal counts (rows here are unique by key)."""
    return a.count() == b.count() and a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_manifest_upsert_is_idempotent_and_order_free(spark, sf001):
    manifest_df = read_table(spark, sf001, "photo_manifest")
    whole = manifest.latest_rows(manifest_df)
    target = tempfile.mkdtemp(prefix="curated-")
    late = manifest_df.filter(F.col("exported_at") >= "2023-01-01")
    early = manifest_df.filter(F.col("exported_at") < "2023-01-01")
    upsert_latest(late, target, "photo_id", "exported_at")
    upsert_latest(early, target, "photo_id", "exported_at")
    again = upsert_latest(manifest_df, target, "photo_id", "exported_at")
    for got in (read_current(spark, target), again):
        assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_small_export_rewrites_one_bucket_and_half_a_merge_loses_nothing(spark):
    target = f"{tempfile.mkdtemp(prefix='curated-')}/table"
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("v"), F.lit("old").alias("text"))
    upsert_latest(rows, target, "k", "v")
    change = spark.createDataFrame([(7, 2, "new")], "k long, v int, text string")
    # A merge that stopped before its commit.
    change.write.parquet(f"{target}/v=00000002/_bucket=0")
    os.remove(f"{target}/v=00000002/_bucket=0/_SUCCESS")
    assert read_current(spark, target).count() == 500
    merged = upsert_latest(change, target, "k", "v")
    assert len([n for n in os.listdir(f"{target}/v=00000003") if n.startswith("_bucket=")]) == 1
    assert merged.count() == 500 and merged.filter("text = 'new'").select("k").collect() == [(7,)]
    assert merged.columns == ["k", "v", "text"]


def test_intake_stream_survives_restart(spark, sf001):
    src = tempfile.mkdtemp(prefix="intake-src-")
    out = tempfile.mkdtemp(prefix="intake-out-")
    write_part = _split_files(table_path(sf001, "photo_manifest"), src, 3, "exported_at", write=2)
    streaming.start_manifest_intake(spark, src, out, max_files=1).awaitTermination()
    write_part(2)
    streaming.start_manifest_intake(spark, src, out, max_files=1).awaitTermination()
    got = spark.read.parquet(os.path.join(out, "valid", "batch=*"))
    rows = manifest.distinct_versions(read_table(spark, sf001, "photo_manifest"))
    expected = rows.filter(streaming.intake_reason().isNull()).select(
        "photo_id", "exported_at", "record_id", manifest.label_code("melanoma").alias("label"), "file_name"
    )
    assert got.count() == got.select("photo_id", "exported_at").distinct().count()
    assert _same_rows(got.select(*expected.columns), expected)
    bad = spark.read.parquet(os.path.join(out, "quarantine", "batch=*"))
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"no_record", "no_file", "bad_label"}


def test_epoch_summary_stream_matches_batch(spark, sf001):
    src = tempfile.mkdtemp(prefix="batches-src-")
    out = tempfile.mkdtemp(prefix="batches-out-")
    _split_files(table_path(sf001, "train_batches"), src, 3, "logged_at", descending=False)
    streaming.start_epoch_summary(spark, src, out, max_files=1).awaitTermination()
    from lesionkit.operators.history import epoch_summary, finish_epoch_summary

    got = finish_epoch_summary(spark.read.parquet(os.path.join(out, "summary")))
    expected = epoch_summary(read_table(spark, sf001, "train_batches"))
    assert _same_rows(got, expected)


def test_catalog_stream_equals_batch_catalog(spark, sf001):
    got = streaming.stream_catalog_updates(spark, sf001).drop("modified_at")
    expected = preparation.build_file_catalog(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_score_monitor_counts(spark, sf001):
    got = streaming.stream_score_monitor(spark, sf001)
    vs = scores.distinct_scores(read_table(spark, sf001, "view_scores"))
    assert got.agg(F.sum("rows")).first()[0] == vs.count()


def test_approx_auc_within_bound(spark, sf01):
    exact = {r["run_id"]: r["auc"] for r in evaluation.roc_auc(spark, sf01).collect()}
    approx = {r["run_id"]: r["auc"] for r in evaluation.approx_roc_auc(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for run, value in exact.items():
        assert abs(value - approx[run]) <= 0.01


def test_approx_medians_rank_bound(spark, sf01):
    got = {r["column"]: (r["n"], r["median"]) for r in preparation.approx_feature_medians(spark, sf01).collect()}
    numeric = manifest.numeric_features(manifest.latest_rows(read_table(spark, sf01, "photo_manifest")))
    fit = preparation.fit_rows(numeric)
    for col, (n, med) in got.items():
        values = sorted(r[0] for r in fit.select(col).dropna().collect())
        assert n == len(values)
        lo = sum(v < med for v in values)
        hi = sum(v <= med for v in values)
        middle = (n - 1) / 2
        assert lo - 0.01 * n - 1 <= middle <= hi + 0.01 * n


def test_split_has_no_leakage_and_exact_counts(spark, sf01):
    split = preparation.group_split(spark, sf01)
    assert split.groupBy("record_id").agg(F.countDistinct("split").alias("n")).filter("n > 1").count() == 0
    g = split.select("record_id").distinct().count()
    held = split.filter("split != 'train'").select("record_id").distinct().count()
    test = split.filter("split = 'test'").select("record_id").distinct().count()
    assert held == math.ceil(0.3 * g) and test == math.ceil(held / 2)


def test_feature_vectors_complete_and_fit_only(spark, sf01):
    vec = preparation.build_feature_vectors(spark, sf01)
    assert vec.filter(F.exists("features", lambda v: v.isNull() | F.isnan(v))).count() == 0
    assert vec.select(F.size("features").alias("n")).distinct().collect()[0]["n"] == 11
    one_hot = preparation.one_hot_encode_categories(spark, sf01)
    assert one_hot.select(F.size("indicators")).distinct().count() == 1


def test_embedding_head_scores_and_auc(spark, sf01):
    got = training.fit_embedding_head(spark, sf01)
    assert got.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    test = got.filter("split = 'test'").withColumn("run_id", F.lit("t")).withColumnRenamed("label", "true_label")
    assert metrics.roc_auc(test).first()["auc"] >= 0.60


def test_saved_model_scores_like_trained_model(spark, sf01):
    out = tempfile.mkdtemp(prefix="model-")
    preds = training.train_fusion_classifier(spark, sf01, out_dir=out)
    assert preds.select("threshold").distinct().count() == 1
    assert preds.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    test = preds.withColumn("run_id", F.lit("t")).withColumnRenamed("label", "true_label")
    assert metrics.roc_auc(test).first()["auc"] >= 0.60
    splits = spark.read.parquet(f"{out}/splits/splits").filter("split = 'test'")
    latest = manifest.latest_rows(read_table(spark, sf01, "photo_manifest")).join(
        splits.select("photo_id", "label", "split"), "photo_id"
    )
    rescored = training.score_saved(spark, f"{out}/model", latest, read_table(spark, sf01, "photo_embeddings"))
    joined = preds.join(rescored.select("photo_id", F.col("score").alias("again")), "photo_id")
    assert joined.count() == preds.count()
    assert joined.filter(F.abs(F.col("score") - F.col("again")) > 1e-6).count() == 0
    missing = rescored.join(preds, "photo_id", "left_anti")
    assert missing.filter(F.col("score") != 0.5).count() == 0


def _png(width: int, height: int, rgb: tuple[int, int, int]) -> bytes:
    """A tiny solid-colour PNG built by the test."""
    import struct
    import zlib

    raw = b"".join(b"\x00" + bytes(rgb) * width for _ in range(height))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_declared_schemas_stay_unchanged_after_jobs(spark, sf001):
    from lesionkit.sources.schemas import TABLES

    before = {name: schema.simpleString() for name, schema in TABLES.items()}
    streaming.stream_score_monitor(spark, sf001).count()
    assert {name: schema.simpleString() for name, schema in TABLES.items()} == before
    assert "day" not in read_table(spark, sf001, "view_scores").columns


def test_mixing_draw_statistics(spark, sf01):
    plan = training.mix_plan(spark, sf01)
    per_batch = plan.groupBy("epoch", "batch").agg(F.first("mode").alias("mode"), F.max("label").alias("pos"))
    eligible = per_batch.filter("epoch >= 6 and pos = 1")
    n = eligible.count()
    shares = {r["mode"]: r["c"] / n for r in eligible.groupBy("mode").agg(F.count("*").alias("c")).collect()}
    for mode, p in (("cutmix", 0.5), ("mixup", 0.3)):
        assert abs(shares.get(mode, 0.0) - p) <= 0.01 + 4 * math.sqrt(p * (1 - p) / n)
    assert per_batch.filter("not (epoch >= 6 and pos = 1) and mode != 'clean'").count() == 0

    boxes = training.cutmix_boxes(spark, sf01)
    assert boxes.filter((F.col("mix") < 0) | (F.col("mix") > 1) | (F.col("soft_label") < 0) | (F.col("soft_label") > 1)).count() == 0
    lam = (
        plan.filter("mode = 'cutmix'")
        .select("epoch", "batch")
        .distinct()
        .select(uniform(42, "cutmix:lambda", "epoch", "batch").alias("l"))
    )
    stats = lam.agg(F.avg("l").alias("m"), F.count("*").alias("n")).first()
    assert abs(stats["m"] - 0.5) <= 4 * math.sqrt(1 / 12 / stats["n"])

    blend = training.mixup_blend(spark, sf01)
    mixed = blend.filter("mix < 1").select("epoch", "batch", "mix").distinct()
    m = mixed.agg(F.avg("mix").alias("m"), F.stddev("mix").alias("s"), F.count("*").alias("n")).first()
    draws = np.random.default_rng(0).beta(0.4, 0.4, 400_000)
    expected = np.maximum(draws, 1 - draws).mean()
    assert abs(m["m"] - expected) <= 4 * m["s"] / math.sqrt(m["n"])
    assert blend.filter((F.col("mix") < 0.5) | (F.col("mix") > 1)).count() == 0


def _write_rows(spark, rows, schema, folder, name):
    """Write rows as one Parquet file with the table's declared column types."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=arrow_schema)
    pq.write_table(table, os.path.join(folder, name))


def test_catalog_stream_keeps_latest_row_across_restarts(spark):
    import datetime as dt

    from lesionkit.sources.schemas import FILE_LISTING

    src = tempfile.mkdtemp(prefix="listing-src-")
    out = tempfile.mkdtemp(prefix="listing-out-")
    t0, t1, t2 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
    # Made-up listing rows for a small photo store.
    _write_rows(spark, [("/s/a.JPG", 10, t1), ("/s/notes.txt", 5, t1)], FILE_LISTING, src, "part-0.parquet")
    streaming.start_catalog_updates(spark, src, out).awaitTermination()
    _write_rows(spark, [("/s/a.JPG", 20, t2), ("/s/b.png", 7, t1)], FILE_LISTING, src, "part-1.parquet")
    streaming.start_catalog_updates(spark, src, out).awaitTermination()
    _write_rows(spark, [("/s/a.JPG", 5, t0)], FILE_LISTING, src, "part-2.parquet")
    streaming.start_catalog_updates(spark, src, out).awaitTermination()
    got = {r["path"]: (r["size_bytes"], r["ext"], r["stem_lc"]) for r in streaming.catalog_table(spark, out).collect()}
    assert got == {"/s/a.JPG": (20, "jpg", "a"), "/s/b.png": (7, "png", "b")}


def test_score_monitor_counts_repeated_rows_once_across_files(spark):
    import datetime as dt

    from lesionkit.sources.schemas import VIEW_SCORES

    src = tempfile.mkdtemp(prefix="scores-src-")
    out = tempfile.mkdtemp(prefix="scores-out-")
    day = dt.datetime(2024, 5, 1, 12)
    # Made-up scores of one run; the second file repeats a row of the first.
    _write_rows(spark, [("r", 1, 0, 1, 0.7, day), ("r", 2, 0, 0, float("nan"), day)], VIEW_SCORES, src, "part-0.parquet")
    streaming.start_score_monitor(spark, src, out).awaitTermination()
    _write_rows(spark, [("r", 1, 0, 1, 0.7, day), ("r", 1, 1, 1, 0.3, day)], VIEW_SCORES, src, "part-1.parquet")
    streaming.start_score_monitor(spark, src, out).awaitTermination()
    rows = spark.read.parquet(os.path.join(out, "rows", "batch=*"))
    got = streaming.monitor_report(rows).first()
    assert (got["rows"], got["photos"], got["bad"]) == (3, 2, 1)
    assert got["mean_score"] == pytest.approx(0.5) and got["high_share"] == pytest.approx(0.5)
