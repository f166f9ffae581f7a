"""Scores that arrive later: daily AUC from stored summaries, photos new to a split, and the metadata baseline."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lesionkit.operators import metrics
from lesionkit.operators.metrics import auc_from_summaries, summarise_scores
from lesionkit.plans import training
from lesionkit.session import work_dir
from lesionkit.sources.schemas import TABLES
from lesionkit.sources.tables import read_table
from lesionkit.streaming import jobs as streaming


def exact_auc(rows: list[tuple[int, float]]) -> float | None:
    high = np.array([s for y, s in rows if y == 1])
    low = np.array([s for y, s in rows if y == 0])
    if not len(high) or not len(low):
        return None
    return float(np.mean(high[:, None] > low) + 0.5 * np.mean(high[:, None] == low))


def test_daily_auc_grows_from_summaries_and_survives_a_restart(spark, tmp_path):
    draw, schema = random.Random(8), TABLES["view_scores"]
    start, rows = datetime.datetime(2024, 5, 1, 12), []
    for i in range(3000):
        day, label = draw.randrange(6), int(draw.random() < 0.2)
        run = draw.choice(["tied", "fine", "narrow"])
        score = {"tied": round(draw.gauss(0.4 + 0.2 * label, 0.2), 1), "fine": draw.random(), "narrow": 0.7 + 1e-9 * draw.random() * (1 + label)}[run]
        score = float("nan") if i % 500 == 0 else score
        rows.append((run, i, i % 7 // 6, label, score, start + datetime.timedelta(days=day)))
    rows += [("late class", 9000 + d, 0, int(d > 1), 0.1 * d, start + datetime.timedelta(days=d)) for d in range(4)]
    rows = [dict(zip(("run_id", "photo_id", "view", "true_label", "score", "scored_at"), r)) for r in rows]
    source, out = str(tmp_path / "scores"), str(tmp_path / "out")
    table = lambda part: spark.createDataFrame([tuple(r[f.name] for f in schema) for r in part], schema)
    for part in (rows[:1000], rows[900:2500], rows[2500:]):
        table(part).coalesce(2).write.mode("append").parquet(source)
        streaming._run(streaming.start_auc_summaries(spark, source, out, max_files=1))
    parts = streaming._read_batches(spark, f"{out}/summaries", "run_id string, day date, positive boolean, n bigint, sketch binary")
    found = {(r["run_id"], r["day"]): r for r in streaming.daily_auc(parts).collect()}
    clean = [r for r in rows if r["view"] == 0]
    assert set(found) == {(r["run_id"], r["scored_at"].date()) for r in clean}
    for (run, day), r in found.items():
        before = [
            (x["true_label"], 0.5 if x["score"] != x["score"] else x["score"])
            for x in clean
            if x["run_id"] == run and x["scored_at"].date() <= day
        ]
        assert (r["positives"], r["positives"] + r["negatives"]) == (sum(y for y, _ in before), len(before))
        expected = exact_auc(before)
        assert r["auc"] is None if expected is None else r["auc"] == pytest.approx(expected, abs=0.01)


def test_summaries_of_many_scores_stay_small_and_close(spark):
    df = spark.range(400_000).select(
        F.lit("r").alias("run_id"), (F.col("id") % 5 == 0).cast("int").alias("true_label"), F.rand(3).alias("u")
    ).withColumn("score", F.pow("u", 1.0 / (1.0 + F.col("true_label"))))
    kept = summarise_scores(df, ["run_id"])
    assert kept.agg(F.max(F.length("sketch"))).first()[0] < 100_000
    # A square root of a uniform draw exceeds another uniform draw with chance 2/3.
    assert auc_from_summaries(kept, ["run_id"]).first()["auc"] == pytest.approx(2 / 3, abs=0.01)


def test_new_photos_are_scored_by_the_saved_model(spark, sf01):
    out = work_dir(spark, "trained")
    training.train_on_mixed_examples(spark, sf01, out_dir=out, patience=3)
    got = training.screen_new_photos(spark, sf01, trained=out)
    stored = read_table(spark, sf01, "split_files").where("split_set = 's1'").select("photo_id")
    photos = read_table(spark, sf01, "photo_manifest").select("photo_id").distinct()
    rows = {r["photo_id"]: r for r in got.collect()}
    assert set(rows) == {r[0] for r in photos.join(stored, "photo_id", "left_anti").collect()} and len(rows) == got.count()
    embedded = {r["photo_id"] for r in read_table(spark, sf01, "photo_embeddings").where("backbone = 'effnet_b'").collect()}
    assert all((r["score"] is not None) == (p in embedded) == (r["pred"] is not None) for p, r in rows.items())
    assert len({r["threshold"] for r in rows.values()}) == 1
    assert all(r["pred"] == (r["score"] >= r["threshold"]) for r in rows.values() if r["score"] is not None)


def test_metadata_baseline(spark, sf01):
    got = training.train_metadata_baseline(spark, sf01).cache()
    rows = got.collect()
    assert {r["split"] for r in rows} == {"val", "test"} and len({(r["split"], r["photo_id"]) for r in rows}) == len(rows)
    assert all(0 <= r["score"] <= 1 and len(r["ones"]) <= 9 and r["ones"] == sorted(r["ones"]) for r in rows)
    test = got.where("split = 'test'").withColumn("run_id", F.lit("t"))
    assert metrics.roc_auc(test, label="label").first()["auc"] >= 0.55
