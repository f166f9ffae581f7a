"""Stored splits: files, later photos, features; and intervals over lesion records. All rows are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lesionkit.operators import intervals, splits
from lesionkit.plans import preparation
from lesionkit.sources.schemas import TABLES
from lesionkit.sources.tables import read_table


def _stored(spark, rows):
    """Rows of split_files from dictionaries; columns left out are null."""
    schema = TABLES["split_files"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_sets_without_a_label_or_path_column_are_rejected(spark):
    listing = spark.createDataFrame([("/store/lesion_photos/a/X1.JPG",)], "path string").selectExpr("*", "1L AS size_bytes")
    rows = _stored(spark, [
        {"split_set": "a", "split": "train", "photo_id": 1, "melanoma": " YES\t", "path": r"C:\old\x1.png"},
        {"split_set": "a", "split": "train", "photo_id": 2, "path": "gone.jpg"},
        {"split_set": "a", "split": "train", "photo_id": 3, "melanoma": "1", "path": "old/"},
        {"split_set": "b", "split": "test", "photo_id": 1, "label": 1},
        {"split_set": "c", "split": "test", "photo_id": 1, "path": "x1.jpg"},
    ])
    located = splits.locate_rows(rows, listing)
    got = {r["photo_id"]: (r["label"], r["image_path"], r["tier"]) for r in located.collect()}
    assert got == {1: (1, "/store/lesion_photos/a/X1.JPG", 4), 2: (0, None, None), 3: (0, None, None)}
    report = {r["split_set"]: r for r in splits.import_report(rows, located, listing).collect()}
    assert (report["a"]["rejected"], report["a"]["rows"], report["a"]["positives"], report["a"]["unresolved"]) == (False, 3, 1, 2)
    assert report["b"]["rejected"] and report["c"]["rejected"]
    assert [s["present"] for s in report["a"]["samples"]] == [False] * 3


def test_known_records_keep_their_split_and_new_ones_are_shared_out(spark):
    stored = _stored(spark, [
        {"split_set": "s", "split": "val", "photo_id": 1, "record_id": 100},
        {"split_set": "s", "split": "test", "photo_id": 2},
        {"split_set": "s", "split": "test", "photo_id": 3, "record_id": 102},
        {"split_set": "s", "split": "val", "photo_id": 4, "record_id": 102},
    ])
    known = [(1, 100), (9, 100), (2, 101), (8, 101), (3, 102)]
    photos = spark.createDataFrame(known + [(i, i // 2) for i in range(1000, 1020)], "photo_id long, record_id long")
    rows = splits.extend_split(stored, photos).collect()
    got = {r["photo_id"]: (r["stored_split"], r["split"]) for r in rows}
    assert got[9] == ("val", "val") and got[8] == ("test", "test") and got[3] == ("train", "train")
    new = {r["record_id"]: r["split"] for r in rows if r["stored_split"] is None}
    assert sorted(new.values()) == ["test"] * 2 + ["train"] * 7 + ["val"]
    assert len({(r["record_id"], r["split"]) for r in rows}) == len({r["record_id"] for r in rows})
    again = splits.extend_split(stored, photos.repartition(5)).collect()
    assert {r["photo_id"]: r["split"] for r in again} == {p: s for p, (_, s) in got.items()}


def test_missing_numbers_take_the_median_of_their_split(spark):
    rows = spark.createDataFrame(
        [("train", 1), ("train", 2), ("train", 3), ("val", 4), ("val", 5), ("test", 6), ("val", 7)], "split string, photo_id long"
    )
    ages = {1: "10", 2: "20", 3: None, 4: " 50 ", 5: "?", 6: None}
    schema = TABLES["photo_manifest"]
    sheet = spark.createDataFrame(
        [tuple({"photo_id": p, "age": a}.get(f.name) for f in schema.fields) for p, a in ages.items()], schema
    )
    got = {r["photo_id"]: r["age"] for r in preparation.split_feature_frame(rows, sheet).collect()}
    assert got == {1: 10.0, 2: 20.0, 3: 15.0, 4: 50.0, 5: 50.0, 6: 0.0, 7: 50.0}


def test_split_features_are_standardised_on_train(spark, sf001):
    got = preparation.build_split_features(spark, sf001)
    rows = read_table(spark, sf001, "split_files").filter("split_set = 's1'").select("split", "photo_id").distinct()
    assert got.count() == rows.count()
    train = np.array([r["features"] for r in got.filter("split = 'train'").collect()])
    assert train.shape[1] == 11 and np.abs(train.mean(axis=0)).max() < 1e-9
    assert all(math.isclose(s, 1, abs_tol=1e-9) or s < 1e-9 for s in train.std(axis=0))


def test_auc_intervals_match_drawing_groups_with_replacement(spark):
    rng = np.random.default_rng(7)
    group = np.repeat(np.arange(300), 2)
    label = (rng.random(600) < 0.4).astype(int)
    base = np.round(rng.normal(label * 0.8, 1), 1)
    better = np.round(rng.normal(label * 1.5, 1), 1)
    rows = [(run, int(g), int(y), float(s)) for run, x in (("a", base), ("b", better)) for g, y, s in zip(group, label, x)]
    rows += [("one class", 1, 1, 0.5)]
    df = spark.createDataFrame(rows, "run_id string, g long, label int, score double").withColumn("group", F.xxhash64("g"))
    got = {r["run_id"]: r for r in intervals.auc_intervals(df.repartition(6), "a").collect()}

    def auc(score, times):
        pos, neg = label == 1, label == 0
        won = (score[pos][:, None] > score[neg]) + 0.5 * (score[pos][:, None] == score[neg])
        return times[pos] @ won @ times[neg] / (times[pos].sum() * times[neg].sum())

    def drawn():
        times = np.bincount(rng.integers(0, 300, 300), minlength=300)[group].astype(float)
        return auc(base, times), auc(better, times)

    direct = np.array([drawn() for _ in range(3000)])
    for values, low, high in (
        (direct[:, 0], got["a"]["auc_low"], got["a"]["auc_high"]),
        (direct[:, 1] - direct[:, 0], got["b"]["delta_low"], got["b"]["delta_high"]),
    ):
        want = np.quantile(values, [0.025, 0.975])
        assert np.abs(want - [low, high]).max() < 0.12 * (want[1] - want[0])
    assert got["b"]["auc"] == pytest.approx(auc(better, np.ones(600)), abs=1e-12)
    assert (got["a"]["delta"], got["a"]["delta_low"], got["a"]["delta_high"]) == (0, 0, 0)
    assert got["one class"]["auc"] is None and got["one class"]["delta_low"] is None


def test_rows_do_not_gather_by_set(spark):
    """Sets are few and large, so rows dealt out by set would pile up in a few tasks."""
    columns = {c: "string" for c in ("split_set", "split", "label", "melanoma", "image_path", "abs_path", "path")} | {"label_encoded": "int"}
    rows = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()))
    plan = splits.settle_columns(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(split_set") == 1
