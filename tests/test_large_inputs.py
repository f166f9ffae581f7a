"""Properties that matter on large tables: what scans read, hot values, and counts beyond 64 bits."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lesionkit.operators import features, metrics, resolve, sampling, thresholds
from lesionkit.plans import preparation


def test_class_weights_read_only_needed_columns(spark, sf001):
    plan = preparation.class_weights(spark, sf001)._jdf.queryExecution().sparkPlan()
    read = plan.collectLeaves().apply(0).output().mkString(",")
    assert set(re.findall(r"([a-z_]+)#", read)) == {"photo_id", "record_id", "melanoma", "exported_at"}


def test_median_of_a_column_with_one_dominant_value(spark):
    df = spark.range(20_000).select(
        F.when(F.col("id") < 15_000, 40.0).otherwise(F.col("id") / 1000).alias("a"),
        F.when(F.col("id") % 2 == 0, F.col("id").cast("double")).alias("b"),
        F.lit(None).cast("double").alias("c"),
    )
    assert features.exact_medians(df, ["a", "b", "c"]) == {"a": 40.0, "b": 9999.0, "c": None}


def test_auc_of_billions_of_photos(spark):
    n = 4_000_000_000
    rows = [("r", 0.9, 3 * n // 4, n // 4, 3 * n // 4), ("r", 0.1, n // 4, 3 * n // 4, n)]
    counts = spark.createDataFrame(rows, "run_id string, score double, pos long, neg long, cum_pos long")
    assert metrics.auc_from_counts(counts).first()["auc"] == pytest.approx(0.75)


def test_scores_next_to_a_bin_edge(spark):
    edges = [(k / 40, k) for k in range(40)] + [(0.9999999999999999, 39), (1.0, 39), (0.07499999999999998, 2)]
    df = spark.createDataFrame(edges, "score double, bin int")
    assert df.where(metrics.equal_bin(F.col("score"), 40) != F.col("bin")).count() == 0


def test_resampling_with_a_weight_of_its_own_on_every_row(spark):
    df = spark.range(20_000).select(
        F.col("id").alias("photo_id"), F.lit(1).alias("label"), (F.col("id") / 10_000).alias("weight")
    )
    draws = sampling.weighted_resample(df, 1.0, 2).select("epoch", "photo_id").collect()
    assert Counter(r["epoch"] for r in draws) == {1: 20_000, 2: 20_000}
    assert all(r["photo_id"] for r in draws)
    heavy = sum(r["photo_id"] >= 10_000 for r in draws) / len(draws)
    assert heavy == pytest.approx(0.75, abs=0.02)


def test_resampling_plan_does_not_grow_with_the_rows(spark):
    df = spark.range(5_000).select(F.col("id").alias("photo_id"), F.lit(1).alias("label"), F.lit(1.0).alias("weight"))
    plans = [
        sampling.weighted_resample(df, 1.0, 1, stretch_rows=rows)._jdf.queryExecution().optimizedPlan().toString() for rows in (5_000, 50)
    ]
    assert len(plans[1]) < 1.1 * len(plans[0])


def test_resampling_when_one_row_has_nearly_all_the_weight(spark):
    weight = F.when(F.col("id") == 7, 1e6).otherwise(1.0 + F.col("id") % 2)
    df = spark.range(4_000).select(F.col("id").alias("photo_id"), F.lit(1).alias("label"), weight.alias("weight"))
    draws = [r["photo_id"] for r in sampling.weighted_resample(df, 1.0, 5, stretch_rows=100).select("photo_id").collect()]
    assert len(draws) == 20_000 and 50 < sum(p != 7 for p in draws) < 200


def test_common_values_are_coded_without_a_shuffle_and_do_not_pile_up(spark):
    """Made-up notes: nine of ten rows lack one, the others have their own."""
    note = F.when(F.col("id") % 10 == 0, F.concat(F.lit("note "), F.col("id").cast("string")))
    df = spark.range(20_000).select(F.col("id").alias("photo_id"), note.alias("note"), (F.col("id") % 3).cast("string").alias("site"))
    vocab = features.vocabularies(df, ["note", "site"])
    assert vocab.frequent == {"note": {"missing": 0}, "site": {"0": 0, "1": 1, "2": 2}}
    coded = features.ordinal_codes(df, vocab, ["note", "site"])
    assert coded.where("note = 0").count() == 18_000 and coded.select("note").distinct().count() == 2_001
    only_site = features.ordinal_codes(df, vocab, ["site"])
    assert "Join" not in only_site._jdf.queryExecution().executedPlan().toString()
    spread = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = features.ordinal_codes(df, vocab, ["note"])
        sizes = [r["n"] for r in joined.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", spread[0])
        spark.conf.set("spark.sql.adaptive.enabled", spread[1])
    assert max(sizes) < 1.5 * 20_000 / 8


def test_indicator_places_equal_the_dense_vector(spark):
    fit = spark.createDataFrame([("a", "x"), ("b", None), ("c", "y")], "p string, q string")
    df = spark.createDataFrame([("b", "y"), ("new", None), ("new", "new")], "p string, q string")
    vocab = features.vocabularies(fit, ["p", "q"])
    coded = features.ordinal_codes(df, vocab, ["p", "q"])
    dense = F.concat(*[features.one_hot_block(F.col(c), vocab.sizes[c]) for c in ("p", "q")])
    for row in coded.select(features.one_hot_places(coded, vocab, ["p", "q"]).alias("ones"), dense.alias("dense")).collect():
        assert row["ones"] == [i for i, v in enumerate(row["dense"]) if v == 1.0]


def test_candidate_lookup_has_one_row_per_photo(spark):
    """Made-up store in which many folders hold a file of one name."""
    root = "/store/lesion_photos"
    files = [f"{root}/f{i}/img.jpg" for i in range(2_000)] + [f"{root}/images/img.jpg", f"{root}/data/images/x/a.png", f"{root}/images/x/a.png"]
    photos = [(i, f" f{i} ", "img.jpg") for i in range(2_000)]
    photos += [(3000, None, "img.jpg"), (3001, "x", "a.png"), (3002, "images/x", "a.png"), (3003, "x", None), (3004, "", "a.png")]
    listing = spark.createDataFrame([(f,) for f in files], "path string")
    df = spark.createDataFrame(photos, "photo_id long, folder string, file_name string")
    found = resolve.resolve_candidate_paths(df, listing)
    got = {r["photo_id"]: (r["image_path"], r["candidate"]) for r in found.collect()}
    assert all(got[i] == (files[i], 1) for i in range(2_000))
    assert got[3000] == (f"{root}/images/img.jpg", 4) and got[3001] == (f"{root}/images/x/a.png", 3)
    assert got[3002] == (f"{root}/images/x/a.png", 1) and got[3003] == got[3004] == (None, None)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") == 2  # both on the side of the listing


def test_threshold_transfer_keeps_runs_with_one_side(spark):
    rows = [("both", i % 2, i / 10) for i in range(10)]
    side = lambda name: spark.createDataFrame([*rows, *[(name, i % 2, i / 10) for i in range(10)]], "run_id string, true_label int, score double")
    got = {(r["run_id"], r["mode"]): r for r in thresholds.transfer_threshold(side("val only"), side("test only")).collect()}
    assert len(got) == 9
    assert all(got["val only", m][c] == 0 for m in ("frozen", "fallback", "retune") for c in ("tp", "fp", "fn", "tn"))
    assert got["val only", "retune"]["threshold"] == got["test only", "frozen"]["threshold"] == 0.5
    assert got["test only", "frozen"]["tp"] + got["test only", "frozen"]["fn"] == 5


def test_large_vocabulary_has_no_step_for_each_value(spark):
    codes = spark.createDataFrame([(0,), (2,), (3,), (7,)], "c int")
    block = codes.select(features.one_hot_block(F.col("c"), 3).alias("v"))
    assert [r["v"] for r in block.collect()] == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0] * 3, [0.0] * 3]
    assert "transform" not in block._jdf.queryExecution().optimizedPlan().toString()
