"""Hand-computed cases: ties, boundaries, nulls and one-class input.

All rows here are small inputs built by the tests themselves.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lesionkit.functions.text import label_code, parse_number
from lesionkit.operators import features as feats
from lesionkit.operators import history, metrics, mixing, resolve, sampling, thresholds


def test_label_mapping_trims_tabs_and_drops_unmappable(spark):
    df = spark.createDataFrame([(" YES ",), ("\ttrue",), ("0",), ("1.0",), ("maybe",), (None,)], "t string")
    got = [r[0] for r in df.select(label_code("t")).collect()]
    assert got == [1, 1, 0, None, None, None]


def test_number_parsing_rejects_units_and_suffixes(spark):
    df = spark.createDataFrame([(" 3 ",), ("1ft",), ("1d",), ("63.0",), (".5",), ("4.5 mm",), ("1e3",)], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [3.0, None, None, 63.0, 0.5, None, 1000.0]


def test_median_mean_and_population_std(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert feats.exact_medians(df, ["v"])["v"] == pytest.approx(2.5)
    mean, std = feats.moments(df, ["v"])["v"]
    assert mean == pytest.approx(4.0)
    assert std == pytest.approx(3.535534, abs=1e-6)


def test_exact_median_odd_count_and_all_null(spark):
    df = spark.createDataFrame([(5.0, None), (1.0, None), (9.0, None)], "a double, b double")
    med = feats.exact_medians(df, ["a", "b"])
    assert med == {"a": 5.0, "b": None}


def test_ordinal_and_one_hot_codes_with_unseen_value(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("b",), ("C",)], "c string")
    vocab = feats.vocabularies(fit, ["c"])
    apply = spark.createDataFrame([(1, "a"), (2, "z")], "id int, c string")
    coded = feats.ordinal_codes(apply, vocab, ["c"]).orderBy("id").collect()
    assert [r["c"] for r in coded] == [1, 3]
    blocks = feats.ordinal_codes(apply, vocab, ["c"]).select("id", feats.one_hot_block(F.col("c"), 3).alias("v"))
    assert [r["v"] for r in blocks.orderBy("id").collect()] == [[0.0, 1.0, 0.0], [0.0, 0.0, 0.0]]


def test_repair_tiers_smallest_path_case_and_stem(spark):
    listing = spark.createDataFrame(
        [
            ("/store/lesion_photos/b/same.jpg", 1, None),
            ("/store/lesion_photos/a/same.jpg", 1, None),
            ("/store/lesion_photos/x/CASE.JPG", 1, None),
            ("/store/lesion_photos/y/stem.png", 1, None),
        ],
        "path string, size_bytes long, modified_at timestamp",
    )
    photos = spark.createDataFrame(
        [(1, "zz", "same.jpg"), (2, "q", "case.jpg"), (3, "q", "stem.jpg"), (4, "q", "  "), (5, "a", "same.jpg")],
        "photo_id long, folder string, file_name string",
    )
    got = {r["photo_id"]: (r["image_path"], r["tier"]) for r in resolve.repair_paths_by_name(photos, listing).collect()}
    assert got[1] == ("/store/lesion_photos/a/same.jpg", 3)
    assert got[2] == ("/store/lesion_photos/x/CASE.JPG", 3)
    assert got[3] == ("/store/lesion_photos/y/stem.png", 4)
    assert got[4] == (None, None)
    assert got[5] == ("/store/lesion_photos/a/same.jpg", 1)


def test_candidate_order_and_empty_folder(spark):
    listing = spark.createDataFrame(
        [("/store/lesion_photos/images/f/n.jpg",), ("/store/lesion_photos/n.jpg",), ("/store/lesion_photos/data/m.jpg",)],
        "path string",
    )
    photos = spark.createDataFrame(
        [(1, " f ", "n.jpg"), (2, "", "m.jpg"), (3, "f", None)], "photo_id long, folder string, file_name string"
    )
    got = {r[0]: (r[1], r[2]) for r in resolve.resolve_candidate_paths(photos, listing).collect()}
    assert got[1] == ("/store/lesion_photos/n.jpg", 2)
    assert got[2] == ("/store/lesion_photos/data/m.jpg", 14)
    assert got[3] == (None, None)


def test_group_split_counts_for_ten_groups(spark):
    df = spark.createDataFrame([(i, g) for g in range(10) for i in range(g * 3, g * 3 + 1 + g % 3)], "photo_id long, record_id long")
    split = sampling.group_split(df)
    per_group = split.groupBy("record_id").agg(F.countDistinct("split").alias("n"), F.first("split").alias("s"))
    assert per_group.filter("n > 1").count() == 0
    counts = {r["s"]: r["c"] for r in per_group.groupBy("s").agg(F.count("*").alias("c")).collect()}
    assert counts == {"train": 7, "val": 1, "test": 2}


def test_group_split_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.col("id").alias("photo_id"), (F.col("id") % 137).alias("record_id"))
    a = sampling.group_split(df).select("photo_id", "split")
    b = sampling.group_split(df.repartition(7)).select("photo_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _labels(spark, neg: int, pos: int):
    rows = [(i, 0) for i in range(neg)] + [(neg + i, 1) for i in range(pos)]
    return spark.createDataFrame(rows, "photo_id long, label int")


def test_class_and_sample_weights_on_published_counts(spark):
    df = _labels(spark, 1661, 414)
    w = {r["label"]: r["sum_to_k"] for r in sampling.class_weights(df).collect()}
    assert w[0] == pytest.approx(0.399036, abs=1e-6) and w[1] == pytest.approx(1.600964, abs=1e-6)
    sw = sampling.sample_weights(df, strength=0.7)
    mass = sw.agg(F.sum(F.when(F.col("label") == 1, F.col("weight"))) / F.sum("weight")).first()[0]
    assert mass == pytest.approx(0.446974, abs=1e-6)


def test_resample_exact_draws_and_class_share(spark):
    df = _labels(spark, 1661, 414)
    draws = sampling.weighted_resample(sampling.sample_weights(df, strength=0.7), 0.85, epochs=2)
    per_epoch = {r["epoch"]: (r["n"], r["p"]) for r in draws.groupBy("epoch").agg(F.count("*").alias("n"), F.avg("label").alias("p")).collect()}
    p = 0.446974
    se = math.sqrt(p * (1 - p) / 1763)
    for n, share in per_epoch.values():
        assert n == 1763
        assert abs(share - p) <= 0.01 + 4 * se
    assert draws.select("epoch", "draw").distinct().count() == 2 * 1763


def test_resample_independent_of_partitioning(spark):
    df = sampling.sample_weights(_labels(spark, 300, 60), strength=0.7)
    a = sampling.weighted_resample(df, 1.0, 2)
    b = sampling.weighted_resample(df.repartition(5), 1.0, 2)
    assert a.exceptAll(b).count() == 0


def test_auc_ties_and_average_precision(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)], "run_id string, true_label int, score double")
    assert metrics.roc_auc(df).first()["auc"] == pytest.approx(0.75)
    assert metrics.pr_curve(df).first()["average_precision"] == pytest.approx(0.833333, abs=1e-6)
    flat = spark.createDataFrame([("m", 0, 0.3), ("m", 1, 0.3)], "run_id string, true_label int, score double")
    assert metrics.roc_auc(flat).first()["auc"] == pytest.approx(0.5)
    one = spark.createDataFrame([("m", 1, 0.3), ("m", 1, 0.9)], "run_id string, true_label int, score double")
    assert metrics.roc_auc(one).first()["auc"] is None


def test_roc_curve_starts_at_origin_and_keeps_collinear_points(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.2), ("m", 0, 0.3)], "run_id string, true_label int, score double")
    pts = metrics.roc_curve(df).orderBy(F.col("threshold").desc()).collect()
    assert math.isinf(pts[0]["threshold"]) and pts[0]["fpr"] == 0.0
    assert [p["fpr"] for p in pts[1:]] == pytest.approx([1 / 3, 2 / 3, 1.0])
    assert all(p["tpr"] is None for p in pts)


def _precision_case(spark, tp: int, fp: int, run: str):
    rows = [(run, 1, 0.9)] * tp + [(run, 0, 0.9)] * fp + [(run, 1, 0.01)] * 3 + [(run, 0, 0.01)] * 5
    return rows


@pytest.mark.parametrize(
    "tp,fp,floor,threshold",
    [(40, 60, 0.40, 0.9), (79, 121, 0.39, 0.9), (77, 123, 0.38, 0.9), (37, 63, None, 0.5)],
)
def test_recall_at_precision_relaxes_floor(spark, tp, fp, floor, threshold):
    rows = _precision_case(spark, tp, fp, "m")
    df = spark.createDataFrame(rows, "run_id string, true_label int, score double")
    got = thresholds.recall_at_precision(df).first()
    assert got["floor_used"] == (pytest.approx(floor) if floor else None)
    if floor:
        assert got["threshold"] > 0.01
    else:
        assert got["threshold"] == threshold


def test_grid_threshold_edges(spark):
    df = spark.createDataFrame(
        [("m", 1, 0.7), ("m", 0, 0.6999999999999999), ("m", 1, 0.955), ("m", 0, 0.05)],
        "run_id string, true_label int, score double",
    )
    sweep = {r["threshold"]: (r["tp"], r["fp"]) for r in thresholds.threshold_sweep(df, "fine").collect()}
    assert sweep[0.7] == (2, 0)
    assert sweep[0.695] == (2, 1)
    assert sweep[0.955] == (1, 0)
    assert sweep[0.05] == (2, 2)


def test_best_f_ties_go_to_lowest_threshold(spark):
    df = spark.createDataFrame([("m", 1, 0.5), ("m", 0, 0.2)], "run_id string, true_label int, score double")
    best = thresholds.best_f_threshold(thresholds.threshold_sweep(df, "f1")).first()
    assert best["threshold"] == pytest.approx(0.21) and best["f"] == 1.0


def test_early_stopping_patience(spark):
    hist = spark.createDataFrame(
        [("r", e, v) for e, v in enumerate([0.5, 0.6, 0.6, 0.55, 0.9], start=1)], "run_id string, epoch int, val_auc double"
    ).withColumn("val_f1", F.lit(0.0))
    cfg = spark.createDataFrame([("r", "val_auc", 2)], "run_id string, stop_metric string, patience int")
    got = history.early_stopping(hist, cfg).first()
    assert (got["best_epoch"], got["stop_epoch"], got["last_epoch"]) == (2, 4, 5)
    assert got["best_value"] == pytest.approx(0.6)


def test_histogram_edges(spark):
    df = spark.createDataFrame([("m", 0, 0.0), ("m", 1, 1.0)], "run_id string, true_label int, score double")
    h = metrics.score_histogram(df, 40).filter("count > 0").collect()
    assert {(r["label"], r["bin"]) for r in h} == {(0, 0), (1, 39)}
    assert all(r["density"] == pytest.approx(40.0) for r in h)


def test_mix_plan_leaves_batches_without_positive_clean(spark):
    batches = spark.createDataFrame([(i, 0, 0, i) for i in range(4)] + [(10 + i, i % 2, 1, i) for i in range(4)], "photo_id long, label int, batch long, slot int")
    plan = mixing.mix_plan(batches, epochs=8, start_epoch=6)
    assert plan.filter("batch = 0 and mode != 'clean'").count() == 0
    assert plan.filter("epoch < 6 and mode != 'clean'").count() == 0
    partners = plan.groupBy("epoch", "batch").agg(F.sort_array(F.collect_list("partner_photo_id")).alias("p"), F.sort_array(F.collect_list("photo_id")).alias("q"))
    assert partners.filter("p != q").count() == 0
    assert plan.groupBy("epoch", "batch").agg(F.countDistinct("mode").alias("m")).filter("m > 1").count() == 0


def test_cutmix_box_recomputes_weight(spark):
    row = spark.range(1).select(
        *[c.alias(n) for n, c in mixing.cutmix_box(F.lit(0.75), F.lit(0), F.lit(0), 10).items()]
    ).first()
    assert (row["x1"], row["y1"], row["x2"], row["y2"]) == (0, 0, 2, 2)
    assert row["mix"] == pytest.approx(0.96)


def test_epoch_summary_skips_bad_batches(spark):
    rows = [
        (1, "r", 1, 1, 10, 0.5, 7, 2),
        (1, "r", 1, 1, 10, 0.5, 7, 2),
        (2, "r", 1, 2, 6, 1.0, 3, 1),
        (3, "r", 1, 3, None, 0.1, 1, 1),
        (4, "r", 1, 4, 4, float("nan"), 1, 1),
    ]
    df = spark.createDataFrame(rows, "batch_id long, run_id string, epoch int, step int, batch_size int, loss double, correct int, positives int")
    got = history.epoch_summary(df).first()
    assert (got["batches"], got["skipped"], got["examples"]) == (2, 2, 16)
    assert got["mean_loss"] == pytest.approx((0.5 * 10 + 1.0 * 6) / 16)
    assert got["accuracy"] == pytest.approx(10 / 16)


def test_shuffled_batches(spark):
    photos = spark.range(50).select(F.col("id").alias("photo_id"), F.lit(0).alias("label"))
    b = sampling.epoch_batches(photos, 16, order="shuffled")
    sizes = sorted(r["n"] for r in b.groupBy("batch").agg(F.count("*").alias("n")).collect())
    assert sizes == [2, 16, 16, 16]
    assert b.select("photo_id").distinct().count() == 50


def test_read_manifest_normalises_headers(spark, tmp_path):
    from lesionkit.sources.tables import read_manifest

    path = tmp_path / "sheet.csv"
    # A made-up two-row sheet export.
    path.write_text("Lesion Record ID, Melanoma ,Length (mm)\n7,yes,4.5\n8,no,n/a\n")
    df = read_manifest(spark, str(path))
    assert df.columns == ["lesion_record_id", "melanoma", "length_(mm)"]
    assert df.count() == 2


def test_vocabulary_codes_follow_code_points(spark):
    # Made-up category values with accents, dashes, case, padding and a null.
    vals = ["b", "a", "C", "é", "ø", "e—x", "ab", "a", "", " z", "Z", "zz", "été", None]
    df = spark.createDataFrame([(v,) for v in vals], "c string")
    got = [r["value"] for r in feats.vocabularies(df, ["c"]).table.orderBy("code").collect()]
    assert got == sorted({v if v is not None else "missing" for v in vals})
    sizes = set(feats.vocabularies(df, ["c"]).sizes.values())
    assert sizes == {len(got)}


def test_vocabulary_codes_with_shared_prefix_across_partitions(spark):
    # Made-up free-text notes that all start with the same words.
    notes = [f"follow-up note {i * 7919 % 5003:05d} é" for i in range(5003)]
    df = spark.createDataFrame([(n, "x" if i % 2 else "y") for i, n in enumerate(notes)], "note string, other string")
    vocab = feats.vocabularies(df.repartition(9), ["note", "other"])
    got = {(r["column"], r["value"]): (r["code"], vocab.sizes[r["column"]]) for r in vocab.table.collect()}
    ordered = sorted(set(notes))
    assert all(got[("note", v)] == (i, len(ordered)) for i, v in enumerate(ordered))
    assert got[("other", "x")] == (0, 2) and got[("other", "y")] == (1, 2)
