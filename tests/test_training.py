"""Training jobs: what may influence a fit, mixed examples, fusion, and the files that preparation leaves."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lesionkit.operators import features, metrics, mixing, models, sampling
from lesionkit.operators.affine import AffineHead
from lesionkit.operators.stages import MelanomaClassifier, MetadataFeatures
from lesionkit.plans import preparation, training
from lesionkit.session import work_dir
from lesionkit.sources.tables import read_table, table_path


def test_validation_photos_do_not_influence_the_head(spark, sf001):
    first = training.fit_embedding_head(spark, sf001).toPandas().set_index("photo_id")
    val = [int(p) for p in first.index[first["split"] == "val"]]
    assert val
    folder = work_dir(spark, "changed")
    changed = F.col("photo_id").isin(val)
    # Made-up metadata for validation photos.
    read_table(spark, sf001, "photo_manifest").withColumns({
        "age": F.when(changed, "99").otherwise(F.col("age")), "location": F.when(changed, "elbow").otherwise(F.col("location"))
    }).write.parquet(table_path(folder, "photo_manifest"))
    read_table(spark, sf001, "photo_embeddings").write.parquet(table_path(folder, "photo_embeddings"))
    again = training.fit_embedding_head(spark, folder).toPandas().set_index("photo_id")
    test = first.index[first["split"] == "test"]
    assert (first.loc[test, "score"] - again.loc[test, "score"]).abs().max() < 1e-6


def test_blended_examples_mix_vector_and_label_alike(spark):
    rows = [(8, b, s, 10 * b + s, int(s == 0), [float(10 * b + s), 1.0]) for b in range(40) for s in range(4)]
    df = spark.createDataFrame(rows, "epoch int, batch long, slot int, photo_id long, label int, embedding array<double>")
    batches = mixing.gather_batches(df, "photo_id", "label", "embedding", by=("epoch", "batch"))
    plan = mixing.pair_members(batches)
    modes = {r["batch"]: r["mode"] for r in plan.collect()}
    assert set(modes.values()) == {"clean", "cutmix", "mixup"}
    got = mixing.blend_members(plan, mixing.mix_weight()).collect()
    assert len(got) == 160
    for r in got:
        own, other, mix = r["photo_id"], r["partner_photo_id"], r["mix"]
        assert modes[r["batch"]] != "clean" or mix == 1.0
        assert r["embedding"][0] == pytest.approx(mix * own + (1 - mix) * other, rel=1e-5)
        assert r["soft_label"] == pytest.approx(mix * (own % 10 == 0) + (1 - mix) * (other % 10 == 0))
    assert len({(r["batch"], r["mix"]) for r in got}) == 40


def test_training_on_mixed_examples(spark, sf01):
    out = work_dir(spark, "mixed")
    got = training.train_on_mixed_examples(spark, sf01, out_dir=out)
    assert got.select("threshold").distinct().count() == 1
    assert got.filter("score < 0 OR score > 1 OR pred != CAST(score >= threshold AS INT)").count() == 0
    assert got.count() == got.select("photo_id").distinct().count() > 0
    assert metrics.roc_auc(got.withColumn("run_id", F.lit("t")), label="label").first()["auc"] >= 0.60
    history = [r["val_auc"] for r in spark.read.parquet(f"{out}/history").orderBy("epoch").collect()]
    assert len(history) == history.index(max(history)) + 1 + 12
    assert PipelineModel.load(f"{out}/model").stages[1].getOrDefault("epoch") == history.index(max(history)) + 1


def made_up_head(dims: int = 3, inputs: int = 2) -> AffineHead:
    """A head with random weights everywhere."""
    draw = np.random.default_rng(1)
    head = AffineHead.start(dims, inputs, np.arange(1.0, dims + 1), units=4)
    head.values = draw.normal(size=len(head.values))
    return head


def test_affine_head_starts_without_effect_and_saves_whole(spark):
    head = AffineHead.start(2, 3, np.ones(2))
    row = spark.createDataFrame([([1.5, -2.0, 3.0, 4.0, 5.0],)], "x array<double>")
    assert head.rescale(row).first()[1:] == ([1.0, 1.0], [0.0, 0.0], [1.5, -2.0])
    x = np.random.default_rng(2).normal(size=(9, 5))
    assert np.allclose(AffineHead.from_json(made_up_head().to_json()).scores(x), made_up_head().scores(x))


@pytest.mark.parametrize("head", [models.LinearHead([0.5, -1.0, 0.25, 2.0], 0.1), made_up_head(2, 2)])
def test_features_and_classifier_reload_as_one_model(spark, head):
    names = "photo_id long, age double, site string, embedding array<double>"
    rows = [(1, 30.0, "arm", [1.0, 2.0]), (2, None, None, [0.5, -1.0]), (3, 50.0, "leg", None), (4, 60.0, "arm", [float("nan"), 1.0])]
    df = spark.createDataFrame(rows, names)
    fitted = features.fit_features(df.where("photo_id < 4"), ["age"], ["site"])
    stages = [MetadataFeatures(fitted, ["age"], ["site"]), MelanomaClassifier.of(head, 0.3, ["image", "site", "age"], 5)]
    path = work_dir(spark, "pipeline")
    PipelineModel(stages).save(path)
    again = PipelineModel.load(path)
    later = df.union(spark.createDataFrame([(5, 41.0, "never seen", [0.0, 1.0])], names))
    columns = ("photo_id", "features", "score", "threshold", "pred")
    before, after = (m.transform(later).select(*columns).orderBy("photo_id").collect() for m in (PipelineModel(stages), again))
    assert before == after and [r["score"] == 0.5 for r in after] == [False, False, True, True, False]
    example = np.array([[*rows[0][3], *after[0]["features"]]])
    assert after[0]["score"] == pytest.approx(1 / (1 + np.exp(-head.scores(example)[0])))
    assert again.stages[1].getOrDefault("inputs") == ["image", "site", "age"] and again.stages[1].getOrDefault("width") == 4


def test_affine_derivatives_equal_small_differences():
    head, x = made_up_head(), np.random.default_rng(3).normal(size=(20, 5))
    start, by = head.logits(x)
    assert np.allclose(start, head.scores(x))
    for k in range(len(head.values)):
        head.values[k] += 1e-6
        assert np.allclose((head.scores(x) - start) / 1e-6, by[:, k], atol=1e-4)
        head.values[k] -= 1e-6


def test_affine_head_learns_what_a_linear_one_cannot(spark):
    """Made-up examples whose first dimension counts for one half of the photos and against the other."""
    draw = np.random.default_rng(4)
    x, t = draw.normal(size=(3000, 3)), draw.choice([-1.0, 1.0], size=(3000, 1))
    y = ((1.0 + 0.45 * t[:, 0]) * x[:, 0] - 1.4 * t[:, 0] + x[:, 1] * (1.0 - 0.45 * t[:, 0]) > 0).astype(float)
    rows = [(a.tolist(), b, 1.0) for a, b in zip(np.hstack([x, t]), y.tolist())]
    df = spark.createDataFrame(rows, "x array<double>, _y double, weight double").repartition(3).persist()
    losses = {}
    for name, head in (("linear", models.NewtonHead.start(np.zeros(4), np.ones(4))), ("affine", AffineHead.start(3, 1, np.ones(3)))):
        for _ in range(12):
            head, losses[name] = head.step(df, rate=0.7, ridge=1e-4)
    assert losses["affine"] < 0.8 * losses["linear"]


def test_affine_training_keeps_its_laws(spark, sf01):
    out = work_dir(spark, "affine")
    got = training.train_affine_fusion(spark, sf01, out_dir=out, patience=4)
    rows = got.collect()
    assert len({r["threshold"] for r in rows}) == 1
    assert all(0.5 <= f <= 1.5 for r in rows for f in r["factor"]) and all(0 <= r["score"] <= 1 for r in rows)
    assert any(f != 1.0 for r in rows for f in r["factor"])
    head = PipelineModel.load(f"{out}/model").stages[1].head
    assert isinstance(head, AffineHead) and head.dims == 32
    assert metrics.roc_auc(got.withColumn("run_id", F.lit("t")), label="label").first()["auc"] >= 0.60


def test_fusion_jobs_cover_every_usable_embedding(spark, sf001):
    usable = {b: models.usable_embeddings(read_table(spark, sf001, "photo_embeddings"), b) for b in ("densenet_a", "effnet_b")}
    manifest = read_table(spark, sf001, "photo_manifest")
    affine = {r["backbone"]: r["count"] for r in training.fuse_affine(spark, sf001).groupBy("backbone").count().collect()}
    assert affine == {b: rows.join(manifest, "photo_id", "left_semi").count() for b, rows in usable.items()}
    concat = training.fuse_concat(spark, sf001)
    assert {r[0] for r in concat.select(F.size("fused")).distinct().collect()} == {32 + 32 + 11}
    assert concat.count() == usable["densenet_a"].join(usable["effnet_b"], "photo_id").count()


def test_sampled_files_are_distinct_images_of_the_store(spark, sf001):
    catalog = {r["path"] for r in preparation.build_file_catalog(spark, sf001).collect()}
    drawn = [r["path"] for r in preparation.sample_files(spark, sf001, 12).collect()]
    assert len(drawn) == len(set(drawn)) == 12 and set(drawn) <= catalog
    assert set(drawn) != {r["path"] for r in preparation.sample_files(spark, sf001, 12, seed=7).collect()}


def test_prepared_splits_and_their_reports_agree(spark, sf001):
    out = work_dir(spark, "prepared")
    got = preparation.prepare_training_splits(spark, sf001, out)
    labelled = preparation.clean_labels(spark, sf001).select("photo_id").distinct()
    assert got.join(labelled, "photo_id", "left_anti").count() == 0 and got.filter("image_path IS NULL").count() == 0
    assert got.groupBy("record_id").agg(F.countDistinct("split").alias("n")).filter("n > 1").count() == 0
    stages = {(r["stage"], r["split"]): r["rows"] for r in spark.read.parquet(os.path.join(out, "stage_counts")).collect()}
    assert stages["raw", "all"] > stages["distinct", "all"] > stages["latest", "all"] > stages["labelled", "all"]
    assert stages["located", "all"] == got.count() == sum(n for (s, _), n in stages.items() if s == "split")
    report = spark.read.parquet(os.path.join(out, "unresolved")).collect()
    assert sum(r["total"] for r in report) == stages["labelled", "all"]
    assert sum(r["missing"] for r in report) == stages["labelled", "all"] - stages["located", "all"]


def test_epochs_draw_from_pools_without_moving_rows(spark, monkeypatch):
    """Every pool has both labels, though one label has fewer rows than there are pools."""
    monkeypatch.setattr(sampling, "POOL_ROWS", 100)
    rows = spark.range(0, 1000).selectExpr("id AS photo_id", "int(id % 200 = 0) AS label")
    placed, sizes = sampling.number_by_label(rows)
    dealt = sampling.deal_to_pools(placed, sizes)
    assert dealt.groupBy("pool").agg(F.countDistinct("label").alias("n")).filter("n = 2").count() == 10
    pools = mixing.gather_batches(dealt, "photo_id", "label", by=("pool",)).checkpoint()
    ones, seen = 0, set()
    for epoch in range(1, 9):
        drawn = sampling.draw_examples(pools, sizes, epoch, 16)
        assert "Exchange" not in drawn._jdf.queryExecution().executedPlan().toString()
        batches = drawn.collect()
        assert sorted(b["batch"] for b in batches) == list(range(63))
        assert sorted(len(b["members"]) for b in batches) == [8] + [16] * 62
        members = [m for b in batches for m in b["members"]]
        assert all(m["label"] == (m["photo_id"] % 200 == 0) for m in members)
        ones += sum(m["label"] for m in members)
        seen |= {m["photo_id"] for m in members}
    share = (0.7 + 0.3 * 5 / 1000) / 1.7
    assert abs(ones / 8000 - share) < 0.03 and len(seen) > 900


def test_soft_targets_weigh_like_two_rows(spark):
    rows = spark.createDataFrame([([1.0, 2.0], 0.25, 1.0), ([0.5, -1.0], 1.0, 1.0)], "x array<double>, soft double, weight double")
    sizes, start = {0: 30, 1: 10}, np.array([0.3, -0.2])
    two = models.soft_rows(rows, "soft", smoothing=0.05)
    two = two.withColumn("weight", F.col("weight") * models.class_weight(sizes, F.col("_y")))
    step = lambda df: models.descend(df, lambda x: (x @ start, x.copy()), start, np.full(2, 0.01))
    (a, loss_a), (b, loss_b) = step(two), step(models.soft_targets(rows, sizes, "soft", smoothing=0.05))
    assert np.allclose(a, b) and loss_a == pytest.approx(loss_b)


def test_embeddings_and_photos_move_once_to_meet(spark):
    photos = spark.createDataFrame([(1, "a"), (2, "b")], "photo_id long, site string").hint("merge")
    # Made-up embeddings, one of them stored twice.
    rows = [(1, "effnet_b", [1.0, 2.0]), (1, "effnet_b", [1.0, 2.0]), (2, "effnet_b", [float("nan"), 1.0]), (2, "densenet_a", [3.0, 4.0])]
    stored = spark.createDataFrame(rows, "photo_id long, backbone string, embedding array<float>")
    met = photos.join(models.usable_embeddings(stored, "effnet_b"), "photo_id")
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert [tuple(r) for r in met.collect()] == [(1, "a", [1.0, 2.0])]


def test_scoring_reads_a_fresh_split_without_the_exports(spark, sf001):
    got = training.score_with_saved_model(spark, sf001)
    assert got.count() == got.select("photo_id").distinct().count() > 0
    assert not any("photo_manifest" in f for f in got.inputFiles())


def test_affine_steps_from_fewer_terms_are_the_same(spark):
    head, draw = made_up_head(), np.random.default_rng(6)
    rows = [(x.tolist(), float(x[0] > 0), 1.0) for x in draw.normal(size=(200, 5))]
    df = spark.createDataFrame(rows, "x array<double>, _y double, weight double")
    penalty = np.full(len(head.values), 0.01)
    whole, loss = models.descend(df, head.logits, head.values, penalty)
    fewer, same_loss = models.descend(df, head.terms, head.values, penalty, mixture=head.mixture())
    assert len(head.mixture()) < len(head.values) and np.allclose(whole, fewer) and loss == pytest.approx(same_loss)


def test_examples_blended_in_a_task_equal_blended_rows(spark):
    draw, sizes = np.random.default_rng(7), {0: 30, 1: 10}
    rows = [(8, b, s, 10 * b + s, int(s == 0), draw.normal(size=3).tolist(), draw.normal(size=2).tolist()) for b in range(40) for s in range(4 - b % 2)]
    names = "epoch int, batch long, slot int, photo_id long, label int, embedding array<float>, features array<double>"
    batches = mixing.gather_batches(spark.createDataFrame(rows, names), "photo_id", "label", "embedding", "features", by=("epoch", "batch"))
    blended = mixing.blend_members(mixing.pair_members(batches), mixing.mix_weight(), "features")
    x = F.concat(models.as_doubles("embedding"), "features").alias("x")
    single = models.soft_targets(blended.select(x, "soft_label", F.lit(1.0).alias("weight")), sizes, "soft_label", smoothing=0.05)

    def read(batch):
        label, vectors = mixing.blend_arrays(batch, "features")
        return vectors, *models.soft_weights(label, sizes, 0.05)

    paired = mixing.pair_places(batches).select("members", "places", mixing.mix_weight().alias("mix"))
    start = np.linspace(-0.4, 0.4, 5)
    step = lambda examples: models.descend(examples, lambda x: (x @ start, x.copy()), start, np.full(5, 0.01))
    (a, loss_a), (b, loss_b) = step(single), step(models.Examples(paired, read, 4))
    assert np.allclose(a, b, rtol=1e-9) and loss_a == pytest.approx(loss_b, rel=1e-12)
