"""Training jobs over pooled embeddings and metadata features.

The classifier is a class-weighted logistic head on [embedding, metadata
features]. Training runs in epochs: each epoch takes one Newton step on that
epoch's weighted draws, starting from the previous epoch's coefficients (one
distributed pass per epoch), and is scored on validation photos; training
stops once validation AUC has not strictly improved for ``patience`` epochs
and the best epoch is kept. Affine fusion trains in the same way a network that
rescales embeddings by metadata.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionkit.operators import features as feats
from lesionkit.operators import manifest as mf
from lesionkit.operators import metrics, mixing, models, sampling, thresholds
from lesionkit.operators.affine import AffineHead
from lesionkit.operators.history import METRIC_START
from lesionkit.operators.stages import MelanomaClassifier, MetadataFeatures
from lesionkit.plans import preparation
from lesionkit.session import checkpoint_root, work_dir
from lesionkit.sources.schemas import CATEGORY_COLUMNS, CATEGORY_COLUMNS_WITH_CONTROL
from lesionkit.sources.sinks import write_table
from lesionkit.sources.tables import read_table

NUMERIC = ["age", "length_mm", "width_mm"]
FEATURE_COLUMNS = CATEGORY_COLUMNS + NUMERIC
BACKBONES = ("densenet_a", "effnet_b")
EPOCH_BLOCK = 6
BATCH_ROWS = 16


def _example() -> Column:
    """What classifiers read: embedding and metadata features end to end."""
    return F.concat(models.as_doubles("embedding"), F.col("features"))


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_embeddings")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.latest_rows(read_table(spark, data_dir, "photo_manifest"))


def assemble_examples(spark: SparkSession, data_dir: str, backbone: str = "effnet_b") -> DataFrame:
    """Labelled photos with their usable embedding of one backbone."""
    labelled = mf.clean_labels(_latest(spark, data_dir))
    return models.assemble_examples(labelled, _embeddings(spark, data_dir), backbone)


def fuse_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both backbones' embeddings and the metadata vector, end to end."""
    emb = _embeddings(spark, data_dir)
    a = models.usable_embeddings(emb, "densenet_a").withColumnRenamed("embedding", "_a")
    b = models.usable_embeddings(emb, "effnet_b").withColumnRenamed("embedding", "_b")
    vectors = preparation.build_feature_vectors(spark, data_dir)
    return a.join(b, "photo_id").join(vectors, "photo_id").select(
        "photo_id", models.fuse_concat(["_a", "_b", "features"]).alias("fused")
    )


def _split_metadata(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Every photo with its metadata features and its split by record.

    The split is null for photos without a label or record. Medians, codes and
    scaling come from train photos alone.
    """
    checkpoint_root(spark)
    latest = mf.with_label(_latest(spark, data_dir))
    labelled = F.col("record_id").isNotNull() & F.col("label").isNotNull()
    assign = sampling.split_assigner(latest.filter(labelled), seed=seed)
    frame = assign(preparation.feature_frame(latest, "label"))
    frame = frame.withColumn("split", F.when(labelled, F.col("split"))).checkpoint()
    state = feats.fit_features(frame.filter("split = 'train'"), NUMERIC, CATEGORY_COLUMNS)
    return feats.ordinal_vector(frame, state, NUMERIC, CATEGORY_COLUMNS).select("photo_id", "label", "split", "features")


def _with_embedding(photos: DataFrame, embeddings: DataFrame, backbone: str = "effnet_b") -> DataFrame:
    """Photos that have a usable embedding, with ``x``: embedding and metadata features end to end."""
    rows = photos.join(models.usable_embeddings(embeddings, backbone), "photo_id")
    return rows.withColumn("x", _example())


def training_rows(photos: DataFrame, state: feats.FittedFeatures) -> DataFrame:
    """``photos`` that have an ``embedding``, with their features, ``x`` and a ``row`` number of their own.

    Only these photos are looked up in vocabularies. ``x`` is put together when it is read, not stored.
    """
    rows = feats.ordinal_vector(photos.filter(F.col("embedding").isNotNull()), state, NUMERIC, CATEGORY_COLUMNS).select(
        F.monotonically_increasing_id().alias("row"), "photo_id", "split", F.col("label").cast("int").alias("label"), "embedding", "features"
    )
    return rows.checkpoint().withColumn("x", _example())


def deal_training_rows(train: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Pools of ``training_rows`` for ``draw_examples``, and the number of rows per label.

    Rows get their places by key and label alone; embeddings and features follow once these are settled.
    """
    placed, sizes = sampling.number_by_label(train.select("row", "photo_id", "label"))
    places = sampling.deal_to_pools(placed, sizes).select("row", "pool", "slot")
    dealt = places.join(train.select("row", "photo_id", "label", "embedding", "features"), "row")
    return mixing.gather_batches(dealt, "photo_id", "label", "embedding", "features", by=("pool",)).checkpoint(), sizes


def fit_embedding_head(spark: SparkSession, data_dir: str, smoothing: float = 0.0, seed: int = 42) -> DataFrame:
    """Class-weighted linear head fitted on train; scores of val and test photos."""
    rows = _with_embedding(_split_metadata(spark, data_dir, seed), _embeddings(spark, data_dir))
    train = rows.filter(F.col("split") == "train")
    weighted = train.join(models.class_weight_column(train), "label").withColumnRenamed("class_weight", "weight")
    head = models.head_of(models.fit_head(weighted, "x", smoothing=smoothing))
    held = rows.filter(F.col("split") != "train")
    return models.score_head(head, held, "x").select("photo_id", "split", F.col("label").cast("int"), "score")


def fuse_affine(spark: SparkSession, data_dir: str, patience: int = 3, seed: int = 42) -> DataFrame:
    """Every usable embedding of each backbone, rescaled by factors and offsets that its photo's metadata gives.

    The network behind them is trained with a melanoma classifier on train
    photos, until validation photos gain no more, and then applied to all photos.
    """
    metadata, embeddings, fused = _split_metadata(spark, data_dir, seed).checkpoint(), _embeddings(spark, data_dir), []
    for backbone in BACKBONES:
        rows = _with_embedding(metadata, embeddings, backbone).checkpoint()
        train = rows.filter("split = 'train'")
        examples = train.join(F.broadcast(models.class_weight_column(train)), "label").select(
            "x", F.col("label").cast("double").alias("_y"), F.col("class_weight").alias("weight")
        )
        start = affine_start(examples, "weight")
        head = fit_epochs(lambda epoch: examples, rows.filter("split = 'val'"), start, patience)[0]
        fused.append(head.rescale(rows).select("photo_id", F.lit(backbone).alias("backbone"), "split", "factor", "offset", "fused"))
    return fused[0].unionByName(fused[1])


def affine_start(train: DataFrame, weight: str) -> AffineHead:
    """An affine head for the embeddings and features in ``x``, before training."""
    scale = models.feature_scaling(train, "x", weight)[1]
    inputs = len(FEATURE_COLUMNS)
    return AffineHead.start(len(scale) - inputs, inputs, scale[:-inputs])


def fit_epochs(draw_epoch: Callable[[int], DataFrame | models.Examples], val: DataFrame, start, patience: int) -> tuple:
    """The head of the epoch with the best validation AUC, that epoch, and one history row per epoch.

    ``draw_epoch`` gives the weighted examples of an epoch. They are made once: in the
    pass that takes the head one step on. Validation rows are scored for a block of
    epochs at a time.
    """
    history, heads = [], {}
    best_value, best_epoch, since = METRIC_START["val_auc"], None, 0
    head = start
    while since < patience:
        block = range(len(heads) + 1, len(heads) + EPOCH_BLOCK + 1)
        losses = {}
        for e in block:
            # Shrinking steps average over the epochs' draws instead of following the last ones.
            head, losses[e] = head.step(draw_epoch(e), rate=max(1.0 / e, 0.1))
            heads[e] = head
        scores = models.probabilities([heads[e] for e in block], "x")
        scored = val.select("label", F.posexplode(scores).alias("place", "score")).withColumn("epoch", F.col("place") + block[0])
        auc = {r["epoch"]: r["auc"] for r in metrics.roc_auc(scored, ["epoch"], label="label").collect()}
        loss = {r["epoch"]: r["loss"] for r in metrics.cross_entropy(scored, by=["epoch"], label="label").collect()}
        for e in block:
            if since >= patience:
                break
            value = auc.get(e)
            history.append((e, float(losses[e]), loss.get(e), value))
            if value is not None and value > best_value:
                best_value, best_epoch, since = value, e, 0
            else:
                since += 1
    best_epoch = best_epoch or 1
    return heads[best_epoch], best_epoch, history


def save_run(
    spark: SparkSession, out_dir: str, fitted: tuple, state: feats.FittedFeatures,
    val: DataFrame, test: DataFrame, floor: float, *keep: str,
) -> DataFrame:
    """Pick the threshold on validation rows, write model, history, test predictions and report; the predictions.

    Predictions hold the ``keep`` columns of the test rows too.
    """
    head, best_epoch, history = fitted
    val_scores = models.score_head(head, val, "x").select(F.lit("val").alias("run_id"), F.col("label").alias("true_label"), "score")
    pick = thresholds.recall_at_precision(val_scores, floor, label="true_label")
    threshold = pick.first()["threshold"]

    hist_df = spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, val_auc double")
    write_table(hist_df, f"{out_dir}/history")
    classifier = MelanomaClassifier.of(head, threshold, ["embedding:effnet_b", *FEATURE_COLUMNS], best_epoch)
    PipelineModel([MetadataFeatures(state, NUMERIC, CATEGORY_COLUMNS), classifier]).save(f"{out_dir}/model")

    preds = models.score_head(head, test, "x").select(
        "photo_id",
        "label",
        *keep,
        "score",
        F.lit(threshold).alias("threshold"),
        (F.col("score") >= F.lit(threshold)).cast("int").alias("pred"),
    )
    write_table(preds, f"{out_dir}/predictions")
    report = metrics.roc_auc(preds.withColumn("run_id", F.lit("test")), label="label").join(
        thresholds.counts_at(
            preds.withColumn("run_id", F.lit("test")),
            spark.createDataFrame([("test", float(threshold))], "run_id string, threshold double"),
            label="label",
        ),
        "run_id",
    )
    write_table(report, f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/predictions")


def train_fusion_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    patience: int = 12,
    strength: float = 0.7,
    floor: float = 0.40,
    seed: int = 42,
) -> DataFrame:
    """Train, stop early on validation AUC, pick a validation threshold, score test.

    Saves the fitted features and the classifier, with its threshold, classes,
    feature columns and width, as one Spark ML pipeline; writes one history row per
    epoch, the test predictions and a metric report. Returns the test predictions.
    ``out_dir`` must not hold a saved model yet.
    """
    out_dir = out_dir or work_dir(spark, "fusion_classifier")
    checkpoint_root(spark)
    preparation.prepare_training_splits(spark, data_dir, f"{out_dir}/splits", seed=seed)
    # The stored splits have the photos' metadata, so the exports are not read again.
    frame = preparation.feature_frame(spark.read.parquet(f"{out_dir}/splits/splits"), "label", "split").drop("record_id", "is_control")
    state = feats.fit_features(frame.filter(F.col("split") == "train"), NUMERIC, CATEGORY_COLUMNS)
    rows = training_rows(frame.join(models.usable_embeddings(_embeddings(spark, data_dir), "effnet_b"), "photo_id"), state)
    train = rows.filter(F.col("split") == "train")
    pools, sizes = deal_training_rows(train)
    weight = models.class_weight(sizes, F.col("label"))

    def draw_epoch(epoch: int) -> DataFrame:
        drawn = sampling.draw_examples(pools, sizes, epoch, BATCH_ROWS, strength, seed).select(F.inline("members"))
        return drawn.select(F.col("label").cast("double").alias("_y"), _example().alias("x"), weight.alias("weight"))

    start = models.NewtonHead.start(*models.feature_scaling(train.withColumn("weight", weight), "x", "weight"))
    val, test = (rows.filter(F.col("split") == s) for s in ("val", "test"))
    return save_run(spark, out_dir, fit_epochs(draw_epoch, val, start, patience), state, val, test, floor)


@dataclass
class MixedTraining:
    """A stored split ready for training on blended examples."""

    rows: DataFrame
    state: feats.FittedFeatures
    train: DataFrame
    draw_epoch: Callable[[int], models.Examples]

    def held(self, split: str) -> DataFrame:
        return self.rows.filter(F.col("split") == split)


def mixed_training(
    spark: SparkSession, data_dir: str, split_set: str, out_dir: str, strength: float, smoothing: float, seed: int
) -> MixedTraining:
    """The photos of a stored split with embedding and metadata, and the blended examples of each epoch.

    An epoch draws as many examples as there are train photos, in batches that
    CutMix and MixUp blend. A blended or smoothed label counts as a share of each
    class, at that class's weight.
    """
    checkpoint_root(spark)
    photos = preparation.import_stored_splits(spark, data_dir, f"{out_dir}/splits").filter(F.col("split_set") == split_set)
    manifest = preparation.feature_frame(read_table(spark, data_dir, "photo_manifest"), "exported_at")
    metadata = mf.latest_rows(manifest.select("photo_id", "exported_at", *FEATURE_COLUMNS), whole=True).drop("exported_at")
    # All three meet by photo, so that photos move once.
    frame = photos.select("photo_id", "split", "label").join(metadata, "photo_id", "left")
    frame = frame.join(models.usable_embeddings(_embeddings(spark, data_dir), "effnet_b"), "photo_id", "left").checkpoint()
    state = feats.fit_features(frame.filter("split = 'train'"), NUMERIC, CATEGORY_COLUMNS)
    rows = training_rows(frame, state)
    train = rows.filter(F.col("split") == "train")
    pools, sizes = deal_training_rows(train)

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        soft_label, x = mixing.blend_arrays(batch, "features")
        return x, *models.soft_weights(soft_label, sizes, smoothing)

    def draw_epoch(epoch: int) -> models.Examples:
        batches = sampling.draw_examples(pools, sizes, epoch, BATCH_ROWS, strength, seed)
        paired = mixing.pair_places(batches, seed=seed).select("members", "places", mixing.mix_weight(seed=seed).alias("mix"))
        return models.Examples(paired, read, BATCH_ROWS)

    return MixedTraining(rows, state, train.withColumn("weight", models.class_weight(sizes, F.col("label"))), draw_epoch)


def train_on_mixed_examples(
    spark: SparkSession,
    data_dir: str,
    split_set: str = "s1",
    out_dir: str | None = None,
    patience: int = 12,
    strength: float = 0.7,
    smoothing: float = 0.05,
    floor: float = 0.40,
    seed: int = 42,
) -> DataFrame:
    """Train on a stored split with examples blended by CutMix and MixUp; score its test photos.

    Saves and returns the same as ``train_fusion_classifier``.
    """
    out_dir = out_dir or work_dir(spark, "mixed_training")
    data = mixed_training(spark, data_dir, split_set, out_dir, strength, smoothing, seed)
    start = models.NewtonHead.start(*models.feature_scaling(data.train, "x", "weight"))
    fitted = fit_epochs(data.draw_epoch, data.held("val"), start, patience)
    return save_run(spark, out_dir, fitted, data.state, data.held("val"), data.held("test"), floor)


def train_affine_fusion(
    spark: SparkSession,
    data_dir: str,
    split_set: str = "s1",
    out_dir: str | None = None,
    patience: int = 12,
    strength: float = 0.7,
    smoothing: float = 0.05,
    floor: float = 0.40,
    seed: int = 42,
) -> DataFrame:
    """Train a metadata-driven rescale of the embeddings together with the classifier; score the test photos.

    Examples and stopping are those of ``train_on_mixed_examples``. Each test photo
    comes with the factor and offset that its metadata gives to its embedding.
    """
    out_dir = out_dir or work_dir(spark, "affine_training")
    data = mixed_training(spark, data_dir, split_set, out_dir, strength, smoothing, seed)
    fitted = fit_epochs(data.draw_epoch, data.held("val"), affine_start(data.train, "weight"), patience)
    test = fitted[0].rescale(data.held("test"))
    return save_run(spark, out_dir, fitted, data.state, data.held("val"), test, floor, "factor", "offset")


def score_saved(spark: SparkSession, model_dir: str, latest: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Score photos with a saved pipeline of metadata features and classifier.

    Photos without a usable embedding keep their row and score 0.5; ``present`` is
    null for those that have none at all.
    """
    carried = [c for c in ("label", "split") if c in latest.columns]
    found = models.photo_embeddings(embeddings, "effnet_b").withColumn("present", F.lit(True))
    photos = preparation.feature_frame(latest, *carried).join(found, "photo_id", "left")
    return PipelineModel.load(model_dir).transform(photos)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, split: str = "test", trained: str | None = None
) -> DataFrame:
    """Reload a saved model and score every photo of a split.

    ``trained`` is the output folder of an earlier ``train_fusion_classifier``; without it, a
    model is trained and saved first. Photos whose embedding is missing or
    unreadable are scored too: they get the neutral 0.5.
    """
    out_dir = trained or work_dir(spark, "saved_model_scoring")
    if not trained:
        train_fusion_classifier(spark, data_dir, out_dir)
    photos = spark.read.parquet(f"{out_dir}/splits/splits").filter(F.col("split") == split)
    if trained:
        # The stored metadata may have been corrected since.
        photos = _latest(spark, data_dir).join(photos.select("photo_id", "label", "split"), "photo_id")
    scored = score_saved(spark, f"{out_dir}/model", photos, _embeddings(spark, data_dir))
    return scored.select("photo_id", "split", F.col("label").cast("int"), "score", "threshold", "pred")


def screen_new_photos(
    spark: SparkSession, data_dir: str, split_set: str = "s1", trained: str | None = None
) -> DataFrame:
    """Score the photos that no part of a stored split holds, with the model trained on that split.

    ``trained`` is the output folder of an earlier ``train_on_mixed_examples``;
    without it, a model is trained and saved first. Nothing is fitted on the new
    photos. One whose embedding can't be used scores 0.5; one without any has no score yet.
    """
    out_dir = trained or work_dir(spark, "screening")
    if not trained:
        train_on_mixed_examples(spark, data_dir, split_set, out_dir)
    stored = read_table(spark, data_dir, "split_files").filter(F.col("split_set") == split_set).select("photo_id")
    manifest = read_table(spark, data_dir, "photo_manifest").select("photo_id", "exported_at", "record_id", "is_control", *FEATURE_COLUMNS)
    # Stored photos go first, so that only the others' exports are compared, where they already are.
    photos = mf.latest_rows(manifest.join(stored, "photo_id", "left_anti"), whole=True)
    scored = score_saved(spark, f"{out_dir}/model", photos, _embeddings(spark, data_dir))
    shown = lambda c: F.when(F.col("present"), F.col(c)).alias(c)
    return scored.select("photo_id", "record_id", shown("score"), "threshold", shown("pred"))


def train_metadata_baseline(spark: SparkSession, data_dir: str, split_set: str = "s1", reg: float = 0.01) -> DataFrame:
    """A melanoma classifier on metadata alone, fitted on a stored split's train photos; scores of the others.

    Every category value of the train photos has an indicator, free-text notes
    included. Vectors hold only the places of the ones, which ``ones`` lists.
    """
    checkpoint_root(spark)
    columns = list(CATEGORY_COLUMNS_WITH_CONTROL)
    rows = read_table(spark, data_dir, "split_files").filter(F.col("split_set") == split_set)
    photos = rows.filter("label_encoded IS NOT NULL").select("split", "photo_id", F.col("label_encoded").alias("label")).distinct()
    metadata = preparation.feature_frame(_latest(spark, data_dir)).drop("record_id")
    frame = photos.join(metadata, "photo_id", "left").checkpoint()
    train = frame.filter("split = 'train'")
    vocab = feats.vocabularies(train, columns)
    medians = {c: m or 0.0 for c, m in feats.exact_medians(train, NUMERIC).items()}
    coded = feats.ordinal_codes(feats.impute(frame, medians), vocab, columns)
    coded = coded.withColumn("ones", feats.one_hot_places(coded, vocab, columns)).checkpoint()

    # A code that train rows lack has no indicator: the encoder keeps a place for it, and drops that one.
    encoder = OneHotEncoder(inputCols=columns, outputCols=[f"{c}_ones" for c in columns], handleInvalid="keep", dropLast=True)
    together = VectorAssembler(inputCols=[*encoder.getOutputCols(), *NUMERIC], outputCol="vector")
    weighted = coded.filter("split = 'train'")
    sizes = {r["label"]: r["count"] for r in weighted.groupBy("label").count().collect()}
    weighted = weighted.withColumn("weight", models.class_weight(sizes, F.col("label")))
    head = LogisticRegression(featuresCol="vector", labelCol="label", weightCol="weight", regParam=reg)
    model = Pipeline(stages=[encoder, together, head]).fit(weighted)
    scored = model.transform(coded.filter("split <> 'train'"))
    return scored.select("split", "photo_id", F.col("label").cast("int"), "ones", vector_to_array("probability")[1].alias("score"))


def mix_plan(spark: SparkSession, data_dir: str, epochs: int = 10, seed: int = 42) -> DataFrame:
    """Per (epoch, batch) CutMix/MixUp/clean decision and in-batch partners."""
    labelled = mf.clean_labels(_latest(spark, data_dir)).select("photo_id", "label")
    return mixing.mix_plan(sampling.epoch_batches(labelled, 16), epochs, 6, 0.5, 0.3, seed)


def cutmix_boxes(spark: SparkSession, data_dir: str, size: int = 224, seed: int = 42) -> DataFrame:
    """Pasted box, recomputed weight and soft label of every CutMix row."""
    boxes = mixing.cutmix_boxes(mix_plan(spark, data_dir, seed=seed), size, seed)
    return boxes.select("epoch", "batch", "slot", "photo_id", "x1", "y1", "x2", "y2", "mix", "soft_label")


def mixup_blend(spark: SparkSession, data_dir: str, epochs: int = 10, seed: int = 42) -> DataFrame:
    """MixUp of embeddings and labels within batches of examples holding a positive."""
    examples = assemble_examples(spark, data_dir).select("photo_id", "label", "embedding")
    batches = mixing.gather_batches(sampling.epoch_batches(examples, 16, carry=("label", "embedding")), "photo_id", "label", "embedding")
    batches = batches.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    return mixing.blend_members(mixing.pair_members(batches, 1, 0.0, 1.0, seed), mixing.mix_weight(seed=seed))
