"""Preparation jobs: from raw sheet exports and a store listing to labelled,
located, split and featurised photos.

Every job reads its tables from a data folder with declared schemas and
returns a DataFrame; jobs that must leave files behind write them under a
fresh folder of the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionkit.functions.text import strip
from lesionkit.operators import features as feats
from lesionkit.operators import manifest as mf
from lesionkit.operators import resolve, sampling
from lesionkit.operators import splits as stored
from lesionkit.session import checkpoint_root, work_dir
from lesionkit.sources.curated import upsert_latest
from lesionkit.sources.schemas import CATEGORY_COLUMNS, CATEGORY_COLUMNS_WITH_CONTROL
from lesionkit.sources.sinks import write_splits, write_table
from lesionkit.sources.tables import read_table

NUMERIC = ["age", "length_mm", "width_mm"]


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photo_manifest")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listing")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.latest_rows(_manifest(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.clean_labels(_latest(spark, data_dir))


def fit_rows(latest: DataFrame, group: str = "record_id") -> DataFrame:
    """Rows standing in for training rows: a record whose id mod 10 is below 7."""
    return latest.filter(F.col(group).isNotNull() & (F.col(group) % 10 < 7))


# --- sheet cleanup -----------------------------------------------------------------


def ingest_manifest_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge all exports into the curated table of current rows, one per photo."""
    target = target or work_dir(spark, "curated_manifest")
    return upsert_latest(_manifest(spark, data_dir), target, key="photo_id", version="exported_at")


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct export row with a record and a mappable label, coded 0/1."""
    rows = mf.distinct_versions(_manifest(spark, data_dir))
    return mf.clean_labels(rows).select("photo_id", "exported_at", "record_id", "label")


def coerce_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed numbers parsed to doubles on current rows; never-parsing columns dropped."""
    latest = _latest(spark, data_dir).select("photo_id", "age", "distance", "length_mm", "width_mm")
    return mf.coerce_numeric(latest, ["age", "distance", "length_mm", "width_mm"])


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns of current rows with an explicit token for null."""
    latest = _latest(spark, data_dir).select("photo_id", *CATEGORY_COLUMNS_WITH_CONTROL)
    return mf.fill_categories(latest, CATEGORY_COLUMNS_WITH_CONTROL)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and class shares after each cleaning stage."""
    return mf.class_distribution(_manifest(spark, data_dir))


def manifest_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each defect in the sheet exports."""
    manifest = _manifest(spark, data_dir)
    latest = mf.latest_rows(manifest)
    resolved = resolve.resolve_candidate_paths(latest, _listing(spark, data_dir))
    return mf.validation_report(manifest, resolved)


# --- files ----------------------------------------------------------------------------


def build_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files of the store with lower-cased name, stem and extension."""
    return resolve.file_catalog(_listing(spark, data_dir)).select("path", "name_lc", "stem_lc", "ext", "size_bytes")


def resolve_candidate_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current photo's first existing candidate location."""
    return resolve.resolve_candidate_paths(_latest(spark, data_dir), _listing(spark, data_dir))


def repair_paths_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current photo's file by exact path, root name, name or stem."""
    return resolve.repair_paths_by_name(_latest(spark, data_dir), _listing(spark, data_dir))


def unresolved_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photos without a file per sheet folder, with three example photos."""
    latest = _latest(spark, data_dir).withColumn("report_folder", F.coalesce(strip("folder"), F.lit("")))
    resolved = resolve.resolve_candidate_paths(latest, _listing(spark, data_dir), keep=("report_folder",))
    report = resolve.unresolved_report(resolved, None, by="report_folder")
    return report.withColumnRenamed("report_folder", "folder")


def duplicate_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image names stored at several paths, with the path name matching picks."""
    return resolve.duplicate_file_audit(_listing(spark, data_dir))


def sample_files(spark: SparkSession, data_dir: str, k: int = 12, seed: int = 42) -> DataFrame:
    """k image files of the whole store chosen uniformly at random."""
    catalog = resolve.file_catalog(_listing(spark, data_dir)).select("path")
    if catalog.isEmpty():
        raise ValueError("the store holds no image files")
    return sampling.sample_rows(catalog, k, seed)


# --- splits and sampling -------------------------------------------------------------


def group_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled photos split train/val/test by lesion record."""
    return sampling.group_split(_labelled(spark, data_dir), seed=seed).select("photo_id", "record_id", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class loss weights of the labelled photos."""
    return sampling.class_weights(_labelled(spark, data_dir))


def sample_weights(spark: SparkSession, data_dir: str, strength: float = 0.7) -> DataFrame:
    """Sampling weight of each labelled photo."""
    return sampling.sample_weights(_labelled(spark, data_dir), strength=strength)


def weighted_resample(spark: SparkSession, data_dir: str, fraction: float = 1.0, epochs: int = 3, seed: int = 42) -> DataFrame:
    """Per-epoch draws with replacement in proportion to sampling weights."""
    weighted = sampling.sample_weights(_labelled(spark, data_dir), strength=0.7)
    return sampling.weighted_resample(weighted, fraction, epochs, seed)


def epoch_batches(spark: SparkSession, data_dir: str, batch_size: int = 16) -> DataFrame:
    """Labelled photos cut into fixed-size batches in photo_id order."""
    return sampling.epoch_batches(_labelled(spark, data_dir).select("photo_id", "label"), batch_size)


def prepare_training_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Labelled, located photos split by record, written one folder per split.

    Also writes the row and positive counts after each cleaning stage and per
    split, and the unresolved-path report per split with three samples.
    """
    out_dir = out_dir or work_dir(spark, "training_splits")
    checkpoint_root(spark)
    manifest = _manifest(spark, data_dir)
    versions = mf.with_label(manifest)
    # Files and splits are settled on the few columns that decide them; whole rows move once, to be written.
    deciding = versions.select("photo_id", "exported_at", "record_id", "label", "folder", "file_name")
    latest = mf.latest_rows(deciding, whole=True).drop("exported_at").checkpoint()
    labelled = latest.filter(F.col("record_id").isNotNull() & F.col("label").isNotNull())
    resolved = resolve.resolve_candidate_paths(labelled, _listing(spark, data_dir), keep=("record_id", "label"))
    located = resolved.filter(F.col("photo_id").isNotNull()).drop("candidate").checkpoint()
    kept = located.filter(F.col("image_path").isNotNull())
    assign = sampling.split_assigner(kept, seed=seed)
    split = assign(kept)
    whole = mf.with_label(mf.latest_rows(manifest, whole=True))
    write_splits(whole.join(split.select("photo_id", "image_path", "split"), "photo_id"), f"{out_dir}/splits")

    stages = (
        _stage_counts(versions, "raw")
        .unionByName(_stage_counts(mf.distinct_versions(versions.select("photo_id", "exported_at", "label")), "distinct"))
        .unionByName(_stage_counts(latest, "latest"))
        .unionByName(_stage_counts(labelled, "labelled"))
        .unionByName(_stage_counts(kept, "located"))
        .unionByName(_stage_counts(split, "split", by_split=True))
    )
    write_table(stages, f"{out_dir}/stage_counts")

    kept_records = kept.select("record_id").distinct()
    with_split = assign(located.join(kept_records, "record_id", "left_semi")).unionByName(
        located.join(kept_records, "record_id", "left_anti").withColumn("split", F.lit("unassigned"))
    )
    report = resolve.unresolved_report(with_split, None, by="split")
    write_table(report, f"{out_dir}/unresolved")
    return spark.read.parquet(f"{out_dir}/splits").select(
        "photo_id", "record_id", F.col("label").cast("int"), "image_path", "split"
    )


def _stage_counts(df: DataFrame, stage: str, by_split: bool = False) -> DataFrame:
    split = F.col("split") if by_split else F.lit("all")
    return df.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(F.col("label") == 1).cast("long").alias("positives")
    ).withColumn("stage", F.lit(stage))


# --- features ---------------------------------------------------------------------------


def _numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.numeric_features(_latest(spark, data_dir), NUMERIC)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric metadata with nulls filled by medians of the fit rows."""
    numeric = _numeric(spark, data_dir)
    medians = feats.exact_medians(fit_rows(numeric), NUMERIC)
    return feats.impute(numeric, medians).select("photo_id", *NUMERIC)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fit-row medians and exact counts of the numeric metadata."""
    return feats.approx_medians(fit_rows(_numeric(spark, data_dir)), NUMERIC).select(
        "column", F.col("n").cast("long"), "median"
    )


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed numeric metadata scaled with fit-row mean and population deviation."""
    numeric = _numeric(spark, data_dir)
    fit = fit_rows(numeric)
    medians = feats.exact_medians(fit, NUMERIC)
    stats = feats.moments(feats.impute(fit, medians), NUMERIC)
    imputed = feats.impute(numeric, medians)
    return imputed.select("photo_id", *[feats.scaled(c, *stats[c]).alias(c) for c in NUMERIC])


def ordinal_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes in sorted fit vocabulary order; unseen values get k."""
    latest = _latest(spark, data_dir).select("photo_id", "record_id", *CATEGORY_COLUMNS)
    vocab = feats.vocabularies(fit_rows(latest), CATEGORY_COLUMNS)
    return feats.ordinal_codes(latest, vocab, CATEGORY_COLUMNS).select("photo_id", *CATEGORY_COLUMNS)


def one_hot_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vectors over fit vocabularies; unseen values give zero blocks."""
    cols = CATEGORY_COLUMNS_WITH_CONTROL
    latest = _latest(spark, data_dir).select("photo_id", "record_id", *cols)
    vocab = feats.vocabularies(fit_rows(latest), cols)
    coded = feats.ordinal_codes(latest, vocab, cols)
    blocks = [feats.one_hot_block(F.col(c), vocab.sizes.get(c, 0)) for c in cols]
    return coded.select("photo_id", F.concat(*blocks).alias("indicators"))


def fit_feature_state(latest: DataFrame) -> feats.FittedFeatures:
    """Fit medians, moments and vocabularies on the fit rows of current photos."""
    checkpoint_root(latest.sparkSession)
    return feats.fit_features(feature_frame(fit_rows(latest)).checkpoint(), NUMERIC, CATEGORY_COLUMNS)


def feature_frame(latest: DataFrame, *keep: str) -> DataFrame:
    """Current rows with parsed numerics and raw categories, ready for a feature layout."""
    return latest.select(
        "photo_id", "record_id", *keep, *CATEGORY_COLUMNS_WITH_CONTROL, *[mf.parse_number(c).alias(c) for c in NUMERIC]
    )


def build_feature_vectors(spark: SparkSession, data_dir: str, layout: str = "ordinal") -> DataFrame:
    """Metadata feature vector per photo, fitted on the fit rows only.

    The current rows are checkpointed once: fitting (medians, moments,
    vocabularies) and applying then read them instead of re-aggregating the
    exports for every step.
    """
    checkpoint_root(spark)
    latest = feature_frame(_latest(spark, data_dir)).checkpoint()
    state = feats.fit_features(fit_rows(latest), NUMERIC, CATEGORY_COLUMNS)
    frame = latest
    if layout == "ordinal":
        out = feats.ordinal_vector(frame, state, NUMERIC, CATEGORY_COLUMNS)
    elif layout == "one_hot":
        fit = fit_rows(latest).select(*CATEGORY_COLUMNS_WITH_CONTROL)
        vocab = feats.vocabularies(fit, CATEGORY_COLUMNS_WITH_CONTROL)
        state = feats.FittedFeatures(state.medians, state.means, vocab, state.code_moments)
        out = feats.one_hot_vector(frame, state, CATEGORY_COLUMNS_WITH_CONTROL, NUMERIC)
    else:
        raise ValueError(f"unknown layout {layout}")
    return out.select("photo_id", "features")


def fitted_feature_state(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fitted preprocessing state as rows, saved so scoring can reload it."""
    state = fit_feature_state(_latest(spark, data_dir))
    out_dir = out_dir or work_dir(spark, "feature_state")
    write_table(state.state_table(), out_dir)
    saved = spark.read.parquet(out_dir)
    return saved.filter(F.col("kind").isin("median", "mean", "std", "category")).select(
        "column", "kind", "value", "number"
    )


def record_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stored split holds, and which records leak between splits, before training on it."""
    return stored.audit_splits(read_table(spark, data_dir, "split_files"))


def import_stored_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Photos of the stored splits of earlier runs whose file still exists, in one layout.

    Also writes a report per set and split, which names the sets that were rejected.
    """
    out_dir = out_dir or work_dir(spark, "stored_splits")
    rows, listing = read_table(spark, data_dir, "split_files"), _listing(spark, data_dir)
    write_table(stored.locate_rows(rows, listing), f"{out_dir}/located")
    located = spark.read.parquet(f"{out_dir}/located")
    write_table(stored.import_report(rows, located, listing), f"{out_dir}/report")
    return located.filter("image_path IS NOT NULL").select(
        "split_set", "split", "photo_id", "record_id", "label", "image_path", "tier"
    )


def extend_stored_split(
    spark: SparkSession, data_dir: str, split_set: str = "s1", out_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """A stored split with the photos that came since; known records keep their split."""
    out_dir = out_dir or work_dir(spark, "extended_split")
    rows = read_table(spark, data_dir, "split_files").filter(F.col("split_set") == split_set)
    photos = _labelled(spark, data_dir).select("photo_id", "record_id")
    write_splits(stored.extend_split(rows, photos, seed), out_dir)
    return spark.read.parquet(out_dir).select("photo_id", "record_id", "stored_split", "split")


def split_feature_frame(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """``rows`` of a split with the metadata of their photos, missing numbers filled with their split's median."""
    frame = rows.join(feature_frame(latest).drop("record_id"), "photo_id", "left")
    splits = [r["split"] for r in rows.select("split").distinct().collect()]
    parts = {(s, c): F.when(F.col("split") == s, F.col(c)).alias(f"{c} of {s}") for s in splits for c in NUMERIC}
    medians = feats.exact_medians(frame.select(*parts.values()), [f"{c} of {s}" for s, c in parts])

    def filled(column: str) -> Column:
        own = [F.when(F.col("split") == s, F.lit(medians[f"{column} of {s}"])) for s in splits]
        return F.coalesce(F.col(column), *own, F.lit(0.0))

    return frame.withColumns({c: filled(c) for c in NUMERIC})


def build_split_features(spark: SparkSession, data_dir: str, split_set: str = "s1") -> DataFrame:
    """Metadata features of a stored split; codes and scaling come from its train part alone."""
    checkpoint_root(spark)
    rows = read_table(spark, data_dir, "split_files").filter(F.col("split_set") == split_set)
    frame = split_feature_frame(rows.select("split", "photo_id").distinct(), _latest(spark, data_dir)).checkpoint()
    state = feats.fit_features(frame.filter("split = 'train'"), NUMERIC, CATEGORY_COLUMNS)
    return feats.ordinal_vector(frame, state, NUMERIC, CATEGORY_COLUMNS).select("split", "photo_id", "features")
