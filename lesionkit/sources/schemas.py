"""Declared schemas of the input tables.

Every reader passes one of these to ``spark.read.schema(...)`` so a scan never
infers types and a streaming source can be built from the same definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PHOTO_MANIFEST = _struct(
    ("photo_id", _L),
    ("record_id", _L),
    ("melanoma", _S),
    ("folder", _S),
    ("file_name", _S),
    ("age", _S),
    ("distance", _S),
    ("length_mm", _S),
    ("width_mm", _S),
    ("location", _S),
    ("gender", _S),
    ("fitzpatrick", _S),
    ("ethnicity", _S),
    ("race", _S),
    ("impression_1", _S),
    ("impression_2", _S),
    ("impression_3", _S),
    ("is_control", _S),
    ("taken_at", _TS),
    ("exported_at", _TS),
)

FILE_LISTING = _struct(("path", _S), ("size_bytes", _L), ("modified_at", _TS))

PHOTO_PIXELS = _struct(
    ("path", _S), ("height", _I), ("width", _I), ("channels", _I), ("data", T.BinaryType())
)

PHOTO_EMBEDDINGS = _struct(
    ("photo_id", _L),
    ("backbone", _S),
    ("embedding", T.ArrayType(T.FloatType(), True)),
    ("extracted_at", _TS),
)

VIEW_SCORES = _struct(
    ("run_id", _S),
    ("photo_id", _L),
    ("view", _I),
    ("true_label", _I),
    ("score", _D),
    ("scored_at", _TS),
)

TRAIN_BATCHES = _struct(
    ("batch_id", _L),
    ("run_id", _S),
    ("epoch", _I),
    ("step", _I),
    ("batch_size", _I),
    ("loss", _D),
    ("correct", _I),
    ("positives", _I),
    ("logged_at", _TS),
)

RUN_HISTORY = _struct(
    ("run_id", _S),
    ("epoch", _I),
    ("train_loss", _D),
    ("train_acc", _D),
    ("val_loss", _D),
    ("val_acc", _D),
    ("val_auc", _D),
    ("val_f1", _D),
    ("val_precision", _D),
    ("val_recall", _D),
    ("threshold", _D),
)

RUN_CONFIGS = _struct(
    ("run_id", _S),
    ("backbone", _S),
    ("fusion", _S),
    ("policy", _S),
    ("views", _I),
    ("sampler_strength", _D),
    ("resample_fraction", _D),
    ("batch_size", _I),
    ("stop_metric", _S),
    ("patience", _I),
    ("grid", _S),
    ("threshold_mode", _S),
    ("cutmix_p", _D),
    ("mixup_p", _D),
    ("unfreeze_epoch", _I),
    ("max_epochs", _I),
    ("precision_floor", _D),
    ("started_at", _TS),
)

SPLIT_FILES = _struct(
    ("split_set", _S),
    ("split", _S),
    ("photo_id", _L),
    ("record_id", _L),
    ("label_encoded", _I),
    ("label", _I),
    ("melanoma", _S),
    ("image_path", _S),
    ("abs_path", _S),
    ("path", _S),
)

TABLES: dict[str, T.StructType] = {
    "photo_manifest": PHOTO_MANIFEST,
    "file_listing": FILE_LISTING,
    "photo_pixels": PHOTO_PIXELS,
    "photo_embeddings": PHOTO_EMBEDDINGS,
    "view_scores": VIEW_SCORES,
    "train_batches": TRAIN_BATCHES,
    "run_history": RUN_HISTORY,
    "run_configs": RUN_CONFIGS,
    "split_files": SPLIT_FILES,
}

# Column groups of the manifest, in the order the feature layouts use them.
NUMERIC_COLUMNS = ["age", "distance", "length_mm", "width_mm"]
CATEGORY_COLUMNS = [
    "location",
    "gender",
    "fitzpatrick",
    "ethnicity",
    "race",
    "impression_1",
    "impression_2",
    "impression_3",
]
CATEGORY_COLUMNS_WITH_CONTROL = CATEGORY_COLUMNS + ["is_control"]
