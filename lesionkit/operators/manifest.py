"""Cleaning operators for metadata-sheet exports.

The sheet is exported many times: whole rows repeat, and a photo reappears
with corrections in later exports. These operators reduce the exports to one
current row per photo, map typed labels, parse typed numbers and fill missing
categories, all as column expressions and keyed aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.functions.text import fill_token, is_unparsable, label_code, parse_number, strip
from lesionkit.sources.schemas import CATEGORY_COLUMNS_WITH_CONTROL, NUMERIC_COLUMNS


def distinct_versions(manifest: DataFrame, key: str = "photo_id", version: str = "exported_at") -> DataFrame:
    """Drop repeated rows.

    Rows equal in (key, version) are whole copies, so de-duplicating on those
    two columns equals a full-row distinct while shuffling only the key.
    """
    return manifest.dropDuplicates([key, version])


def latest_rows(manifest: DataFrame, key: str = "photo_id", version: str = "exported_at", whole: bool = False) -> DataFrame:
    """One row per key: the row with the greatest version.

    A single keyed aggregate with map-side partial aggregation; repeated and
    stale rows collapse before the shuffle. Each column is picked on its own, so
    that the scan reads only those used later; rows equal in key and version
    are copies, so their values can't mix. Where all columns are used, ``whole`` picks
    them together, which moves the version once instead of once per column.
    """
    others = [c for c in manifest.columns if c != key]
    if whole:
        return manifest.groupBy(key).agg(F.max_by(F.struct(*others), version).alias("_row")).select(key, "_row.*")
    return manifest.groupBy(key).agg(*[F.max_by(c, version).alias(c) for c in others])


def with_label(manifest: DataFrame, label_col: str = "melanoma", out: str = "label") -> DataFrame:
    """Add the mapped label (1, 0, or null when it does not map)."""
    return manifest.withColumn(out, label_code(label_col))


def clean_labels(
    manifest: DataFrame, group: str = "record_id", label_col: str = "melanoma", out: str = "label"
) -> DataFrame:
    """Keep rows with a group and a mappable label, and add the 0/1 label."""
    return with_label(manifest.filter(F.col(group).isNotNull()), label_col, out).filter(F.col(out).isNotNull())


def labelled_photos(manifest: DataFrame) -> DataFrame:
    """Latest row per photo, kept when it has a record and a mappable label."""
    return clean_labels(latest_rows(manifest))


def coerce_numeric(df: DataFrame, cols=tuple(NUMERIC_COLUMNS), fit_on: DataFrame | None = None) -> DataFrame:
    """Parse typed numeric columns to double and drop columns that never parse.

    Absent columns are skipped. Whether a column ever parses is decided on
    ``fit_on`` (default: ``df`` itself) in one aggregate over all columns.
    """
    present = [c for c in cols if c in df.columns]
    parsed = df.select(*[c for c in df.columns if c not in present], *[parse_number(c).alias(c) for c in present])
    source = parsed if fit_on is None else fit_on.select(*[parse_number(c).alias(c) for c in present])
    if not present:
        return parsed
    counts = source.agg(*[F.count(c).alias(c) for c in present]).first()
    dead = [c for c in present if counts[c] == 0]
    return parsed.drop(*dead)


def fill_categories(df: DataFrame, cols=tuple(CATEGORY_COLUMNS_WITH_CONTROL), token: str = "missing") -> DataFrame:
    """Give every categorical column an explicit token for null; other values stay exact."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: fill_token(c, token) for c in present})


def class_distribution(manifest: DataFrame, key: str = "photo_id", version: str = "exported_at") -> DataFrame:
    """Rows and class shares after each cleaning stage.

    Stages: raw, distinct, latest and labelled. Each stage is aggregated to
    (stage, label) counts before the stages are combined, so only a handful of
    rows per stage reach the final union.
    """
    raw = with_label(manifest)
    distinct = with_label(distinct_versions(manifest, key, version))
    latest = with_label(latest_rows(manifest, key, version))
    labelled = latest.filter(F.col("record_id").isNotNull() & F.col("label").isNotNull())

    def stage(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit(name))

    parts = stage(raw, "raw").unionByName(stage(distinct, "distinct"))
    parts = parts.unionByName(stage(latest, "latest")).unionByName(stage(labelled, "labelled"))
    total = F.sum("rows").over(Window.partitionBy("stage"))
    return parts.select(
        "stage",
        F.col("label").cast("int").alias("label"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / total).alias("share"),
    )


def validation_report(manifest: DataFrame, resolved: DataFrame) -> DataFrame:
    """Count each kind of defect in the sheet; one row per check, all present.

    ``resolved`` is the output of path resolution for the latest rows
    (photo_id, image_path). Row-level checks are one aggregate over the latest
    rows; the repeat checks are aggregates over the raw exports.
    """
    raw_counts = manifest.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    distinct = distinct_versions(manifest)
    distinct_n = distinct.count()
    revised = (
        distinct.groupBy("photo_id")
        .agg(F.count(F.lit(1)).alias("v"))
        .agg(F.count_if(F.col("v") > 1).alias("n"))
        .first()["n"]
    )
    latest = latest_rows(manifest).join(resolved.select("photo_id", "image_path"), "photo_id", "left")
    name = strip("file_name")
    row = latest.agg(
        F.count_if(F.col("record_id").isNull()).alias("null_record"),
        F.count_if(label_code("melanoma").isNull()).alias("bad_label"),
        F.count_if(name.isNull() | (name == "")).alias("no_file_name"),
        F.count_if(is_unparsable("age")).alias("bad_age"),
        F.count_if(is_unparsable("length_mm")).alias("bad_length"),
        F.count_if(is_unparsable("width_mm")).alias("bad_width"),
        F.count_if(F.col("image_path").isNull()).alias("missing_file"),
    ).first()
    spark = manifest.sparkSession
    values = [("repeated_rows", raw_counts - distinct_n), ("revised_photos", revised)]
    values += [(k, row[k]) for k in row.asDict()]
    return spark.createDataFrame(values, "check string, rows bigint")


def numeric_features(latest: DataFrame, cols=("age", "length_mm", "width_mm")) -> DataFrame:
    """Parse the numeric metadata of latest rows, keeping photo_id and record_id."""
    keep = [c for c in ("photo_id", "record_id") if c in latest.columns]
    return latest.select(*keep, *[parse_number(c).alias(c) for c in cols])
