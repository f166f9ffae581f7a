"""Stored training splits: columns and files in differing layouts, leaks, and photos that came later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.functions.paths import STORE_ROOT
from lesionkit.functions.text import strip
from lesionkit.operators.resolve import match_files
from lesionkit.operators.sampling import split_assigner

LABEL_COLUMNS = ("label_encoded", "label", "melanoma")
PATH_COLUMNS = ("image_path", "abs_path", "path")


def settle_columns(rows: DataFrame) -> DataFrame:
    """``rows`` with the 0/1 label and the file path of their set, as ``is_positive`` and ``stored_path``.

    A set uses the first of ``LABEL_COLUMNS`` and of ``PATH_COLUMNS`` that has any value in
    the set; ``has_label`` and ``has_path`` tell whether there is one. A typed melanoma
    label is positive when it says yes.
    """
    columns = LABEL_COLUMNS + PATH_COLUMNS
    filled = rows.groupBy("split_set").agg(*[(F.count(c) > 0).alias(f"_has_{c}") for c in columns])

    def value(column: str) -> Column:
        if column == "melanoma":
            return F.coalesce(F.lower(strip(column)) == "yes", F.lit(False)).cast("int")
        return F.col(column)

    def first_used(choices: tuple[str, ...]) -> Column:
        picked = F.lit(None)
        for column in reversed(choices):
            picked = F.when(F.col(f"_has_{column}"), value(column)).otherwise(picked)
        return picked

    def any_used(choices: tuple[str, ...]) -> Column:
        return F.greatest(*[F.col(f"_has_{c}") for c in choices])

    # There are few sets; rows stay where they are instead of meeting by set.
    settled = rows.join(F.broadcast(filled), "split_set").withColumns({
        "is_positive": first_used(LABEL_COLUMNS),
        "stored_path": first_used(PATH_COLUMNS),
        "has_label": any_used(LABEL_COLUMNS),
        "has_path": any_used(PATH_COLUMNS),
    })
    return settled.drop(*filled.columns[1:])


def locate_rows(rows: DataFrame, listing: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """Settled rows with their label, and the file their stored path leads to (null if none) with its tier.

    The path itself is tried first, then its name in the root of the store, then
    the name and the stem anywhere, ignoring case. Sets without a label or path
    column and rows without a label are left out.
    """
    usable = settle_columns(rows.distinct()).filter("has_label AND has_path AND is_positive IS NOT NULL")
    name = F.regexp_extract("stored_path", r"[^/\\]*$", 0)
    name = F.when(name != "", name)
    wanted = usable.select("split_set", "split", "photo_id", "record_id", F.col("is_positive").alias("label"), "stored_path")
    return match_files(wanted, listing, "photo_id", F.when(name.isNotNull(), F.col("stored_path")), name, root)


def import_report(rows: DataFrame, located: DataFrame, listing: DataFrame, samples: int = 3) -> DataFrame:
    """Per set and split: rows, positives, rows without a file, and a few stored paths marked present or missing.

    A set that lacks a label or path column is marked rejected.
    """
    by = ["split_set", "split"]
    sets = settle_columns(rows).groupBy(by).agg(
        (~F.min(F.col("has_label") & F.col("has_path"))).alias("rejected")
    )
    counts = located.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("image_path").isNull()).alias("unresolved"),
    )
    first = Window.partitionBy(by).orderBy("photo_id", "stored_path")
    shown = located.filter("stored_path IS NOT NULL").withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= samples)
    files = listing.select(F.col("path").alias("stored_path"), F.lit(True).alias("_there"))
    marked = shown.join(files, "stored_path", "left").groupBy(by).agg(
        F.collect_list(
            F.struct(F.col("stored_path").alias("path"), F.coalesce("_there", F.lit(False)).alias("present"))
        ).alias("samples")
    )
    return sets.join(counts, by, "left").join(marked, by, "left")


def extend_split(stored: DataFrame, photos: DataFrame, seed: int = 42) -> DataFrame:
    """``photos`` with the split that ``stored`` gives their record, and a split for every record.

    A record counts as stored where its id or any of its photos is; one that stands in
    several splits goes to train, which keeps the others unseen. New records are
    split on their own in the usual shares.
    """
    listed = stored.filter("record_id IS NOT NULL").select("record_id", "split")
    through_photos = photos.select("photo_id", "record_id").join(stored.select("photo_id", "split").distinct(), "photo_id")
    known = listed.unionByName(through_photos.select("record_id", "split")).groupBy("record_id").agg(
        F.when(F.min("split") == F.max("split"), F.min("split")).otherwise("train").alias("stored_split")
    )
    rows = photos.join(known, "record_id", "left")
    assign = split_assigner(rows.filter("stored_split IS NULL"), seed=seed)
    return assign(rows, "_new").withColumn("split", F.coalesce("stored_split", "_new")).drop("_new")


def audit_splits(rows: DataFrame) -> DataFrame:
    """Records, photos and positives per set and split, and of every record found in several splits.

    Rows with a null record_id count a whole split. The others name a record that
    stands in two or more splits of one set, once per split. Repeated rows count
    once; photos without a record count only in the totals.
    """
    labelled = settle_columns(rows.distinct())
    counts = (
        F.countDistinct("photo_id").alias("photos"),
        F.countDistinct(F.when(F.col("is_positive") == 1, F.col("photo_id"))).alias("positives"),
    )
    totals = labelled.groupBy("split_set", "split").agg(F.countDistinct("record_id").alias("records"), *counts)
    records = labelled.filter("record_id IS NOT NULL")
    leaks = records.groupBy("split_set", "record_id").agg(F.countDistinct("split").alias("_splits")).filter("_splits > 1")
    leaked = records.join(leaks.drop("_splits"), ["split_set", "record_id"], "left_semi")
    leaked = leaked.groupBy("split_set", "split", "record_id").agg(F.lit(1).cast("long").alias("records"), *counts)
    totals = totals.withColumn("record_id", F.lit(None).cast("long"))
    columns = ["split_set", "split", "record_id", "records", "photos", "positives"]
    return totals.select(columns).unionByName(leaked.select(columns))
