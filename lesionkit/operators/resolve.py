"""Matching manifest rows to files in the photo store.

The store listing is a table, so every lookup is a join on something that the
listing was made unique by first: the end of a path for candidate locations, and
lower-cased names and stems for repair by name. A photo is one row in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.functions.paths import (
    CANDIDATE_SUBDIRS,
    STORE_ROOT,
    basename,
    extension,
    is_image_name,
    stem,
)
from lesionkit.functions.text import strip


def file_catalog(listing: DataFrame) -> DataFrame:
    """Image files of a listing with lower-cased name, stem and extension.

    Empty files and names starting with '_' are kept; only the extension,
    compared lower-cased, decides inclusion.
    """
    name = basename("path")
    return (
        listing.filter(is_image_name(name))
        .select(
            "path",
            F.lower(name).alias("name_lc"),
            "size_bytes",
            *[c for c in listing.columns if c not in ("path", "size_bytes")],
        )
        .withColumn("stem_lc", stem("name_lc"))
        .withColumn("ext", extension("name_lc"))
    )


def resolve_candidate_paths(
    photos: DataFrame,
    listing: DataFrame,
    key: str = "photo_id",
    root: str = STORE_ROOT,
    subdirs=CANDIDATE_SUBDIRS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """First existing candidate location per photo: (key, *keep, image_path, candidate).

    Candidates, in order, are the photo's folder/name and its bare name: first
    right in the root, then in each of ``subdirs``. So a photo asks for these two
    ends of a path, once each, and the listing gives for every end the first
    place that has it. Every photo is kept, with nulls when nothing
    exists; ``keep`` columns of the photos ride along. Photos without a folder or
    name ask for a path that no file has, which spreads them over all tasks.
    """
    inside = F.substr("path", F.lit(len(root) + 2))
    places = [F.struct(F.lit(0).alias("place"), inside.alias("end"))]
    for i, s in enumerate(subdirs, 1):
        places.append(F.when(inside.startswith(f"{s}/"), F.struct(F.lit(i).alias("place"), F.substr(inside, F.lit(len(s) + 2)).alias("end"))))
    ends = listing.filter(F.col("path").startswith(f"{root}/")).select("path", F.inline(F.array_compact(F.array(*places))))
    ends = ends.groupBy("end").agg(F.min(F.struct("place", "path")).alias("_found"))

    folder, name = (F.when(strip(c) != "", strip(c)) for c in ("folder", "file_name"))
    nowhere = F.concat(F.lit("\n/"), F.col(key).cast("string"))
    rows = photos.select(
        key, *keep,
        F.coalesce(F.concat(folder, F.lit("/"), name), nowhere).alias("_in_folder"),
        F.coalesce(name, nowhere).alias("_bare"),
    )
    for column in ("_in_folder", "_bare"):
        rows = rows.join(ends.select(F.col("end").alias(column), F.col("_found").alias(f"{column}_found")), column, "left")
    hits = [
        F.when(F.col(f"{c}_found").isNotNull(), F.struct((2 * F.col(f"{c}_found.place") + i).alias("candidate"), F.col(f"{c}_found.path").alias("path")))
        for i, c in enumerate(("_in_folder", "_bare"), 1)
    ]
    rows = rows.withColumn("_hit", F.array_min(F.array(*hits)))
    return rows.select(key, *keep, F.col("_hit.path").alias("image_path"), F.col("_hit.candidate").cast("int").alias("candidate"))


def repair_paths_by_name(photos: DataFrame, listing: DataFrame, key: str = "photo_id", root: str = STORE_ROOT) -> DataFrame:
    """Repair stale paths in tiers: exact folder path, root name, name, stem.

    Returns (key, image_path, tier), with nulls where nothing matches.
    """
    folder, name = (F.when(strip(c) != "", strip(c)) for c in ("folder", "file_name"))
    exact = F.concat(F.lit(root + "/"), folder, F.lit("/"), name)
    return match_files(photos.select(key, "folder", "file_name"), listing, key, exact, name, root).select(key, "image_path", "tier")


def match_files(wanted: DataFrame, listing: DataFrame, key: str, exact: Column, name: Column, root: str = STORE_ROOT) -> DataFrame:
    """The image file each row asks for, by the first of four lookups that leads to one.

    These are the ``exact`` path, ``name`` in the root of the store, and the name and its stem
    anywhere, ignoring case; of several files with one name or stem, the smallest path is
    taken. ``image_path`` and ``tier`` (1 to 4) are added, null without a match. Each lookup
    has at most one match per row, and is worked out just before its join, so that rows don't
    carry all four. Rows without a value look for one of their own that no file has,
    which spreads them over all tasks.
    """
    values = {"_exact": exact, "_in_root": F.concat(F.lit(f"{root}/"), name), "_name": F.lower(name), "_stem": stem(F.lower(name))}
    catalog = file_catalog(listing).select("path", "name_lc", "stem_lc")
    lookups = {
        "_exact": catalog.groupBy(F.col("path").alias("_exact")).agg(F.min("path").alias("_t1")),
        "_in_root": catalog.groupBy(F.col("path").alias("_in_root")).agg(F.min("path").alias("_t2")),
        "_name": catalog.groupBy(F.col("name_lc").alias("_name")).agg(F.min("path").alias("_t3")),
        "_stem": catalog.groupBy(F.col("stem_lc").alias("_stem")).agg(F.min("path").alias("_t4")),
    }
    nowhere = F.concat(F.lit("\n/"), F.col(key).cast("string"))
    rows = wanted
    for column, files in lookups.items():
        rows = rows.withColumn(column, F.coalesce(values[column], nowhere)).join(files, column, "left").drop(column)
    found = [F.col(f"_t{i}") for i in range(1, 5)]
    tier = F.coalesce(*[F.when(c.isNotNull(), i) for i, c in enumerate(found, 1)])
    return rows.select(*wanted.columns, F.coalesce(*found).alias("image_path"), tier.cast("int").alias("tier"))


def unresolved_report(
    photos: DataFrame, resolved: DataFrame | None, by: str, key: str = "photo_id", samples: int = 3
) -> DataFrame:
    """Total and unresolved photos per group, with the smallest unresolved keys.

    ``resolved`` holds (key, image_path); when it is None, ``photos`` carries
    image_path itself. The sample list is a per-group top-k (Spark limits each
    group before the shuffle), never a full collect.
    """
    if resolved is None:
        rows = photos.select(key, by, "image_path")
    else:
        rows = photos.select(key, by).join(resolved.select(key, "image_path"), key, "left")
    missing = F.col("image_path").isNull()
    agg = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(missing).alias("missing"),
    )
    w = Window.partitionBy(by).orderBy(key)
    sampled = (
        rows.filter(missing)
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= samples)
        .groupBy(by)
        .agg(F.sort_array(F.collect_list(key)).alias("samples"))
    )
    return agg.join(sampled, by, "left").select(
        by,
        F.col("total").cast("long"),
        F.col("missing").cast("long"),
        F.coalesce("samples", F.array().cast("array<bigint>")).alias("samples"),
    )


def duplicate_file_audit(listing: DataFrame) -> DataFrame:
    """Image names stored at more than one path, with the path matching picks.

    Grouping is by lower-cased name; paths are aggregated only for names that
    repeat, so the list per name stays small.
    """
    catalog = file_catalog(listing).select("path", "name_lc")
    counts = catalog.groupBy("name_lc").agg(F.count(F.lit(1)).alias("n_paths")).filter(F.col("n_paths") >= 2)
    dup = catalog.join(counts, "name_lc", "left_semi")
    return (
        dup.groupBy("name_lc")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
        .join(counts, "name_lc")
        .select("name_lc", F.col("n_paths").cast("long"), "paths", F.col("paths")[0].alias("chosen"))
    )
