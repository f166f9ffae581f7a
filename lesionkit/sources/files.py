"""Listing and decoding a photo store with Spark's own file sources.

``list_store`` produces the same (path, size_bytes, modified_at) listing the
jobs read from ``file_listing``; ``read_store_images`` decodes image files into
the (path, height, width, channels, data) rows of ``photo_pixels``. Neither
reads file contents it does not need: the listing selects no ``content``
column, so Spark only lists files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionkit.operators.images import bgr_to_rgb


def list_store(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively), with size and modification time.

    Paths are returned without the file-system scheme so they compare with
    manifest paths. Spark's file sources skip empty files and names starting
    with '_' or '.', so such files do not appear here.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    path = F.regexp_replace("path", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return files.select(path.alias("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def read_store_images(spark: SparkSession, root: str) -> DataFrame:
    """Decoded images under ``root`` as rows of RGB bytes; undecodable files get -1 sizes.

    Spark's image source yields BGR(A) bytes; channels are reordered to RGB
    with a byte-level transform so unreadable rows are kept and flagged.
    """
    raw = (
        spark.read.format("image")
        .option("dropInvalid", "false")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("image.*")
    )
    path = F.regexp_replace("origin", r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    valid = F.col("height") > 0
    rows = raw.select(
        path.alias("path"),
        F.when(valid, F.col("height")).otherwise(F.lit(-1)).alias("height"),
        F.when(valid, F.col("width")).otherwise(F.lit(-1)).alias("width"),
        F.when(valid, F.col("nChannels")).otherwise(F.lit(-1)).alias("channels"),
        F.when(valid, F.col("data")).otherwise(F.lit(b"")).alias("data"),
    )
    return bgr_to_rgb(rows)
