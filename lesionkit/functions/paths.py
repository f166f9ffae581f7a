"""Path expressions for matching manifest file names to a file listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image file extensions the store holds, compared lower-cased.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tif", "tiff")

# Sub-folders probed, in order, after the folder itself and the store root.
CANDIDATE_SUBDIRS = ("images", "image", "img", "imgs", "release", "data")

# Root of the photo store that manifest folders and names are relative to.
STORE_ROOT = "/store/lesion_photos"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def basename(col) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_c(col), "/", -1)


def extension(name) -> Column:
    """Lower-cased text after the last '.' of a name, or '' when it has none."""
    n = _c(name)
    return F.when(n.contains("."), F.lower(F.substring_index(n, ".", -1))).otherwise(F.lit(""))


def stem(name) -> Column:
    """A name without its last '.' and extension."""
    n = _c(name)
    return F.regexp_replace(n, r"\.[^.]*$", "")


def is_image_name(name) -> Column:
    """True when a name's lower-cased extension is an image extension."""
    return extension(name).isin(*IMAGE_EXTENSIONS)
