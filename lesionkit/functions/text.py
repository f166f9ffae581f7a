"""Text cleanup expressions for typed metadata.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and are evaluated where the rows are scanned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of typed values: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"

# Typed melanoma labels and the class each maps to, after trimming and lower-casing.
POSITIVE_LABELS = ("yes", "1", "true")
NEGATIVE_LABELS = ("no", "0", "false")

# A number as typed: optional sign, digits with an optional fraction or a
# leading point, and an optional exponent; nothing else.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace, tabs included."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def label_code(col: Column | str) -> Column:
    """Map a typed label to 1, 0, or null when it does not map."""
    norm = F.lower(strip(col))
    return (
        F.when(norm.isin(*POSITIVE_LABELS), F.lit(1))
        .when(norm.isin(*NEGATIVE_LABELS), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_number(col: Column | str) -> Column:
    """Parse a typed number to double; anything not matching the number rule gives null."""
    text = strip(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def is_unparsable(col: Column | str) -> Column:
    """True when a value is present but does not parse as a number."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_number(c).isNull()


def fill_token(col: Column | str, token: str = "missing") -> Column:
    """Replace null with an explicit token, keeping every other value exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(token))
