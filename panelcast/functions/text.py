"""String cleaning expressions (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters removed from both ends: space, tab, line feed, carriage return,
# vertical tab and form feed (the same set as the regular-expression class \s).
WHITESPACE = " \t\n\r\x0b\x0c"


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind, tabs included.

    A plain ``trim`` removes spaces only; trimming a character set stays a simple
    byte scan, far cheaper than a regular expression per cell.
    """
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITESPACE))


def clean_flag(c: Column | str) -> Column:
    """Trimmed, upper-cased validity flag; NULL stays NULL."""
    return F.upper(strip(c))


def marker_to_bool(c: Column | str, marker: str = "X") -> Column:
    """True exactly when the trimmed, upper-cased cell equals ``marker``; NULL is false."""
    return F.coalesce(clean_flag(c) == F.lit(marker), F.lit(False))


def station_id_from_point(c: Column | str) -> Column:
    """Station id of a sampling-point label: the text before the first ``_``, untrimmed."""
    return F.substring_index(F.col(c) if isinstance(c, str) else c, "_", 1)
