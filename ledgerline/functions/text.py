"""Text normalisation for grouping keys typed by hand (cities, payment methods, cards)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def norm_key(col: Column | str) -> Column:
    """Trimmed and upper-cased text, so case and outer spaces do not split a group."""
    return F.upper(strip_ws(col))
