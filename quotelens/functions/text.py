"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, U+00A0, U+3000 ...) plus the four information separators
# U+001C..U+001F, which the reporting tools also treat as blank.
_EDGE_BLANKS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_blanks(col: Column | str) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(col), _EDGE_BLANKS, "")


def clean_text(col: Column | str) -> Column:
    """Strip white space; a value that is then empty becomes NULL. Case is kept."""
    stripped = strip_blanks(col)
    return F.when(stripped == "", F.lit(None)).otherwise(stripped)


def is_blank(col: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(strip_blanks(col) == "", F.lit(True))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
