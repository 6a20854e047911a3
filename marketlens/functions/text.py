"""Text expressions: source names, blank checks and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are maximal runs of Unicode letters, digits and the apostrophe.
TOKEN_PATTERN = r"[\p{L}\p{N}']+"

# Text made only of white space or separator characters counts as blank.
BLANK_PATTERN = r"^[\s\p{Z}\x0B]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_source(c: Column | str) -> Column:
    """Each run of white space becomes '_', then lower case; nothing is trimmed."""
    return F.lower(F.regexp_replace(_col(c), r"\s+", "_"))


def blank_text(c: Column | str) -> Column:
    """True when the text is NULL or holds only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def tokens(c: Column | str) -> Column:
    """Lower-cased word tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), F.lit(0))
