"""Text normalisation and tokenising for genres and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing: the empty string and the usual "not available" spellings.
NULL_LIKE = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "#NA", "<NA>", "None")

# A token is a maximal run of two or more Unicode letters, digits or underscores.
# Combining marks are not word characters here, so a decomposed accent splits a token.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Prefix that keeps tag tokens apart from genre tokens.
TAG_PREFIX = "__tag__"

# Normalised text of a missing value.
MISSING_TEXT = "nan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_like(c: Column | str) -> Column:
    """True when the text is null or one of :data:`NULL_LIKE`."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_LIKE)


def null_if_like(c: Column | str) -> Column:
    """The text, or null when it is null-like."""
    c = _col(c)
    return F.when(~is_null_like(c), c)


def normalize_category(c: Column | str) -> Column:
    """Blanks and hyphens to ``_`` then upper case; null-like text becomes ``nan``.

    Nothing is trimmed, so ``' Drama '`` gives ``'_DRAMA_'``.
    """
    c = _col(c)
    return F.when(is_null_like(c), F.lit(MISSING_TEXT)).otherwise(
        F.upper(F.translate(c, " -", "__"))
    )


def normalize_tag(c: Column | str) -> Column:
    """:func:`normalize_category` with the tag prefix, so tags never clash with genres."""
    return F.concat(F.lit(TAG_PREFIX), normalize_category(c))


def tokens(c: Column | str) -> Column:
    """Tokens of the lower-cased text, in order of appearance, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0)
