"""Text column helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemetrics.config import BLANK_COMMENT_TOKENS, NA_TOKENS

# Characters Python's str.isspace() accepts: ASCII controls, separators and
# the Unicode space characters (no-break, ideographic, ...).  Spark's trim()
# removes only ' ', so exports padded with tabs or no-break spaces need this.
WHITESPACE_CLASS = (
    "[\\x{9}\\x{A}\\x{B}\\x{C}\\x{D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# Unicode letters, digits and underscore.
WORD_CLASS = "[\\p{L}\\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or white space only (null gives null)."""
    return F.regexp_like(_col(c), F.lit(f"^{WHITESPACE_CLASS}*$"))


def na_to_null(c: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """Null for cells holding one of the export's "no value" texts."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column | str) -> Column:
    """NA token to null, then trim."""
    return ustrip(na_to_null(c))


def norm_lower(c: Column | str) -> Column:
    """Trimmed and lower-cased; null stays null."""
    return F.lower(ustrip(c))


def is_blank_comment(c: Column | str) -> Column:
    """Null, white space only, or a "no value" token: a comment nobody wrote."""
    c = _col(c)
    return c.isNull() | c.isin(*BLANK_COMMENT_TOKENS) | is_blank(c)


def collapse_hashes(c: Column | str) -> Column:
    """Turn each run of '#' into a single '#'."""
    return F.regexp_replace(_col(c), "#+", "#")
