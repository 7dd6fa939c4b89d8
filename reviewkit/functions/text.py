"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str methods treat as white space: tab, LF, VT, FF,
# CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000. Java's \s covers fewer, so review text
# is cleaned with this explicit class.
WHITESPACE_CLASS = (r"\x09-\x0d\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

_NOT_KEPT = f"[^a-z0-9{WHITESPACE_CLASS}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Lower-case, then delete every character other than a-z, 0-9 and
    white space. Nothing is trimmed; null stays null."""
    return F.regexp_replace(F.lower(_col(c)), _NOT_KEPT, "")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", "")


def collapse_spaces(c) -> Column:
    """Trim, lower-case and turn each run of spaces into one space."""
    return F.regexp_replace(F.lower(strip_ws(c)), " +", " ")


def slug(c, strip: bool = False) -> Column:
    """Lower-case and turn each space into ``_``; optionally strip first."""
    c = _col(c)
    if strip:
        c = strip_ws(c)
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def split_ws(c) -> Column:
    """Tokens separated by runs of white space; empty tokens dropped.
    Null gives an empty list."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), f"[{WHITESPACE_CLASS}]+")
    return F.filter(parts, lambda t: F.length(t) > 0)


def word_count(c) -> Column:
    """Number of white-space separated tokens (0 for empty text)."""
    return F.size(split_ws(c))


def split_categories(c, trim: bool = True):
    """Parts of a ``,``-separated category list; empty parts dropped."""
    parts = F.split(F.col(c) if isinstance(c, str) else c, ",")
    if trim:
        parts = F.transform(parts, lambda p: strip_ws(p))
    return F.filter(parts, lambda p: F.length(p) > 0)
