"""Text predicates and cleaning expressions.

Whitespace follows Python's ``str.isspace`` set (ASCII controls, the separator
controls, NEL and every Unicode space separator), not Java's ASCII-only ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as one regex character-class body: tab to carriage return,
# the file/group/record/unit separators, next-line, and all Zs/Zl/Zp characters.
WS_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WS = f"[{WS_CLASS}]"

# The same whitespace set spelled out, for the non-regex trim: tab, line feed, vertical
# tab, form feed, carriage return, U+001C..U+001F, NEL, no-break space, ogham space,
# U+2000..U+200A, line and paragraph separators, narrow no-break, medium mathematical
# and ideographic spaces, and the ordinary space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000 "
)

# Title words that mark part-time, intern, temporary, freelance or flexible jobs.
EXCLUDED_TITLE_WORDS = ("parttime", "part time", "intern", "temp", "freelance", "flexible")

# An hourly rate: a number with optional decimals, optional spaces, then an hour unit.
HOURLY_RATE_PATTERN = r"\d+(\.\d+)?\s*(hour|hr|per hour|per hr)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty, or whitespace-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(f"^{WS}*$")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def clean_text(c: Column | str) -> Column:
    """'&' to 'and', keep ASCII letters, digits, whitespace and '.', trim, collapse runs."""
    c = F.regexp_replace(_col(c), "&", "and")
    c = F.regexp_replace(c, f"[^a-zA-Z0-9.{WS_CLASS}]", "")
    c = strip_ws(c)
    return F.regexp_replace(c, f"{WS}+", " ")


def standardise_company(c: Column | str) -> Column:
    """The cleaned company name, upper-cased."""
    return F.upper(clean_text(c))


def is_hourly_rate(clean_title: Column | str) -> Column:
    """A cleaned title stating an hourly rate, in any case; null gives false."""
    return F.coalesce(_col(clean_title).rlike(f"(?i){HOURLY_RATE_PATTERN}"), F.lit(False))


def is_excluded_title(clean_title: Column | str) -> Column:
    """A cleaned title naming an excluded kind of job or an hourly rate; null gives false."""
    words = "|".join(EXCLUDED_TITLE_WORDS)
    pattern = f"(?i)({words}|{HOURLY_RATE_PATTERN})"
    return F.coalesce(_col(clean_title).rlike(pattern), F.lit(False))
