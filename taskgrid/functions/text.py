"""Text helpers: Unicode-aware stripping, the blank test and display fallbacks.

Spark's ``trim`` removes only spaces, while the tracker strips every Unicode
whitespace character, so stripping uses an explicit character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskgrid.vocab import PLACEHOLDER

# Whitespace removed from both ends of text: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000 (the set Python's str.strip removes).
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Java regex: a whitespace run at the very start of the text.
_LEADING_WHITESPACE = rf"\A{WHITESPACE_CLASS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; inner text is kept; null stays null.

    Both ends are stripped with a pattern anchored at the start (the text is
    reversed in between), so the cost is the length of the whitespace runs
    rather than a scan of every position for a trailing match.
    """
    head = F.regexp_replace(_col(c), _LEADING_WHITESPACE, "")
    return F.reverse(F.regexp_replace(F.reverse(head), _LEADING_WHITESPACE, ""))


def is_blank(c: Column | str) -> Column:
    """True when null or empty after stripping; never null."""
    col = _col(c)
    return col.isNull() | (strip_text(col) == F.lit(""))


def or_placeholder(c: Column | str) -> Column:
    """The value, or an em dash when it is null or exactly ''; whitespace is kept."""
    col = _col(c).cast("string")
    return F.when(col.isNull() | (col == F.lit("")), F.lit(PLACEHOLDER)).otherwise(col)


def date_text(c: Column | str) -> Column:
    """A date as 'YYYY-MM-DD' text, or the placeholder when null."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit(PLACEHOLDER))


def utc_timestamp_text(c: Column | str) -> Column:
    """A timestamp as UTC 'YYYY-MM-DD HH:MM:SS', with '.ffffff' only for non-zero micros.

    The text does not depend on the session time zone.
    """
    ntz = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))
    whole = F.date_format(ntz, "yyyy-MM-dd HH:mm:ss")
    micros = F.unix_micros(_col(c)) % F.lit(1_000_000)
    frac = F.lpad(micros.cast("string"), 6, "0")
    return F.when(micros == 0, whole).otherwise(F.concat(whole, F.lit("."), frac))
