"""Text helpers: whitespace tokenising and form encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, including the no-break space and the separators \x1c-\x1f
# that Python's str.split() also breaks on.
WHITESPACE = r"(?U)[\s\x1c-\x1f]+"


def tokens(text: Column) -> Column:
    """Non-empty tokens of ``text`` split on any Unicode white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITESPACE), lambda t: F.length(t) > 0)


def form_encode(text: Column) -> Column:
    """UTF-8 form encoding: space as '+', letters, digits and ``_ . - ~`` kept, all else escaped.

    Spark's ``url_encode`` escapes '~' and keeps '*'; both are corrected here.
    """
    enc = F.url_encode(text)
    return F.replace(F.replace(enc, F.lit("%7E"), F.lit("~")), F.lit("*"), F.lit("%2A"))


def contains_literal(haystack: Column, needle: Column) -> Column:
    """Case-insensitive literal containment (Unicode lower case; no wildcard meaning)."""
    return F.contains(F.lower(haystack), F.lower(needle))
