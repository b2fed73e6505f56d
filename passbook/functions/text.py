"""Text cleaning expressions shared by the ingest and enrichment operators.

Every helper returns a Spark ``Column`` built from built-in functions, so the
work stays inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that statement exports use for "no value". A field equal
# to one of these (exactly, case-sensitively, unstripped) is read as missing.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Unicode whitespace as Python's str.isspace() sees it: tab, line feed,
# vertical tab, form feed, carriage return, the information separators
# U+001C..U+001F, space, next line, no-break space, ogham space mark, the
# U+2000..U+200A spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex character class.
WS_CLASS = r"[\s\x1c-\x1f]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_na(c: Column | str) -> Column:
    """Missing-value tokens become null; every other value is returned as is."""
    c = _col(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces,
    line breaks included), unlike ``trim`` which only removes spaces. A plain
    character-set trim, no regular expression."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Null becomes the empty string, then surrounding whitespace is stripped."""
    return strip_ws(F.coalesce(_col(c), F.lit("")))


def title_case(c: Column | str) -> Column:
    """Lower-case everything, then upper-case each letter not preceded by a
    letter ("MCDONALD'S 24X7" gives "Mcdonald'S 24X7").

    ``initcap`` only starts words after a space, so a space is inserted after
    every non-letter, ``initcap`` runs, and exactly those spaces are removed.
    Each inserted space directly follows the non-letter that caused it, so a
    left-to-right removal pairs them up exactly.
    """
    spaced = F.regexp_replace(_col(c), r"(?U)([^\p{L}])", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(?U)([^\p{L}]) ", "$1")
