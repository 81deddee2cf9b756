"""Column expressions for cleaning profile text.

All of these compile to JVM expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing: the empty string and the usual spreadsheet and
# dataframe spellings of "no value". Compared exactly, without trimming.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# White space as Python's str.strip and str.split see it: ASCII white space,
# the separators \x1c-\x1f, NEL, NBSP and the Unicode space separators.
WS_CLASS = (r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"


def null_if_missing(col: Column, tokens=MISSING_TOKENS) -> Column:
    """NULL when the raw value is NULL or exactly one of the missing tokens."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def collapse_ws(col: Column) -> Column:
    """Strip the edges and turn each inner run of white space into one space."""
    return F.regexp_replace(strip_ws(col), f"{WS_CLASS}+", " ")


def title_case(col: Column) -> Column:
    """Upper-case a letter that follows a non-letter, lower-case other letters.

    ``initcap`` starts a word only after a space, so every non-letter (any
    script) is first followed by a marker space, ``initcap`` runs, and each
    marker is removed again: the marker always directly follows its
    non-letter, so the removal pairs up exactly. Characters without case pass
    through unchanged and the result is idempotent. Everything stays a plain
    JVM expression inside generated code.
    """
    marked = F.regexp_replace(col, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(marked), r"(\P{L}) ", "$1")


def clean_name(col: Column) -> Column:
    """Canonical member name: trimmed, single-spaced and title-cased."""
    return title_case(collapse_ws(col))


def ascii_lower(col: Column) -> Column:
    """Fold only the ASCII letters A-Z to lower case, leaving all others alone."""
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_pattern(text: str) -> str:
    """A LIKE pattern that finds ``text`` anywhere, with % and _ as wildcards.

    Backslash is the LIKE escape character in Spark, so a literal backslash in
    the search text is doubled to keep its meaning as itself.
    """
    return "%" + text.replace("\\", "\\\\") + "%"
