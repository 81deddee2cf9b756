"""Parsing of free-text activity dates.

Seven shapes are accepted, tried in a fixed order; the first that matches the
whole trimmed text wins. Day precedes month, day and month take one or two
digits, four-digit years are unsigned, two-digit years 69-99 are 19xx and
00-68 are 20xx, month names are English three-letter abbreviations in any
case, and white space between the words of the month-name shape may repeat.
Each shape is matched by a regular expression, then the captured parts are
assembled into an ISO string and checked against the calendar, so impossible
dates such as 2023-02-29 come out NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.text import WS_CLASS, null_if_missing, strip_ws

_DAY = r"(3[01]|[12][0-9]|0[1-9]|[1-9])"
_MONTH = r"(1[0-2]|0[1-9]|[1-9])"
_YEAR4 = r"([0-9]{4})"
_YEAR2 = r"([0-9]{2})"
_MON = r"(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)"

# English three-letter month abbreviations, in calendar order.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# (shape name, regex over the trimmed text, group index of year, month, day,
#  whether the year has two digits, whether the month is a name), in the order
# the shapes are tried.
DATE_SHAPES = (
    ("Y-M-D", f"^{_YEAR4}-{_MONTH}-{_DAY}$", (1, 2, 3), False, False),
    ("D/M/YY", f"^{_DAY}/{_MONTH}/{_YEAR2}$", (3, 2, 1), True, False),
    ("Y/M/D", f"^{_YEAR4}/{_MONTH}/{_DAY}$", (1, 2, 3), False, False),
    ("D-M-YYYY", f"^{_DAY}-{_MONTH}-{_YEAR4}$", (3, 2, 1), False, False),
    ("Y.M.D", f"^{_YEAR4}\\.{_MONTH}\\.{_DAY}$", (1, 2, 3), False, False),
    ("Mon D YYYY", f"^{_MON}{WS_CLASS}+{_DAY}{WS_CLASS}+{_YEAR4}$", (3, 1, 2), False, True),
    ("D-M-YY", f"^{_DAY}-{_MONTH}-{_YEAR2}$", (3, 2, 1), True, False),
)


def _month_number(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(name)).cast("int")


def _shape_date(text: Column, pattern: str, groups, two_digit_year: bool, month_name: bool) -> Column:
    y_idx, m_idx, d_idx = groups
    year = F.regexp_extract(text, pattern, y_idx).try_cast("int")
    if two_digit_year:
        year = F.when(year >= 69, year + 1900).otherwise(year + 2000)
    raw_month = F.regexp_extract(text, pattern, m_idx)
    month = _month_number(raw_month) if month_name else raw_month.try_cast("int")
    day = F.regexp_extract(text, pattern, d_idx).try_cast("int")
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(text.rlike(pattern) & (year >= 1),
                  F.try_to_date(iso, "yyyy-MM-dd"))


def parse_active_date(raw: Column) -> Column:
    """DATE from raw activity text, NULL when missing or in no accepted shape."""
    text = strip_ws(null_if_missing(raw))
    return F.coalesce(*[_shape_date(text, p, g, yy, mon) for _, p, g, yy, mon in DATE_SHAPES])


def date_shape(raw: Column) -> Column:
    """Name of the first shape that parses the text, 'missing' or 'unparsed'."""
    text = strip_ws(null_if_missing(raw))
    branch = F.when(null_if_missing(raw).isNull(), F.lit("missing"))
    for name, p, g, yy, mon in DATE_SHAPES:
        branch = branch.when(_shape_date(text, p, g, yy, mon).isNotNull(), F.lit(name))
    return branch.otherwise(F.lit("unparsed"))


def raw_date_text(raw: Column) -> Column:
    """The untrimmed input as kept in the store, or 'nan' when missing."""
    return F.coalesce(null_if_missing(raw), F.lit("nan"))
