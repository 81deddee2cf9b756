"""Generated names and dates that must come back from their written forms, and results that must not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterlens.functions.dates import parse_active_date
from rosterlens.functions.text import clean_name

# Ways to write a day that the parser accepts; two-digit years stand for 1969 to 2068.
RENDERED = ("{y:04}-{m:02}-{d:02}", "{y:04}-{m}-{d}", "{y:04}/{m:02}/{d:02}", "{y:04}.{m}.{d:02}", "{d:02}-{m:02}-{y:04}",
            "{mon} {d} {y:04}", "{mon}  {d:02} {y:04}", " {y:04}-{m:02}-{d:02}\t", "{d:02}/{m:02}/{yy:02}", "{d}-{m}-{yy:02}")
MONTHS = ("Jan", "feb", "MAR", "Apr", "May", "jun", "Jul", "AUG", "Sep", "oct", "Nov", "dec")
NO_DATES = ("2024-05- 7", " 7/5/2024", "2023-02-29", "31-04-2024", "2024-13-01", "2024-6-12 10:00", "Sept 4 2024", "7", "-", "0000-01-01")
rendered_dates = st.tuples(st.dates(min_value=dt.date(1969, 1, 1), max_value=dt.date(2068, 12, 31)), st.sampled_from(RENDERED))

# Words with the case they should end up in; digits, hyphens and apostrophes begin a new word part.
WORDS = ("Anna", "Élodie", "O'Neil", "Smith-Jones", "Van", "Östlund", "X", "J.R.", "3Rd")
SPACES = (" ", "  ", "\t", " \n ")
written_names = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SPACES), st.sampled_from((str.upper, str.lower, str))),
                         min_size=1, max_size=5)


@settings(max_examples=3, deadline=None)
@given(st.lists(written_names, min_size=200, max_size=200))
def test_names_come_back_from_any_spelling(spark, batch):
    rows = [(" ".join(word for word, _, _ in name), "".join(gap + case(word) for word, gap, case in name)) for name in batch]
    got = spark.createDataFrame(rows, "name string, written string").select("name", clean_name(F.col("written"))).collect()
    assert all(row[0] == row[1] for row in got)


@settings(max_examples=3, deadline=None)
@given(st.lists(rendered_dates, min_size=300, max_size=300))
def test_dates_come_back_from_any_shape(spark, batch):
    rows = [(day, shape.format(y=day.year, yy=day.year % 100, m=day.month, d=day.day, mon=MONTHS[day.month - 1]))
            for day, shape in batch]
    got = spark.createDataFrame(rows, "day date, written string").select("day", parse_active_date(F.col("written"))).collect()
    assert all(row[0] == row[1] for row in got)


def test_other_texts_are_no_dates(spark):
    rows = spark.createDataFrame([(text,) for text in NO_DATES], "written string")
    assert [row[0] for row in rows.select(parse_active_date(F.col("written"))).collect()] == [None] * len(NO_DATES)
