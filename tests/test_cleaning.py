"""Name, bio, date and validation rules on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rosterlens.functions.dates import date_shape, parse_active_date
from rosterlens.functions.text import clean_name
from rosterlens.operators import ingest as I

LINE_SCHEMA = "row_id long, member_name string, bio_or_comment string, last_active_date string"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


DATE_CASES = [
    ("2024-06-12", dt.date(2024, 6, 12)), ("12/05/24", dt.date(2024, 5, 12)),
    ("Jan 7 2024", dt.date(2024, 1, 7)), ("2021-3-9", dt.date(2021, 3, 9)),
    ("2021/03/09", dt.date(2021, 3, 9)), ("2021.03.09", dt.date(2021, 3, 9)),
    ("09-03-2021", dt.date(2021, 3, 9)), ("09-03-21", dt.date(2021, 3, 9)),
    ("mar 9 2021", dt.date(2021, 3, 9)), ("MAR  9   2021", dt.date(2021, 3, 9)),
    ("1/2/68", dt.date(2068, 2, 1)), ("1/2/69", dt.date(1969, 2, 1)), ("09-03-97", dt.date(1997, 3, 9)),
    ("  2024-06-12\t", dt.date(2024, 6, 12)), ("2024-6-012", None), ("+12024-01-01", None),
    ("12/05/2024", None), ("2023-02-29", None), ("January 7 2024", None), ("Sept 9 2021", None),
    ("2024-06-12 10:00", None), ("", None), ("   ", None), ("NA", None), (None, None), ("0000-01-01", None),
]


def test_date_shapes(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(DATE_CASES)], "i int, s string")
    got = {r.i: r.d for r in df.select("i", parse_active_date(F.col("s")).alias("d")).collect()}
    assert [got[i] for i in range(len(DATE_CASES))] == [e for _, e in DATE_CASES]


def test_date_shape_names(spark):
    df = spark.createDataFrame([("2024-06-12",), ("12/05/24",), ("nan",), (None,), ("   ",), ("Jan 7 2024",)], "s string")
    got = [r[0] for r in df.select(date_shape(F.col("s"))).collect()]
    assert got == ["Y-M-D", "D/M/YY", "missing", "missing", "unparsed", "Mon D YYYY"]


# Made-up names for the test, in odd spellings.
NAME_CASES = [
    ("\t mary-jane   O'NEIL \n", "Mary-Jane O'Neil"), ("x2y McDONALD", "X2Y Mcdonald"),
    ("zoë ros-bekul", "Zoë Ros-Bekul"), ("ÉCOLE", "École"), ("   ", ""), ("guest member", "Guest Member"),
    ("o'neil smith", "O'Neil Smith"), ("日本 taro", "日本 Taro"),
]


def test_clean_names(spark):
    df = spark.createDataFrame([(a,) for a, _ in NAME_CASES], "n string")
    got = [r[0] for r in df.select(clean_name(F.col("n"))).collect()]
    assert got == [e for _, e in NAME_CASES]
    again = spark.createDataFrame([(e,) for _, e in NAME_CASES], "n string")
    assert [r[0] for r in again.select(clean_name(F.col("n"))).collect()] == [e for _, e in NAME_CASES]


def test_validation_and_cleaning(spark):
    df = lines(spark, [
        (1, "  ann  lee ", " likes python ", "2024-06-12"),
        (2, None, None, "2024-06-12"),
        (3, "NA", "text", None),
        (4, "bob", "None", ""),
        (5, "   ", "   ", "12/05/2024"),
        (6, " NA", "x", "nan"),
    ])
    split = {r.row_id: r.error for r in I.validate_split(df).collect()}
    assert split == {1: None, 2: "Missing member name", 3: "Missing member name", 4: "Missing bio/comment",
                     5: None, 6: None}
    acc = {r.row_id: r for r in I.accepted_profiles(df).collect()}
    assert acc[1].member_name == "Ann Lee" and acc[1].bio_or_comment == "likes python"
    assert acc[5].member_name == "" and acc[5].bio_or_comment == "" and acc[5].last_active_date is None
    assert acc[5].raw_date == "12/05/2024"
    assert acc[6].member_name == "Na" and acc[6].raw_date == "nan"
    rej = {r.row_index: (r.error, r.raw_data) for r in I.rejected_lines(df).collect()}
    assert rej[4] == ("Missing bio/comment", {"member_name": "bob", "bio_or_comment": None, "last_active_date": None})
    counts = I.ingest_counts(df).first().asDict()
    assert counts == {"loaded": 6, "accepted": 3, "rejected": 3, "rejected_missing_name": 2,
                      "rejected_missing_bio": 1, "unparsed_dates": 1, "missing_dates": 1}


def test_ingest_job_writes_both_outputs(spark, tiny_dir):
    import json
    import os
    import tempfile
    from rosterlens.plans import ingest_jobs
    out = tempfile.mkdtemp(prefix="ingest-job-test-")
    accepted = ingest_jobs.ingest_landed_profiles(spark, tiny_dir, out_dir=out)
    lines = spark.read.parquet(os.path.join(tiny_dir, "profile_rows.parquet"))
    rejects = spark.read.text(os.path.join(out, "rejects.json")).collect()
    assert accepted.count() + len(rejects) == lines.count()
    record = json.loads(rejects[0].value)
    assert set(record) == {"row_index", "error", "raw_data"}
    assert set(record["raw_data"]) == {"member_name", "bio_or_comment", "last_active_date"}


def test_json_export_keeps_nulls(spark, tiny_dir):
    import json
    from rosterlens.plans import store_jobs, store_queries
    exported = {r.member_id: json.loads(r.json) for r in store_jobs.json_export(spark, tiny_dir).collect()}
    profiles = store_queries.current_profiles(spark, tiny_dir).collect()
    assert len(exported) == len(profiles)
    for p in profiles:
        record = exported[p.member_id]
        assert set(record) == set(p.asDict())
        day = p.last_active_date
        assert record["last_active_date"] == (day.isoformat() if day else None)
        assert record["reasoning"] == p.reasoning and record["confidence_score"] == p.confidence_score
