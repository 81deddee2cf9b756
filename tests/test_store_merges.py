"""Keyed, versioned merges and the distributed rank, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from rosterlens.operators import profiles as P
from rosterlens.operators.ranking import global_rank

NOW1 = dt.datetime(2026, 1, 1)
NOW2 = dt.datetime(2026, 2, 1)
ACCEPTED = "row_id long, member_name string, bio_or_comment string, last_active_date date, raw_date string"
MEMBERS = ("member_id long, member_name string, bio_or_comment string, last_active_date date, raw_date string, "
           "created_at timestamp, updated_at timestamp")


def test_skill_versions_count_once_and_repeat(spark):
    roster = spark.createDataFrame([(1,), (2,)], "member_id long")
    links = spark.createDataFrame([(1, 10, 1), (1, 10, 2), (1, 11, 2), (1, 99, 2)],
                                  "member_id long, skill_id long, enrichment_version long")
    catalog = spark.createDataFrame([(10, "r"), (11, "stocks, bonds")], "skill_id long, skill_name string")
    lists = {r.member_id: (r.skills, r.skill_count) for r in P.skills_distinct_list(roster, links, catalog).collect()}
    assert lists == {1: (["r", "stocks, bonds"], 2), 2: ([], 0)}
    texts = {r.member_id: (r.skills_text, r.link_count) for r in P.skills_joined_text(roster, links, catalog).collect()}
    assert texts == {1: ("r, r, stocks, bonds", 3), 2: ("", 0)}


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(F.col("id"), ((F.col("id") * 7919) % 101).alias("score")).repartition(7)
    ranked = global_rank(df, [F.col("score").desc(), F.col("id").asc()]).collect()
    expected = sorted(((r.score, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 5001))
    assert [(r.score, r.id) for r in got] == expected


def test_lag_in_order_matches_window(spark):
    from pyspark.sql import Window
    from rosterlens.operators.ranking import lag_in_order
    # One hot key with most rows, spread over many partitions.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 13).cast("long").alias("k"),
        ((F.col("id") * 31) % 997).alias("v"), F.col("id").alias("i"), (F.col("id") % 4).cast("string").alias("lab"))
    got = lag_in_order(df.repartition(9), "k", ["v", "i"], ["lab"]).select("i", "prev_lab", "_has_prev")
    w = Window.partitionBy("k").orderBy("v", "i")
    exp = df.select("i", F.lag("lab").over(w).alias("prev_lab"),
                    F.lag("i").over(w).isNotNull().alias("_has_prev"))
    assert sorted(got.collect()) == sorted(exp.collect())


def test_persona_integrity_fail_and_quarantine(spark, tiny_dir):
    import os
    import tempfile
    import pytest
    from rosterlens.operators.audit import IntegrityError
    from rosterlens.plans.store_queries import enforce_persona_integrity
    report = enforce_persona_integrity(spark, tiny_dir, tempfile.mkdtemp(prefix="quarantine-test-"))
    bad = {r.member_id for r in report.collect()}
    if bad:
        with pytest.raises(IntegrityError):
            enforce_persona_integrity(spark, tiny_dir, mode="fail")
    out = tempfile.mkdtemp(prefix="quarantine-test-")
    enforce_persona_integrity(spark, tiny_dir, out)
    held = spark.read.parquet(os.path.join(out, "persona_history_quarantine.parquet"))
    kept = spark.read.parquet(os.path.join(out, "persona_history.parquet"))
    assert {r.member_id for r in held.select("member_id").distinct().collect()} == bad
    assert kept.join(held.select("member_id").distinct(), "member_id", "left_semi").count() == 0
    total = spark.read.parquet(os.path.join(tiny_dir, "persona_history.parquet")).count()
    assert kept.count() + held.count() == total


def test_rebuild_keeps_store_invariants(spark, tiny_dir):
    import os
    import tempfile
    from rosterlens.plans.store_jobs import rebuild_store_from_runs
    out = tempfile.mkdtemp(prefix="rebuild-test-")
    counts = {r.table_name: r.row_count for r in rebuild_store_from_runs(spark, tiny_dir, out_dir=out).collect()}
    last = sorted(d for d in os.listdir(out) if d.startswith("run-"))[-1]
    def read(name):
        return spark.read.parquet(os.path.join(out, last, f"{name}.parquet"))
    personas, links, members, ledger = (read("persona_history"), read("member_skill_links"),
                                        read("member_roster"), read("run_ledger"))
    assert personas.select("persona_id").distinct().count() == counts["persona_history"]
    assert links.select("member_id", "skill_id", "enrichment_version").distinct().count() == counts["member_skill_links"]
    assert members.select("member_name").distinct().count() == counts["member_roster"]
    replayed = personas.where(F.col("enrichment_version") >= 21)
    touched = replayed.select("member_id").distinct()
    current = personas.join(touched, "member_id", "left_semi").where("is_current").groupBy("member_id").count()
    assert current.where(F.col("count") != 1).count() == 0 and current.count() == touched.count()
    closed = ledger.where(F.col("run_id") >= 22).select("status", "notes").collect()
    assert closed and all(r.status == "completed" and r.notes.startswith("Enriched: ") for r in closed)
    stored = spark.read.parquet(os.path.join(tiny_dir, "member_roster.parquet"))
    kept = stored.select("member_id", "member_name", "created_at").exceptAll(
        members.select("member_id", "member_name", "created_at"))
    assert kept.count() == 0
    stored_max = stored.agg(F.max("member_id")).first()[0]
    fresh = members.where(F.col("member_id") > stored_max).select("member_id").collect()
    assert sorted(r.member_id for r in fresh) == list(range(stored_max + 1, stored_max + 1 + len(fresh)))


def test_run_write_resumes_after_finished_tables(spark, tiny_dir):
    import os
    import tempfile
    from rosterlens.plans.store_jobs import write_run
    out = tempfile.mkdtemp(prefix="run-write-test-")
    first = write_run(spark, tiny_dir, out, run_id=22)
    marks = {n: os.path.getmtime(os.path.join(p, "_SUCCESS")) for n, p in first.items()}
    again = write_run(spark, tiny_dir, out, run_id=22)
    assert again == first
    assert {n: os.path.getmtime(os.path.join(p, "_SUCCESS")) for n, p in again.items()} == marks
    ledger = spark.read.parquet(first["run_ledger"]).where("run_id = 22").first()
    assert ledger.status == "completed" and ledger.notes.startswith("Enriched: ")


def test_empty_run_writes_nothing(spark, tiny_dir):
    import os
    import tempfile
    from rosterlens.plans.store_jobs import write_run
    out = os.path.join(tempfile.mkdtemp(prefix="empty-run-test-"), "store")
    paths = write_run(spark, tiny_dir, out, run_id=21)
    assert not os.path.exists(out)
    assert paths["member_roster"] == os.path.join(tiny_dir, "member_roster.parquet")


def test_link_ids_come_from_the_skill_dimension(spark, odd_dir):
    from rosterlens.plans import store_jobs
    names = store_jobs.skill_dimension(spark, odd_dir)
    for run in (21, 25):
        links = store_jobs.member_skill_bridge(spark, odd_dir, run_id=run)
        assert links.join(names, "skill_id", "left_anti").count() == 0
