"""Results do not depend on the session time zone: every day and instant is taken in UTC."""

from __future__ import annotations

import pytest

from rosterlens.plans import ingest_jobs, store_jobs, store_queries

from tests.conftest import spark_rows

JOBS = [store_queries.processing_error_rate_daily, store_queries.days_since_active,
        store_queries.filter_recent_instant, store_queries.filter_recent_date, store_queries.inactive_members,
        store_queries.ranking_score_whole_days, store_queries.mentor_board, ingest_jobs.normalize_dates,
        ingest_jobs.clean_profiles, store_jobs.upsert_members]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_answer_in_any_session_zone(spark, tiny_dir, job):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = spark_rows(job(spark, tiny_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = spark_rows(job(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere
