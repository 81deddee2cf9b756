"""Integrity checks and audit-log views over the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class IntegrityError(RuntimeError):
    """Raised when a check that must pass finds violations."""


def current_persona_integrity(roster: DataFrame, history: DataFrame) -> DataFrame:
    """Members whose history breaks the one-current-row rule or who are not stored."""
    per_member = history.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("persona_rows"),
        F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).alias("current_rows"))
    stored = roster.select("member_id", F.lit(True).alias("_stored"))
    checked = per_member.join(stored, "member_id", "left").select(
        "member_id", "persona_rows", "current_rows",
        F.coalesce("_stored", F.lit(False)).alias("in_roster"))
    problem = (F.when(~F.col("in_roster"), F.lit("orphan"))
               .when(F.col("current_rows") == 0, F.lit("no_current"))
               .when(F.col("current_rows") > 1, F.lit("several_current")))
    return checked.select("*", problem.alias("problem")).where(F.col("problem").isNotNull())


def quarantine_invalid_personas(roster: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split history into rows of members passing the check and rows to quarantine."""
    bad = current_persona_integrity(roster, history).select("member_id")
    return (history.join(bad, "member_id", "left_anti"),
            history.join(bad, "member_id", "left_semi"))


def assert_persona_integrity(roster: DataFrame, history: DataFrame) -> None:
    """Fail when any member violates the persona-history rule."""
    violations = current_persona_integrity(roster, history)
    if violations.limit(1).count():
        counts = {r["problem"]: r["n"] for r in
                  violations.groupBy("problem").agg(F.count(F.lit(1)).alias("n")).collect()}
        raise IntegrityError(f"persona history violations: {counts}")


# Declared references: (child table, child column, parent table, parent column).
REFERENCES = (
    ("persona_history", "member_id", "member_roster", "member_id"),
    ("member_skill_links", "member_id", "member_roster", "member_id"),
    ("member_skill_links", "skill_id", "skill_catalog", "skill_id"),
    ("persona_history", "enrichment_version", "run_ledger", "run_id"),
    ("member_skill_links", "enrichment_version", "run_ledger", "run_id"),
    ("processing_log", "member_id", "member_roster", "member_id"),
    ("model_replies", "run_id", "run_ledger", "run_id"),
    ("model_replies", "row_id", "profile_rows", "row_id"),
    ("run_ledger", "prompt_version", "prompt_versions", "prompt_version"),
)


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared reference: child rows with a value, and those whose parent is missing.

    Each check is an aggregate over a left join of the child column to the
    distinct parent keys, so repeated child rows count each time.
    """
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        keys = tables[parent].select(F.col(pcol).alias("_key")).distinct().select("_key", F.lit(True).alias("_hit"))
        values = tables[child].select(F.col(ccol).alias("_key")).where(F.col("_key").isNotNull())
        parts.append(values.join(keys, "_key", "left").agg(
            F.count(F.lit(1)).alias("checked_rows"),
            F.count_if(F.col("_hit").isNull()).alias("orphan_rows"))
            .select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "checked_rows", "orphan_rows"))
    return reduce(DataFrame.unionByName, parts)


def processing_error_rate_daily(log: DataFrame) -> DataFrame:
    """Log rows, errors, error share and member-less rows per UTC day and stage."""
    # The UTC calendar day, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int")).alias("log_day")
    return (log.groupBy(day, "processing_stage")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("status") == "error").alias("errors"),
                 F.count_if(F.col("member_id").isNull()).alias("missing_member"))
            .select("log_day", "processing_stage", "total", "errors",
                    (F.col("errors") / F.col("total")).alias("error_rate"), "missing_member"))
