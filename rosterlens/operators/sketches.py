"""Approximate aggregates for dashboards at scale.

Distinct counts and percentiles use mergeable sketches (HyperLogLog++, the
Greenwald-Khanna summary), so the partial aggregate on every executor is a
fixed-size state and only those states cross the shuffle. The heavy-hitter
report uses exact per-skill counters, whose number is bounded by the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.operators import profiles as P


def approx_distinct_members_per_skill(links: DataFrame, catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members per skill; repeated versions of a link do not inflate it."""
    return (P.linked_skill_names(links, catalog).groupBy("skill_name")
            .agg(F.approx_count_distinct("member_id", rsd).alias("members")))


def approx_confidence_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Row count and approximate median / 90th percentile of current confidence per label."""
    current = history.where(F.col("is_current"))
    return (current.groupBy("persona_type")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.percentile_approx("confidence_score", [0.5, 0.9], accuracy).alias("q"))
            .select("persona_type", "row_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_top_skills(links: DataFrame, catalog: DataFrame, support: float = 0.01) -> DataFrame:
    """Skills holding at least ``support`` of all cataloged link rows, with their counts.

    The per-skill counts come from a partial-then-final aggregate, whose
    output is one row per distinct skill; the total is a global sum of those
    rows, so nothing but per-skill counters ever moves between executors.
    """
    counts = P.linked_skill_names(links, catalog).groupBy("skill_name").agg(
        F.count(F.lit(1)).alias("link_count"))
    total = counts.select(F.sum("link_count")).scalar()
    return counts.where(F.col("link_count") >= F.lit(float(support)) * total).select("skill_name", "link_count")


def reply_latency_percentiles(replies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Attempt count and approximate p50/p95/p99 latency per run (one attempt per reply_id)."""
    attempts = replies.select("reply_id", "run_id", "latency_ms").dropDuplicates(["reply_id"])
    return (attempts.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
            .select("run_id", "attempts", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99")))
