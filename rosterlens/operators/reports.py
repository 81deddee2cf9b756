"""Store-wide reports: counts, distributions, trends, history views and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.timeutil import DEFAULT_AS_OF, utc_date
from rosterlens.operators import profiles as P
from rosterlens.operators.ranking import lag_in_order, top_k


def _current_rows(history: DataFrame) -> DataFrame:
    """Every current-flagged row, whatever its member (two current rows count twice)."""
    return history.where(F.col("is_current"))


def total_members(roster: DataFrame) -> DataFrame:
    return roster.agg(F.count(F.lit(1)).alias("total_members"))


def persona_distribution(history: DataFrame) -> DataFrame:
    return (_current_rows(history).groupBy("persona_type")
            .agg(F.count(F.lit(1)).alias("member_count"))
            .orderBy(F.col("member_count").desc(), F.col("persona_type").asc()))


def average_confidence(history: DataFrame) -> DataFrame:
    return _current_rows(history).agg(F.avg("confidence_score").alias("average_confidence"))


def persona_summary(history: DataFrame) -> DataFrame:
    return (_current_rows(history).groupBy("persona_type")
            .agg(F.count(F.lit(1)).alias("member_count"), F.avg("confidence_score").alias("avg_confidence"))
            .orderBy(F.col("member_count").desc(), F.col("persona_type").asc()))


def low_confidence_count(history: DataFrame, threshold: float = 0.5) -> DataFrame:
    return _current_rows(history).agg(
        F.count_if(F.col("confidence_score") < F.lit(float(threshold))).alias("low_confidence_count"))


def skill_link_counts(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Link rows per catalog skill name, all versions."""
    return (P.linked_skill_names(links, catalog).groupBy("skill_name")
            .agg(F.count(F.lit(1)).alias("link_count")))


def top_skills(links: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    return top_k(skill_link_counts(links, catalog),
                 [F.col("link_count").desc(), F.col("skill_name").asc()], k).select("rank", "skill_name", "link_count")


def statistics(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row bundling the member total, persona map, mean confidence and top-skill map.

    The persona map holds one entry per label and the skill map ten entries,
    so both are small by construction; each part is a scalar subquery.
    """
    dist = persona_distribution(history).select(
        F.map_from_entries(F.collect_list(F.struct("persona_type", "member_count")))).scalar()
    mean = average_confidence(history).select("average_confidence").scalar()
    tops = top_skills(links, catalog).select(
        F.map_from_entries(F.collect_list(F.struct("skill_name", "link_count")))).scalar()
    return total_members(roster).select("total_members", dist.alias("persona_distribution"),
                                        mean.alias("average_confidence"), tops.alias("top_skills"))


def skill_trend_by_version(links: DataFrame, catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    counts = (P.linked_skill_names(links, catalog).groupBy("enrichment_version", "skill_name")
              .agg(F.count_distinct("member_id").alias("members")))
    runs = ledger.select(F.col("run_id").alias("enrichment_version"), "run_timestamp")
    return counts.join(runs, "enrichment_version", "left").select(
        "enrichment_version", "skill_name", "members", "run_timestamp")


def _ordered_history(history: DataFrame) -> DataFrame:
    """History rows with the previous row's persona of the same member, in version order."""
    rows = history.select("member_id", "enrichment_version", "persona_id", "persona_type", "confidence_score")
    return lag_in_order(rows, "member_id", ["enrichment_version", "persona_id"], ["persona_type"])


def persona_transitions(history: DataFrame) -> DataFrame:
    """Counts of consecutive (from, to) persona labels per member, over all members."""
    steps = _ordered_history(history).where(F.col("_has_prev"))
    return (steps.groupBy(F.col("prev_persona_type").alias("from_persona"), F.col("persona_type").alias("to_persona"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def confidence_change_by_member(history: DataFrame) -> DataFrame:
    """First and latest confidence and label changes for members with two or more rows.

    Counts and first/last values are plain aggregates with map-side
    combining; only the label changes need the ordered neighbour.
    """
    key = F.struct("enrichment_version", "persona_id")
    ends = (history.groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min_by("confidence_score", key).alias("first_confidence"),
                 F.max_by("confidence_score", key).alias("last_confidence"))
            .where(F.col("versions") >= 2))
    changes = (_ordered_history(history)
               .where(F.col("_has_prev") & (F.col("prev_persona_type") != F.col("persona_type")))
               .groupBy("member_id").agg(F.count(F.lit(1)).alias("label_changes")))
    return (ends.join(changes, "member_id", "left")
            .select("member_id", "versions", "first_confidence", "last_confidence",
                    (F.col("last_confidence") - F.col("first_confidence")).alias("delta"),
                    F.coalesce("label_changes", F.lit(0)).cast("long").alias("label_changes")))


def persona_as_of_run(roster: DataFrame, history: DataFrame, run_id: int = 10) -> DataFrame:
    """Each member's persona as it stood after ``run_id`` (time travel over versions)."""
    row = F.struct("enrichment_version", "persona_id", "persona_type", "confidence_score")
    latest = (history.where(F.col("enrichment_version") <= F.lit(int(run_id)))
              .groupBy("member_id").agg(F.max_by(row, F.struct("enrichment_version", "persona_id")).alias("p")))
    return (roster.select("member_id").join(latest, "member_id")
            .select("member_id", "p.persona_type", "p.confidence_score", "p.enrichment_version"))


def inactive_members(roster: DataFrame, history: DataFrame, days: int = 365, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members inactive for ``days`` or with no known activity, with their current persona."""
    day = utc_date(as_of)
    cutoff = F.date_sub(F.lit(day), int(days))
    idle = roster.where(F.col("last_active_date").isNull() | (F.col("last_active_date") < cutoff))
    return (idle.join(P.current_personas(history).select("member_id", "persona_type"), "member_id", "left")
            .select("member_id", "member_name", "last_active_date",
                    F.datediff(F.lit(day), F.col("last_active_date")).cast("long").alias("days_inactive"),
                    "persona_type"))


def reenrich_candidates(roster: DataFrame, history: DataFrame) -> DataFrame:
    """Members to send to the model again, with the first reason that applies."""
    current = P.current_personas(history).select(
        "member_id", "persona_type", "confidence_score", F.col("created_at").alias("persona_created_at"))
    joined = roster.select("member_id", "member_name", "updated_at").join(current, "member_id", "left")
    reason = (F.when(F.col("persona_type").isNull(), F.lit("never_enriched"))
              .when(F.col("persona_type").isin("Unknown", "Error"), F.lit("failed"))
              .when(~F.col("persona_type").isin(*P.PERSONA_LABELS), F.lit("off_list"))
              .when(F.col("confidence_score") < F.lit(0.5), F.lit("low_confidence"))
              .when(F.col("updated_at") > F.col("persona_created_at"), F.lit("stale")))
    return (joined.select("member_id", "member_name", reason.alias("reason"), "persona_type", "confidence_score")
            .where(F.col("reason").isNotNull()))


def member_profile_card(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame,
                        log: DataFrame) -> DataFrame:
    """One wide row per member: current persona, history depth, skills and audit errors."""
    current = P.current_personas(history).select("member_id", "persona_type", "confidence_score")
    depth = history.groupBy("member_id").agg(F.count(F.lit(1)).alias("versions"),
                                             F.min("created_at").alias("first_enriched"),
                                             F.max("created_at").alias("last_enriched"))
    errors = (log.where((F.col("status") == "error") & F.col("member_id").isNotNull())
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("log_errors")))
    sets = P.member_skill_sets(links, catalog)
    return (roster.select("member_id", "member_name", "last_active_date")
            .join(current, "member_id", "left").join(depth, "member_id", "left")
            .join(sets, "member_id", "left").join(errors, "member_id", "left")
            .select("member_id", "member_name", "last_active_date", "persona_type", "confidence_score",
                    F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
                    "first_enriched", "last_enriched",
                    F.coalesce("skills", F.array().cast("array<string>")).alias("skills"),
                    F.coalesce("log_errors", F.lit(0)).cast("long").alias("log_errors")))


def skill_cooccurrence(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unordered pairs of distinct skill names held by one member, with member counts.

    Pairs are formed per member from that member's distinct skill set, which is
    bounded by the catalog size, so no group grows with the data. The pair
    counts are then summed with partial aggregation.
    """
    held = P.linked_skill_names(links, catalog).select("member_id", "skill_name").distinct()
    sets = held.groupBy("member_id").agg(F.sort_array(F.collect_set("skill_name")).alias("s"))
    pairs = sets.select(F.explode(F.filter(
        F.flatten(F.transform(F.col("s"), lambda a, i: F.transform(
            F.slice(F.col("s"), i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b"))))),
        lambda p: p.isNotNull())).alias("p"))
    return pairs.groupBy("p.skill_a", "p.skill_b").agg(F.count(F.lit(1)).alias("members"))


def skill_supply_demand(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame,
                        min_confidence: float = 0.6) -> DataFrame:
    """Per skill: mentors who could teach it, members needing guidance who hold it, and the ratio.

    Mentors are current Mentor Material at or above ``min_confidence``;
    mentees are current Needs Guidance. Skills are distinct per member (any
    version). A ratio below 1 marks a skill where mentors are scarce.
    """
    current = P.current_profiles(roster, history).select("member_id", "persona_type", "confidence_score")
    mentor = (F.col("persona_type") == "Mentor Material") & (F.col("confidence_score") >= F.lit(float(min_confidence)))
    mentee = F.col("persona_type") == "Needs Guidance"
    held = P.linked_skill_names(links, catalog).select("member_id", "skill_name").distinct()
    counts = (held.join(current, "member_id")
              .groupBy("skill_name")
              .agg(F.count_if(mentor).alias("mentors"), F.count_if(mentee).alias("mentees"))
              .where((F.col("mentors") > 0) | (F.col("mentees") > 0)))
    return counts.select("skill_name", "mentors", "mentees",
                         F.when(F.col("mentees") > 0, F.col("mentors") / F.col("mentees")).alias("mentors_per_mentee"))


def current_personas_by_prompt(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current persona rows per (prompt version, model, label) of the run that wrote them.

    Shows how much of the store still rests on an old prompt or model, so a
    prompt change can be followed by re-enriching exactly those members.
    """
    runs = ledger.select(F.col("run_id").alias("enrichment_version"), "prompt_version", "model_name")
    return (history.where(F.col("is_current")).join(runs, "enrichment_version", "left")
            .groupBy("prompt_version", "model_name", "persona_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("confidence_score").alias("avg_confidence")))
