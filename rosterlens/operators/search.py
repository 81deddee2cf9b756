"""Ranked searches over current profiles: mentors, personas, skills, review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.timeutil import DEFAULT_AS_OF
from rosterlens.operators import profiles as P
from rosterlens.operators.ranking import global_rank, top_k

MENTOR = "Mentor Material"


def rank_mentors(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame, *,
                 min_confidence: float = 0.6, location: str = "", recency_days: int = 0,
                 required_skills=("python",), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current mentors filtered by confidence, location, recency and skills, ranked by score."""
    mentors = P.filter_persona_confidence(P.current_profiles(roster, history), MENTOR, min_confidence)
    mentors = P.filter_location(mentors, location)
    mentors = P.filter_recent_date(mentors, recency_days, as_of)
    mentors = P.with_required_skills(mentors, links, catalog, required_skills)
    scored = P.score_fractional(mentors, as_of).select(
        *P.PROFILE_FIELDS, "skills", "days_since_active", "ranking_score")
    return global_rank(scored, [F.col("ranking_score").desc(), F.col("member_id").asc()])


def mentor_board(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame, *,
                 min_confidence: float = 0.6, recency_days: int | None = None, terms_text: str = "",
                 as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard's mentor table: whole-day score, repeated skills, substring terms."""
    mentors = P.filter_persona_confidence(P.current_profiles(roster, history), MENTOR, min_confidence)
    mentors = P.filter_recent_instant(mentors, recency_days, as_of)
    mentors = P.with_skill_texts(mentors, links, catalog).where(
        P.has_all_substrings("skills_text", P.substring_terms(terms_text)))
    scored = P.score_whole_days(mentors, as_of).select(
        "member_id", "member_name", "confidence_score", "ranking_score",
        F.date_format("last_active_date", "yyyy-MM-dd").alias("last_active_date"), "skills_text")
    return global_rank(scored, [F.col("ranking_score").desc(), F.col("member_id").asc()])


def top_by_persona(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame, *,
                   persona: str = "Expert Contributor", limit: int = 10) -> DataFrame:
    """Top ``limit`` current members of a persona by confidence; negative means all."""
    chosen = P.current_profiles(roster, history).where(F.col("persona_type") == F.lit(persona))
    order = [F.col("confidence_score").desc(), F.col("member_id").asc()]
    if limit == 0:
        chosen = chosen.limit(0)
    if limit >= 0:
        ranked = top_k(chosen, order, limit)
    else:
        ranked = global_rank(chosen, order)
    return P.with_skill_sets(ranked, links, catalog).select("rank", *P.PROFILE_FIELDS, "skills")


def _matched_skills(links: DataFrame, catalog: DataFrame, terms) -> DataFrame:
    matches = P.member_skills_matching(links, catalog, terms)
    return (matches.groupBy("member_id")
            .agg(F.sort_array(F.collect_set("skill_name")).alias("skills")))


def skills_match_all(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame,
                     skills=("python", "sql")) -> DataFrame:
    """Members holding every listed skill (relational division), by confidence."""
    terms = P.normalized_terms(skills)
    holders = _matched_skills(links, catalog, terms).where(F.size("skills") == F.lit(len(terms)))
    found = (P.current_profiles(roster, history).join(holders, "member_id")
             .select("member_id", "member_name", "bio_or_comment", "last_active_date",
                     "persona_type", "confidence_score", "skills"))
    return global_rank(found, [F.col("confidence_score").desc(), F.col("member_id").asc()])


def skills_match_any(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame,
                     skills=("python", "options", "r")) -> DataFrame:
    """Members holding any listed skill, by number of matches then confidence."""
    holders = _matched_skills(links, catalog, P.normalized_terms(skills))
    found = (P.current_profiles(roster, history).join(holders, "member_id")
             .select("member_id", "member_name", "bio_or_comment", "last_active_date",
                     "persona_type", "confidence_score", "skills",
                     F.size("skills").cast("long").alias("matching_skills")))
    return global_rank(found, [F.col("matching_skills").desc(), F.col("confidence_score").desc(),
                               F.col("member_id").asc()])


def low_confidence(roster: DataFrame, history: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Current members strictly below the threshold, lowest first."""
    low = (P.current_profiles(roster, history)
           .where(F.col("confidence_score") < F.lit(float(threshold)))
           .select("member_id", "member_name", "bio_or_comment", "persona_type",
                   "confidence_score", "reasoning"))
    return global_rank(low, [F.col("confidence_score").asc(), F.col("member_id").asc()])


def review_queue(roster: DataFrame, history: DataFrame) -> DataFrame:
    """The review list: current members with confidence below 0.5."""
    return low_confidence(roster, history, 0.5).select(
        "rank", "member_id", "member_name", "persona_type", "confidence_score", "reasoning")
