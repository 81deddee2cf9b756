"""Member-store queries: current profiles, skill lists, filters and scores.

Shapes shared by the search and report queries. Per-member aggregates are
computed before joining (one row per member), so each join is one-to-one on
``member_id`` and the hash partitioning produced by the aggregate is reused
by the join instead of shuffling again. The skill catalog is a small fixed
dimension; Catalyst broadcasts it under ``autoBroadcastJoinThreshold`` from
its file statistics and falls back to a sort-merge join beyond that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.scoring import days_since, ranking_score, whole_days_since
from rosterlens.functions.text import ascii_lower, like_pattern
from rosterlens.functions.timeutil import DEFAULT_AS_OF, epoch_seconds, utc_date

PROFILE_FIELDS = ("member_id", "member_name", "bio_or_comment", "last_active_date",
                  "persona_type", "confidence_score", "reasoning")
PERSONA_LABELS = ("Mentor Material", "Needs Guidance", "Passive", "Active Learner",
                  "Expert Contributor")


def current_personas(history: DataFrame) -> DataFrame:
    """One row per member: the current-flagged row with the largest persona_id."""
    row = F.struct("persona_id", "persona_type", "confidence_score", "reasoning", "created_at")
    return (history.where(F.col("is_current"))
            .groupBy("member_id").agg(F.max_by(row, "persona_id").alias("p"))
            .select("member_id", "p.*"))


def current_profiles(roster: DataFrame, history: DataFrame) -> DataFrame:
    """Stored members paired with their current persona; never-enriched members drop out."""
    members = roster.select("member_id", "member_name", "bio_or_comment", "last_active_date")
    return (members.join(current_personas(history), "member_id")
            .select(*PROFILE_FIELDS))


def linked_skill_names(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Link rows that resolve to a catalog name (any version)."""
    return links.select("member_id", "skill_id", "enrichment_version").join(
        catalog.select("skill_id", "skill_name"), "skill_id")


def member_skill_sets(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct skill names per member, sorted by code point (members with links only)."""
    return (linked_skill_names(links, catalog).groupBy("member_id")
            .agg(F.sort_array(F.collect_set("skill_name")).alias("skills")))


def skills_distinct_list(roster: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every member with their distinct skill names ([] when none) and the count."""
    sets = member_skill_sets(links, catalog)
    skills = F.coalesce(F.col("skills"), F.array().cast("array<string>"))
    return (roster.select("member_id").join(sets, "member_id", "left")
            .select("member_id", skills.alias("skills"), F.size(skills).cast("int").alias("skill_count")))


def member_skill_texts(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per member, one entry per link row (repeats kept), sorted and joined with ', '.

    Repeats are counted per (member, skill) first, so only one row per
    distinct skill of a member crosses the second shuffle.
    """
    per_skill = (linked_skill_names(links, catalog)
                 .groupBy("member_id", "skill_name").agg(F.count(F.lit(1)).alias("n")))
    entries = F.sort_array(F.collect_list(F.struct("skill_name", "n")))
    expanded = F.flatten(F.transform(entries, lambda e: F.array_repeat(e["skill_name"], e["n"].cast("int"))))
    return (per_skill.groupBy("member_id")
            .agg(F.array_join(expanded, ", ").alias("skills_text"),
                 F.sum("n").cast("int").alias("link_count")))


def skills_joined_text(roster: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    texts = member_skill_texts(links, catalog)
    return (roster.select("member_id").join(texts, "member_id", "left")
            .select("member_id", F.coalesce("skills_text", F.lit("")).alias("skills_text"),
                    F.coalesce("link_count", F.lit(0)).cast("int").alias("link_count")))


def member_skills_outer(roster: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roster members with each link's skill name; members without links get one NULL row."""
    members = roster.select("member_id")
    named = (links.select("member_id", "skill_id", "enrichment_version")
             .join(catalog.select("skill_id", "skill_name"), "skill_id", "left"))
    return (members.join(named, "member_id", "left")
            .select("member_id", "skill_id", "enrichment_version", "skill_name"))


def normalized_terms(terms) -> list[str]:
    """Lower-cased, untrimmed, de-duplicated search terms in first-seen order."""
    seen: list[str] = []
    for term in terms or []:
        low = term.lower()
        if low not in seen:
            seen.append(low)
    return seen


def member_skills_matching(links: DataFrame, catalog: DataFrame, terms) -> DataFrame:
    """Link rows whose catalog name equals one of the lower-cased terms."""
    wanted = normalized_terms(terms)
    matched = catalog.where(F.col("skill_name").isin(wanted)) if wanted else catalog.limit(0)
    return (links.select("member_id", "skill_id", "enrichment_version")
            .join(matched.select("skill_id", "skill_name"), "skill_id")
            .select("member_id", "skill_id", "enrichment_version", "skill_name"))


# ---------------------------------------------------------------- filters

def filter_persona_confidence(profiles: DataFrame, persona: str, min_confidence: float) -> DataFrame:
    return profiles.where((F.col("persona_type") == F.lit(persona))
                          & (F.col("confidence_score") >= F.lit(float(min_confidence))))


def filter_location(profiles: DataFrame, location: str | None) -> DataFrame:
    """Bio or name contains the text, folding ASCII case only; % and _ are wildcards."""
    if not location:
        return profiles
    folded = location.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    pattern = like_pattern(folded)
    return profiles.where(ascii_lower(F.col("bio_or_comment")).like(pattern)
                          | ascii_lower(F.col("member_name")).like(pattern))


def filter_recent_date(profiles: DataFrame, days: int | None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active on or after the calendar day ``days`` before as_of; 0 or None means no filter."""
    if not days:
        return profiles
    cutoff = F.date_sub(F.lit(utc_date(as_of)), int(days))
    return profiles.where(F.col("last_active_date") >= cutoff)


def filter_recent_instant(profiles: DataFrame, days: int | None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Midnight UTC of the active date at or after as_of minus ``days`` x 24 h (0 applies)."""
    if days is None:
        return profiles
    cutoff = epoch_seconds(as_of) - int(days) * 86400.0
    midnight = F.unix_date(F.col("last_active_date")).cast("double") * F.lit(86400.0)
    return profiles.where(midnight >= F.lit(cutoff))


def substring_terms(terms_text: str | None) -> list[str]:
    """Comma-separated terms, trimmed, lower-cased, empties dropped."""
    return [t.strip().lower() for t in (terms_text or "").split(",") if t.strip()]


def has_all_substrings(text_col: str, terms) -> F.Column:
    if not terms:
        return F.lit(True)
    low = F.lower(F.col(text_col))
    cond = F.lit(True)
    for term in terms:
        cond = cond & low.contains(F.lit(term))
    return cond


def with_skill_sets(profiles: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    sets = member_skill_sets(links, catalog)
    return (profiles.join(sets, "member_id", "left")
            .withColumn("skills", F.coalesce("skills", F.array().cast("array<string>"))))


def with_required_skills(profiles: DataFrame, links: DataFrame, catalog: DataFrame, required) -> DataFrame:
    """Profiles that have every required skill, ignoring case, with all their skills.

    Who has them is settled first, from the links of these skills alone; only the links of
    those members are then gathered.
    """
    terms = sorted({term.lower() for term in required or []})
    if not terms:
        return with_skill_sets(profiles, links, catalog)
    wanted = linked_skill_names(links, catalog.where(F.lower("skill_name").isin(terms)))
    holders = (wanted.groupBy("member_id").agg(F.count_distinct(F.lower("skill_name")).alias("n"))
               .where(F.col("n") == len(terms)).select("member_id"))
    return with_skill_sets(profiles.join(holders, "member_id", "left_semi"), links.join(holders, "member_id", "left_semi"), catalog)


def with_skill_texts(profiles: DataFrame, links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profiles with their skills as one text; only the links of these profiles are gathered."""
    texts = member_skill_texts(links.join(profiles.select("member_id"), "member_id", "left_semi"), catalog)
    return (profiles.join(texts, "member_id", "left")
            .withColumn("skills_text", F.coalesce("skills_text", F.lit("")))
            .withColumn("link_count", F.coalesce("link_count", F.lit(0)).cast("int")))


def filter_skills_exact(profiles: DataFrame, links: DataFrame, catalog: DataFrame, required) -> DataFrame:
    return with_required_skills(profiles, links, catalog, required)


def filter_skills_substring(profiles: DataFrame, links: DataFrame, catalog: DataFrame, terms_text) -> DataFrame:
    terms = substring_terms(terms_text)
    return with_skill_texts(profiles, links, catalog).where(has_all_substrings("skills_text", terms))


# ---------------------------------------------------------------- scores

def days_since_active(roster: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return roster.select("member_id", days_since(F.col("last_active_date"), as_of).alias("days_since_active"))


def score_fractional(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Adds days_since_active and ranking_score (needs last_active_date, confidence_score, skills)."""
    days = days_since(F.col("last_active_date"), as_of)
    return (df.withColumn("days_since_active", days)
            .withColumn("ranking_score", ranking_score(F.col("confidence_score"), F.col("days_since_active"),
                                                       F.size("skills"))))


def score_whole_days(df: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Adds days (floored) and ranking_score over the repeat-counting link_count."""
    return (df.withColumn("days", whole_days_since(F.col("last_active_date"), as_of))
            .withColumn("ranking_score", ranking_score(F.col("confidence_score"), F.col("days"),
                                                       F.col("link_count"))))


def json_records(df: DataFrame, key: str = "member_id") -> DataFrame:
    """Each row as one JSON object with every column, NULLs written as null."""
    return df.select(key, F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))
