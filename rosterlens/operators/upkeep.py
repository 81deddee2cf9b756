"""Upkeep of the stored history: repair, rollback, unfinished runs and erasure.

Each function takes stored tables and returns new ones; what leaves a table is
returned beside what stays, so nothing gets lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import clean_name, null_if_missing
from rosterlens.operators.ingest import accepted_profiles

UNKNOWN_MEMBER, UNKNOWN_SKILL = "unknown member", "unknown skill"


def newest_is_current(history: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Make each member's row with the largest persona_id their only current one.

    With ``members`` (member_id), only theirs; all other rows keep their flags, NULL included.
    """
    newest = history.groupBy("member_id").agg(F.max("persona_id").alias("_newest"))
    if members is not None:
        newest = newest.join(members.select("member_id"), "member_id", "left_semi")
    flag = F.when(F.col("_newest").isNull(), F.col("is_current")).otherwise(F.col("persona_id") == F.col("_newest"))
    return history.join(newest, "member_id", "left").withColumn("is_current", flag).select(*history.columns)


def take_out_runs(history: DataFrame, links: DataFrame, runs: DataFrame, keep: bool) -> dict[str, DataFrame]:
    """Part persona rows and skill links by whether their run is among ``runs`` (run_id).

    ``keep`` says whether those of ``runs`` stay or go. A member who loses a persona row has the newest
    remaining one as their current persona. Returns persona_history, member_skill_links, and what was taken
    out as removed_personas and removed_links.
    """
    stays, goes = ("left_semi", "left_anti") if keep else ("left_anti", "left_semi")
    runs = runs.select(F.col("run_id").alias("enrichment_version"))
    removed = history.join(runs, "enrichment_version", goes).select(*history.columns)
    remaining = history.join(runs, "enrichment_version", stays).select(*history.columns)
    return {"persona_history": newest_is_current(remaining, removed),
            "member_skill_links": links.join(runs, "enrichment_version", stays).select(*links.columns),
            "removed_personas": removed,
            "removed_links": links.join(runs, "enrichment_version", goes).select(*links.columns)}


def repair_history(roster: DataFrame, history: DataFrame, links: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """One current persona per member, and rows that belong to nobody set aside with the reason.

    Persona rows of members who aren't in the roster are set aside, and skill links whose member or
    skill is unknown. Repairing a repaired history changes nothing.
    """
    members = roster.select("member_id").distinct()
    skills = catalog.select("skill_id").distinct()
    known = history.join(members, "member_id", "left_semi").select(*history.columns)
    checked = (links.join(members.withColumn("_member", F.lit(True)), "member_id", "left")
               .join(skills.withColumn("_skill", F.lit(True)), "skill_id", "left")
               .select(*links.columns, F.when(F.col("_member").isNull(), F.lit(UNKNOWN_MEMBER))
                       .when(F.col("_skill").isNull(), F.lit(UNKNOWN_SKILL)).alias("reason")))
    return {"persona_history": newest_is_current(known),
            "member_skill_links": checked.where("reason is null").drop("reason"),
            "set_aside_personas": history.join(members, "member_id", "left_anti")
            .select(*history.columns, F.lit(UNKNOWN_MEMBER).alias("reason")),
            "set_aside_links": checked.where("reason is not null")}


def names_due(roster: DataFrame, lines: DataFrame, before: Column) -> DataFrame:
    """Clean names whose latest known activity, in the roster or any accepted line, is earlier than ``before``.

    Names without any known date are not due.
    """
    dates = roster.select("member_name", "last_active_date").unionByName(
        accepted_profiles(lines).select("member_name", "last_active_date"))
    return (dates.groupBy("member_name").agg(F.max("last_active_date").alias("last_seen"))
            .where(F.col("last_seen") < before).select("member_name"))


def erase_names(tables: dict[str, DataFrame], names: DataFrame) -> dict[str, DataFrame]:
    """The tables without any row of the members called ``names`` (member_name).

    Personas and skill links go by member id, log rows by id or name, landed lines (rejected
    ones too) by their cleaned name, and model replies by their line.
    """
    ids = tables["member_roster"].join(names, "member_name", "left_semi").select("member_id").distinct()
    raw_name = F.col("member_name")
    line_name = F.when(null_if_missing(raw_name).isNotNull(), clean_name(raw_name))
    lines = tables["profile_rows"].withColumn("_name", line_name)
    due_line = F.col("_name") == F.col("_due")
    due = names.select(F.col("member_name").alias("_due"))
    erased_lines = lines.join(due, due_line, "left_semi").select("row_id")
    kept = {
        "member_roster": tables["member_roster"].join(names, "member_name", "left_anti"),
        "persona_history": tables["persona_history"].join(ids, "member_id", "left_anti"),
        "member_skill_links": tables["member_skill_links"].join(ids, "member_id", "left_anti"),
        "processing_log": tables["processing_log"].join(ids, "member_id", "left_anti").join(names, "member_name", "left_anti"),
        "profile_rows": lines.join(due, due_line, "left_anti"),
        "model_replies": tables["model_replies"].join(erased_lines, "row_id", "left_anti"),
    }
    return {name: rows.select(*tables[name].columns) for name, rows in kept.items()}
