"""Jobs that keep the store and its runs in order: each takes (spark, tables_dir, **parameters).

Every job writes its tables to ``out_dir``, by default a new folder under the
checkpoint folder, and never changes the tables it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.timeutil import DEFAULT_AS_OF, DEFAULT_NOW, instant, utc_date
from rosterlens.operators import assignment, attempts, profile_history, spellings, upkeep
from rosterlens.operators import enrichment as E
from rosterlens.operators import history as H
from rosterlens.operators import ingest as I
from rosterlens.operators import profiles as P
from rosterlens.operators.audit import IntegrityError
from rosterlens.operators.prompts import render_prompts
from rosterlens.session import materialize, scratch_path
from rosterlens.sources.snapshots import newest_snapshot, publish, read_snapshot_table, write_layer
from rosterlens.sources.store import STORE_SCHEMAS
from rosterlens.sources.tables import Tables

ROLLED_BACK = "rolled_back"


def write_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Write each table to its own folder under ``out_dir`` and read it back."""
    written = {}
    for name, rows in tables.items():
        path = os.path.join(out_dir, f"{name}.parquet")
        rows.write.mode("overwrite").parquet(path)
        written[name] = rows.sparkSession.read.parquet(path)
    return written


def publish_store_snapshot(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Publish the store without the rows of unfinished runs, for ``snapshots.open_store`` to find.

    Returns per table its rows in the snapshot and how many were withheld.
    """
    store_dir, tables = store_dir or scratch_path(spark, "store"), Tables(spark, tables_dir)
    completed = tables.run_ledger.where("status = 'completed'").select("run_id").distinct()
    finished = upkeep.take_out_runs(tables.persona_history, tables.member_skill_links, completed, keep=True)
    before = newest_snapshot(spark, store_dir)
    folder = f"snapshot-{before.version + 1 if before else 1}"
    layers = {name: [write_layer(finished.get(name, getattr(tables, name)), store_dir, folder, name)] for name in STORE_SCHEMAS}
    snapshot = publish(spark, store_dir, layers, completed.agg(F.max("run_id")).first()[0])
    counts = [(name, snapshot.run_id, read_snapshot_table(spark, snapshot, name).count(), getattr(tables, name).count())
              for name in STORE_SCHEMAS]
    return spark.createDataFrame([(name, run_id, kept, stored - kept) for name, run_id, kept, stored in counts],
                                 "table_name string, run_id long, row_count long, withheld long")


def resume_stopped_enrichment(spark: SparkSession, tables_dir: str, stopped_at="2026-07-30 06:00:00",
                              out_dir: str | None = None) -> DataFrame:
    """Settled results of an enrichment job that stopped at ``stopped_at`` and was started again.

    Recorded attempts stand in for the model. Both legs of the job append to one log of attempts; the
    second asks only what the log leaves open. The log and the settled results are written. Returns
    each line's result and how many of its calls were made before and after the stop.
    """
    out_dir = out_dir or scratch_path(spark, "resumed")
    replies, stop = Tables(spark, tables_dir).model_replies, F.lit(instant(stopped_at)).cast("timestamp")
    log = os.path.join(out_dir, "attempts.parquet")
    calls = materialize(attempts.calls_made(replies), "calls")
    calls.where(F.col("received_at") <= stop).write.mode("append").parquet(log)
    stored = attempts.read_attempt_log(spark, log, calls.schema)
    calls.join(stored.select("reply_id"), "reply_id", "left_anti").select(*calls.columns).write.mode("append").parquet(log)
    made = attempts.read_attempt_log(spark, log, calls.schema)
    counts = made.groupBy("run_id", "row_id").agg(F.count_if(F.col("received_at") <= stop).cast("int").alias("calls_before"),
                                                  F.count_if(F.col("received_at") > stop).cast("int").alias("calls_after"))
    settled = write_tables({"settled": E.settle(made)}, out_dir)["settled"]
    usable = F.col("outcome") != "invalid"
    return counts.join(settled, ["run_id", "row_id"]).select(
        "run_id", "row_id", "calls_before", "calls_after", "outcome",
        *[F.when(usable, F.col(name)).alias(name) for name in ("skills", "persona", "confidence_score")])


def live_enrichment_budget(spark: SparkSession, tables_dir: str, delay: float = 1.0, concurrency: int = 8) -> DataFrame:
    """Per run the calls, retries and wall time that a live model would have taken for the recorded work."""
    return attempts.enrichment_budget(Tables(spark, tables_dir).model_replies, delay, concurrency)


def open_run_for_waiting_lines(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, model_name: str | None = None,
                               prompt_version: str = "v1.0", out_dir: str | None = None) -> DataFrame:
    """Claim a new run for the accepted lines that no run has sent to the model yet, with their prompts.

    The ledger is written with one more row in progress. Where no line waits or the prompt version
    is unknown, there are no rows and no run is opened.
    """
    tables = Tables(spark, tables_dir)
    replies, ledger = tables.model_replies, tables.run_ledger
    waiting = I.accepted_profiles(tables.profile_rows).join(replies.select("row_id"), "row_id", "left_anti")
    last = ledger.select("run_id").union(replies.select("run_id")).agg(F.max("run_id")).first()[0]
    run_id = (last or 0) + 1
    claimed = materialize(render_prompts(waiting, tables.prompt_versions, prompt_version, keep=("member_name",))
                          .select(F.lit(run_id).cast("long").alias("run_id"), "row_id", "member_name", "messages"), "waiting-lines")
    if not claimed.isEmpty():
        ledger = H.opened_ledger(ledger, run_id, instant(now), model_name, prompt_version)
    write_tables({"run_ledger": ledger}, out_dir or scratch_path(spark, "ledger"))
    return claimed


def skill_alias_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One catalog id for all spellings of a skill, and the skill links that merging them would move.

    The moved links are written with their old and new skill id.
    """
    tables = Tables(spark, tables_dir)
    canonical = materialize(spellings.canonical_skills(tables.skill_aliases, tables.skill_catalog), "spellings")
    moved = spellings.moved_links(tables.member_skill_links, tables.skill_catalog, canonical)
    written = write_tables({"moved_links": moved}, out_dir or scratch_path(spark, "skill-merge"))
    return spellings.merge_report(canonical, written["moved_links"])


def mentor_assignment(spark: SparkSession, tables_dir: str, capacity: int = 5, min_confidence: float = 0.6) -> DataFrame:
    """One mentor with a skill in common for each member who needs guidance, as far as mentors have room."""
    tables = Tables(spark, tables_dir)
    current = P.current_profiles(tables.member_roster, tables.persona_history).select("member_id", "persona_type", "confidence_score")
    people = materialize(current.join(P.member_skill_sets(tables.member_skill_links, tables.skill_catalog), "member_id", "left"),
                         "members-with-skills")
    mentees = people.where("persona_type = 'Needs Guidance'").select("member_id", "skills")
    mentors = (people.where((F.col("persona_type") == "Mentor Material") & (F.col("confidence_score") >= min_confidence))
               .select("member_id", "skills"))
    assigned = assignment.assign_mentors(mentees, mentors, capacity)
    theirs = mentors.select(F.col("member_id").alias("mentor_id"), F.col("skills").alias("offered"))
    return (mentees.withColumnRenamed("member_id", "mentee_id").join(assigned, "mentee_id", "left").join(theirs, "mentor_id", "left")
            .select("mentee_id", "mentor_id",
                    F.coalesce(F.size(F.array_intersect("skills", "offered")), F.lit(0)).cast("long").alias("shared")))


def erase_inactive_members(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, days: int = 1825,
                           out_dir: str | None = None) -> DataFrame:
    """Erase members not seen for ``days`` before ``as_of`` from every table that holds their data.

    The six tables are written without them and checked. Returns the rows before and those erased.
    """
    tables = {name: getattr(Tables(spark, tables_dir), name) for name in
              ("member_roster", "persona_history", "member_skill_links", "processing_log", "profile_rows", "model_replies")}
    due = materialize(upkeep.names_due(tables["member_roster"], tables["profile_rows"],
                                       F.date_sub(F.lit(utc_date(as_of)), days)), "names-due")
    kept = write_tables(upkeep.erase_names(tables, due), out_dir or scratch_path(spark, "erased"))
    counts = {name: (rows.count(), kept[name].count()) for name, rows in tables.items()}
    left = [name for name, rows in upkeep.erase_names(kept, due).items() if rows.count() != counts[name][1]]
    if left:
        raise IntegrityError(f"rows of erased members are left in: {', '.join(left)}")
    return spark.createDataFrame([(name, before, before - after) for name, (before, after) in counts.items()],
                                 "table_name string, rows_before long, rows_erased long")


def repair_persona_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The persona history with one current row per member, and without rows of unknown members.

    Written beside it: the skill links that are kept, and the rows of both tables set aside, with the reason.
    """
    tables = Tables(spark, tables_dir)
    repaired = upkeep.repair_history(tables.member_roster, tables.persona_history, tables.member_skill_links, tables.skill_catalog)
    return write_tables(repaired, out_dir or scratch_path(spark, "repaired"))["persona_history"]


def roll_back_run(spark: SparkSession, tables_dir: str, run_id: int = 20, out_dir: str | None = None) -> DataFrame:
    """The persona history without one run, each member's previous persona current again.

    Written beside it: the remaining skill links, the removed rows of both tables, and the ledger, in
    which the run's status says that it was rolled back.
    """
    tables = Tables(spark, tables_dir)
    run = spark.range(run_id, run_id + 1).select(F.col("id").alias("run_id"))
    remaining = upkeep.take_out_runs(tables.persona_history, tables.member_skill_links, run, keep=False)
    status = F.when(F.col("run_id") == run_id, F.lit(ROLLED_BACK)).otherwise(F.col("status"))
    remaining["run_ledger"] = tables.run_ledger.withColumn("status", status)
    return write_tables(remaining, out_dir or scratch_path(spark, "rolled-back"))["persona_history"]


def member_profile_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each member's profile said at any time, one row per period, written as a table.

    The store keeps only the last bio and active date; the landed lines have the earlier ones.
    """
    tables = Tables(spark, tables_dir)
    lines = profile_history.versions(I.accepted_profiles(tables.profile_rows), tables.profile_rows.select("row_id", "loaded_at"),
                                     tables.member_roster)
    periods = profile_history.profile_periods(lines)
    return write_tables({"profile_history": periods}, out_dir or scratch_path(spark, "profile-history"))["profile_history"]
