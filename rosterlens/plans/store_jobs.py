"""Run-level jobs that merge one enrichment run into the store.

Each takes (spark, tables_dir, **parameters) and returns the new table as a
DataFrame; ``write_run`` writes every new table of a run, restartably.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.timeutil import DEFAULT_NOW, instant
from rosterlens.operators import enrichment as E
from rosterlens.operators import history as H
from rosterlens.operators import ingest as I
from rosterlens.operators import prompts as PR
from rosterlens.operators import reports as R
from rosterlens.operators.profiles import current_profiles, json_records
from rosterlens.session import materialize, scratch_path
from rosterlens.sources.store import STORE_SCHEMAS, conform, read_store_table, write_store_table
from rosterlens.sources.tables import Tables

DEFAULT_RUN = 21


class RunInputs:
    """The shared intermediate results of merging one run, built lazily once.

    Without a ``run_id``, all runs of ``settled`` are merged at once, with the rows that
    merging them one after another gives.
    """

    def __init__(self, spark, tables_dir, run_id=DEFAULT_RUN, now=DEFAULT_NOW, store_paths=None,
                 run_lines_only=False, accepted=None, settled=None):
        self.t = Tables(spark, tables_dir)
        self.store = {name: spark.read.parquet(path) for name, path in (store_paths or {}).items()}
        self.run_id = None if run_id is None else int(run_id)
        self.now = instant(now)
        # Settled once per run and written to the shared checkpoint folder:
        # later steps read these results instead of decoding the replies again.
        if self.run_id is None:
            self.settled = settled
        elif settled is None:
            run_replies = self.t.model_replies.where(F.col("run_id") == F.lit(self.run_id))
            self.settled = materialize(E.settle(run_replies), f"settled-run-{self.run_id}")
        else:
            self.settled = settled.where(F.col("run_id") == F.lit(self.run_id))
        if accepted is None:
            accepted = I.accepted_profiles(self.t.profile_rows)
        self.line_order = {}
        if run_lines_only:
            runs = self.settled.groupBy("row_id").agg(F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
            accepted = accepted.join(runs, "row_id")
            self.line_order = {"first": F.struct("first_run", "row_id"), "last": F.struct("last_run", "row_id")}
        self.accepted = accepted
        self._members = None
        self._catalog = None
        self._results = None

    @property
    def members(self) -> DataFrame:
        if self._members is None:
            self._members = H.upsert_members(self.table("member_roster"), self.accepted, self.now, **self.line_order)
        return self._members

    @property
    def results(self) -> DataFrame:
        if self._results is None:
            members = self._members or H.member_ids(self.table("member_roster"), self.accepted)
            results = materialize(H.run_results_by_member(self.settled, self.accepted, members), f"results-run-{self.run_id}")
            self._results = H.in_run_order(results) if self.run_id is None else results
        return self._results

    @property
    def catalog(self) -> DataFrame:
        if self._catalog is None:
            skills = E.normalize_skills(self.settled)
            self._catalog = H.skill_dimension(self.table("skill_catalog"), skills, self.now)
        return self._catalog

    def table(self, name: str) -> DataFrame:
        """A store table: from the given paths when set, else from the tables folder."""
        return self.store[name] if name in self.store else getattr(self.t, name)

    def personas(self) -> DataFrame:
        return H.persona_history_append(self.table("persona_history"), self.results, self.run_id, self.now)

    def links(self) -> DataFrame:
        return H.member_skill_bridge(self.table("member_skill_links"), self.results, self.catalog,
                                     self.run_id, self.now)

    def log(self) -> DataFrame:
        return H.processing_log_append(self.table("processing_log"), self.results, self.now)

    def ledger_updates(self) -> DataFrame:
        return H.run_ledger_update(self.settled, self.table("run_ledger"))

    def ledger(self) -> DataFrame:
        return H.closed_ledger(self.table("run_ledger"), self.ledger_updates(), self.now)


def upsert_members(spark, tables_dir, now=DEFAULT_NOW):
    """Members after merging the accepted lines by clean name (last line wins, ids kept)."""
    t = Tables(spark, tables_dir)
    merged = H.upsert_members(t.member_roster, I.accepted_profiles(t.profile_rows), instant(now))
    return materialize(merged, "member_roster")


def skill_dimension(spark, tables_dir, now=DEFAULT_NOW):
    """The skill catalog with new clean skill names added in order of first appearance."""
    t = Tables(spark, tables_dir)
    skills = E.normalize_skills(E.settle(t.model_replies))
    return materialize(H.skill_dimension(t.skill_catalog, skills, instant(now)), "skill_catalog")


def persona_history_append(spark, tables_dir, run_id=DEFAULT_RUN, now=DEFAULT_NOW):
    """Persona history after appending one run (type-2: the latest row is current)."""
    return materialize(RunInputs(spark, tables_dir, run_id, now).personas(), "persona_history")


def member_skill_bridge(spark, tables_dir, run_id=DEFAULT_RUN, now=DEFAULT_NOW):
    """Link table after recording one run's skills per member and version.

    New skills have the ids that ``skill_dimension`` gives them over all runs.
    """
    run = RunInputs(spark, tables_dir, run_id, now)
    run._catalog = skill_dimension(spark, tables_dir, now)
    return materialize(run.links(), "member_skill_links")


def processing_log_append(spark, tables_dir, run_id=DEFAULT_RUN, now=DEFAULT_NOW):
    """Write the log with the run's audit rows appended; returns the new rows (keyed by line and stage)."""
    run = RunInputs(spark, tables_dir, run_id, now)
    materialize(run.log(), "processing_log")
    return H.processing_log_rows(run.results).drop("_stage")


def run_ledger_update(spark, tables_dir, now=DEFAULT_NOW):
    """Write the ledger with each replayed run closed; returns the runs' counts and notes."""
    t = Tables(spark, tables_dir)
    updates = materialize(H.run_ledger_update(E.settle(t.model_replies), t.run_ledger), "run-counts")
    materialize(H.closed_ledger(t.run_ledger, updates, instant(now)), "run_ledger")
    return updates


def enrich_batch(spark, tables_dir, run_id=DEFAULT_RUN):
    """Clean name and the five result fields for each line enriched in the run."""
    run = RunInputs(spark, tables_dir, run_id)
    return (run.settled.join(run.accepted.select("row_id", "member_name"), "row_id")
            .select("row_id", "member_name", "skills", "persona", "confidence_score", "reasoning",
                    "raw_response"))


def render_prompts(spark, tables_dir, prompt_version="v1.0"):
    """The system and user chat messages for each valid line from a prompt version."""
    t = Tables(spark, tables_dir)
    return PR.render_prompts(I.accepted_profiles(t.profile_rows), t.prompt_versions, prompt_version)


def run_summary(spark, tables_dir, run_id=DEFAULT_RUN, now=DEFAULT_NOW):
    """End-of-run report: run counts, then persona, top-skill and low-confidence figures."""
    run = RunInputs(spark, tables_dir, run_id, now)
    counts = run.ledger_updates().where(F.col("run_id") == F.lit(run.run_id))
    nullv = F.lit(None).cast("double")
    run_rows = counts.select(F.explode(F.array(
        F.struct(F.lit("processed").alias("label"), (F.col("records_processed") + F.col("failed")).alias("count")),
        F.struct(F.lit("enriched").alias("label"), F.col("records_processed").alias("count")),
        F.struct(F.lit("failed").alias("label"), F.col("failed").alias("count")))).alias("r")).select(
        F.lit("run").alias("section"), "r.label", F.col("r.count").cast("long").alias("count"), nullv.alias("value"))
    personas = run.personas()
    persona_rows = R.persona_summary(personas).select(
        F.lit("persona").alias("section"), F.col("persona_type").alias("label"),
        F.col("member_count").alias("count"), F.col("avg_confidence").alias("value"))
    skill_rows = R.top_skills(run.links(), run.catalog).select(
        F.lit("skill").alias("section"), F.col("skill_name").alias("label"),
        F.col("link_count").alias("count"), nullv.alias("value"))
    low_rows = R.low_confidence_count(personas).select(
        F.lit("low_confidence").alias("section"), F.lit("below_0.5").alias("label"),
        F.col("low_confidence_count").alias("count"), nullv.alias("value"))
    return run_rows.unionByName(persona_rows).unionByName(skill_rows).unionByName(low_rows)


def write_run(spark, tables_dir, out_dir, run_id=DEFAULT_RUN, now=DEFAULT_NOW, store_paths=None,
              run_lines_only=False, accepted=None, settled=None) -> dict[str, str]:
    """Write the run's new store tables under ``out_dir``, in a folder of the run's own, restartably.

    Tables are written one by one as complete Parquet datasets; a table whose
    folder already holds a finished write (Spark's _SUCCESS marker) is not
    written again, so a restarted run resumes after the last finished table.
    The ledger goes last, so a run is only closed once its data is in place.
    A run with no settled results writes nothing and returns the current tables.
    """
    run = RunInputs(spark, tables_dir, run_id, now, store_paths, run_lines_only, accepted, settled)
    if not run.settled.take(1):
        # Nothing was enriched in this run: no store writes, the current tables stay.
        return dict(store_paths) if store_paths else {
            name: os.path.join(tables_dir, f"{name}.parquet") for name in STORE_SCHEMAS}
    return _write_tables(spark, run, os.path.join(out_dir, f"run-{run_id}"))


def _write_tables(spark, run: RunInputs, folder: str) -> dict[str, str]:
    """Write the six tables of ``run`` that ``folder`` doesn't hold yet, the ledger last."""
    plan = (("member_roster", lambda: run.members), ("skill_catalog", lambda: run.catalog),
            ("persona_history", run.personas), ("member_skill_links", run.links),
            ("processing_log", run.log), ("run_ledger", run.ledger))
    written = {}
    for name, build in plan:
        path = os.path.join(folder, f"{name}.parquet")
        if not _finished(spark, path):
            conform(build(), name).write.mode("overwrite").parquet(path)
        written[name] = path
        # Later steps read the written table: it pins the new ids and cuts lineage.
        if name == "member_roster":
            run._members = spark.read.parquet(path)
        elif name == "skill_catalog":
            run._catalog = spark.read.parquet(path)
    return written


def _finished(spark, path: str) -> bool:
    """Whether a complete write of ``path`` exists (its _SUCCESS marker is there)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath))
    except Exception:  # no JVM gateway (Spark Connect): write the table again
        return False


def json_export(spark, tables_dir, out_path=None):
    """Current profiles as JSON records, also written as JSON files (under the checkpoint folder by default)."""
    t = Tables(spark, tables_dir)
    profiles = current_profiles(t.member_roster, t.persona_history)
    profiles.write.mode("overwrite").option("ignoreNullFields", "false").json(out_path or scratch_path(spark, "profiles-json"))
    return json_records(profiles)


def store_roundtrip(spark, tables_dir, store_dir=None):
    """Write the six store tables, read them back by schema, and compare as multisets."""
    store_dir = store_dir or scratch_path(spark, "store")
    t = Tables(spark, tables_dir)
    parts = []
    for name in STORE_SCHEMAS:
        original = conform(getattr(t, name), name)
        write_store_table(original, store_dir, name)
        back = read_store_table(spark, store_dir, name)
        diff = back.exceptAll(original).unionByName(original.exceptAll(back))
        stats = back.agg(F.count(F.lit(1)).alias("row_count")).select(
            "row_count", (diff.select(F.count(F.lit(1))).scalar() == 0).alias("equal"))
        parts.append(stats.select(F.lit(name).alias("table_name"), "row_count", "equal"))
    return reduce(DataFrame.unionByName, parts)


def _table_counts(spark, paths: dict) -> DataFrame:
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n, p in paths.items()]
    return reduce(DataFrame.unionByName, parts)


def merge_batch_into_store(spark, tables_dir, run_id=DEFAULT_RUN, now=DEFAULT_NOW, out_dir=None):
    """Merge one run into the store (restartable) and report the new tables' row counts."""
    out_dir = out_dir or scratch_path(spark, "store")
    return _table_counts(spark, write_run(spark, tables_dir, out_dir, run_id, now))


def load_enrich_store_run(spark, tables_dir, run_id=DEFAULT_RUN, now=DEFAULT_NOW, out_dir=None):
    """Whole run: ingest, upsert, enrich (replayed backend), store, then summarise from the written store."""
    out_dir = out_dir or scratch_path(spark, "store")
    paths = write_run(spark, tables_dir, out_dir, run_id, now)
    return summarise_run({name: spark.read.parquet(path) for name, path in paths.items()}, run_id)


def summarise_run(store: dict[str, DataFrame], run_id: int) -> DataFrame:
    """run_summary's sections computed from the store tables after the run."""
    ledger = store["run_ledger"].where(F.col("run_id") == F.lit(int(run_id)))
    counts = ledger.select(
        F.regexp_extract("notes", r"Enriched: (\d+)", 1).cast("long").alias("enriched"),
        F.regexp_extract("notes", r"Failed: (\d+)", 1).cast("long").alias("failed"))
    nullv = F.lit(None).cast("double")
    run_rows = counts.select(F.explode(F.array(
        F.struct(F.lit("processed").alias("label"), (F.col("enriched") + F.col("failed")).alias("count")),
        F.struct(F.lit("enriched").alias("label"), F.col("enriched").alias("count")),
        F.struct(F.lit("failed").alias("label"), F.col("failed").alias("count")))).alias("r")).select(
        F.lit("run").alias("section"), "r.label", "r.count", nullv.alias("value"))
    personas, links, catalog = (store[name] for name in ("persona_history", "member_skill_links", "skill_catalog"))
    persona_rows = R.persona_summary(personas).select(
        F.lit("persona").alias("section"), F.col("persona_type").alias("label"),
        F.col("member_count").alias("count"), F.col("avg_confidence").alias("value"))
    skill_rows = R.top_skills(links, catalog).select(
        F.lit("skill").alias("section"), F.col("skill_name").alias("label"),
        F.col("link_count").alias("count"), nullv.alias("value"))
    low_rows = R.low_confidence_count(personas).select(
        F.lit("low_confidence").alias("section"), F.lit("below_0.5").alias("label"),
        F.col("low_confidence_count").alias("count"), nullv.alias("value"))
    return run_rows.unionByName(persona_rows).unionByName(skill_rows).unionByName(low_rows)


def rebuild_store_from_runs(spark, tables_dir, now=DEFAULT_NOW, out_dir=None):
    """Replay every recorded run, in run order, over the stored snapshot.

    Each run upserts the lines it enriched, then merges its personas, skills,
    links, audit rows and ledger row. The runs are merged together, ordered by
    run and line, so the store is read and written once however many there are.
    The tables go to a folder named after the last run. Returns their row counts.
    """
    base = out_dir or scratch_path(spark, "rebuild")
    t = Tables(spark, tables_dir)
    # No table keeps the raw answers.
    settled = materialize(E.settle(t.model_replies.where("run_id is not null")).drop("raw_text", "raw_response"), "settled")
    last = settled.agg(F.max("run_id")).first()[0]
    if last is None:
        return _table_counts(spark, {name: os.path.join(tables_dir, f"{name}.parquet") for name in STORE_SCHEMAS})
    accepted = materialize(I.accepted_profiles(t.profile_rows), "accepted")
    runs = RunInputs(spark, tables_dir, None, now, run_lines_only=True, accepted=accepted, settled=settled)
    return _table_counts(spark, _write_tables(spark, runs, os.path.join(base, f"run-{last}")))
