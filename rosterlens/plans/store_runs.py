"""Whole enrichment runs into a published store, from the very first one on."""

from __future__ import annotations

import logging
import os
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.timeutil import DEFAULT_NOW, instant
from rosterlens.operators import enrichment as E
from rosterlens.operators import history as H
from rosterlens.operators import ingest as I
from rosterlens.operators import live as L
from rosterlens.operators import profiles as P
from rosterlens.operators.prompts import render_prompts
from rosterlens.session import materialize, scratch_path
from rosterlens.sources.snapshots import Snapshot, finished, newest_snapshot, publish, read_snapshot_table, write_layer
from rosterlens.sources.store import STORE_SCHEMAS
from rosterlens.sources.tables import Tables

LOG = logging.getLogger(__name__)


class Model(Protocol):
    """What a run asks for answers: a live model, or recorded attempts in its place."""

    name: str | None

    def is_reachable(self) -> bool: ...

    def enrich(self, prompts: DataFrame, run_id: int, attempts_path: str) -> DataFrame:
        """Settled results (as ``enrichment.settle``) of the lines it has answers for."""


class RecordedModel:
    """Answers each line with its attempts in the last recorded run that sent it."""

    name = None

    def __init__(self, replies: DataFrame):
        self.replies = replies

    def is_reachable(self) -> bool:
        return True

    def enrich(self, prompts: DataFrame, run_id: int, attempts_path: str) -> DataFrame:
        last = self.replies.groupBy("row_id").agg(F.max("run_id").alias("run_id"))
        asked = self.replies.join(last, ["row_id", "run_id"], "left_semi").join(prompts.select("row_id"), "row_id", "left_semi")
        return E.settle(asked.withColumn("run_id", F.lit(run_id).cast("long")))


class LiveModel:
    """A chat endpoint; ``backend_factory`` and ``options`` as in ``live.enrich_live``."""

    def __init__(self, backend_factory, name: str | None = None, **options):
        self.backend_factory, self.name, self.options = backend_factory, name, options

    def is_reachable(self) -> bool:
        """Whether the endpoint responds to a short greeting, whatever it says."""
        status, _, _ = self.backend_factory().complete([{"role": "user", "content": "Hello"}])
        return status is not None

    def enrich(self, prompts: DataFrame, run_id: int, attempts_path: str) -> DataFrame:
        return L.enrich_live(prompts, self.backend_factory, run_id, attempts_path, **self.options)


def create_store(spark: SparkSession, store_dir: str) -> Snapshot:
    """Publish six empty tables where no store exists yet; returns the newest snapshot."""
    return newest_snapshot(spark, store_dir) or publish(
        spark, store_dir, {name: [write_layer(spark.createDataFrame([], schema), store_dir, "empty", name)]
                           for name, schema in STORE_SCHEMAS.items()}, None)


def enrich_store(spark: SparkSession, store_dir: str, lines: DataFrame, prompt_versions: DataFrame, model: Model,
                 now=DEFAULT_NOW, prompt_version: str = "v1.0") -> int | None:
    """One run over landed ``lines`` into the store; returns its id, or None if the model can't be reached.

    The store is created if there is none. Members are loaded first and stay if the model
    can't be reached; no run is opened then. Otherwise the run is in the ledger as
    in_progress before the first question, and personas, skills, links and log come into view together
    with its closed ledger row. A run that was stopped is finished by the next
    call, with the lines that it had claimed, and without asking for stored answers again; ``lines``
    are then left for the call after it.
    """
    now, snapshot = instant(now), create_store(spark, store_dir)
    ledger = read_snapshot_table(spark, snapshot, "run_ledger")
    run_id = ledger.where("status = 'in_progress'").agg(F.max("run_id")).first()[0]
    if run_id is None or not finished(spark, os.path.join(store_dir, f"run-{run_id}", "lines.parquet")):
        snapshot = load_members(spark, snapshot, lines, now)
        if not model.is_reachable():
            LOG.warning("the model can't be reached; members are loaded and no run was opened")
            return None
        run_id = (ledger.agg(F.max("run_id")).first()[0] or 0) + 1
        folder = os.path.join(store_dir, f"run-{run_id}")
        I.accepted_profiles(lines).write.mode("overwrite").parquet(os.path.join(folder, "lines.parquet"))
        opened = H.opened_ledger(ledger, run_id, now, model.name, prompt_version)
        opened.write.mode("overwrite").parquet(os.path.join(folder, "opened", "run_ledger.parquet"))
        snapshot = publish(spark, store_dir, {"run_ledger": [f"run-{run_id}/opened/run_ledger.parquet"]}, snapshot.run_id)
    close_run(spark, snapshot, run_id, prompt_versions, model, now)
    return run_id


def load_members(spark: SparkSession, snapshot: Snapshot, lines: DataFrame, now) -> Snapshot:
    """Merge the accepted lines into the members and write the rejected ones with their reason."""
    folder = f"load-{snapshot.version + 1}"
    (I.rejected_lines(lines).write.mode("overwrite").option("ignoreNullFields", "false")
     .json(os.path.join(snapshot.store_dir, folder, "rejects.json")))
    changes = H.member_changes(read_snapshot_table(spark, snapshot, "member_roster"), I.accepted_profiles(lines), now)
    layer = write_layer(changes, snapshot.store_dir, folder, "member_roster")
    return publish(spark, snapshot.store_dir, {"member_roster": [*snapshot.tables["member_roster"], layer]}, snapshot.run_id)


def close_run(spark: SparkSession, snapshot: Snapshot, run_id: int, prompt_versions: DataFrame, model: Model, now) -> None:
    """Enrich the claimed lines of an opened run, write what it adds, and publish all of it with the closed ledger row."""
    store_dir, folder = snapshot.store_dir, f"run-{run_id}"
    stored = partial(read_snapshot_table, spark, snapshot)
    lines = spark.read.parquet(os.path.join(store_dir, folder, "lines.parquet"))
    ledger = stored("run_ledger")
    settled_path = os.path.join(store_dir, folder, "settled.parquet")
    if not finished(spark, settled_path):
        version = ledger.where(F.col("run_id") == run_id).first()["prompt_version"]
        answers = model.enrich(render_prompts(lines, prompt_versions, version), run_id,
                               os.path.join(store_dir, folder, "attempts.parquet"))
        answers.write.mode("overwrite").parquet(settled_path)
    settled = spark.read.parquet(settled_path)
    results = materialize(H.run_results_by_member(settled, lines, stored("member_roster")), "run-results")

    def layers(name: str, rows: DataFrame) -> list[str]:
        return [*snapshot.tables[name], write_layer(rows, store_dir, folder, name, resume=True)]

    known = stored("skill_catalog")
    added = H.skill_dimension(known, E.normalize_skills(settled), now).join(known.select("skill_id"), "skill_id", "left_anti")
    tables = {"skill_catalog": layers("skill_catalog", added)}
    catalog = read_snapshot_table(spark, snapshot._replace(tables=snapshot.tables | tables), "skill_catalog")
    tables |= {
        "persona_history": layers("persona_history", H.new_personas(stored("persona_history"), results, run_id, now)),
        "member_skill_links": layers("member_skill_links", H.new_skill_links(results, catalog, run_id, now)),
        "processing_log": layers("processing_log", H.new_log_rows(stored("processing_log"), results, now)),
        "run_ledger": [write_layer(H.closed_ledger(ledger, run_counts(settled, ledger, run_id), now), store_dir, folder,
                                   "run_ledger", resume=True)],
    }
    publish(spark, store_dir, tables, run_id)


def run_counts(settled: DataFrame, ledger: DataFrame, run_id: int) -> DataFrame:
    """The closing ledger row of a run; counts are 0 where no line was enriched."""
    row = ledger.where(F.col("run_id") == run_id).select("run_id", "model_name", "prompt_version")
    counts = settled.agg(F.count_if(F.col("outcome") != "invalid").alias("records_processed"),
                         F.count_if(F.col("outcome") == "invalid").alias("failed"), F.lit(run_id).cast("long").alias("run_id"))
    return row.join(counts, "run_id").select(
        "run_id", "model_name", "prompt_version", "records_processed", "failed", F.lit("completed").alias("status"),
        F.format_string("Enriched: %d, Failed: %d", "records_processed", "failed").alias("notes"))


def enriched_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Every member with the current persona, the number of persona rows and the distinct skill names, [] if none."""
    personas = tables["persona_history"].groupBy("member_id").agg(F.count("*").alias("persona_rows"))
    current = P.current_personas(tables["persona_history"]).select("member_id", "persona_type", "confidence_score")
    skills = P.member_skill_sets(tables["member_skill_links"], tables["skill_catalog"])
    return (tables["member_roster"].join(personas, "member_id", "left").join(current, "member_id", "left")
            .join(skills, "member_id", "left")
            .select("member_id", "member_name", "last_active_date", "persona_type", "confidence_score",
                    F.coalesce("persona_rows", F.lit(0)).alias("persona_rows"),
                    F.coalesce("skills", F.array().cast("array<string>")).alias("skills")))


def new_store_first_run(spark: SparkSession, tables_dir: str, store_dir: str | None = None, model: Model | None = None,
                        now=DEFAULT_NOW) -> DataFrame:
    """The whole first run, where no store exists yet: all landed lines through the model into six new tables.

    By default recorded attempts stand in for the model; lines without any are loaded but not
    enriched. The store goes to ``store_dir``, by default a new folder under the checkpoint folder,
    and the run's summary is logged. Returns the members with their personas and skills.
    """
    from rosterlens.plans.store_jobs import summarise_run

    tables, store_dir = Tables(spark, tables_dir), store_dir or scratch_path(spark, "store")
    run_id = enrich_store(spark, store_dir, tables.profile_rows, tables.prompt_versions,
                          model or RecordedModel(tables.model_replies), now)
    snapshot = newest_snapshot(spark, store_dir)
    store = {name: read_snapshot_table(spark, snapshot, name) for name in STORE_SCHEMAS}
    if run_id is not None:
        LOG.info("run %s: %s", run_id, [tuple(row) for row in summarise_run(store, run_id).collect()])
    return enriched_members(store)
