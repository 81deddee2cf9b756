"""Jobs over landed profile lines: each takes (spark, tables_dir, **parameters)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.timeutil import instant
from rosterlens.operators import ingest as I
from rosterlens.operators.ranking import global_rank
from rosterlens.session import scratch_path
from rosterlens.sources.csv_profiles import REQUIRED_COLUMNS, read_profile_csv
from rosterlens.sources.csv_profiles import input_contract as contract_report
from rosterlens.sources.tables import Tables


def _lines(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).profile_rows


def ingest_landed_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted, cleaned profile lines.

    Accepted lines are written as Parquet and rejects as JSON (NULLs kept) to
    ``out_dir``, by default a new folder under the checkpoint folder, and the
    counts report is logged.
    """
    out_dir = out_dir or scratch_path(spark, "ingest")
    counts = write_ingest(_lines(spark, tables_dir), out_dir)
    logging.getLogger(__name__).info("ingest counts: %s", counts)
    return spark.read.parquet(os.path.join(out_dir, "accepted.parquet"))


def validate_split(spark, tables_dir):
    """Every landed line with its rejection reason, NULL when valid."""
    return I.validate_split(_lines(spark, tables_dir))


def normalize_names(spark, tables_dir):
    """Canonical name for every line with a name present."""
    return I.normalize_names(_lines(spark, tables_dir))


def normalize_dates(spark, tables_dir):
    """Parsed activity date and raw date text for every line."""
    return I.normalize_dates(_lines(spark, tables_dir))


def clean_profiles(spark, tables_dir, ingested_at="2027-01-01 00:00:00"):
    """Clean profile record per valid line, stamped with the ingestion time and status."""
    return I.clean_profiles(_lines(spark, tables_dir), instant(ingested_at))


def reject_sink(spark, tables_dir, out_path=None):
    """Rejected lines, also written as JSON records keeping NULLs (under the checkpoint folder by default)."""
    rejects = I.rejected_lines(_lines(spark, tables_dir))
    rejects.write.mode("overwrite").option("ignoreNullFields", "false").json(out_path or scratch_path(spark, "rejects"))
    return rejects


def ingest_counts(spark, tables_dir):
    """Loaded, accepted and rejected lines, by reason, with date problems."""
    return I.ingest_counts(_lines(spark, tables_dir))


def date_shape_profile(spark, tables_dir):
    """Lines per accepted date shape, missing or unparsed, with date ranges."""
    return I.date_shape_profile(_lines(spark, tables_dir))


def duplicate_name_groups(spark, tables_dir):
    """Clean names carried by several accepted lines, with their raw spellings."""
    return I.duplicate_name_groups(_lines(spark, tables_dir))


def redelivered_lines(spark, tables_dir):
    """Groups of lines delivered more than once with identical raw values."""
    return I.redelivered_lines(_lines(spark, tables_dir))


def input_contract(spark, tables_dir):
    """Pre-flight report over the landed profile columns."""
    return contract_report(_lines(spark, tables_dir).select(*REQUIRED_COLUMNS))


def ingest_profile_files(spark, csv_path: str, out_dir: str) -> dict:
    """Whole ingest job over landed CSV files: write accepted and rejected lines, report counts.

    ``row_id`` is assigned from (file path, line number), the order of arrival.
    Accepted profiles are written as Parquet and rejects as JSON with NULL
    values kept; the returned dict holds the counts report as a row.
    """
    lines = read_profile_csv(spark, csv_path)
    lines = global_rank(lines, [F.col("file_path").asc(), F.col("line_no").asc()], "row_id", rank_type="long")
    return write_ingest(lines, out_dir)


def write_ingest(lines, out_dir: str) -> dict:
    """Write accepted profiles (Parquet) and rejects (JSON keeping nulls); return the counts."""
    accepted = I.accepted_profiles(lines)
    rejects = I.rejected_lines(lines)
    accepted.write.mode("overwrite").parquet(os.path.join(out_dir, "accepted.parquet"))
    (rejects.write.mode("overwrite").option("ignoreNullFields", "false")
     .json(os.path.join(out_dir, "rejects.json")))
    return I.ingest_counts(lines).first().asDict()
