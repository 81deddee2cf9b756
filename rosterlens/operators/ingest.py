"""Validation and cleaning of landed profile lines.

A line is rejected when its name is missing, else when its bio is missing; a
bad or absent date never rejects. Accepted lines get a canonical name, a
trimmed bio, a parsed date and the raw date text. All steps are narrow
projections over the landed rows; nothing here shuffles except the reports
that group on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import date_shape, parse_active_date, raw_date_text
from rosterlens.functions.text import clean_name, null_if_missing, strip_ws

PROFILE_COLUMNS = ("member_name", "bio_or_comment", "last_active_date")
MISSING_NAME = "Missing member name"
MISSING_BIO = "Missing bio/comment"


def rejection_reason(name: Column, bio: Column) -> Column:
    """Why a line is rejected, or NULL when it is valid."""
    return (F.when(null_if_missing(name).isNull(), F.lit(MISSING_NAME))
            .when(null_if_missing(bio).isNull(), F.lit(MISSING_BIO)))


def validate_split(lines: DataFrame) -> DataFrame:
    """Label every line with its rejection reason (NULL when valid)."""
    error = rejection_reason(F.col("member_name"), F.col("bio_or_comment"))
    return lines.select("row_id", error.isNull().alias("is_valid"), error.alias("error"))


def normalize_names(lines: DataFrame) -> DataFrame:
    """Canonical name for every line whose raw name is present."""
    raw = null_if_missing(F.col("member_name"))
    return (lines.where(raw.isNotNull())
            .select("row_id", F.col("member_name").alias("raw_name"),
                    clean_name(F.col("member_name")).alias("clean_name")))


def normalize_dates(lines: DataFrame) -> DataFrame:
    """Parsed activity date and raw date text for every line."""
    return lines.select("row_id",
                        raw_date_text(F.col("last_active_date")).alias("raw_date"),
                        parse_active_date(F.col("last_active_date")).alias("last_active_date"))


def accepted_profiles(lines: DataFrame) -> DataFrame:
    """Clean profile record for each valid line (one row per line)."""
    valid = rejection_reason(F.col("member_name"), F.col("bio_or_comment")).isNull()
    return lines.where(valid).select(
        "row_id",
        clean_name(F.col("member_name")).alias("member_name"),
        strip_ws(F.col("bio_or_comment")).alias("bio_or_comment"),
        parse_active_date(F.col("last_active_date")).alias("last_active_date"),
        raw_date_text(F.col("last_active_date")).alias("raw_date"),
    )


def clean_profiles(lines: DataFrame, ingested_at) -> DataFrame:
    """Accepted profiles stamped with the ingestion time and status."""
    return accepted_profiles(lines).select(
        "*", F.lit(ingested_at).cast("timestamp").alias("ingestion_timestamp"),
        F.lit("normalized").alias("processing_status"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their ordinal, reason and raw values (NULL for missing)."""
    error = rejection_reason(F.col("member_name"), F.col("bio_or_comment"))
    raw = F.create_map(*[x for c in PROFILE_COLUMNS
                         for x in (F.lit(c), null_if_missing(F.col(c)))])
    return lines.where(error.isNotNull()).select(
        F.col("row_id").alias("row_index"), error.alias("error"), raw.alias("raw_data"))


def ingest_counts(lines: DataFrame) -> DataFrame:
    """One-row report: loaded, accepted and rejected lines and date problems."""
    error = rejection_reason(F.col("member_name"), F.col("bio_or_comment"))
    accepted = error.isNull()
    date_missing = null_if_missing(F.col("last_active_date")).isNull()
    date_bad = parse_active_date(F.col("last_active_date")).isNull()
    return lines.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("rejected"),
        F.count_if(error == F.lit(MISSING_NAME)).alias("rejected_missing_name"),
        F.count_if(error == F.lit(MISSING_BIO)).alias("rejected_missing_bio"),
        F.count_if(accepted & ~date_missing & date_bad).alias("unparsed_dates"),
        F.count_if(accepted & date_missing).alias("missing_dates"),
    )


def date_shape_profile(lines: DataFrame) -> DataFrame:
    """Lines per accepted date shape, plus missing and unparsed, with date ranges."""
    shaped = lines.select(date_shape(F.col("last_active_date")).alias("shape"),
                          parse_active_date(F.col("last_active_date")).alias("d"))
    return shaped.groupBy("shape").agg(F.count(F.lit(1)).alias("lines"),
                                       F.min("d").alias("min_date"), F.max("d").alias("max_date"))


def duplicate_name_groups(lines: DataFrame) -> DataFrame:
    """Clean names carried by two or more accepted lines, with raw spelling counts."""
    valid = rejection_reason(F.col("member_name"), F.col("bio_or_comment")).isNull()
    named = lines.where(valid).select("row_id", "member_name",
                                      clean_name(F.col("member_name")).alias("clean_name"))
    return (named.groupBy("clean_name")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("member_name").alias("spellings"),
                 F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id"))
            .where(F.col("line_count") >= 2))


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines with an identical raw triple (NULL equal to NULL)."""
    key = F.struct(*[F.col(c) for c in PROFILE_COLUMNS]).alias("raw")
    return (lines.groupBy(key)
            .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("files"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") >= 2)
            .drop("raw"))
