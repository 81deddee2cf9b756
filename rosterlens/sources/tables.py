"""Reading the stored and landed tables.

Each table is a Parquet dataset named after the table inside one folder. The
readers only name the folder and table; column pruning and predicate pushdown
into the scan are left to Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rosterlens.operators.parallel import spread_for_cpu

# Tables of the member store and its landing zone.
STORE_TABLES = ("member_roster", "persona_history", "skill_catalog",
                "member_skill_links", "processing_log", "run_ledger")
LANDING_TABLES = ("profile_rows", "model_replies", "prompt_versions")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one table from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(tables_dir, name))


# Tables whose rows feed per-row text work (cleaning, decoding, scanning).
CPU_HEAVY_TABLES = ("profile_rows", "model_replies")


class Tables:
    """Lazy accessors for every table in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.tables_dir, name)
        if name in CPU_HEAVY_TABLES:
            df = spread_for_cpu(df)
        return df
