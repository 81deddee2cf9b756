"""From raw documents to training batches, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; its result
is written and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from rosterlens.session import materialize
from rosterlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labelled = toxicity.training_rows(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, labelled, "_score").where("_score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; n_chars follows the text.

    Documents that repeat one other almost wholly are left to the next stage, which
    keeps one of them. A document that consisted of repeated passages alone goes.
    """
    # The next stage links documents with 80 % of their runs of five words in common. Each differing
    # line also changes the runs at its edges, so lines have to agree by more than that.
    cleaned = line_dedup.drop_repeated_passages(docs, copy_share=0.95)
    return (cleaned.where("n_removed = 0 or text <> ''")
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    others = near_duplicates.near_duplicate_groups(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents free of benchmark passages."""
    return decontamination.clean_of_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The batch plan of the documents that are left."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the batch plan."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
