"""One id for all spellings of a skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import strip_ws
from rosterlens.session import materialize


def spelling(text: Column) -> Column:
    """How spellings are compared: without outer white space, in lower case."""
    return F.lower(strip_ws(text))


def linked_groups(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Label every node (column node) with the least node reachable over ``pairs`` (a, b), itself included.

    Each round, a node takes the least label among its neighbours and then that label's own
    label, which halves long chains. Labels only get smaller, so the rounds end.
    """
    both = materialize(pairs.select("a", "b").union(pairs.select("b", "a")).where("a <> b").distinct(), "spelling-pairs")
    labels = materialize(nodes.select("node").distinct().withColumn("label", F.col("node")), "spelling-labels")
    while True:
        offers = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                  .agg(F.min("label").alias("offer")))
        nearer = labels.join(offers, "node", "left").select("node", F.col("label").alias("old"),
                                                            F.least("label", "offer").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        step = materialize(nearer.join(further, "near").select("node", "old", F.least("near", "far").alias("label")),
                           "spelling-labels")
        labels = step.select("node", "label")
        if step.where("label < old").isEmpty():
            return labels


def canonical_skills(aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every known spelling the smallest catalog id of its skill: spelling, skill_id (NULL if not in the catalog).

    ``aliases`` says of two spellings at a time that they are one skill; this holds both
    ways and through any number of rows. Blank spellings are left out and link nothing.
    """
    pairs = aliases.select(spelling(F.col("spelling")).alias("a"), spelling(F.col("same_as")).alias("b"))
    named = catalog.select("skill_id", spelling(F.col("skill_name")).alias("node"))
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(named.select("node")).where("node <> ''")
    groups = linked_groups(nodes, pairs.where("a <> '' and b <> ''"))
    ids = named.join(groups, "node").groupBy("label").agg(F.min("skill_id").alias("skill_id"))
    return groups.join(ids, "label", "left").select(F.col("node").alias("spelling"), "skill_id")


def moved_links(links: DataFrame, catalog: DataFrame, canonical: DataFrame) -> DataFrame:
    """The skill links that merging all spellings would move to another id.

    Adds spelling, new_skill_id, and is_held: whether the member already has a link to that
    id in the same version, so that the moved one would repeat it.
    """
    moves = (catalog.select("skill_id", spelling(F.col("skill_name")).alias("spelling"))
             .join(canonical.withColumnRenamed("skill_id", "new_skill_id"), "spelling").where("skill_id <> new_skill_id"))
    held = links.select("member_id", F.col("skill_id").alias("new_skill_id"), "enrichment_version").distinct()
    key = ["member_id", "new_skill_id", "enrichment_version"]
    return (links.join(moves, "skill_id").join(held.withColumn("_held", F.lit(True)), key, "left")
            .select(*links.columns, "spelling", "new_skill_id", F.col("_held").isNotNull().alias("is_held")))


def merge_report(canonical: DataFrame, moved: DataFrame) -> DataFrame:
    """Per spelling its skill id, how many links a merge moves, and how many of these their members already hold."""
    counts = moved.groupBy("spelling").agg(F.count("*").alias("moved_links"), F.count_if("is_held").alias("held_links"))
    return (canonical.join(counts, "spelling", "left")
            .select("spelling", "skill_id", F.coalesce("moved_links", F.lit(0)).alias("moved_links"),
                    F.coalesce("held_links", F.lit(0)).alias("held_links")))
