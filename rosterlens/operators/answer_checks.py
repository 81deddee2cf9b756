"""Paying for fewer model answers, and checking those that were given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.operators.enrichment import normalize_skills
from rosterlens.operators.matching import as_whole_word, tokens
from rosterlens.operators.spellings import linked_groups, spelling
from rosterlens.session import materialize


def share_answers(accepted: DataFrame, settled: DataFrame) -> DataFrame:
    """Ask the model once for each distinct bio of a run and share the answer.

    Lines of one run with equal bios are asked by row_id until one has a usable answer. All of
    them get that result, or the last line's if none is usable. ``settled`` says what each line
    gets when it is asked. Columns: run_id, row_id, asked, source_row_id, outcome, skills,
    persona, confidence_score; the last three are NULL for an invalid answer.
    """
    lines = (settled.select("run_id", "row_id", "outcome", "skills", "persona", "confidence_score")
             .join(accepted.select("row_id", F.sha2("bio_or_comment", 256).alias("bio")), "row_id"))
    lines = materialize(lines, "lines-with-bios")
    usable = F.when(F.col("outcome") == "ok", F.col("row_id"))
    sources = (lines.groupBy("run_id", "bio").agg(F.min(usable).alias("first_usable"), F.max("row_id").alias("last"))
               .select("run_id", "bio", F.coalesce("first_usable", "last").alias("source_row_id")))
    valid = F.col("outcome") != "invalid"
    answers = lines.select("run_id", F.col("row_id").alias("source_row_id"), "outcome",
                           *[F.when(valid, F.col(name)).alias(name) for name in ("skills", "persona", "confidence_score")])
    # Answers join the bios they stand for, one each, before the lines do.
    sources = sources.join(answers, ["run_id", "source_row_id"])
    return (lines.select("run_id", "row_id", "bio").join(sources, ["run_id", "bio"])
            .select("run_id", "row_id", (F.col("row_id") <= F.col("source_row_id")).alias("asked"), "source_row_id",
                    "outcome", "skills", "persona", "confidence_score"))


def saved_calls(shared: DataFrame) -> DataFrame:
    """Per run its lines and how many of them were not asked."""
    return shared.groupBy("run_id").agg(F.count("*").alias("lines"), F.count_if(~F.col("asked")).alias("not_asked"))


def beginnings(text: Column) -> Column:
    """How a spelling in ``text`` can begin: each distinct token alone (second is empty) and with the next one."""
    words = tokens(text)
    following = F.slice(words, F.lit(2), F.size(words))
    return F.array_distinct(F.flatten(F.zip_with(words, following, lambda token, second: F.array(
        F.struct(token.alias("token"), F.lit("").alias("second")),
        F.struct(token.alias("token"), F.coalesce(second, F.lit("")).alias("second"))))))


def skills_without_evidence(accepted: DataFrame, settled: DataFrame, aliases: DataFrame) -> DataFrame:
    """Skills that the model gave a line though its bio has them in no known spelling.

    A spelling counts where no letter or digit stands right before or after it. ``aliases`` links
    two spellings a row, both ways and through any number of rows; blank ones link nothing. One row
    per run and line with such a skill: run_id, row_id, skill_count, unsupported (sorted).
    """
    pairs = aliases.select(spelling(F.col("spelling")).alias("a"), spelling(F.col("same_as")).alias("b")).where("a <> '' and b <> ''")
    groups = linked_groups(pairs.select(F.explode(F.array("a", "b")).alias("node")), pairs)
    given = normalize_skills(settled).join(accepted.select("row_id"), "row_id", "left_semi")
    given = materialize(given.join(groups.withColumnRenamed("node", "skill"), "skill", "left")
                        .select("run_id", "row_id", "skill", F.coalesce("label", "skill").alias("label")), "given-skills")
    words = tokens(F.col("node"))
    known = groups.union(given.select("skill", "label")).distinct().select(
        "node", "label", F.get(words, 0).alias("token"), F.coalesce(F.get(words, 1), F.lit("")).alias("second"))
    bios = (accepted.join(given.groupBy("row_id").agg(F.collect_set("label").alias("labels")), "row_id")
            .select("row_id", "labels", F.lower("bio_or_comment").alias("text")))
    # A spelling can only stand where its first two tokens do. Texts stay behind until that is known,
    # and a line meets only spellings of its own skills, however many others begin with the same word.
    near = (bios.select("row_id", "labels", F.explode(beginnings(F.col("text"))).alias("start"))
            .select("row_id", "labels", "start.token", "start.second")
            .join(known.select("token", "second").distinct(), ["token", "second"], "left_semi")
            .select("row_id", "token", "second", F.explode("labels").alias("label"))
            .join(known, ["label", "token", "second"]).select("row_id", "label", "node"))
    found = (near.join(bios.select("row_id", "text"), "row_id")
             .where(F.contains("text", F.col("node")) & F.regexp_like("text", as_whole_word(F.col("node"))))
             .select("row_id", "label").distinct().withColumn("found", F.lit(True)))
    missing = F.when(F.col("found").isNull(), F.col("skill"))
    return (given.join(found, ["row_id", "label"], "left").groupBy("run_id", "row_id")
            .agg(F.count("*").alias("skill_count"), F.sort_array(F.collect_list(missing)).alias("unsupported"))
            .where(F.size("unsupported") > 0))
