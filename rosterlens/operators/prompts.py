"""Chat messages for the enrichment model, built from a configured prompt version.

The template holds one ``{bio}`` placeholder, and ``{{`` / ``}}`` stand for
literal braces. The chosen prompt version's texts are scalar subqueries
(computed once, handed to every task as values), and the template is split
and unescaped with column expressions, so the bio is inserted verbatim (its
own braces and quotes are never interpreted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = "{bio}"


def _unescape_braces(part: Column) -> Column:
    return F.replace(F.replace(part, F.lit("{{"), F.lit("{")), F.lit("}}"), F.lit("}"))


def render_prompts(accepted: DataFrame, prompt_versions: DataFrame, prompt_version: str = "v1.0",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Two messages (system, user) per accepted line for the chosen prompt version, beside the columns to ``keep``."""
    chosen = prompt_versions.where(F.col("prompt_version") == F.lit(prompt_version))
    system = chosen.select(F.max("system_context")).scalar()
    parts = chosen.select(F.max(F.split(F.col("enrichment_prompt"), r"\{bio\}", 2))).scalar()
    user = F.concat(_unescape_braces(F.get(parts, 0)), F.col("bio_or_comment"),
                    F.coalesce(_unescape_braces(F.get(parts, 1)), F.lit("")))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), system.alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")))
    return accepted.where(system.isNotNull()).select("row_id", *keep, messages.alias("messages"))
