"""What each member's profile said at any time, from all lines that ever landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.text import strip_ws
from rosterlens.operators.ranking import lag_in_order
from rosterlens.session import materialize

# Below the ids of all landed lines; stored members are numbered upwards from here.
STORED_LINES = -(1 << 62)


def versions(accepted: DataFrame, landed: DataFrame, roster: DataFrame) -> DataFrame:
    """All values a name ever had: line, member_name, landed_at, bio_or_comment, last_active_date.

    A stored member counts as a line that comes before all others and landed when the member was
    last updated. ``landed`` has row_id and loaded_at.
    """
    lines = accepted.join(landed, "row_id").select(
        F.col("row_id").alias("line"), "member_name", F.col("loaded_at").alias("landed_at"), "bio_or_comment", "last_active_date")
    stored = roster.select((F.col("member_id") + STORED_LINES).alias("line"), "member_name", F.col("updated_at").alias("landed_at"),
                           strip_ws(F.col("bio_or_comment")).alias("bio_or_comment"), "last_active_date")
    return lines.unionByName(stored)


def _leading_lines(lines: DataFrame) -> DataFrame:
    """Lines larger than all that had landed for their name before, one at most per name and instant.

    The largest line of each day is found first. A name then needs one row per day to know what
    came before a day, and the rows of one day to know the rest, however many lines it has.
    """
    landings = (lines.groupBy("member_name", "landed_at").agg(F.max("line").alias("line"))
                .withColumn("day", F.to_date("landed_at")))
    earlier = Window.orderBy("day").partitionBy("member_name").rowsBetween(Window.unboundedPreceding, -1)
    days = (landings.groupBy("member_name", "day").agg(F.max("line").alias("top"))
            .select("member_name", "day", F.max("top").over(earlier).alias("before")))
    same_day = Window.partitionBy("member_name", "day").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    return (landings.withColumn("today", F.max("line").over(same_day)).join(days, ["member_name", "day"])
            .where("line > coalesce(greatest(before, today), line - 1)").select("line"))


def profile_periods(lines: DataFrame) -> DataFrame:
    """Unbroken periods in which a name's bio and active date stay the same.

    ``lines`` are those of ``versions``. At any instant the landed line with the largest number holds,
    so a line that lands late never replaces a larger one. Columns: member_name, valid_from, valid_to
    (NULL for the last period), bio_or_comment, last_active_date.
    """
    said = F.sha2(F.to_json(F.struct("bio_or_comment", "last_active_date")), 256)
    lines = materialize(lines.withColumn("said", said), "profile-lines")
    # Bios stay out of the sorts; they are joined to the periods that are left.
    narrow = lines.select("line", "member_name", "landed_at", "said")
    leading = narrow.join(_leading_lines(narrow), "line", "left_semi")
    changes = (lag_in_order(leading, "member_name", ["landed_at"], ["said"]).where("not _has_prev or said <> prev_said")
               .select("line", "member_name", "landed_at", (-F.unix_micros("landed_at")).alias("backwards")))
    periods = lag_in_order(changes, "member_name", ["backwards"], ["landed_at"])
    return (lines.select("line", "bio_or_comment", "last_active_date").join(periods, "line")
            .select("member_name", F.col("landed_at").alias("valid_from"), F.col("prev_landed_at").alias("valid_to"),
                    "bio_or_comment", "last_active_date"))
