"""Assigning members who need guidance to mentors with room."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.operators.ranking import global_rank
from rosterlens.session import materialize


def number_by_skill(rows: DataFrame, round_no: int, *tie: str) -> DataFrame:
    """Number the rows of each skill 1, 2, ... in an order that is new each round.

    The numbers come from a sort over all skills, so a skill that nearly everybody
    has is numbered by many tasks.
    """
    shuffled = F.xxhash64(F.lit(round_no), *tie)
    placed = materialize(global_rank(rows, [F.col("skill"), shuffled, *map(F.col, tie)], "_place", rank_type="long"), "skill-order")
    first = placed.groupBy("skill").agg(F.min("_place").alias("_first"))
    return placed.join(first, "skill").withColumn("number", F.col("_place") - F.col("_first")).drop("_place", "_first")


def assign_mentors(mentees: DataFrame, mentors: DataFrame, capacity: int = 5) -> DataFrame:
    """One mentor with a skill in common per mentee, and at most ``capacity`` mentees per mentor.

    ``mentees`` and ``mentors`` have member_id and skills (an array). Returns mentee_id and mentor_id, with a
    row for every assigned mentee. The assignment is full: no mentee goes without while a
    mentor who shares a skill with them has room.

    It is made in rounds. Within each skill, waiting mentees and free seats are numbered and
    meet by number, so a skill held by nearly everybody costs one row per person and not one
    per pair. A mentee then asks one of the mentors met, who takes as many as there is room for. Each
    round assigns someone in every skill that still has both, and the last one finds none.
    """
    waiting = materialize(mentees.select(F.col("member_id").alias("mentee_id"), F.explode(F.array_distinct("skills")).alias("skill")),
                          "mentee-skills")
    offered = materialize(mentors.select(F.col("member_id").alias("mentor_id"), F.explode(F.array_distinct("skills")).alias("skill")),
                          "mentor-skills")
    assigned = materialize(waiting.select("mentee_id", F.col("mentee_id").alias("mentor_id")).limit(0), "assigned")
    round_no = 0
    while True:
        round_no += 1
        taken = assigned.groupBy("mentor_id").agg(F.count("*").alias("taken"))
        room = F.lit(capacity) - F.coalesce("taken", F.lit(0))
        free = offered.join(taken, "mentor_id", "left").select("mentor_id", "skill", room.cast("int").alias("room")).where("room > 0")
        seats = free.select("mentor_id", "skill", "room", F.explode(F.sequence(F.lit(1), F.col("room"))).alias("seat"))
        open_skills = free.select("skill").distinct()
        asking = waiting.join(assigned, "mentee_id", "left_anti").join(open_skills, "skill", "left_semi")
        met = (number_by_skill(asking, round_no, "mentee_id").join(number_by_skill(seats, round_no, "mentor_id", "seat"),
                                                                   ["skill", "number"])
               .groupBy("mentee_id").agg(F.min_by(F.struct("mentor_id", "room"), F.xxhash64("mentee_id", "mentor_id")).alias("choice"))
               .select("mentee_id", "choice.*"))
        # A mentor is met once per seat and skill at most, so these groups are small.
        turn = F.row_number().over(Window.partitionBy("mentor_id").orderBy("mentee_id"))
        accepted = materialize(met.withColumn("_turn", turn).where("_turn <= room").select("mentee_id", "mentor_id"), "accepted")
        if accepted.isEmpty():
            return assigned
        assigned = materialize(assigned.union(accepted), "assigned")
