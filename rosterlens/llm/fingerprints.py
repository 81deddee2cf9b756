"""Document fingerprints from closed syncmers.

A run of five words is an anchor when its smallest inner pair of words, by hash,
stands at one of its two ends. That depends on the run alone, so an edit
changes only the anchors that overlap it. Consecutive anchors are at most three
words apart, so all of them together cover every word. A fingerprint keeps each
anchor with its place; two documents are as alike as their anchors match in
hash and, roughly, in place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.expressions import let
from rosterlens.sources.tables import read_table

RUN_WORDS, INNER_WORDS = 5, 2
PLACE_BITS = 32
# Matching anchors stand in the same section. A text has four to eight, of 2^8 words at least.
SECTIONS_BITS, SECTION_BITS = 3, 8
# Ranges of ids, each handled by one task, for every shuffle partition.
RANGES_PER_PARTITION = 4


def anchors(text: Column) -> Column:
    """All anchors of a text in order, each as one long: 32 bits of hash, then the place of its first word.

    The first and the last run of a text are always anchors. A text of fewer than five words has
    one anchor, the hash of all its words; null, empty and blank texts have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\r\\f]"), lambda word: word != "")
    return let(F.transform(words, lambda word: F.xxhash64(word)), _of_words)


def _of_words(words: Column) -> Column:
    pairs = F.transform(words, lambda word, at: F.xxhash64(word, F.get(words, at + 1)))
    return (F.when(F.size(words) >= RUN_WORDS, let(pairs, lambda pairs: _syncmers(words, pairs)))
            .when(F.size(words) > 0, F.array(F.shiftleft(F.xxhash64(words), PLACE_BITS)))
            .otherwise(F.array().cast("array<long>")))


def _syncmers(words: Column, pairs: Column) -> Column:
    last_pair, last_run = RUN_WORDS - INNER_WORDS, F.size(words) - RUN_WORDS

    def anchor(pair: Column, at: Column) -> Column:
        inner = F.least(*[F.get(pairs, at + k) for k in range(1, last_pair)])
        chosen = (F.least(pair, F.get(pairs, at + last_pair)) <= inner) | (at == 0) | (at == last_run)
        # Two pairs and the last word cover the run.
        run = F.xxhash64(pair, F.get(pairs, at + INNER_WORDS), F.get(words, at + RUN_WORDS - 1))
        return F.when((at <= last_run) & chosen, F.shiftleft(run, PLACE_BITS) + at)

    return F.filter(F.transform(pairs, anchor), lambda mark: mark.isNotNull())


def fingerprint(marks: Column) -> Column:
    """The anchors of a text as hex numbers, in order. Equal texts have equal fingerprints."""
    return F.array_join(F.transform(marks, lambda mark: F.hex(mark)), " ")


def likeness(left: Column, right: Column) -> Column:
    """Share of the anchors of both texts that the other has too, 0 to 1; equal ones have 1.

    Anchors match when their hashes are equal and they stand in the same section, so text that
    was moved far away doesn't count. Repeats within a section count once.
    """
    def last_place(marks: Column) -> Column:
        return F.coalesce(F.get(marks, F.size(marks) - 1), F.lit(0)).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))

    def placed(marks: Column, bits: Column) -> Column:
        return F.transform(marks, lambda mark: F.call_function("shiftright", mark, bits))

    def share(one: Column, other: Column) -> Column:
        common = F.size(F.array_intersect(one, other))
        return 2 * common / (common + F.size(F.array_union(one, other)))

    digits = F.length(F.bin(F.greatest(last_place(left), last_place(right))))
    unequal = let(F.greatest(digits - SECTIONS_BITS, F.lit(SECTION_BITS)), lambda bits: let(
        placed(left, bits), lambda one: let(placed(right, bits), lambda other: share(one, other))))
    return F.when(left == right, F.lit(1.0)).otherwise(unequal)


def with_next_row(rows: DataFrame, order: str, columns: list[str], computed: dict[str, Column] | None = None) -> DataFrame:
    """Add next_<column> from the row that follows by the long column ``order``; the first row follows the last.

    ``computed`` names further columns, which are added once the rows are where their
    neighbours are: they may be large, since they are never moved, and costly, since they are
    computed once for a row and its neighbour.

    Ids are cut into ranges of about equal counts. The first row of each range
    also visits the range before it, so each task has the neighbours it needs.
    Ids are expected to be unique; rows without one come first.
    """
    parts = RANGES_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)]
    cuts = rows.agg(F.percentile_approx(order, shares, 20 * parts)).first()[0] or []
    cuts = F.lit(np.array(sorted(set(cuts)), dtype=np.int64))
    rows = rows.withColumn("_range", F.size(F.filter(cuts, lambda cut: cut < F.col(order))))
    firsts = rows.groupBy("_range").agg(F.min(order).alias("_first")).orderBy("_range").toPandas()
    hosts = rows.sparkSession.createDataFrame(
        [(int(first), int(host)) for first, host in zip(firsts["_first"], np.roll(firsts["_range"], 1))],
        "_first long, _host int")
    seats = F.array_compact(F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
        F.when(F.col("_host").isNotNull(), F.struct(F.col("_host").alias("range"), F.lit(True).alias("guest")))))
    seated = (rows.join(F.broadcast(hosts), F.col(order) == F.col("_first"), "left")
              .select(*rows.drop("_range").columns, F.explode(seats).alias("_seat"))
              .select("*", F.col("_seat.range").alias("_range"), F.col("_seat.guest").alias("_guest")).drop("_seat")
              .repartition("_range").withColumns(computed or {}))
    following = Window.partitionBy("_range").orderBy("_guest", order)
    return (seated.select("*", *[F.lead(name).over(following).alias(f"next_{name}") for name in [*columns, *(computed or {})]])
            .where("not _guest").drop("_range", "_guest"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and measure how it holds up against an edit and against another document.

    The edit replaces the last quarter of a text by the beginning of the next
    document's text, in order of doc_id.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next_row(docs.withColumn("n_chars", F.char_length("text")), "doc_id", ["text"], {"marks": anchors(F.col("text"))})
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.withColumn("edited", edited).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "marks", "next_marks", anchors(F.col("edited")).alias("edited_marks"))
    return docs.select("doc_id", "n_chars", "edited_sha256",
                       fingerprint(F.col("marks")).alias("fingerprint"), fingerprint(F.col("edited_marks")).alias("edited_fingerprint"),
                       likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                       likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
