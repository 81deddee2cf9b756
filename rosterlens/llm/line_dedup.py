"""Remove passages of lines that repeat across a corpus.

A text is cut into chunks of lines where the lines themselves say so: after a
line when the hash of it and the line before meets a condition, and around every
long line. Insertions elsewhere do not move these cuts. Where a chunk ends also
depends on the line before a passage, so passages of 50 words and more are found
without them: from each line on, and back from each line, the fewest lines with 50
words together form a run. The runs inside a passage are the same in every text
and cover it from its first line to its last. A chunk or run that occurs more than once is
kept where it occurs first and removed elsewhere, after its text has been compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.bitmap import key_bitmap, may_contain
from rosterlens.llm.expressions import let
from rosterlens.session import materialize
from rosterlens.sources.tables import read_table

# A line of so many words is a chunk of its own.
LONG_LINE_WORDS = 40
# Passages of so many words are found whatever stands around them; at most 63.
RUN_WORDS = 50
# One in so many pairs of lines ends a chunk.
CUT_ONE_IN = 3
BITMAP_WORDS = 1 << 17


def _lines(text: Column) -> Column:
    lines = F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(
        at.alias("at"), line.alias("line"), F.regexp_count(line, F.lit("\\S+")).alias("words")))
    return F.transform(lines, lambda line: line.withField("hash", F.xxhash64(line["line"]))
                       .withField("long", line["words"] >= LONG_LINE_WORDS))


def line_chunks(text: Column) -> Column:
    """The text's chunks as an array of (begin, end, body, passage); joined by line feeds the bodies give the text back.

    ``begin`` and ``end`` are places of lines; ``passage`` marks chunks of several lines and long lines. Null gives null.
    """
    return let(_lines(text), _chunks)


def line_passages(text: Column) -> Column:
    """Everything in a text that counts as a passage if it repeats, as an array of (begin, end, body)."""
    def short_chunks(lines: Column) -> Column:
        # Runs cover the chunks of more words.
        def words(chunk: Column) -> Column:
            inside = F.slice(lines, chunk["begin"] + 1, chunk["end"] - chunk["begin"] + 1)
            return F.aggregate(inside, F.lit(0), lambda total, line: total + line["words"])

        chunks = F.filter(_chunks(lines), lambda chunk: chunk["passage"] & (chunk["body"] != "") & (words(chunk) < RUN_WORDS))
        return F.transform(chunks, lambda chunk: chunk.dropFields("passage"))

    return let(_lines(text), lambda lines: F.concat(short_chunks(lines), _runs(lines)))


def _runs(lines: Column) -> Column:
    """The shortest runs of at least 50 words from each line on and back from each line; blank lines do not count."""
    def spans(ahead: Column, back: Column) -> Column:
        forward = F.transform(ahead, lambda count, at: F.struct(at.alias("begin"), count.alias("count")))
        backward = F.transform(back, lambda count, at: F.struct((at - count + 1).alias("begin"), count.alias("count")))
        return F.concat(F.filter(forward, lambda span: span["count"].isNotNull()),
                        F.filter(backward, lambda span: F.get(ahead, span["begin"]) != span["count"]))

    def run(full: Column, span: Column) -> Column:
        body = F.transform(F.slice(full, span["begin"] + 1, span["count"]), lambda line: line["line"])
        return F.struct(F.get(full, span["begin"])["at"].alias("begin"),
                        F.get(full, span["begin"] + span["count"] - 1)["at"].alias("end"),
                        F.array_join(body, "\n").alias("body"))

    def of_full_lines(full: Column) -> Column:
        words = F.transform(full, lambda line: F.least(line["words"], F.lit(RUN_WORDS)))
        found = let(words, lambda words: let(_lines_needed(words), lambda ahead: spans(
            ahead, F.reverse(let(F.reverse(words), _lines_needed)))))
        return F.transform(found, lambda span: run(full, span))

    return let(F.filter(lines, lambda line: line["words"] > 0), of_full_lines)


def _lines_needed(words: Column) -> Column:
    """For each line, how many lines from there on have 50 words together; null where all that follow have fewer."""
    # One number holds both totals: words in units of 64, lines in what is left.
    enough = RUN_WORDS * 64

    def needed(_: Column, at: Column) -> Column:
        totals = F.aggregate(F.slice(words, at + 1, RUN_WORDS), F.lit(0), lambda totals, count: F.when(
            totals < enough, totals + count * 64 + 1).otherwise(totals))
        return F.when(totals >= enough, totals.bitwiseAND(F.lit(63)))

    return F.transform(words, needed)


def _chunks(lines: Column) -> Column:
    return let(_chunk_ends(lines), lambda ends: _cut(lines, ends))


def _chunk_ends(lines: Column) -> Column:
    """Places of the lines that end a chunk."""
    def ends_chunk(at: Column) -> Column:
        before, here, after = (F.get(lines, place) for place in (at - 1, at, at + 1))
        rolled = F.pmod(F.xxhash64(before["hash"], here["hash"]), F.lit(CUT_ONE_IN))
        return after.isNull() | here["long"] | after["long"] | (rolled == 0)

    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), ends_chunk)


def _cut(lines: Column, ends: Column) -> Column:
    def chunk(end: Column, place: Column) -> Column:
        begin = F.when(place == 0, F.lit(0)).otherwise(F.get(ends, place - 1) + 1)
        body = F.transform(F.slice(lines, begin + 1, end - begin + 1), lambda line: line["line"])
        return F.struct(begin.alias("begin"), end.alias("end"), F.array_join(body, "\n").alias("body"), ((end > begin) | F.get(lines, end)["long"]).alias("passage"))

    return F.transform(ends, chunk)


def _distinct_chars(text: Column) -> Column:
    """Length of a text with each of its lines counted once."""
    return F.char_length(F.array_join(F.array_distinct(F.split(text, "\n", -1)), ""))


def drop_repeated_passages(docs: DataFrame, copy_share: float | None = None) -> DataFrame:
    """Remove repeated runs of lines with 50 words or more, and repeated chunks; the first occurrence stays.

    Returns every row of ``docs`` (doc_id, text and any other columns) with its
    text cleaned and the column n_removed, the lines taken out. First is the
    smallest doc_id, then the earliest place. A text whose lines all go becomes
    empty; null stays null. With ``copy_share``, a document is left whole for
    document deduplication if all it repeats first stands in one other document
    and makes up at least that share of both together. Ids are expected to be unique;
    rows that share one lose the same places.
    """
    size = F.lit(0) if copy_share is None else _distinct_chars(F.col("text"))
    passages = (docs.where("text is not null").select("doc_id", "text", size.alias("size"))
                .select("doc_id", "size", F.explode(line_passages(F.col("text"))).alias("passage"))
                .select("doc_id", "size", "passage.*", F.xxhash64("passage.body").alias("key")))
    repeated = materialize(passages.groupBy("key").agg(F.count("*").alias("times")).where("times > 1"), "repeated-keys")
    seen = key_bitmap(repeated, "key", BITMAP_WORDS)
    likely = materialize(passages.where(may_contain(seen, F.col("key"), BITMAP_WORDS)), "repeated-passages")
    # Grouping by the body compares whole texts, so equal hashes alone remove nothing.
    first = (likely.groupBy("key", "body").agg(F.min(F.struct("doc_id", "begin", "end", "size")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").select("key", F.col("body").alias("first_body"), "first"))
    # Runs of equal lines overlap their own first occurrence, which stays whole.
    later = likely.join(first, "key").where((F.col("body") == F.col("first_body")) & (
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("begin") > F.col("first.end"))))
    gone = later.groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("begin", "end")))).alias("_gone"),
        F.min("first.doc_id").alias("_source"), F.max("first.doc_id").alias("_last_source"), F.max("first.size").alias("_source_size"))
    marked = docs.join(gone, "doc_id", "left")
    cleaned = let(F.split("text", "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone")), lambda at: F.get(lines, at)), "\n"))
    marked = marked.withColumn("_cleaned", F.when(F.col("_gone").isNotNull(), cleaned))
    if copy_share is not None:
        size = _distinct_chars(F.col("text"))
        common = size - _distinct_chars(F.col("_cleaned"))
        copy = ((F.col("_source") == F.col("_last_source")) & (F.col("_source") != F.col("doc_id"))
                & (common >= (size + F.col("_source_size") - common) * copy_share))
        marked = marked.withColumn("_cleaned", F.when(~copy, F.col("_cleaned")))
    return (marked.withColumn("text", F.coalesce("_cleaned", "text"))
            .withColumn("n_removed", F.when(F.col("_cleaned").isNotNull(), F.size("_gone")).otherwise(0))
            .select(*docs.columns, "n_removed"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages removed that occur in an earlier place of the corpus."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
