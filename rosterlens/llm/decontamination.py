"""Find documents that contain passages of a benchmark.

Benchmark items become windows of 13 words. A small bitmap of hashed window
samples discards almost every position of a document inside generated code; the
positions left are compared word for word with the benchmark's windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.bitmap import key_bitmap, may_contain
from rosterlens.llm.expressions import let
from rosterlens.session import materialize
from rosterlens.sources.tables import read_table

WINDOW_WORDS = 13
BITMAP_WORDS = 1 << 13
# Windows are broadcast up to this number; a larger benchmark is joined by shuffling.
BROADCAST_WINDOWS = 200_000
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """The words of a text: runs of digits, letters and non-ASCII characters, with A to Z in lower case."""
    def lowered(word: Column) -> Column:
        return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))

    words = F.filter(F.split(F.coalesce(text, F.lit("")), NO_WORD), lambda word: word != "")
    return F.transform(words, lowered)


def _sample(word_at, width: Column | int) -> Column:
    """Hash of a window's width and of its first, middle and last word."""
    width = F.lit(width) if isinstance(width, int) else width
    return F.xxhash64(width, word_at(F.lit(0)), word_at(F.floor(width / 2).cast("int")), word_at(width - 1))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(window, items, width, sample) for each distinct window; an item of fewer words is one window."""
    words = benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("words"))
    span = F.least(F.lit(width), F.size("words"))
    windows = (words.where(F.size("words") > 0).withColumn("width", span)
               .select("item_id", "words", "width", F.explode(F.sequence(F.lit(0), F.size("words") - span)).alias("at"))
               .select("item_id", "width", F.slice("words", F.col("at") + 1, F.col("width")).alias("words")))
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    return (windows.withColumn("hashes", hashes)
            .select("item_id", "width", F.array_join("words", " ").alias("window"),
                    _sample(lambda k: F.get("hashes", k), F.col("width")).alias("sample"))
            .groupBy("window", "width", "sample").agg(F.collect_set("item_id").alias("items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """One row per doc_id: n_words, n_hit (words inside a benchmark window), items (sorted ids) and contaminated.

    A document is contaminated when a twentieth of its words or more are hit.
    Null and empty texts have no words and are clean. Rows that share a doc_id
    are judged together; other columns are not read. Without a benchmark every
    document is clean.
    """
    windows = materialize(benchmark_windows(benchmark, width), "benchmark-windows")
    widths = sorted(row["width"] for row in windows.select("width").distinct().collect())
    bitmap = key_bitmap(windows, "sample", BITMAP_WORDS, literal=True)

    def candidates(words: Column, hashes: Column, span: int) -> Column:
        def possible(at: Column) -> Column:
            return may_contain(bitmap, _sample(lambda k: F.get(hashes, at + k), span), BITMAP_WORDS)

        starts = F.when(F.size(words) >= span, F.filter(F.sequence(F.lit(0), F.size(words) - span), possible))
        return F.coalesce(F.transform(starts, lambda at: F.struct(
            at.alias("at"), F.lit(span).alias("width"), F.array_join(F.slice(words, at + 1, span), " ").alias("window"))), none)

    def scan(words: Column) -> Column:
        hits = let(F.transform(words, lambda word: F.xxhash64(word)),
                   lambda hashes: F.concat(none, *[candidates(words, hashes, span) for span in widths]))
        return F.struct(F.size(words).cast("long").alias("n_words"), hits.alias("hits"))

    none = F.array().cast("array<struct<at:int,width:int,window:string>>")
    # One inline call yields all fields, so each text is cut into words once.
    scanned = docs.select("doc_id", F.explode(F.array(let(plain_words(F.col("text")), scan))).alias("scan"))
    found = scanned.select("doc_id", "scan.n_words", F.explode_outer("scan.hits").alias("hit"))
    known = windows.select("window", "items")
    if windows.count() <= BROADCAST_WINDOWS:
        known = F.broadcast(known)
    hits = (found.select("doc_id", "n_words", "hit.at", "hit.width", "hit.window").join(known, "window", "left")
            .withColumn("span", F.when(F.col("items").isNotNull(), F.struct("at", "width"))))
    covered = F.aggregate(
        F.sort_array("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["at"] + span["width"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), span["at"] + span["width"] - F.greatest(done["end"], span["at"])))
            .alias("words")),
        lambda done: done["words"])
    return (hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
                                       F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("doc_id", "n_words", covered.alias("n_hit"), F.sort_array("items").alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))))


def clean_of_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, as they are."""
    bad = find_contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its benchmark hits; the digest names the items it contains."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.sort_array(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")
