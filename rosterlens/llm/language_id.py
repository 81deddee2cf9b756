"""Language identification by which languages know a text's letter sequences.

Every language keeps the set of letter trigrams that are common in it. The sets
are Bloom filters of equal size, stored bit-sliced: one mask per position, one bit per
language. The masks at a trigram's positions, combined by AND, name all
languages that know it. Per language the hits are counted, corrected for the
filter's false positives, and the highest count decides.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.worker_state import kept
from rosterlens.sources.tables import read_table

POSITIONS = 1 << 18
PROBES = 3
# A language knows a trigram that makes up at least this share of its own...
LEAST_SHARE = 2e-5
# ... and is no more than so many times rarer there than in the language where it is most common.
RARER = 5.0
# Languages whose bits share one mask.
MASK_BITS = 63


def _letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, 0 for what is no letter."""
    table = np.zeros(0x110000, dtype=np.uint64)
    for code in range(0x110000):
        if unicodedata.category(char := chr(code))[0] == "L":
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def trigrams(text: str) -> np.ndarray:
    """Codes of all letter trigrams of a text, words bounded by one blank; empty without a letter."""
    codes = kept("letters", _letters)[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    if not codes.any():
        return np.zeros(0, dtype=np.uint64)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint64)
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    return grams[codes[1:-1] > 0]


def _probes(grams: np.ndarray) -> list[np.ndarray]:
    mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return [((mixed >> np.uint64(18 * k)) & np.uint64(POSITIONS - 1)).astype(np.int64) for k in range(PROBES)]


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, those with most text first, and the bit-sliced filter, from the columns text and lang.

    Rows without either are ignored. The filter has a row of masks for every 63 languages;
    only it reaches the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, times = np.unique(np.concatenate([trigrams(text) for text in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "times": times})

    counted = (labelled.select("lang", "text").where("lang is not null and text is not null")
               .mapInPandas(count, "lang string, gram long, times long")
               .groupBy("lang", "gram").agg(F.sum("times").alias("times")).persist())
    totals = counted.groupBy("lang").agg(F.sum("times").alias("total"))
    langs = [row["lang"] for row in totals.orderBy(F.desc("total"), "lang").collect()]
    sliced = np.zeros((-(-len(langs) // MASK_BITS), POSITIONS), dtype=np.int64)
    if not langs:
        return [], sliced
    share = F.col("times") / F.col("total")
    known = (counted.join(F.broadcast(totals), "lang").where(share >= LEAST_SHARE)
             .withColumn("share", share).withColumn("most", F.max("share").over(Window.partitionBy("gram")))
             .where(F.col("share") * RARER >= F.col("most")))
    number = F.array_position(F.array(*map(F.lit, langs)), F.col("lang")).cast("int") - 1
    bits = F.call_function("shiftleft", F.lit(1).cast("long"), number % MASK_BITS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in _probes(batch["gram"].to_numpy(np.int64).view(np.uint64)):
                yield pd.DataFrame({"row": batch["row"], "at": at, "mask": batch["mask"]})

    masks = (known.groupBy("gram", F.floor(number / MASK_BITS).alias("row")).agg(F.bit_or(bits).alias("mask"))
             .mapInPandas(place, "row long, at long, mask long")
             .groupBy("row", "at").agg(F.bit_or("mask").alias("mask")).toPandas())
    counted.unpersist()
    sliced[masks["row"].to_numpy(np.int64), masks["at"].to_numpy(np.int64)] = masks["mask"]
    return langs, sliced


def predict_language(text: Column, langs: list[str], sliced: np.ndarray) -> Column:
    """(lang, score) of a text: the language with most known trigrams and its share of all languages' hits.

    Null texts and texts without a letter give ``und`` with score 0. On a tie the first
    language in order wins, also where no language knows any trigram; the score is 0 then. So
    without learned languages every text gives ``und``.
    """
    places = [divmod(k, MASK_BITS) for k in range(len(langs))]
    chance = np.array([((sliced[row] >> bit) & 1).mean() ** PROBES for row, bit in places])

    @F.pandas_udf("lang string, score double")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                grams = trigrams(text) if text and langs else ()
                if not len(grams):
                    found.append(("und", 0.0))
                    continue
                first, *more = _probes(grams)
                masks = sliced[:, first]
                for at in more:
                    masks = masks & sliced[:, at]
                hits = np.array([np.count_nonzero(masks[row] & (1 << bit)) for row, bit in places])
                true = np.maximum(0, (hits - len(grams) * chance) / (1 - np.minimum(chance, 0.99)))
                best = int(np.argmax(true))
                found.append((langs[best], float(true[best] / max(true.sum(), 1e-9))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return decide(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one quarter of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    langs, sliced = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), langs, sliced).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
