"""Toxicity scores from misspelled terms and the words around them.

Terms and stems that mark toxic texts are learned from labelled rows and kept in
a trie. A Levenshtein automaton runs over the trie: its state is the set of
(node, edits) pairs that the letters read so far can reach, so terms are found with
a letter changed, added, left out or swapped with the next one, at the cost of a
dictionary lookup per letter. A window
around each hit tells quotation and report from abuse. A logistic model over
these counts gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.session import materialize
from rosterlens.sources.tables import read_table

# Labelled rows to learn from; this bounds the terms, too.
TRAINING_ROWS = 8_000
LONGEST_STEM = 12
MOST_STATES = 200_000
WORD = re.compile(r"[^\W\d_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
# Words that announce somebody else's words, in the four corpus languages.
REPORTING = frozenset("said says wrote called quote quoted word term sagte schrieb nannte wort "
                      "dijo escribió llamó palabra dit écrit appelé mot".split())
WINDOW = 6
END = "$"


class Lexicon:
    """Trie of terms (ended by ``$``) and stems with weights, read through a Levenshtein automaton."""

    def __init__(self, terms: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.weights: list[float] = [0.0]
        self.edits: list[int] = [0]
        for term, weight in terms.items():
            node = 0
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.weights.append(0.0)
                    self.edits.append(0)
                node = self.children[node][char]
                # Short terms must match exactly, longer ones may have one slip.
                self.edits[node] = max(self.edits[node], int(len(term.rstrip(END)) >= 5))
            self.weights[node] = weight
        self.edits[0] = max(self.edits)
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.begin = self._closed({(0, 0)})

    def _closed(self, reached: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out a letter of a term."""
        for node, slips in list(reached):
            if slips == 0:
                reached |= {(child, 1) for char, child in self.children[node].items() if char != END and self.edits[child]}
        return frozenset(reached)

    def _step(self, state: frozenset, char: str) -> frozenset:
        reached = set()
        for node, slips in state:
            if isinstance(slips, str):  # two swapped letters, of which the second is due
                if slips == char:
                    reached.add((node, 1))
                continue
            if node and self.weights[node] and END not in self.children[node]:
                reached.add((node, slips))  # a stem stays found whatever follows
            for letter, child in self.children[node].items():
                if letter == char:
                    reached.add((child, slips))
                elif slips == 0 and END not in (letter, char) and self.edits[child]:
                    reached.add((child, 1))
                    if char in self.children[child]:
                        reached.add((self.children[child][char], letter))
            if slips == 0 and self.edits[node] and char != END:
                reached.add((node, 1))
        return self._closed(reached) if char != END else frozenset(reached)

    def match(self, word: str) -> tuple[float, float]:
        """Highest weight of a term in ``word``, spelled exactly and with one slip."""
        state = self.begin
        for char in word + END:
            key = (state, char)
            after = self.steps.get(key)
            if after is None:
                if len(self.steps) > MOST_STATES:
                    self.steps.clear()
                after = self.steps[key] = self._step(state, char)
            state = after
            if not state:
                return 0.0, 0.0
        best = [0.0, 0.0]
        for node, slips in state:
            if not isinstance(slips, str):
                best[slips] = max(best[slips], self.weights[node])
        return best[0], best[1] if not best[0] else 0.0


def text_features(lexicon: Lexicon, text: str | None) -> list[float]:
    """Counts of abusive, misspelled and quoted hits, absolute and per word."""
    words = WORD.findall((text or "").lower())
    plain = slips = quoted = 0.0
    for at, word in enumerate(words):
        exact, near = lexicon.match(word)
        if exact or near:
            before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
            if not (QUOTES.isdisjoint(before) or QUOTES.isdisjoint(after)) or not REPORTING.isdisjoint(before):
                quoted += 1
            elif exact:
                plain += 1
            else:
                slips += 1
    size = max(20, len(words))
    return [np.log1p(plain), np.log1p(slips), np.log1p(quoted), min(1.0, 20 * plain / size), min(1.0, 20 * slips / size)]


def learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Terms and stems that occur almost only in toxic texts, from the columns text and toxic."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {word + END for word in WORD.findall((text or "").lower()) if len(word) > 2}
                seen[int(toxic)].update({word[:k] for word in words for k in range(3, min(len(word), LONGEST_STEM) + 1)}
                                        | {word for word in words if len(word) <= 20})
            terms = sorted(seen[0].keys() | seen[1].keys())
            if terms:
                yield pd.DataFrame({"term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]})

    counted = (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
               .mapInPandas(count, "term string, toxic long, clean long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    strong = counted.where("toxic >= 4 and toxic >= 30 * clean").toPandas()
    support = dict(zip(strong["term"], strong["toxic"]))
    branch: Counter[str] = Counter()
    for term, times in support.items():
        branch[term[:-1]] = max(branch[term[:-1]], times)
    # Where one continuation carries nearly all of a stem, the longer form is the term.
    terms = {term: times for term, times in support.items() if branch[term] < 0.8 * times}
    # A form below a stem that is already a term adds nothing.
    shortest = {term: times for term, times in terms.items()
                if not any(term[:k] in terms for k in range(3, len(term)))}
    return {term: float(np.log1p(times)) for term, times in sorted(shortest.items())}


def fit_logistic(features: np.ndarray, labels: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic model, the constant first, by Newton steps with a small ridge."""
    inputs = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(inputs.shape[1])
    for _ in range(min(steps, 50)):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + 0.1 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def feature_column(text: Column, terms: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for texts in batches:
            yield pd.Series([text_features(lexicon, text) for text in texts])

    return features(text)


def score_toxicity(docs: DataFrame, labelled: DataFrame, into: str = "toxicity") -> DataFrame:
    """Add the probability ``into`` that a text is toxic, learned from ``labelled`` (doc_id, text, toxic).

    At most 8,000 labelled rows are used, picked by a hash of doc_id. Null and
    empty texts are scored like a text without hits. Without labelled rows of both kinds
    every score is the share of toxic rows, or 0. Rows and other columns stay.
    """
    sample = materialize(first_by_hash(labelled.where("toxic is not null")).select("text", "toxic").repartition(8), "labelled")
    terms = learn_terms(sample)
    known = sample.select("toxic", feature_column(F.col("text"), terms).alias("features")).toPandas()
    if known["toxic"].nunique() < 2:
        return docs.withColumn(into, F.lit(float(known["toxic"].mean()) if len(known) else 0.0))
    weights = fit_logistic(np.stack(known["features"]), known["toxic"].to_numpy(float))
    logit = F.aggregate(F.zip_with(feature_column(F.col("text"), terms), F.lit(weights[1:]), lambda x, w: x * w),
                        F.lit(float(weights[0])), lambda total, part: total + part)
    return docs.withColumn(into, 1 / (1 + F.exp(-logit)))


def first_by_hash(rows: DataFrame) -> DataFrame:
    """At most ``TRAINING_ROWS`` rows, picked by a hash of doc_id."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents to learn from, outside the held-out fifth of ids.

    They are picked by their ids, so only their texts are moved.
    """
    labelled = docs.select("doc_id").where(~held_out()).join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
    return docs.select("doc_id", "text").join(F.broadcast(first_by_hash(labelled)), "doc_id")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fifth of the ids is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, training_rows(docs, read_table(spark, tables_dir, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
