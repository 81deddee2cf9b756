"""Corpus operators against brute-force answers on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterlens.llm import (decontamination, fingerprints, language_id, line_dedup, packing,
                            pseudo_likelihood, sharding, token_counts, toxicity, words)
from rosterlens.sources.tables import read_table

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefghiklmnoprstuvwé", k=RNG.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, source string, label string"


def sentence(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def rows_of(texts):
    """Rows with extra columns whose names operators also use inside."""
    return [(k, text, None if k % 3 else "s", "x") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    long = sentence(30_000)
    base = [sentence(60) for _ in range(12)]
    near = [text.replace(" " + text.split()[20] + " ", " changed ", 1) for text in base[:4]]
    return [None, "", " \n ", "one", "one two", *base, *near, base[0], base[0], long, long + " end", "ONE"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_contamination_equals_word_scan(spark, docs):
    item, short = sentence(20), "quite short item"
    bench = spark.createDataFrame([(7, item), (70, item), (8, short), (9, None), (10, "")], "item_id long, text string")
    host = f"{sentence(30)} {item.upper() if item.isascii() else item}, {sentence(5)}"
    rows = docs.union(spark.createDataFrame([(100, host, None, "x"), (101, f"a {short}. b", None, "x")], SCHEMA))
    got = {row["doc_id"]: row for row in decontamination.find_contamination(rows, bench).collect()}
    assert (got[100]["n_words"], got[100]["n_hit"], got[100]["items"]) == (55, 20, [7, 70])
    assert (got[101]["n_words"], got[101]["n_hit"], got[101]["items"], got[101]["contaminated"]) == (5, 3, [8], True)
    assert all(not got[k]["contaminated"] and got[k]["n_hit"] == 0 for k in range(docs.count()))
    assert got[0]["n_words"] == 0
    kept = decontamination.clean_of_benchmark(rows, bench)
    assert kept.columns == rows.columns and kept.count() == docs.count()
    assert not any(r["contaminated"] for r in decontamination.find_contamination(docs, bench.limit(0)).collect())


def test_repeated_passages_stay_once(spark):
    passage = sentence(60)
    texts = [f"{sentence(5)}\n{passage}\n{sentence(6)}", f"{sentence(4)}\n{passage}", sentence(9), None, "", sentence(9)]
    got = [row["text"] for row in line_dedup.drop_repeated_passages(spark.createDataFrame(rows_of(texts), SCHEMA))
           .orderBy("doc_id").collect()]
    assert got == [texts[0], texts[1].split("\n")[0], *texts[2:]]
    copies = spark.createDataFrame(rows_of([texts[0], texts[0]]), SCHEMA)
    left = line_dedup.drop_repeated_passages(copies, copy_share=0.5)
    assert left.columns == [*copies.columns, "n_removed"] and {row["text"] for row in left.collect()} == {texts[0]}


def test_passages_of_short_lines_go_whole(spark):
    """Lines on both sides differ from host to host; blank lines may stand inside a passage."""
    passages = [[sentence(RNG.randint(26, 39) if n == 2 else RNG.randint(18, 39)) for _ in range(n)] for n in (2, 3, 4, 5) for _ in range(5)]
    own = [[sentence(RNG.randint(3, 30)) for _ in range(4)] for _ in range(60)]
    texts = ["\n".join([*own[k][:2], *([] if k < 40 else [""]), *passages[k % 20], *own[k][2:]]) for k in range(60)]
    got = [row["text"] for row in line_dedup.drop_repeated_passages(spark.createDataFrame(rows_of(texts), SCHEMA))
           .orderBy("doc_id").collect()]
    assert got[:20] == texts[:20]
    assert [text.replace("\n\n", "\n") for text in got[20:]] == ["\n".join(lines) for lines in own[20:]]


def test_lines_repeated_side_by_side_keep_one_run(spark):
    texts = ["\n".join(["same words"] * 60), sentence(9)]
    got = line_dedup.drop_repeated_passages(spark.createDataFrame(rows_of(texts), SCHEMA)).orderBy("doc_id").collect()
    assert set(got[0]["text"].split("\n")) == {"same words"} and got[1]["text"] == texts[1]


def test_chunks_give_the_text_back(spark):
    texts = ["\n".join(sentence(RNG.choice([1, 3, 50])) for _ in range(RNG.randint(1, 30))) for _ in range(30)] + ["", "\n\n"]
    rows = spark.createDataFrame(rows_of(texts), SCHEMA)
    bodies = F.transform(line_dedup.line_chunks(F.col("text")), lambda chunk: chunk["body"])
    assert all(row[0] == row[1] for row in rows.select("text", F.array_join(bodies, "\n")).collect())


def test_fingerprints_follow_the_text(spark, docs, texts):
    rows = docs.select("doc_id", fingerprints.anchors(F.col("text")).alias("marks"))
    marks = [row.marks for row in rows.orderBy("doc_id").collect()]
    names = [row[0] for row in rows.orderBy("doc_id").select(fingerprints.fingerprint(F.col("marks"))).collect()]
    assert names[:3] == ["", "", ""] and len({names[5], *names[21:23]}) == 1 and len(set(names[5:17])) == 12
    pairs = spark.createDataFrame([(marks[5], marks[17]), (marks[5], marks[6]), ([], []), ([], marks[5])], "a array<long>, b array<long>")
    near, far, none, one = [row[0] for row in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near > 0.6 and far == 0 and none == 1 and one == 0


def test_every_changed_word_changes_only_the_anchors_around_it(spark):
    words = sentence(3_000).split()
    changed = [0, 1, 700, 1_501, 2_998, 2_999]
    texts = [" ".join(words), *[" ".join([*words[:at], "changed", *words[at + 1:]]) for at in changed]]
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    whole, *edited = [row[0] for row in rows.orderBy("k").select(fingerprints.anchors(F.col("text"))).collect()]
    places = [mark & 0xFFFFFFFF for mark in whole]
    assert places[0] == 0 and places[-1] == 2_995 and max(np.diff(places)) <= 3
    for at, marks in zip(changed, edited):
        differing = {mark & 0xFFFFFFFF for mark in set(whole) ^ set(marks)}
        assert differing and all(at - 4 <= place <= at for place in differing)


def test_moved_text_is_less_alike_than_text_in_place(spark):
    one, other = sentence(2_000), sentence(2_000)
    rows = spark.createDataFrame([(one + " " + other, one + " new " + other, other + " " + one)], "text string, longer string, moved string")
    marks = rows.select(*[fingerprints.anchors(F.col(name)).alias(name) for name in rows.columns])
    near, moved = marks.select(*[fingerprints.likeness(F.col("text"), F.col(name)) for name in ("longer", "moved")]).first()
    assert near > 0.98 and moved < 0.5


def test_fingerprint_report_of_whole_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").select("doc_id", "text").orderBy("doc_id").collect()
    found = {row.doc_id: row for row in fingerprints.document_fingerprints(spark, odd_dir).collect()}
    assert len(found) == len(docs)
    for k, (doc_id, text) in enumerate(docs):
        text, following = text or "", docs[(k + 1) % len(docs)].text or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text.split() == edited.split()) and 0 <= row.near_next <= 1
        assert row.near_edited == 1 if text == edited else 0 <= row.near_edited < 1 or text.split() == edited.split()


def test_next_row_wraps_around(spark):
    rows = spark.createDataFrame([(k * 7, str(k)) for k in range(200)], "id long, name string").repartition(5)
    got = {int(row["name"]): int(row["next_name"]) for row in fingerprints.with_next_row(rows, "id", ["name"]).collect()}
    assert got == {k: (k + 1) % 200 for k in range(200)}
    assert fingerprints.with_next_row(rows.limit(0), "id", ["name"]).count() == 0


def test_shards_balance_bytes_with_a_hot_text(spark):
    rows = [(k, 100 + k % 7, "hot" if k % 3 == 0 else f"text {k}") for k in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, text string")
    table = table.withColumn("key", sharding.spread_key(F.col("text"), F.col("doc_id")))
    got = sharding.assign_shards(table, shards=10).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 6000 and len(sizes) == 10 and sizes.max() - sizes.min() <= 0.03 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    assert sharding.assign_shards(table.limit(0)).count() == 0


def test_bucket_boundaries_are_optimal():
    tops, rows = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 2, 1])
    best = min((sum(r * next(b for b in sorted((*cut, 20)) if b >= t) for t, r in zip(tops, rows)), sorted((*cut, 20)))
               for cut in itertools.combinations(tops[:-1].tolist(), 2))
    found = packing.best_boundaries(tops, rows, 3)
    assert sum(r * next(b for b in found if b >= t) for t, r in zip(tops, rows)) == best[0] and len(found) == 3


def test_batches_hold_every_row_within_budget(spark):
    rows = spark.createDataFrame([(k, RNG.randint(0, 3000), "x") for k in range(500)] + [(500, None, "x"), (501, 99_999, "x")],
                                 "doc_id long, n long, batch_note string")
    got = packing.pack_batches(rows, "n", buckets=6, budget=10_000).toPandas()
    assert len(got) == 502 and (got["n"] <= got["padded_length"]).all()
    batches = got.groupby(["bucket", "batch"]).agg(rows=("place", "size"), length=("padded_length", "max"))
    assert ((batches["rows"] * batches["length"] <= 10_000) | (batches["rows"] == 1)).all()
    assert packing.pack_batches(rows.limit(0), "n").count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_token_counts_equal_the_tokenizer(docs, texts, tokenizer):
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=tokenizer)
    got = token_counts.count_tokens(docs, tokenizer, into="label").orderBy("doc_id").collect()
    assert [row["label"] for row in got] == [len(model.encode(text or "")) for text in texts]


def test_chunk_maps_join_to_the_whole_count(tokenizer, monkeypatch):
    from sentencepiece import SentencePieceProcessor
    with open(tokenizer, "rb") as file:
        model = file.read()
    pieces, compiled = SentencePieceProcessor(model_proto=model), token_counts.PieceTransducer(model)
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    for text in ("  <s> a  b\n\n", "a" * 50, "日本語 テキスト🙂", " " * 30, "▁x\r\n", *(sentence(k) for k in range(1, 40))):
        assert compiled.tokens(text) == len(pieces.encode(text))


def test_languages_are_told_apart(spark):
    words = {"aa": ["kalo", "mira", "tolka"], "bb": ["schu", "wurst", "grün"]}
    rows = [(k, " ".join(RNG.choices(words[lang], k=30)), lang) for k in range(40) for lang in words]
    learned = language_id.learn_languages(spark.createDataFrame([*rows, (99, None, "aa"), (98, "kalo", None)],
                                                                "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(0, "Mira kalo"), (1, "GRÜN wurst"), (2, "12 !"), (3, None), (4, "")], "doc_id long, text string")
    got = asked.select("doc_id", language_id.predict_language(F.col("text"), *learned).alias("found")).orderBy("doc_id").collect()
    assert [row["found"]["lang"] for row in got] == ["aa", "bb", "und", "und", "und"]


def test_toxic_terms_with_slips_and_quotation():
    lexicon = toxicity.Lexicon({"wretch$": 1.0, "vilk": 2.0, "low$": 1.0})
    assert lexicon.match("wretch") == (1.0, 0.0) and lexicon.match("wrettch") == (0.0, 1.0) == lexicon.match("wrech")
    assert lexicon.match("vilkonen") == (2.0, 0.0) and lexicon.match("lew") == (0.0, 0.0) == lexicon.match("stretcher")
    plain, quoted = (toxicity.text_features(lexicon, text) for text in ("you wretch go", 'he said "you wretch" to me'))
    assert plain[0] > 0 == plain[2] and quoted[2] > 0 == quoted[0]


def test_toxicity_learns_from_labels(spark):
    """The insults are made up for the test."""
    rows = [(k, f"{sentence(20)} {'grobnik' if k % 4 == 0 else 'table'} {sentence(5)}", int(k % 4 == 0)) for k in range(160)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame(rows_of([f"{sentence(9)} grobnik", sentence(9), None, ""]), SCHEMA)
    got = [row["toxicity"] for row in toxicity.score_toxicity(asked, labelled).orderBy("doc_id").collect()]
    assert got[0] > 0.5 > max(got[1:])
    assert toxicity.score_toxicity(asked, labelled.limit(0)).count() == 4


def test_garbled_text_is_less_likely(spark):
    """Texts follow a fixed cycle of words; garbled ones have it shuffled."""
    cycle = VOCABULARY[:12] * 20
    rows = spark.createDataFrame([(k, " ".join(cycle[k % 12:])) for k in range(200)]
                                 + [(300, " ".join(RNG.sample(cycle, len(cycle)))), (301, None), (302, "")], "doc_id long, text string")
    got = {row["doc_id"]: row for row in pseudo_likelihood.score_documents(rows.coalesce(2)).collect()}
    assert got[300]["per_token"] < min(got[k]["per_token"] for k in range(200)) - 0.5
    assert (got[301]["n_tokens"], got[301]["log_likelihood"], got[302]["per_token"]) == (0, 0.0, None)


def test_word_counts_cover_words_that_tasks_do_not_know(spark, docs, monkeypatch):
    counts = pseudo_likelihood.count_words(docs)
    times = {row["word"]: row["times"] for row in counts.collect()}
    whole = pseudo_likelihood.known_words(counts)
    assert len(whole.words) == len(times)
    few = pseudo_likelihood.known_words(counts, 60)
    named = set(few.words.view(np.int64).tolist())
    others = {word: n for word, n in times.items() if word not in named}
    assert len(named) == 60 and max(others.values()) <= min(times[word] for word in named)
    assert sum(np.exp(few.chances[-1] + np.log(n)) for n in others.values()) == pytest.approx(1)
    monkeypatch.setattr(pseudo_likelihood.known_words, "__defaults__", (60,))
    rows = pseudo_likelihood.score_documents(docs.unionAll(docs)).collect()
    scores = {(row["doc_id"], row["n_tokens"], round(row["log_likelihood"], 6)) for row in rows}
    assert len(rows) == 2 * docs.count() and len(scores) == docs.count()
    assert all(row["log_likelihood"] < 0 for row in rows if row["n_tokens"])
    assert pseudo_likelihood.score_documents(docs.limit(0)).count() == 0


def test_documents_are_packed_by_their_tokens(spark, docs, texts, tokenizer):
    from tokenizers import Tokenizer
    path = os.path.join(os.path.dirname(tokenizer), "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {row["doc_id"]: row for row in packing.pack_documents(docs, path).collect()}
    assert [got[k]["n_tokens"] for k in range(len(texts))] == [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert all(row["n_tokens"] <= row["padded_length"] for row in got.values())


def test_slips_anywhere_in_a_term_count_once():
    lexicon = toxicity.Lexicon({"wretch$": 1.0, "low$": 1.0})
    for word in ("xretch", "awretch", "retch", "rwetch", "wertch", "wretcx", "wretcha", "wrtch"):
        assert lexicon.match(word) == (0.0, 1.0), word
    for word in ("wrtcx", "rwecth", "lowx", "aow", "wretchxy"):
        assert lexicon.match(word) == (0.0, 0.0), word


@pytest.mark.parametrize("labels", [[], [0] * 6, [1] * 6, [0, 1], [None, 0, 1, 1]])
def test_toxicity_with_few_or_one_sided_labels(spark, docs, labels):
    labelled = spark.createDataFrame([(k, "vile wretch" if mark else "kind words", mark) for k, mark in enumerate(labels)],
                                     "doc_id long, text string, toxic int")
    scores = [row["toxicity"] for row in toxicity.score_toxicity(docs, labelled).collect()]
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)


def test_every_text_with_a_letter_gets_a_learned_language(spark):
    # More languages than one mask has bits, each with a letter pair of its own.
    names = [f"l{k:03}" for k in range(130)]
    rows = [(k, f"{chr(97 + k % 26)}{chr(97 + k // 26)}q " * 5, name) for k, name in enumerate(names)]
    learned = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [text for _, text, _ in rows] + ["Ωμέγα", "12 ?", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "at long, text string")
    got = [row[0] for row in asked.orderBy("at").select(language_id.predict_language(F.col("text"), *learned)["lang"]).collect()]
    assert got[:130] == names and got[130] in names and got[131:] == ["und", "und"]
