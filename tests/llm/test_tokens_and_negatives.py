"""Sequence packing, token alignment and hard negatives against plain Python answers on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlens.llm import byte_bpe, hard_negatives, sequence_packing, token_alignment

RNG = random.Random(11)
SCHEMA = "doc_id long, text string, length long, links string, offset string"


def words(n: int) -> str:
    return " ".join("".join(RNG.choices("abcdeinorst", k=RNG.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    return [None, "", " ", "a", "two  blanks", "a<|endoftext|>b", "naïve ▁ façade 😀", "\n\nline\r\n", "<s>x</s>",
            words(9_000), *[words(RNG.randint(1, 700)) for _ in range(60)], *["same text again"] * 30, " " * 12_000 + "x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, text, None, "x", None) for k, text in enumerate(texts)], SCHEMA).repartition(5)


def library_ids(path: str, texts, marks: bool):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.encode_special_tokens = not marks
    return [found.ids for found in library.encode_batch([text or "" for text in texts], add_special_tokens=False)]


def test_byte_bpe_gives_the_ids_of_its_library_for_every_character(vocabulary):
    with open(vocabulary[0], "rb") as file:
        encoder = byte_bpe.ByteBpe(file.read(), marks=True)
    # Each character between letters, digits and blanks, 300 to a text.
    letters = [f"a{chr(c)}1{chr(c)} {chr(c)}." for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(letters[at:at + 300]) for at in range(0, len(letters), 300)]
    texts += ["x <|endoftext|> y", "\n" * 60_000 + "x", "ab1" * 50_000]
    for text, expected in zip(texts, library_ids(vocabulary[0], texts, marks=True)):
        assert encoder.ids(text) == expected


def test_plan_is_best_fit_decreasing():
    for _ in range(200):
        capacity = RNG.randint(1, 40)
        lengths = [RNG.randint(1, capacity) for _ in range(RNG.randint(0, 60))]
        room: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [at for at, left in enumerate(room) if left >= length]
            at = min(fits, key=lambda at: room[at]) if fits else len(room)
            room[at:at + 1] = [(room[at] if fits else capacity) - length]
        held: dict[int, list[tuple[int, int]]] = {}
        placed: Counter[int] = Counter()
        for slot in sequence_packing.plan_sequences(dict(Counter(lengths)), capacity):
            assert slot.first_rank == placed[slot.length]
            placed[slot.length] += slot.pieces
            for k in range(slot.pieces):
                held.setdefault(slot.sequence + k // slot.each, []).append((slot.offset + k % slot.each * slot.length, slot.length))
        assert placed == Counter(lengths)
        assert sorted(capacity - sum(n for _, n in pieces) for pieces in held.values()) == sorted(room)
        for pieces in held.values():
            ends = [0, *(offset + n for offset, n in sorted(pieces))]
            assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity


def test_pieces_hold_every_token_once(spark, docs, texts, vocabulary):
    expected = [[*ids, 2] for ids in library_ids(vocabulary[0], texts, marks=True)]
    rows = sequence_packing.pack_pieces(sequence_packing.token_pieces(docs, vocabulary[0])).collect()
    found: dict[int, list[int]] = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        ids = found.setdefault(row["doc_id"], [])
        assert row["start"] == len(ids) and row["length"] == len(row["ids"]) <= 1024
        assert row["length"] == 1024 or row["piece"] == 0
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], dtype="<u4").tobytes())
        ids += row["ids"]
    assert found == dict(enumerate(expected))
    taken: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        taken.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in taken.values():
        ends = [0, *(offset + n for offset, n in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024
    assert len(taken) <= math.ceil(sum(map(len, expected)) / 1024) + 1


def test_sequences_are_the_packed_ids(docs, texts, vocabulary):
    sequences = sequence_packing.training_sequences(docs, vocabulary[0]).collect()
    expected = [[*ids, 2] for ids in library_ids(vocabulary[0], texts, marks=True)]
    assert sum(len(row["ids"]) for row in sequences) == sum(map(len, expected))
    for row in sequences:
        for place in row["documents"]:
            ids = expected[place["doc_id"]]
            if len(ids) <= 1024:
                assert row["ids"][place["offset"]:place["offset"] + len(ids)] == ids


def test_packing_takes_repeated_rows_and_no_rows(spark, docs, vocabulary):
    repeated = sequence_packing.pack_pieces(sequence_packing.token_pieces(docs.union(docs), vocabulary[0], with_ids=False))
    assert repeated.count() == 2 * sequence_packing.token_pieces(docs, vocabulary[0]).count()
    assert repeated.select("sequence_id", "offset").distinct().count() == repeated.count()
    assert sequence_packing.training_sequences(docs.limit(0), vocabulary[0]).count() == 0


def aligned_by_hand(texts, vocabulary):
    """Per text the groups of both tokenizers' ids, by comparing the decoded bytes of all prefixes."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=vocabulary[1])
    letters = byte_bpe.byte_letters()
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary[0])
    for text, first in zip(texts, library_ids(vocabulary[0], [" " + (text or "") for text in texts], marks=False)):
        second = pieces.encode(text or "")
        a = [bytes(letters[letter] for letter in library.id_to_token(k)) for k in first]
        b = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
             else pieces.id_to_piece(k).replace("▁", " ").encode() for k in second]
        if not text or b"".join(a) != (" " + text).encode() or b"".join(b) != (" " + text).encode():
            yield []
            continue
        groups, at_a, at_b, read_a, read_b = [([], [])], 0, 0, 0, 0
        while at_a < len(a) or at_b < len(b):
            if read_a <= read_b and at_a < len(a):
                groups[-1][0].append(first[at_a])
                read_a, at_a = read_a + len(a[at_a]), at_a + 1
            else:
                groups[-1][1].append(second[at_b])
                read_b, at_b = read_b + len(b[at_b]), at_b + 1
            if read_a == read_b:
                groups.append(([], []))
        yield groups[:-1]


def test_alignment_equals_comparing_prefixes(spark, docs, texts, vocabulary):
    expected = list(aligned_by_hand(texts, vocabulary))
    counts = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest: Counter[int] = Counter()
    for (_, b), times in counts.items():
        highest[b] = max(highest[b], times)
    aligned = token_alignment.align_documents(docs, *vocabulary)
    entries = token_alignment.linked_entries(aligned)
    assert {(row["a_id"], row["b_id"]): (row["n_links"], row["is_best"]) for row in entries.collect()} == {
        pair: (times, times == highest[pair[1]]) for pair, times in counts.items()}
    rows = {row["doc_id"]: row for row in token_alignment.weigh_links(aligned, entries).collect()}
    assert len(rows) == len(texts)
    for k, groups in enumerate(expected):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        pairs = [(a[-1], b[-1]) for a, b in groups]
        row = rows[k]
        assert row["groups"] == text
        assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row["n_groups"], row["n_links"]) == (len(groups), len(pairs))
        assert row["n_best"] == sum(counts[pair] == highest[pair[1]] for pair in pairs)
        assert row["count_sum"] == sum(counts[pair] for pair in pairs)
    assert any(len(a) > 1 and len(b) > 1 for groups in expected for a, b in groups)


def test_alignment_of_no_documents(docs, vocabulary):
    aligned = token_alignment.align_documents(docs.limit(0), *vocabulary)
    assert token_alignment.weigh_links(aligned, token_alignment.linked_entries(aligned)).count() == 0


def negatives_by_hand(rows, is_anchor):
    """All pairs, by definition; rows are (id, label, vector of whole numbers)."""
    answer = []
    for anchor, label, vector in {row[0]: row for row in rows if is_anchor(row[0])}.values():
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), k, mark) for k, mark, other in rows)
        for below, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fits = [s for s in scored if s[2] != label and -80 * below <= -100 * s[0] <= -100 * below][:5]
            answer += [(anchor, positive, rank, k, -below, -score) for rank, (score, k, _) in enumerate(fits, 1)]
    return sorted(answer)


@pytest.mark.parametrize("anchors_per_pass, scores_per_step", [(4096, 1 << 20), (7, 50)])
def test_negatives_equal_all_pairs(spark, monkeypatch, anchors_per_pass, scores_per_step):
    monkeypatch.setattr(hard_negatives, "SCORES_PER_STEP", scores_per_step)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=6)
    vectors = [[float(x) for x in (centre + rng.normal(size=6) * 0.4) / 3] for _ in range(260)]
    vectors += [vectors[0]] * 120 + [[0.0] * 6] * 5 + [[-x for x in vectors[1]]] * 5
    rows = [(k, int(rng.integers(0, 4)), vector, "x") for k, vector in enumerate(vectors)]
    broken = [(1000, None, vectors[0], "x"), (1001, 1, None, "x"), (1010, 1, [1.0, None], "x"), (1020, 1, [math.inf] * 6, "x"),
              (1030, 2, [math.nan] * 6, "x"), (None, 2, vectors[0], "x")]
    table = spark.createDataFrame(rows + broken, "id long, label int, vector array<float>, score string").repartition(6)
    whole = [(k, label, [math.floor(256 * float(np.float32(x))) for x in vector]) for k, label, vector, _ in rows]
    found = hard_negatives.hard_negatives(hard_negatives.whole_vectors(table), F.col("id") % 10 == 0,
                                          anchors_per_pass=anchors_per_pass)
    expected = negatives_by_hand(whole, lambda k: k % 10 == 0)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected


def test_negatives_of_lone_labels_and_no_rows(spark):
    schema = "id long, label int, vector array<double>"
    alone = spark.createDataFrame([(0, 1, [2.0]), (1, 2, [2.0]), (2, 3, [])], schema)
    assert hard_negatives.hard_negatives(alone, F.col("id") == 0).count() == 0
    assert hard_negatives.hard_negatives(alone.limit(0), F.col("id") == 0).count() == 0
    repeated = spark.createDataFrame([(0, 1, [2.0])] * 2 + [(1, 1, [3.0])] + [(2, 2, [3.0])] * 2, schema)
    assert sorted(map(tuple, hard_negatives.hard_negatives(repeated, F.col("id") == 0).collect())) == [
        (0, 1, 1, 2, 6, 6), (0, 1, 2, 2, 6, 6)]


def test_links_are_handled_in_small_steps(monkeypatch, texts, vocabulary):
    """A worker holds the links of few rows at once, and forgetting words changes no alignment."""
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"row": list(range(1100))})
    steps = list(token_alignment.in_steps(iter([batch])))
    assert max(step.num_rows for step in steps) <= 250
    assert [k for step in steps for k in step.column(0).to_pylist()] == list(range(1100))
    files = [Path(path).read_bytes() for path in vocabulary]
    expected = [token_alignment.Aligner(*files).align(text) for text in texts]
    monkeypatch.setattr(token_alignment, "MOST_CHARS", 50)
    forgetful = token_alignment.Aligner(*files)
    assert [forgetful.align(text) for text in texts] == expected


def test_words_of_many_texts_are_encoded_once_together(monkeypatch, texts, vocabulary):
    """Texts aligned side by side give what each gives alone, and each different word goes to a tokenizer once."""
    files = [Path(path).read_bytes() for path in vocabulary]
    alone = [token_alignment.Aligner(*files).align(text) for text in texts]
    aligner, asked = token_alignment.Aligner(*files), []
    ids = aligner.first.ids
    monkeypatch.setattr(aligner.first, "ids", lambda text: asked.append(text) or ids(text))
    n_a, n_b, groups, links = aligner.align_texts([*texts, *texts])
    together = list(zip(n_a.tolist(), n_b.tolist(), [text.decode() for text in groups], links.to_pylist()))
    assert together == alone * 2
    assert asked and len(asked) == len(set(asked))
