"""Which tokens of two tokenizers stand for the same bytes.

Both tokenizers read the same text, so their tokens can be compared by the byte
offset at which each ends. Where tokens of both end together the text is cut into
groups; the two tokens that end there are linked. Counted over a corpus, the links
say which entry of one vocabulary corresponds to an entry of the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.llm.batches import in_steps
from rosterlens.llm.byte_bpe import ByteBpe
from rosterlens.llm.worker_state import kept
from rosterlens.session import materialize
from rosterlens.sources.tables import read_table

# A link is stored as one number: the id of the first vocabulary, then that of the second in this many bits.
SECOND_BITS = 24
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
INNER_SPACE = re.compile("[^▁]▁")
# Once the words that a worker knows have more characters than this together, it forgets those not met again since the last time.
MOST_CHARS = 1_000_000


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary (A) with those of a sentencepiece model (B).

    No token of either reaches over a single space between two words, so a text is
    aligned word by word, and words met before are remembered.
    """

    def __init__(self, vocabulary: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.first = ByteBpe(vocabulary, marks=False)
        self.second = SentencePieceProcessor(model_proto=model)
        pieces = range(self.second.get_piece_size())
        self.by_word = not any(INNER_SPACE.search(self.second.id_to_piece(k)) for k in pieces)
        size = max(len(pieces), max(self.first.entries) + 1)
        self.first_bytes = pa.array([self.first.entries.get(k, b"") for k in range(size)], pa.large_binary())
        self.second_bytes = pa.array([self.piece_bytes(k) for k in pieces], pa.large_binary())
        # Each id as text with what may follow it: another id of its side, the second side, the next group.
        self.size, self.written = size, pa.array([f"{k}{mark}" for mark in ",|;" for k in range(size)], pa.large_binary())
        # The place of each known word in the columns of ``found``; -1 if its tokens don't give it back.
        self.places: dict[str, int] = {}
        self.found = self.align_words([])[1]
        self.again = np.zeros(0, dtype=bool)
        self.known_chars = 0

    def piece_bytes(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode("utf-8")

    def align_words(self, words: list[str]) -> tuple[np.ndarray, pa.Table]:
        """Which words, each after a space, both sides' tokens give back, and for these n_a, n_b, groups and links."""
        read = [f" {word}".encode("utf-8") for word in words]
        sides = []
        for tokens, entries in (([self.first.ids(" " + word) for word in words], self.first_bytes),
                                (self.second.encode(words, num_threads=1) if words else [], self.second_bytes)):
            counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
            sides.append((np.fromiter(chain.from_iterable(tokens), np.int64, counts.sum()), counts, entries))
        good = np.ones(len(words), dtype=bool)
        for ids, counts, entries in sides:
            ends, data = _joined(entries.take(pa.array(ids)))
            ends = ends[np.append(0, np.cumsum(counts))]
            if data != b"".join(read):
                good &= [data[begin:end] == word for begin, end, word in zip(ends[:-1], ends[1:], read)]
        (a, n_a, _), (b, n_b, _) = ((ids[np.repeat(good, counts)], counts[good], entries) for ids, counts, entries in sides)
        # No token is without bytes, so at most one of each side ends at an offset.
        ends_a, ends_b = (np.cumsum(pc.binary_length(entries.take(pa.array(ids))).to_numpy(zero_copy_only=False))
                          for ids, entries in ((a, self.first_bytes), (b, self.second_bytes)))
        at = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at] == ends_a)
        last_b = at[last_a]
        # In the text, the tokens of A in a group follow all tokens of B in the groups before, and those of B follow them.
        text = np.empty(len(a) + len(b), dtype=np.int64)
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        text[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = a
        text[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = b
        text[last_a + last_b + 1 - sizes_b] += self.size
        text[last_a + last_b + 1] += 2 * self.size
        ends, data = _joined(self.written.take(pa.array(text)))
        groups = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n_a), [
            None, pa.py_buffer(ends[np.append(0, np.cumsum(n_a + n_b))]), pa.py_buffer(data)])
        links = pa.LargeListArray.from_arrays(np.searchsorted(last_a, np.append(0, np.cumsum(n_a))),
                                              a[last_a] << SECOND_BITS | b[last_b])
        return good, pa.table({"n_a": n_a, "n_b": n_b, "groups": groups, "links": links})

    def learn(self, words: list[str]) -> None:
        """Align ``words`` and remember the results."""
        good, found = self.align_words(words)
        self.places.update(zip(words, np.where(good, len(self.found) + np.cumsum(good) - 1, -1).tolist()))
        self.found = pa.concat_tables([self.found, found]).combine_chunks()
        self.again = np.append(self.again, np.zeros(len(found), dtype=bool))
        self.known_chars += sum(map(len, words))

    def forget(self) -> None:
        """Keep only the words that were met again since the last time."""
        kept_words = [word for word, place in self.places.items() if place >= 0 and self.again[place]]
        self.found = self.found.take(pa.array([self.places[word] for word in kept_words], pa.int64())).combine_chunks()
        self.places = {word: place for place, word in enumerate(kept_words)}
        self.again = np.zeros(len(kept_words), dtype=bool)
        self.known_chars = sum(map(len, kept_words))

    def align_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[bytes], pa.LargeListArray]:
        """Per text the token counts of both sides, the groups (``a1,a2|b1;a3|b2,b3``) and the links.

        Each text is read after a space. There is nothing for a text without tokens.
        """
        parts = [(WORD_GAP.split(text) if self.by_word else [text]) if text else [] for text in texts]
        known = len(self.found)
        self.learn(list(set(chain.from_iterable(parts)).difference(self.places)))
        places = [[self.places[part] for part in row] for row in parts]
        places = [[] if -1 in row else row for row in places]
        ends = np.append(0, np.cumsum([len(row) for row in places], dtype=np.int64))
        flat = np.fromiter(chain.from_iterable(places), np.int64, ends[-1])
        found = self.found.take(pa.array(flat)).combine_chunks()
        self.again[flat[flat < known]] = True
        if self.known_chars > MOST_CHARS:
            self.forget()
        n_a, n_b = (np.diff(np.append(0, np.cumsum(found[c].to_numpy()))[ends]) for c in ("n_a", "n_b"))
        text_ends, data = _joined(_only_chunk(found["groups"]))
        text_ends = text_ends[ends]
        links = _only_chunk(found["links"])
        # The last group of a text has no mark behind it.
        return (n_a, n_b, [data[begin:max(begin, end - 1)] for begin, end in zip(text_ends[:-1], text_ends[1:])],
                pa.LargeListArray.from_arrays(np.append(0, np.cumsum(links.value_lengths().to_numpy()))[ends], links.flatten()))

    def align(self, text: str | None) -> tuple[int, int, str, list[int]]:
        """``align_texts`` of one text."""
        n_a, n_b, groups, links = self.align_texts([text])
        return int(n_a[0]), int(n_b[0]), groups[0].decode(), links[0].as_py()


def _only_chunk(column: pa.ChunkedArray) -> pa.Array:
    return column.chunk(0) if column.num_chunks else pa.array([], column.type)


def _joined(values: pa.LargeBinaryArray) -> tuple[np.ndarray, bytes]:
    """Where each value begins in all of them joined, with the end of the last, and the joined bytes."""
    lengths = pc.binary_length(values).to_numpy(zero_copy_only=False)
    ends = np.append(0, np.cumsum(lengths, dtype=np.int64))
    if not ends[-1]:
        return ends, b""
    _, offsets, data = values.buffers()
    begin = int(np.frombuffer(offsets, np.int64)[values.offset])
    return ends, data.slice(begin, int(ends[-1])).to_pybytes()


def align_documents(docs: DataFrame, vocabulary_path: str, model_path: str, with_groups: bool = True) -> DataFrame:
    """Groups and links of every document (doc_id, text) under both tokenizers.

    Returns doc_id, n_a, n_b, n_groups, groups_sha256, links and, unless
    ``with_groups`` is off, the groups as text. Texts that are null or empty, or
    that a tokenizer doesn't give back byte for byte (odd blanks, for instance), have
    no tokens: counts are 0, the links empty, the hash and the groups ''. Other
    columns are left out; a repeated row is aligned again.
    """
    vocabulary, model = Path(vocabulary_path).read_bytes(), Path(model_path).read_bytes()
    schema = "row long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept(("aligner", vocabulary, model), lambda: Aligner(vocabulary, model))
        for batch in in_steps(batches):
            n_a, n_b, groups, links = aligner.align_texts(batch.column(1).to_pylist())
            digests = [hashlib.sha256(text).hexdigest() if text else "" for text in groups]
            columns = {"row": batch.column(0).cast(pa.int64()), "n_a": n_a, "n_b": n_b, "n_groups": links.value_lengths(),
                       "groups_sha256": pa.array(digests, pa.string()), "links": links.cast(pa.list_(pa.int64()))}
            if with_groups:
                columns["groups"] = pa.array([text.decode() for text in groups], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return (docs.select("doc_id", "text").mapInArrow(aligned, schema + (", groups string" if with_groups else ""))
            .withColumnRenamed("row", "doc_id"))


def linked_entries(aligned: DataFrame) -> DataFrame:
    """How often each pair of vocabulary entries is linked: a_id, b_id, n_links, is_best (of its b_id, ties included).

    The shorter token of a link ends the longer one, so there are at most as many
    pairs as the entries of both vocabularies have endings, whatever the corpus.
    """
    counted = (aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n_links"))
               .select(F.shiftright("link", SECOND_BITS).alias("a_id"),
                       F.col("link").bitwiseAND((1 << SECOND_BITS) - 1).alias("b_id"), "n_links"))
    return counted.withColumn("is_best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b_id")))


def weigh_links(aligned: DataFrame, entries: DataFrame) -> DataFrame:
    """Add n_links, n_best and count_sum to ``aligned`` documents from the corpus-wide ``entries``.

    The counts of all pairs go to every task; see ``linked_entries`` for their bound.
    """
    known = entries.select((F.shiftleft("a_id", SECOND_BITS) + F.col("b_id")).alias("link"), "n_links", "is_best").toPandas()
    known = known.sort_values("link")
    links, times, best = (known[c].to_numpy(np.int64) for c in ("link", "n_links", "is_best"))
    columns = [c for c in aligned.columns if c != "links"]
    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in columns)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            found = batch.column("links")
            ends = np.append(0, np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False)))
            at = np.searchsorted(links, found.flatten().to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(values[at]))[ends]) for values in (best, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), np.diff(ends), *sums],
                                             [*columns, "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(weighed, schema + ", n_links long, n_best long, count_sum long")


def document_alignments(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document."""
    vocabulary_path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents")
    aligned = materialize(align_documents(docs, vocabulary_path, model_path, with_groups=False), "alignments")
    return (weigh_links(aligned, linked_entries(aligned))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
