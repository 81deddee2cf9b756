"""Token counts of whole texts under a public BPE vocabulary, by a compiled transducer.

The vocabulary's merge rules become a deterministic finite-state transducer:
each transition reads a character and carries the number of tokens by which the
count changes. States are built when first met and shared by all texts of a
worker. Where two neighbouring characters stand together in no vocabulary piece
the count starts afresh, so a chunk of text is a map from the state before it
to the state after it, given by its head (up to the first such cut), a count
and its tail. These maps are joined pairwise, as in a parallel prefix scan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from operator import add
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.worker_state import kept
from rosterlens.sources.tables import read_table

CHUNK_CHARS = 1 << 16
# A worker forgets its states and starts again beyond this many transitions.
MOST_TRANSITIONS = 600_000
MOST_RUNS = 300_000
SPACE = "▁"
RUN = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Transducer:
    """Counts the pieces of a text under byte-pair merges ranked by piece score."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.joined = {pair for piece in scores for pair in zip(piece, piece[1:])}
        self.openings = {piece[:k]: piece[:k] for piece in scores for k in range(1, len(piece) + 1)}
        self.follows: dict[tuple[str, str], bool] = {}
        self.runs: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.follows.clear()
        self.states: dict[tuple, State] = {}
        self.transitions = 0
        self.start = self.state("", ())

    def state(self, last: str, spans: tuple) -> State:
        found = self.states.get((last, spans))
        if found is None:
            found = self.states[last, spans] = State(self, last, spans)
        return found

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours merge first, the left ones on a tie."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, 0
            for k, pair in enumerate(map(add, parts, parts[1:])):
                if pair in scores and (best is None or scores[pair] > best):
                    best, at = scores[pair], k
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` leaves exactly these two pieces."""
        if not left or (left[-1], right[0]) not in self.joined:
            return True
        known = self.follows.get((left, right))
        if known is None:
            known = self.follows[left, right] = self.merged(left + right) == [left, right]
        return known

    def count(self, text: str) -> int:
        """Tokens of ``text`` from the start state; runs that begin with spaces are counted once and kept."""
        known, total = self.runs, 0
        for run in RUN.findall(text):
            tokens = known.get(run)
            if tokens is None:
                tokens = known[run] = self.walk(run)
            total += tokens
        if self.transitions > MOST_TRANSITIONS:
            self.forget()
        if len(known) > MOST_RUNS:
            known.clear()
        return total

    def walk(self, text: str) -> int:
        state, total = self.start, 0
        for char in text:
            state, more = state[char]
            total += more
        return total


class State(dict):
    """What the text read so far means for later counts; maps a character to (next state, change).

    ``last`` is the last piece of the text so far. ``spans`` lists the earlier
    cuts from which a longer piece may still grow: the characters since the cut,
    the piece before it, and the count there less the count now.
    """

    __slots__ = ("owner", "last", "spans")

    def __init__(self, owner: Transducer, last: str, spans: tuple):
        super().__init__()
        self.owner, self.last, self.spans = owner, last, spans

    def __missing__(self, char: str) -> tuple[State, int]:
        owner = self.owner
        owner.transitions += 1
        if self.last and (self.last[-1], char) not in owner.joined:
            target, change = owner.start[char]
            found = self[char] = (target, change)
            return found
        grown = [(owner.openings.get(since + char, char), piece, less) for since, piece, less in self.spans
                 if since + char in owner.openings]
        grown.append((char, self.last, 0))
        for last, piece, less in grown:
            if (last in owner.scores or len(last) == 1) and owner.may_follow(piece, last):
                break
        change = less + owner.width(last)
        spans = tuple([(since, piece, less - change) for since, piece, less in grown])
        found = self[char] = (owner.state(last, spans), change)
        return found


class PieceTransducer(Transducer):
    """Transducer of a sentencepiece BPE model whose unknown characters fall back to bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        special = (pieces.is_control, pieces.is_unknown, pieces.is_byte, pieces.is_unused)
        super().__init__({pieces.id_to_piece(k): pieces.get_score(k) for k in range(pieces.get_piece_size())
                          if not any(kind(k) for kind in special)})

    def width(self, piece: str) -> int:
        """Tokens of one piece: a character the vocabulary lacks takes one per UTF-8 byte."""
        return 1 if piece in self.scores else len(piece.encode("utf-8", "surrogatepass"))

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(head, count, tail): the text before the first cut, the tokens up to the last cut, the text after it.

        Without a cut the whole chunk is the head and the count is None.
        """
        pairs = list(zip(range(1, 1 + len(chunk)), zip(chunk, chunk[1:])))
        first = next((at for at, pair in pairs if pair not in self.joined), None)
        if first is None:
            return chunk, None, ""
        last = next(at for at, pair in reversed(pairs) if pair not in self.joined)
        return chunk[:first], self.count(chunk[first:last]), chunk[last:]

    def joined_maps(self, left: tuple, right: tuple) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks from the maps of each."""
        head, count, tail = left
        if count is None:
            return head + right[0], right[1], right[2]
        if right[1] is None:
            return head, count, tail + right[0]
        return head, count + self.count(tail + right[0]) + right[1], right[2]

    def tokens(self, text: str) -> int:
        """Tokens of a whole text, with the space that the model puts before it."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= CHUNK_CHARS:
            return self.count(text)
        maps = [self.chunk_map(text[at:at + CHUNK_CHARS]) for at in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            maps = [self.joined_maps(*maps[at:at + 2]) if at + 1 < len(maps) else maps[at]
                    for at in range(0, len(maps), 2)]
        head, count, tail = maps[0]
        return self.count(head) + (count or 0) + self.count(tail)


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the token count of ``text_column`` under a sentencepiece BPE model as the column ``into``.

    Counts leave out begin and end marks; marks written inside a text are plain
    text. Null and empty texts count 0. Rows and other columns stay as they are;
    a column already named ``into`` is replaced.
    """
    model = Path(model_path).read_bytes()

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compiled = kept(("transducer", model), lambda: PieceTransducer(model))
        for texts in batches:
            yield pd.Series([compiled.tokens(text) if text else 0 for text in texts], dtype="int64")

    return docs.withColumn(into, tokens(F.col(text_column)))


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (count_tokens(docs, model_path)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
