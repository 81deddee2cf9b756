"""Token ids of whole texts under a byte-level BPE vocabulary file (tokenizers JSON)."""

from __future__ import annotations

import json
import re
from functools import cached_property

# How this family of vocabularies parts a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The quick encoder's pattern runs out of stack on far longer blanks.
LONG_BLANK = 10_000
BLANK = re.compile(r"\s{%d}" % LONG_BLANK)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary entry: itself if it prints, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + k): byte for k, byte in enumerate(others)}


class ByteBpe:
    """Encodes texts to the ids that the ``tokenizers`` library gives for the same file.

    ``tiktoken`` does the work, in a quarter of the time; entries must be numbered
    in the order of their merges, as byte-level vocabularies are. With ``marks``, the
    vocabulary's special strings inside a text become their special ids, else they are
    plain text.
    """

    def __init__(self, vocabulary: bytes, marks: bool):
        import tiktoken

        described, letters = json.loads(vocabulary), byte_letters()
        special = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.entries = {number: bytes(letters[letter] for letter in entry)
                        for entry, number in described["model"]["vocab"].items() if entry not in special}
        self.quick = tiktoken.Encoding("byte_bpe", pat_str=WORDS, special_tokens=special,
                                       mergeable_ranks={entry: number for number, entry in self.entries.items()})
        self.vocabulary, self.marks = vocabulary, marks

    @cached_property
    def thorough(self):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(self.vocabulary.decode("utf-8"))
        library.encode_special_tokens = not self.marks
        return library

    def ids(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end marks."""
        if len(text) > LONG_BLANK and BLANK.search(text):
            return self.thorough.encode(text, add_special_tokens=False).ids
        if not self.marks:
            return self.quick.encode_ordinary(text)
        return self.quick.encode(text, allowed_special="all")
