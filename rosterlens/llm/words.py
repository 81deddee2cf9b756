"""Word and shingle hashes of Arrow text columns, computed on their UTF-8 buffers.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D; letters A to Z count as a to z. Hashes have 64 bits, so texts are compared
without building a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes handled at a time; intermediate arrays take about 40 times as much.
BLOCK_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, _STEP, dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data, offsets


def _block_hashes(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in a block; ``first`` marks the bytes that begin a text."""
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    kept = np.flatnonzero(inside)
    begin = np.searchsorted(kept, starts)
    lengths = np.diff(np.append(begin, len(kept)))
    place = np.arange(len(kept)) - np.repeat(begin, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else np.cumprod(np.full(longest, _STEP, dtype=np.uint64))
    return starts, mix(np.add.reduceat(_BYTE_CODE[data[kept]] * powers[place], begin))


def _block_ends(data: np.ndarray, begin: int, end: int) -> Iterator[int]:
    """Cut points of about one block each that never fall inside a word."""
    while end - begin > BLOCK_BYTES:
        cut = begin + BLOCK_BYTES
        while cut < end:
            spaces = np.flatnonzero(_SPACE[data[cut:cut + 4096]])
            if len(spaces):
                cut += int(spaces[0])
                break
            cut += 4096
        cut = min(cut, end)
        yield cut
        begin = cut
    if end > begin:
        yield end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and for each text the offset of its first word."""
    data, offsets = utf8_buffers(column)
    hashes, starts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    begin = int(offsets[0])
    for end in _block_ends(data, begin, int(offsets[-1])):
        first = np.zeros(end - begin, dtype=bool)
        inner = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)]
        first[inner - begin] = True
        at, found = _block_hashes(data[begin:end], first)
        starts.append(at + begin)
        hashes.append(found)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(column: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words, offsets = word_hashes(column)
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        runs = runs * _STEP + words[k:k + len(runs)]
    runs = mix(runs)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        if end - begin >= width:
            yield np.unique(runs[begin:end - width + 1])
        elif end > begin:
            whole = np.uint64(end - begin)
            for word in words[begin:end]:
                whole = np.uint64((int(whole) * int(_STEP) + int(word)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, dtype=np.uint64)
