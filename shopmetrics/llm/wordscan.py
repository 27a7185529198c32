"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; in UTF-8 these bytes never occur inside another
character. Everything here works on one Arrow batch inside a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 1024


class Words(NamedTuple):
    data: np.ndarray    # the texts' bytes, one after the other
    first: np.ndarray   # word number at which each text begins; one more entry than texts
    start: np.ndarray   # byte at which each word begins
    stop: np.ndarray    # byte after its end

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most_bytes`` of text (one row at least), to bound memory.

    Python workers outlive their task; what Arrow holds in reserve is given back at its end.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(size) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts (with the end as last entry). Null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None and len(texts) else np.empty(0, np.uint8)
    return raw, at - at[0]


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z turned into a-z."""
    return _LOWER[data]


def find_words(texts: pa.Array, lower: bool = False, separator: np.ndarray = _SEPARATOR) -> Words:
    """Where the words of each text are; ``lower`` turns A-Z into a-z first.

    ``separator`` tells for each of the 256 bytes whether it parts words.
    """
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~separator[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(at))  # a text's edge also ends a word
    begins[at[filled]] = inside[at[filled]]
    ends[at[filled + 1] - 1] = inside[at[filled + 1] - 1]
    start = np.flatnonzero(begins)
    return Words(data, np.searchsorted(start, at), start, np.flatnonzero(ends) + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time."""
    start, length = words.start, words.stop - words.start
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    out = _mixed(eight[start] & _MASKS[np.minimum(length, 8)] ^ (length.astype(np.uint64) << np.uint64(56)))
    more, at = np.flatnonzero(length > 8), 8
    while len(more) and at < _LONG_WORD:
        out[more] = _mixed(out[more] ^ eight[start[more] + at] & _MASKS[np.minimum(length[more] - at, 8)])
        at += 8
        more = more[length[more] > at]
    for i in more:
        digest = hashlib.blake2b(words.data[start[i]:words.stop[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


def runs(hashes: np.ndarray, length: int, seed: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """A hash of every run of ``length`` words, by its first word; runs may cross texts, see ``run_fits``."""
    n = max(0, len(hashes) - length + 1)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= np.uint64(seed)
        out += hashes[k:k + n]
    return _mixed(out)


def run_fits(words: Words, length: int) -> np.ndarray:
    """Whether the run of ``length`` words from each word on stays in the word's text."""
    n = max(0, len(words.start) - length + 1)
    ends = np.repeat(words.first[1:], np.diff(words.first))[:n]
    return np.arange(n) + length <= ends
