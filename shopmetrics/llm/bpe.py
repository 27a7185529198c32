"""Byte-level BPE encoding of many texts with the ``tokenizers`` library.

The encoder's pre-tokens never reach over a blank that follows a visible
character, so a text is cut there and each distinct piece is encoded once; a
worker keeps the pieces it met first, which are mostly the frequent ones.
Texts with other white space before a blank are encoded whole. Either way the
ids are those the library gives for the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEPT_PIECES = 250_000    # remembered per worker, which lives on after its task
BATCH_BYTES = 2 << 20    # text per call that keeps memory low and repeats many
_CUT = "\x01"
# White space (as Unicode and as the library see it) before a blank, or the cut mark itself.
_WHOLE = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x0b\x1c-\x1f] |\x01"
_TOGETHER = 4096         # pieces encoded as one string


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class BpeEncoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        # A special token spelt out in a text may hold blanks, so such texts are encoded whole.
        special = [re.escape(t.content) for t in self._library.get_added_tokens_decoder().values()]
        self._whole = "|".join([_WHOLE, *special])
        # The vocabulary spells each byte as one character.
        vocabulary = self._library.get_vocab(with_added_tokens=True)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._token_bytes[i] = len(token)
        self._known: dict[str, int] = {}
        self._ids, self._at = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(x.ids, np.uint32) for x in self._library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.empty(0, np.uint32), *ids]), np.array([len(x) for x in ids], np.int64)

    def _after_blanks(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for pieces that each start with a blank: encoded in one string, told apart by length."""
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for i in range(0, len(pieces), _TOGETHER):
            part = pieces[i:i + _TOGETHER]
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.cast(pa.string())), "")[0]
            got = self._each([joined.as_py()])[0]
            token_end = np.cumsum(self._token_bytes[got])
            piece_end = np.cumsum(pc.binary_length(part).to_numpy())
            last = np.searchsorted(token_end, piece_end)
            ids.append(got)
            counts.append(np.diff(last + 1, prepend=0))
        return np.concatenate(ids), np.concatenate(counts)

    def __call__(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's begin (the end as last entry).

        Null counts as empty. With ``end``, each text's ids are followed by that id.
        """
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, self._whole)
        # Whole texts stand as one (empty) piece; the others are cut before each blank.
        lists = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), " ", _CUT + " "), _CUT)
        coded = lists.flatten().dictionary_encode()
        pieces, number = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        first = _starts(pc.list_value_length(lists).to_numpy())

        # Each distinct piece gets a place in the pool: remembered ones, then new ones, then whole texts.
        place = np.fromiter(map(self._known.get, pieces.to_numpy(zero_copy_only=False), repeat(-1)), np.int64, len(pieces))
        blank = pc.starts_with(pieces, " ").to_numpy(zero_copy_only=False)
        inner, outer = np.flatnonzero((place < 0) & blank), np.flatnonzero((place < 0) & ~blank)
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        new = pieces.take(pa.array(inner))
        inner_ids, inner_counts = self._after_blanks(new)
        other_ids, other_counts = self._each(pieces.take(pa.array(outer)).to_pylist() + texts.take(pa.array(rows)).to_pylist())
        known = len(self._known)
        place[inner] = known + np.arange(len(inner))
        place[outer] = known + len(inner) + np.arange(len(outer))
        number = place[number]
        number[first[rows]] = known + len(inner) + len(outer) + np.arange(len(rows))
        tail = np.array([] if end is None else [end], np.uint32)
        pool = np.concatenate([self._ids, inner_ids, other_ids, tail])
        pool_at = _starts(np.concatenate([np.diff(self._at), inner_counts, other_counts, [len(tail)]]))
        if known < KEPT_PIECES:
            self._known.update(zip(new[:KEPT_PIECES - known].to_numpy(zero_copy_only=False), count(known)))
            self._ids, self._at = pool[:pool_at[len(self._known)]].copy(), pool_at[:len(self._known) + 1].copy()

        if end is not None:
            number = np.insert(number, first[1:], len(pool_at) - 2)
            first = first + np.arange(len(first))
        lengths = np.diff(pool_at)[number]
        at = _starts(lengths)
        return pool[np.repeat(pool_at[number] - at[:-1], lengths) + np.arange(at[-1])], at[first]


@lru_cache(maxsize=1)
def encoder(path: str) -> BpeEncoder:
    """One encoder per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return BpeEncoder(path)
