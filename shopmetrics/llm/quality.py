"""A quality score for texts: an additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so have the few pairs of
features that interact most. The tables are learned by cyclic boosting: each
turn fits one shallow tree to what the others leave unexplained and adds it to
its table. A score is a sum of table entries, so it can be read and checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shopmetrics.llm.wordscan import find_words, run_fits, runs, slices, text_bytes, word_hashes

FEATURES = ["bytes", "words", "bytes_per_word", "upper", "symbols", "digits", "accents", "line_breaks",
            "distinct_words", "distinct_runs", "symbol_ends", "longest_word", "top_byte"]
LABELLED = 20_000  # most labelled rows to learn from
SLICE_BYTES = 1 << 18  # text looked at together; a worker needs some 40 times as much

_KIND = np.zeros(256, np.uint8)  # 1 A-Z, 2 a-z, 3 digits, 4 white space, 5 other ASCII, 6 beyond ASCII
_KIND[:128], _KIND[128:] = 5, 6
_KIND[ord("A"):ord("Z") + 1], _KIND[ord("a"):ord("z") + 1], _KIND[ord("0"):ord("9") + 1] = 1, 2, 3
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 4


def _distinct(keys: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Distinct keys per text."""
    bits = max(1, int(n).bit_length())
    packed = np.sort((text.astype(np.uint64) << np.uint64(64 - bits)) | (keys >> np.uint64(bits)))
    first = np.concatenate([[True], packed[1:] != packed[:-1]]) if len(packed) else np.empty(0, bool)
    return np.bincount((packed[first] >> np.uint64(64 - bits)).astype(np.int64), minlength=n)


def _count(hits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many of ``hits`` are true from each of ``at`` to the next."""
    out, filled = np.zeros(len(at) - 1, np.int64), np.flatnonzero(np.diff(at))
    if len(filled):
        out[filled] = np.add.reduceat(hits, at[filled], dtype=np.int64)
    return out


def features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; shares are 0 where there is nothing to count (null or empty texts)."""
    words = find_words(texts)
    data, at = text_bytes(texts)
    n, size = len(at) - 1, np.diff(at)
    kind = _KIND[data]
    upper, lower, digits, symbols, accents = (_count(kind == k, at) for k in (1, 2, 3, 5, 6))
    breaks = _count(data == 0x0A, at)
    number, text = np.diff(words.first), words.text_of_word()
    hashes = word_hashes(words)
    fits = run_fits(words, 3)
    triples = runs(hashes, 3)[fits]
    length = words.stop - words.start
    longest = np.zeros(n, np.int64)
    filled = np.flatnonzero(number)
    if len(filled):
        longest[filled] = np.maximum.reduceat(length, words.first[filled])
    ends = np.bincount(text[_KIND[words.data[words.stop - 1]] == 5], minlength=n)
    spread = np.bincount(text, length.astype(float) ** 2, n)
    share = lambda a, b: np.divide(a, b, out=np.zeros(n), where=np.asarray(b) > 0)
    return np.column_stack([
        np.log1p(size), np.log1p(number), share(size, number), share(upper, upper + lower), share(symbols, size),
        share(digits, size), share(accents, size), share(breaks, number), share(_distinct(hashes, text, n), number),
        share(_distinct(triples, text[:len(fits)][fits], n), np.bincount(text[:len(fits)][fits], minlength=n)),
        share(ends, number), np.log1p(longest), np.sqrt(share(spread, number))])


class Model(NamedTuple):
    edges: list[np.ndarray]                   # per feature, where its bins part
    intercept: float
    tables: list[np.ndarray]                  # per feature, what each bin adds
    pairs: list[tuple[int, int, np.ndarray]]  # two features and what each pair of coarse bins adds

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        bins = _binned(x, self.edges)
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[bins[:, f]]
        for a, b, table in self.pairs:
            total += table[_coarse(bins[:, a], self.edges[a]), _coarse(bins[:, b], self.edges[b])]
        return 1 / (1 + np.exp(-total))


_COARSE = 8  # bins per side of a pair's table


def _binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, f], side="right") for f, e in enumerate(edges)])


def _coarse(bins: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return bins * _COARSE // (len(edges) + 1)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Step per bin of a shallow tree over ordered bins, from the bins' gradient and weight sums."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum()) + 1e-6:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best cut of a pair's table into four parts: step per cell, and its gain."""
    best, out = 0.0, np.zeros_like(g)
    for i in range(1, len(g)):
        for j in range(1, g.shape[1]):
            parts = [(slice(0, i), slice(0, j)), (slice(0, i), slice(j, None)), (slice(i, None), slice(0, j)), (slice(i, None), slice(j, None))]
            gain = sum(_gain(g[p].sum(), h[p].sum()) for p in parts)
            if gain > best:
                best, cut = gain, parts
    if best:
        for p in cut:
            out[p] = g[p].sum() / (h[p].sum() + 1.0)
    return out, best


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 120, pair_rounds: int = 20, n_pairs: int = 4,
        rate: float = 0.15) -> Model:
    """Learn the tables from features and 0/1 labels; without both labels the score is the labels' mean (0.5 without any)."""
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0) for f in range(len(FEATURES))]
    mean = (y.sum() + 0.5) / (len(y) + 1)
    intercept, tables = float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges]
    if len(np.unique(y)) < 2:
        return Model(edges, intercept, tables, [])
    at, total = _binned(x, edges), np.full(len(x), intercept)

    def left() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(tables):
            g, h = left()
            step = rate * _tree(np.bincount(at[:, f], g, len(table)), np.bincount(at[:, f], h, len(table)), depth=2)
            table += step
            total += step[at[:, f]]
    cells = {(a, b): _coarse(at[:, a], edges[a]) * _COARSE + _coarse(at[:, b], edges[b]) for a, b in combinations(range(len(edges)), 2)}

    def cross(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        g, h = left()
        return _cross(*(np.bincount(cells[pair], v, _COARSE ** 2).reshape(_COARSE, _COARSE) for v in (g, h)))

    chosen = sorted(cells, key=lambda pair: -cross(pair)[1])[:n_pairs]
    pairs = [(a, b, np.zeros((_COARSE, _COARSE))) for a, b in chosen]
    for _ in range(pair_rounds):
        for a, b, table in pairs:
            step = rate * cross((a, b))[0]
            table += step
            total += step.ravel()[cells[a, b]]
    return Model(edges, intercept, tables, pairs)


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = LABELLED) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id and a 0/1 column) marks.

    At most ``most`` labelled rows are used, chosen by a hash of their id; rows
    without a label are left out. Only these rows' features reach the driver;
    of documents with the same id and label, one counts.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    known = known.orderBy(F.xxhash64("_id"), "_id", "_label").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=SLICE_BYTES):
            x = features(rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("_label"), *(pa.array(c) for c in x.T)],
                                             ["doc_id", "_label", *FEATURES])

    marked = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_label")
    schema = "doc_id long, _label int, " + ", ".join(f"{f} double" for f in FEATURES)
    one = marked.mapInArrow(run, schema).groupBy("doc_id", "_label").agg(F.min(F.struct(*FEATURES)).alias("x"))
    rows = one.select("doc_id", "_label", "x.*").toPandas().sort_values(["doc_id", "_label"])
    return fit(rows[FEATURES].to_numpy(float), rows["_label"].to_numpy(float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (at least doc_id and text) with a column ``score`` from 0 to 1; null and empty texts get one too."""
    columns = [c for c in docs.columns if c != "score"]
    kept = docs.select(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(features(rows.column("text"))))], [*columns, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
