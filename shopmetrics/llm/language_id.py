"""The language of a text, by prediction by partial matching (PPM) over its bytes.

For each language a tree of byte contexts holds how often each byte followed
each context of up to ``ORDER`` bytes. A byte costs the bits of its share in the
longest context known; where it never followed that context, an escape is paid
and the next shorter context asked, down to equal shares of all 256 bytes. The
language in which the whole text costs the fewest bits is its language. The
counts don't change while texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from shopmetrics.llm.storage import keep
from shopmetrics.llm.wordscan import lower_case, slices, text_bytes

ORDER = 3                  # bytes of context
MOST_CONTEXTS = 2_000_000  # counts that a model holds at most, shared equally by its languages
UNKNOWN = "und"
_BLOCK = 1 << 20           # bytes looked at together
_GRAM = np.uint64((1 << 8 * (ORDER + 1)) - 1)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte with the ``ORDER`` bytes before it as one number, and the text it is in, block by block.

    The newest byte is the highest. Zero bytes stand before a text's start.
    """
    data, at = text_bytes(texts)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    padded = np.zeros(len(data) + ORDER * len(at) + 8, np.uint8)
    for i in range(0, len(data), _BLOCK):
        padded[np.arange(i, min(i + _BLOCK, len(data))) + ORDER * (text[i:i + _BLOCK] + 1)] = lower_case(data[i:i + _BLOCK])
    eight = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    for i in range(0, len(data), _BLOCK):
        inside = text[i:i + _BLOCK]
        yield eight[np.arange(i, i + len(inside)) + ORDER * inside] & _GRAM, inside


class Costs(NamedTuple):
    """What one order of a context tree charges: bits per known (context, byte), and per escape from a known context."""

    known: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    trees: list[list[Costs]]  # per language, from the longest context to none

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language (rows) charges for each gram's newest byte."""
        return np.array([_charge(tree, grams) for tree in self.trees])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _charge(tree: list[Costs], grams: np.ndarray) -> np.ndarray:
    cost, left = np.zeros(len(grams)), np.arange(len(grams))
    for k, order in zip(range(ORDER, -1, -1), tree):
        gram = grams[left] >> np.uint64(8 * (ORDER - k))
        at, found = _find(order.known, gram)
        cost[left[found]] += order.bits[at[found]]
        left, context = left[~found], gram[~found] & np.uint64((1 << 8 * k) - 1)
        at, found = _find(order.contexts, context)
        cost[left[found]] += order.escape[at[found]]
    cost[left] += 8
    return cost


def _tree(grams: np.ndarray, counts: np.ndarray) -> list[Costs]:
    """The costs of all orders from the counts of the longest grams."""
    tree = []
    for k in range(ORDER, -1, -1):
        known, at = np.unique(grams >> np.uint64(8 * (ORDER - k)), return_inverse=True)
        seen = np.bincount(at, counts)
        contexts, at = np.unique(known & np.uint64((1 << 8 * k) - 1), return_inverse=True)
        total, kinds = np.bincount(at, seen), np.bincount(at)
        # A context's escape is as likely as there are different bytes after it.
        tree.append(Costs(known, np.log2((total + kinds)[at] / seen), contexts, np.log2((total + kinds) / kinds)))
    return tree


def learn(docs: DataFrame, most: int = MOST_CONTEXTS) -> Model:
    """Count the contexts of every text of ``docs`` (text, lang); rows without text or lang teach nothing.

    The model keeps the ``most`` frequent counts, as many for each language, so
    its size is bounded however large the corpus is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            langs = rows.column("lang").dictionary_encode()
            code = langs.indices.to_numpy().astype(np.uint64) << np.uint64(32)
            for grams, text in _grams(rows.column("text")):
                counted = pc.value_counts(pa.array(grams | code[text]))
                keys = counted.field("values").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys >> np.uint64(32))), pa.array((keys & _GRAM).astype(np.int64)), counted.field("counts")],
                    ["lang", "gram", "n"])

    known = docs.where("text is not null and lang is not null").select("text", "lang")
    counts = keep(known.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")), "contexts")
    share = max(1, most // max(1, counts.select("lang").distinct().count()))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    table = counts.withColumn("place", place).where(F.col("place") <= share).select("lang", "gram", "n").toArrow()
    lang = table.column("lang").combine_chunks().dictionary_encode() if table.num_rows else pa.array([], pa.string()).dictionary_encode()
    grams, n, code = table.column("gram").to_numpy().astype(np.uint64), table.column("n").to_numpy(), lang.indices.to_numpy()
    names = lang.dictionary.to_pylist()
    order = sorted(range(len(names)), key=names.__getitem__)
    return Model([names[i] for i in order], [_tree(grams[code == i], n[code == i]) for i in order])


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score of every row of ``docs`` (doc_id, text).

    The score is the likelihood of the language among those learned, all held
    equally likely beforehand. Ties go to the first name. A text that is null or
    has no letter is ``und`` with score 0, and so is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = pa.array([*shared.value.languages, UNKNOWN], pa.string())
        for rows in slices(batches):
            texts = rows.column("text")
            total = np.zeros((len(languages) - 1, len(texts)))
            for grams, text in _grams(texts) if len(total) else ():
                coded = pa.array(grams).dictionary_encode()
                bits, at = shared.value.bits(coded.dictionary.to_numpy()), coded.indices.to_numpy()
                for one, cost in zip(total, bits):
                    one += np.bincount(text, cost[at], len(texts))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & (len(total) > 0)
            best, score = np.full(len(texts), len(total)), np.zeros(len(texts))
            if len(total):
                best = np.where(lettered, total.argmin(axis=0), best)
                score = np.where(lettered, 1 / np.exp2(np.maximum(total.min(axis=0) - total, -1000)).sum(axis=0), 0.0)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), languages.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
