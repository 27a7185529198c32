"""Remove passages that repeat across documents.

A passage repeats if a window of ``length`` consecutive words also starts in a
document with a smaller id. Short anchors find such windows without hashing
every one of them: anchors are taken only at positions whose remainder modulo
PERIOD is in COVER. COVER is a difference cover, so for any two positions some
common shift below PERIOD brings both onto it; hence two equal windows always
share an aligned anchor. Only windows around shared anchors are then extended
to full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from shopmetrics.llm.bloom import key_filter, passes
from shopmetrics.llm.names import with_plain_names
from shopmetrics.llm.storage import keep
from shopmetrics.llm.wordscan import Words, find_words, run_fits, runs, slices, word_hashes

PERIOD, COVER = 7, (0, 1, 3)
_COVERED = np.isin(np.arange(PERIOD), COVER)
_SECOND = 0x1B873593CC9E2D51  # another hash of the same run


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and position of the anchors of all texts with a full window."""
    width = length - PERIOD + 1
    hashes, text = runs(word_hashes(words), width), words.text_of_word()
    text = text[:len(hashes)]
    at = np.arange(len(hashes)) - words.first[text]
    chosen = run_fits(words, width) & _COVERED[at % PERIOD] & (np.diff(words.first)[text] >= length)
    return hashes[chosen], text[chosen], at[chosen]


def _documents_sharing(rows: DataFrame) -> DataFrame:
    """The keys that occur in more than one document, with the smallest document."""
    both = rows.groupBy("key").agg(F.min("low").alias("low"), F.max(F.col("low") + F.col("more")).alias("high"))
    return both.where("low < high").select("key", "low")


def _once_per_batch(keys: np.ndarray, doc: np.ndarray) -> list[np.ndarray]:
    """Each key once with its smallest document and how far the largest is from it, in the order first seen."""
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    low, high = doc[first].copy(), doc[first].copy()
    np.minimum.at(low, group, doc)
    np.maximum.at(high, group, doc)
    order = np.argsort(first)
    return [keys[first][order].view(np.int64), low[order], (high - low)[order]]


def _batch(columns: list[np.ndarray], names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [n.split()[0] for n in names.split(", ")])


def _candidate_windows(words: Words, anchors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, text and position of the full windows that hold one of the given anchors of their text."""
    at = np.repeat(words.first[:-1], anchors.value_lengths().to_numpy()) + anchors.flatten().to_numpy()
    near = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
    np.add.at(near, at + 1, -1)
    fits = run_fits(words, length)
    number = np.flatnonzero((np.cumsum(near)[:len(fits)] > 0) & fits)
    text = words.text_of_word()[number]
    return number, text, number - words.first[text]


def repeated_windows(docs: DataFrame, length: int = 13) -> DataFrame:
    """doc_id and the sorted word positions (from 0) at which a window starts that also starts in a smaller doc_id.

    Documents without such windows have no row. ``doc_id`` must be unique.
    """
    if length <= PERIOD:
        raise ValueError(f"windows need more than {PERIOD} words")
    texts = docs.select("doc_id", "text")
    once, each = "key long, low long, more long", "key long, doc_id long, at int"

    def anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=2 << 20):
            hashes, text, _ = _anchors(find_words(rows.column("text")), length)
            yield _batch(_once_per_batch(hashes, rows.column("doc_id").to_numpy()[text]), once)

    def anchor_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            hashes, text, at = _anchors(find_words(rows.column("text")), length)
            likely = passes(wanted.value, hashes)
            hashes, text, at = hashes[likely], text[likely], at[likely]
            yield _batch([hashes.view(np.int64), rows.column("doc_id").to_numpy()[text], at.astype(np.int32)], each)

    # Rows are already combined per batch, so they go straight to their key.
    shared = keep(_documents_sharing(texts.mapInArrow(anchor_keys, once).repartition("key")), "anchors")
    # Most anchors are in one document only and stop where they are found.
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(shared.select("key")))
    places = texts.mapInArrow(anchor_places, each).join(shared, "key")
    found = F.collect_list(F.struct("at", (F.col("doc_id") > F.col("low")).alias("again")))
    flagged = keep(places.groupBy("doc_id").agg(found.alias("found")).select(
        "doc_id", F.col("found.at").alias("anchors"), F.filter("found", lambda x: x["again"])["at"].alias("again")), "anchors")

    # 96 bits name a window; both uses below share one shuffle of the texts.
    around, names = texts.join(flagged, "doc_id"), "key long, key2 int, doc_id long, at int"

    def windows(column: str) -> DataFrame:
        """All full windows around the anchors in ``column``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in slices(batches):
                words = find_words(rows.column("text"))
                number, text, at = _candidate_windows(words, rows.column(column), length)
                hashes = word_hashes(words)
                key, key2 = runs(hashes, length)[number], runs(hashes, length, seed=_SECOND)[number]
                yield _batch([key.view(np.int64), key2.astype(np.uint32).view(np.int32), rows.column("doc_id").to_numpy()[text], at.astype(np.int32)], names)

        return around.mapInArrow(run, names)

    # Written before the join, which can then split a passage that very many documents share.
    shared = windows("anchors").groupBy("key", "key2").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    first = keep(shared.where("low < high").select("key", "key2", "low"), "windows")
    # Only windows with an anchor that an earlier document has can be repeats.
    repeats = windows("again").join(first, ["key", "key2"]).where("doc_id > low")
    return repeats.groupBy("doc_id").agg(F.sort_array(F.collect_list("at")).alias("windows"))


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """``docs`` with the words of repeated windows removed, and columns ``n_words``, ``n_removed`` and ``kept``.

    ``kept`` is what is left, words joined by one blank; null and empty texts
    have no words. ``doc_id`` must be unique and not null. Other columns pass
    through, but for clashing ones, which are replaced.
    """
    return with_plain_names(docs, lambda plain: _without_repeats(plain, length), added=("n_words", "n_removed", "kept"))


def _without_repeats(docs: DataFrame, length: int) -> DataFrame:
    columns = docs.columns
    found = repeated_windows(docs, length).select(F.col("doc_id").alias("_id"), F.col("windows").alias("_windows"))
    joined = docs.join(keep(found, "repeats"), F.col("doc_id") == F.col("_id"), "left").drop("_id")
    added = "n_words long, n_removed long, kept string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = find_words(rows.column("text"))
            starts = rows.column("_windows")
            lengths = np.nan_to_num(starts.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            at = np.repeat(words.first[:-1], lengths) + starts.flatten().to_numpy()
            covered = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + length, -1)
            left = np.cumsum(covered)[:-1] == 0
            kept = _joined(words, left)
            before = np.concatenate([[0], np.cumsum(left)])[words.first]
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in columns), pa.array(np.diff(words.first)), pa.array(np.diff(words.first) - np.diff(before)), kept],
                [*columns, "n_words", "n_removed", "kept"])

    return joined.mapInArrow(run, StructType(docs.schema.fields + StructType.fromDDL(added).fields))


def _joined(words: Words, left: np.ndarray) -> pa.Array:
    """The chosen words of each text, joined by one blank."""
    start, stop = words.start[left], words.stop[left]
    text = words.text_of_word()[left]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    size = stop - start + ~last  # with the blank after it
    end = np.cumsum(size)
    source = np.repeat(start - (end - size), size) + np.arange(end[-1] if len(end) else 0)
    data = np.append(words.data, np.uint8(0x20))[np.minimum(source, len(words.data))]
    data[end[~last] - 1] = 0x20
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text, size, len(words.first) - 1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
