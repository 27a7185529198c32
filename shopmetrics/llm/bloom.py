"""Drop rows that a join can't need before they are shuffled, by a Bloom filter of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

BITS = 26     # the filter has 2 ** BITS bits, 8 MB, however many keys there are
HASHES = 3
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def _places(keys: np.ndarray) -> list[np.ndarray]:
    """The bits of each key, one array per hash function."""
    mixed = keys.view(np.uint64) ^ (keys.view(np.uint64) >> np.uint64(32))
    return [(mixed * np.uint64(odd)) >> np.uint64(64 - BITS) for odd in _ODD[:HASHES]]


def key_filter(keys: DataFrame) -> np.ndarray:
    """A filter with the bits of all ``keys`` (one long column) set; at most 2 ** (BITS - 6) rows reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            at = np.unique(np.concatenate(_places(rows.column(0).drop_null().to_numpy())))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["word", "bits"])

    found = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << (BITS - 6), np.uint64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return words


def passes(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of the filter ``words``; False is certain."""
    hit = np.ones(len(keys), bool)
    for at in _places(keys):
        hit &= ((words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)).astype(bool)
    return hit


def only_likely(rows: DataFrame, column: str, keys: DataFrame, then: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
                schema: str | None = None) -> DataFrame:
    """The rows whose ``column`` (long) is among ``keys`` (one long column), and some others by chance.

    Rows with a null are dropped. With very many keys more rows pass, never fewer.
    ``then`` turns what is left into rows of ``schema`` in the same Python
    worker; a step of its own would need a second worker per task.
    """
    shared = rows.sparkSession.sparkContext.broadcast(key_filter(keys))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            key = batch.column(column)
            hit = pc.is_valid(key).to_numpy(zero_copy_only=False) & passes(words, pc.fill_null(key, 0).to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(hit))

    return rows.mapInArrow(lambda batches: then(likely(batches)), schema or rows.schema)
