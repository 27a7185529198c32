"""Near-duplicate texts by b-bit MinHash.

Texts are sets of word shingles. Bands of minima propose candidates; packed low
bits of all minima estimate a pair's similarity, corrected for chance
collisions, and sort out what is clearly below the threshold; the rest is
confirmed on the full sets.

Large groups of copies are never expanded into all pairs. Equal sets count as
one. In each band's bucket every text is compared with one pivot; then, once
components are known, texts outside the pivot's component are compared with
all members of the bucket that are still in another component. These get a
longer signature first, which leaves few pairs to confirm. So every candidate
pair is either compared or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopmetrics.llm.bloom import only_likely
from shopmetrics.llm.components import components
from shopmetrics.llm.storage import keep
from shopmetrics.llm.wordscan import find_words, run_fits, runs, slices, word_hashes

SHINGLE = 5
BANDS, ROWS = 32, 4    # a pair at 0.75 shares no band in 5 of a million cases
BITS = 2               # kept of each minimum
MINIMA = BANDS * ROWS
LONG = 2048            # minima of the longer signature, one bit each
_rng = np.random.default_rng(20)
_LOW, _HIGH = (_rng.integers(0, 1 << 31, LONG, dtype=np.uint32) * np.uint32(2) + np.uint32(1) for _ in range(2))


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each text's begin.

    A-Z count as a-z. A text with fewer words is one shingle, without words none.
    """
    words = find_words(texts, lower=True)
    hashes, n = word_hashes(words), len(words.first) - 1
    fits = run_fits(words, width)
    text, keys = words.text_of_word()[:len(fits)][fits], runs(hashes, width)[fits]
    counts = np.diff(words.first)
    for size in range(1, width):  # short texts: the whole sequence
        rows = np.flatnonzero(counts == size)
        if len(rows):
            text, keys = np.concatenate([text, rows]), np.concatenate([keys, runs(hashes, size, seed=2 * size + 0x51ED2701)[words.first[rows]]])
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.searchsorted(text[new], np.arange(n + 1))


def _signatures(keys: np.ndarray, starts: np.ndarray, minima: int = MINIMA) -> np.ndarray:
    """The minima of each non-empty set, one row per hash function."""
    low, high = keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.uint32)
    out = np.empty((minima, len(starts)), np.uint32)
    for k in range(minima):
        out[k] = np.minimum.reduceat(low * _LOW[k] + high * _HIGH[k], starts)
    return out


def _packed(minima: np.ndarray, bits: int) -> np.ndarray:
    """A few bits of each minimum, packed into 64-bit words; one row per set.

    Minima are mixed first: their own lowest bits hardly depend on the hash function.
    """
    few = ((minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)).astype(np.uint64).reshape(-1, 64 // bits, minima.shape[1])
    return np.bitwise_or.reduce(few << (bits * np.arange(64 // bits, dtype=np.uint64))[None, :, None], axis=1).view(np.int64).T


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_a and set_b (a 128-bit name of the set), bands, bits (packed low bits) per row of ``docs``."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=1 << 18):  # small enough for the cache
            keys, at = shingle_sets(rows.column("text"))
            n = np.diff(at)
            filled = np.flatnonzero(n)
            names, bands, bits = np.zeros((2, len(n)), np.int64), [None] * len(n), [None] * len(n)
            if len(filled):
                starts = at[filled]
                for k, odd in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)):
                    mixed = (keys ^ (keys >> np.uint64(31))) * np.uint64(odd)
                    names[k, filled] = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts).view(np.int64)
                minima = _signatures(keys, starts)
                band = np.arange(BANDS, dtype=np.uint64)[:, None] * np.ones(len(filled), np.uint64)
                for r in range(ROWS):
                    band = (band ^ minima[r::ROWS]) * np.uint64(0x9FB21C651E98DF25)
                    band ^= band >> np.uint64(32)
                for i, b, w in zip(filled, band.view(np.int64).T, _packed(minima, BITS)):
                    bands[i], bits[i] = b, w
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n), pa.array(names[0]), pa.array(names[1]),
                                              pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>")


def estimated_similarity(x: Column, y: Column) -> Column:
    """Similarity from packed bits: the share of equal minima, less what chance makes equal."""
    unequal = F.lit(0)
    for i in range(MINIMA * BITS // 64):
        differ = x[i].bitwiseXOR(y[i])
        any_bit = differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555))
        unequal = unequal + F.bit_count(any_bit)
    chance = 2.0 ** -BITS
    return (1 - unequal / F.lit(float(MINIMA)) - chance) / (1 - chance)


def least_estimate(similarity: float, minima: int, bits: int) -> float:
    """Five standard deviations below ``similarity``: what a pair that similar never gets to."""
    chance = 2.0 ** -bits
    agree = similarity + (1 - similarity) * chance
    return similarity - 5 * (agree * (1 - agree) / minima) ** 0.5 / (1 - chance)


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """id and keys (its sorted shingle hashes) of the documents in ``ids`` (id), and of a few others by chance."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            keys, at = shingle_sets(rows.column("text"))
            raw = keys.tobytes()
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array([raw[8 * i:8 * j] for i, j in zip(at, at[1:])], pa.binary())],
                                             ["id", "keys"])

    # Most texts are dropped where they are read, and none is shuffled; later joins take out the few that pass by chance.
    return keep(only_likely(docs.select("doc_id", "text"), "doc_id", ids, collect, "id long, keys binary"), "shingles")


def _long_signatures(sets: DataFrame) -> DataFrame:
    """doc_id and LONG bits, one per minimum, of each non-empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text="keys", most_bytes=1 << 18):
            each = [np.frombuffer(v.as_buffer(), np.uint64) for v in rows.column("keys")]
            starts = np.cumsum([0, *(len(x) for x in each[:-1])])
            words = _packed(_signatures(np.concatenate(each), starts, LONG), bits=1)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(list(words), pa.list_(pa.int64()))], ["doc_id", "long"])

    return sets.where("length(keys) > 0").mapInArrow(run, "doc_id long, long array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            similar = []
            for x, y in zip(rows.column("x"), rows.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    full = (pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("keys").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("keys").alias("y")), "b").select("a", "b", "x", "y"))
    return full.mapInArrow(compare, "a long, b long")


def _undecided(members: DataFrame, found: DataFrame) -> DataFrame:
    """band, doc_id, component and outside (of the pivot's component) in the buckets that pivots did not connect."""
    pivots = members.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 2").select("band", "pivot")
    label = found.select(F.col("node").alias("doc_id"), "component")
    whose = found.select(F.col("node").alias("pivot"), F.col("component").alias("main"))
    placed = members.join(pivots.join(whose, "pivot", "left"), "band").join(label, "doc_id", "left").where("doc_id != pivot")
    placed = keep(placed.select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"),
                                (F.coalesce("component", "doc_id") != F.coalesce("main", "pivot")).alias("outside")), "placed")
    return placed.join(placed.where("outside").select("band").distinct(), "band", "left_semi")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``docs`` (doc_id, text).

    Texts are linked if their sets share at least ``percent`` of their union;
    ``component_id`` is the smallest doc_id that links reach. Null and empty
    texts are linked with nothing. ``doc_id`` must not be null.
    """
    sketches = keep(sketch(docs), "sketches")
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    same = filled.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    single = filled.join(classes.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    members = keep(single.select("doc_id", F.explode("bands").alias("band")), "bands")
    pivots = members.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1").select("band", "pivot")
    bits = single.select("doc_id", "bits")
    likely = least_estimate(percent / 100, MINIMA, BITS)
    starred = members.join(pivots, "band").where("doc_id > pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    starred = (starred.join(bits.select(F.col("doc_id").alias("a"), F.col("bits").alias("x")), "a")
               .join(bits.select(F.col("doc_id").alias("b"), F.col("bits").alias("y")), "b"))
    starred = keep(starred.where(estimated_similarity(F.col("x"), F.col("y")) >= likely).select("a", "b"), "pairs")
    ends = starred.select(F.col("a").alias("id")).union(starred.select("b")).distinct()
    links = keep(same.where("a > b").union(_confirmed(starred, _sets(docs, ends), percent)), "links")
    found = keep(components(links), "components")

    # What the pivots left: bucket members outside their pivot's component, against all others there. All
    # estimates are part of the join, so pairs that are clearly unlike never leave it.
    placed = keep(_undecided(members, found), "undecided")
    sets = _sets(docs, placed.select(F.col("doc_id").alias("id")).distinct())
    about = _long_signatures(sets).join(single.select("doc_id", "n_shingles", "bits", "bands"), "doc_id")
    placed = keep(placed.join(keep(about, "signatures"), "doc_id"), "placed")
    x, y = placed.where("outside").alias("x"), placed.alias("y")
    fits = (F.least("x.n_shingles", "y.n_shingles") * 100 >= F.greatest("x.n_shingles", "y.n_shingles") * percent)
    alike = estimated_similarity(F.col("x.bits"), F.col("y.bits")) >= likely
    unequal = F.aggregate(F.zip_with("x.long", "y.long", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, k: n + k)
    very_alike = 1 - 2 * unequal / F.lit(float(LONG)) >= least_estimate(percent / 100, LONG, 1)
    # A pair meets in every band that it shares; the first one counts.
    here = F.get(F.filter(F.zip_with("x.bands", "y.bands", lambda a, b: F.when(a == b, a)), lambda b: b.isNotNull()), F.lit(0)) == F.col("x.band")
    once = ~F.col("y.outside") | (F.col("x.doc_id") > F.col("y.doc_id"))
    left = x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & once & fits & alike & very_alike & here)
    left = keep(left.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")), "pairs")
    rest = keep(_confirmed(left, sets, percent), "links")
    if not rest.isEmpty():
        found = keep(components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest)), "components")

    return (sketches.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
