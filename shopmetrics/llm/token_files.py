"""Token files coded with canonical length-limited Huffman codes.

Codes come from the ids' counts over all documents. Ids are written in
independent blocks of whole documents, in ascending ``doc_id`` order over the
files. A block notes the bit at which every 256th id starts, so a reader
decodes from all these points at once with one table lookup per id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.llm.bpe import BATCH_BYTES, encoder
from shopmetrics.llm.storage import keep, with_total_before
from shopmetrics.llm.wordscan import slices

LONGEST_CODE = 18
BLOCK_IDS = 1 << 18  # a block's runs are decoded side by side, so long blocks need fewer steps
STEP = 256  # ids between noted bit offsets


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits (package-merge); 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    coins = counts[order].astype(np.float64)
    # Each row merges the coins with pairs from the row before; the first 2n - 2 entries of the last
    # row, and the pairs among them traced back, say how many bits each id gets.
    rows = [(coins, np.ones(len(coins), bool))]
    for _ in range(longest - 1):
        before = rows[-1][0]
        both = np.concatenate([coins, before[:len(before) // 2 * 2].reshape(-1, 2).sum(1)])
        by_value = np.argsort(both, kind="stable")
        rows.append((both[by_value], by_value < len(coins)))
    take, n = 2 * len(coins) - 2, np.zeros(len(coins), np.uint8)
    for _, is_coin in reversed(rows):
        own = int(is_coin[:take].sum())
        n[:own] += 1
        take = 2 * (take - own)
    lengths[order] = n
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    codes = np.zeros(len(lengths), np.uint64)
    size = lengths[order].astype(np.int64)
    # The next code is one more than the last, moved left where codes get longer.
    share = np.concatenate([[0], np.cumsum(1 << (LONGEST_CODE - size))[:-1]])
    codes[order] = share >> (LONGEST_CODE - size)
    return codes


def write_bits(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes, first bit highest, and the bit where every STEP-th id starts."""
    size = lengths[ids].astype(np.int64)
    at = np.cumsum(size) - size
    if not len(ids):
        return b"", at.astype(np.uint32)
    word, shift = at >> 5, 64 - (at & 31) - size  # a code of up to 18 bits lies in the 64 bits from a 32-bit word on
    placed = codes[ids] << shift.astype(np.uint64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    both = np.bitwise_or.reduceat(placed, starts)
    out = np.zeros(int(word[-1]) + 3, np.uint32)
    out[word[starts]] |= (both >> np.uint64(32)).astype(np.uint32)
    out[word[starts] + 1] |= (both & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return out.astype(">u4").tobytes(), at[::STEP].astype(np.uint64)


def decode_table(lengths: np.ndarray) -> np.ndarray:
    """For every LONGEST_CODE bits, the id (times 32) that they start with and its code's length."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    size = lengths[order].astype(np.int64)
    table = np.repeat((order.astype(np.int64) << 5) | size, 1 << (LONGEST_CODE - size))
    return np.concatenate([table, np.zeros((1 << LONGEST_CODE) - len(table), np.int64)]).astype(np.uint32)


def read_bits(payload: bytes, starts: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block, decoded from all noted offsets side by side."""
    if not n:
        return np.empty(0, np.uint32)
    words = np.frombuffer(payload, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at, out = starts.astype(np.int64), np.zeros((STEP, len(starts)), np.uint32)
    for k in range(STEP):
        if k == n - (len(starts) - 1) * STEP:  # the last run is over
            at = at[:-1]
        found = table[(pairs[at >> 5] << (at & 31).astype(np.uint64)) >> np.uint64(64 - LONGEST_CODE)]
        out[k, :len(at)] = found >> 5
        at = at + (found & 31)
    return out.T.ravel()[:n]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int | None) -> DataFrame:
    """doc_id and ids (little-endian unsigned 16-bit) of every text, null counting as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, most_bytes=BATCH_BYTES):
            ids, at = encoder(tokenizer)(rows.column("text"), end=end_id)
            if len(ids) and ids.max() >= 1 << 16:
                raise ValueError("the vocabulary has more than 65,536 ids")
            short = pa.py_buffer(ids.astype("<u2").tobytes())
            for i in range(0, rows.num_rows, 2048):
                part = at[i:i + 2049]
                column = pa.Array.from_buffers(pa.large_binary(), len(part) - 1, [None, pa.py_buffer(2 * part), short])
                yield pa.RecordBatch.from_arrays([rows.column("doc_id")[i:i + 2048], column.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; one row per id at most reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(1 << 16, np.int64)
        for rows in batches:
            for ids in rows.column("ids"):
                n += np.bincount(np.frombuffer(ids.as_buffer(), "<u2"), minlength=1 << 16) if len(ids.as_buffer()) > 1 << 16 else 0
            short = [x.as_buffer() for x in rows.column("ids") if len(x.as_buffer()) <= 1 << 16]
            n += np.bincount(np.frombuffer(b"".join(short), "<u2"), minlength=1 << 16)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(n[used])], ["id", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for row in tokens.select("ids").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None) -> None:
    """Write the ids of all texts under ``path``: ``codes`` (length per id) and ``blocks``.

    Null and empty texts have no ids but ``end_id``. Rows with the same id are
    separate documents, next to each other. An empty table gives empty files.
    """
    spark = docs.sparkSession
    tokens = keep(tokenize(docs, tokenizer, end_id), "tokens")
    lengths = code_lengths(count_ids(tokens))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")
    codes = canonical_codes(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, parts, n = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            payload, starts = write_bits(ids, codes, lengths)
            return pa.RecordBatch.from_pylist([{"doc_ids": docs, "n_ids": [len(p) for p in parts], "payload": payload,
                                                "starts": starts.tolist()}], schema=schema)

        schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.list_(pa.int64())), ("payload", pa.binary()),
                            ("starts", pa.list_(pa.int64()))])
        for rows in batches:
            for doc, ids in zip(rows.column("doc_id").to_pylist(), rows.column("ids")):
                docs.append(doc)
                parts.append(np.frombuffer(ids.as_buffer(), "<u2").copy())
                n += len(parts[-1])
                if n >= BLOCK_IDS:
                    yield block()
                    docs, parts, n = [], [], 0
        if docs:
            yield block()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(run, "doc_ids array<long>, n_ids array<long>, payload binary, starts array<long>")
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_ids and ids (little-endian unsigned 32-bit) of every document in the files."""
    row = spark.read.parquet(f"{path}/codes").first()
    table = decode_table(np.frombuffer(row.lengths, np.uint8))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                n = rows.column("n_ids")[i].values.to_numpy()
                at = np.concatenate([[0], np.cumsum(n)])
                ids = read_bits(rows.column("payload")[i].as_py(), rows.column("starts")[i].values.to_numpy(), int(at[-1]), table)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_ids")[i].values, pa.array(n), pa.array([raw[4 * a:4 * b] for a, b in zip(at, at[1:])], pa.binary())],
                    ["doc_id", "n_ids", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(run, "doc_id long, n_ids long, ids binary")


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    digests = read_token_files(spark, path).select("doc_id", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    # Written first: range-sorting reads its rows twice, and these are slow to decode.
    placed = with_total_before(keep(digests, "digests"), ["doc_id", "n_tokens", "ids_crc32"], "n_tokens")
    return placed.select("doc_id", F.col("before").alias("start"), "n_tokens", "ids_crc32")
