"""Pack tokenised documents into fixed-length training sequences.

Multiway differencing after Karmarkar and Karp: every piece starts as a partial
partition with one filled window; the two partial partitions with the largest
imbalance are merged so that one's full windows meet the other's empty ones,
until one partition of near-equal windows is left. If a window exceeds the
capacity, the partition is made anew with one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shopmetrics.llm.bpe import BATCH_BYTES, encoder
from shopmetrics.llm.wordscan import slices

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balanced_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, with the windows' sums near equal."""
    if windows == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    heap, merged = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-int(size), i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, sums = heapq.heappop(heap)
        _, b, other = heapq.heappop(heap)
        sums = sums + other[::-1]  # both are in descending order
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        merged.append((a, b, order))
        heapq.heappush(heap, (-int(sums[0]), len(sizes) + len(merged) - 1, sums))
    # Unwind: tell each part of a merge which final window its slots became.
    window = {heap[0][1]: np.arange(windows)}
    for k in range(len(merged) - 1, -1, -1):
        a, b, order = merged[k]
        slots = np.empty(windows, np.int64)
        slots[order] = window.pop(len(sizes) + k)
        window[a], window[b] = slots, slots[::-1]
    return np.array([window[i][0] for i in range(len(sizes))])


def fit_windows(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Near-equal windows that all hold at most ``capacity``, and their number."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balanced_windows(sizes, windows)
        if np.bincount(window, sizes, windows).max() <= capacity:
            return window, windows
        windows += 1


class _Group:
    """Pieces of consecutive documents that are packed together."""

    def __init__(self, capacity: int, windows: int, longest: int):
        self.capacity, self.longest = capacity, longest
        self.room = windows * capacity - windows * (capacity // 80)  # slack for what differencing leaves uneven
        self.pieces: list[tuple[int, int, int, np.ndarray]] = []
        self.total = 0

    def add(self, doc: int, start: int, ids: np.ndarray, doc_tokens: int) -> int:
        """Take as much of a document as fits and return how much that is."""
        taken = min(len(ids), self.room - self.total)
        parts = -(-taken // self.longest)
        for part in np.array_split(np.arange(taken), parts):
            self.pieces.append((doc, start + int(part[0]), doc_tokens, ids[part[0]:part[-1] + 1]))
        self.total += taken
        return taken

    def rows(self, next_sequence: int) -> tuple[list[tuple], int]:
        window, windows = fit_windows(np.array([len(p[3]) for p in self.pieces]), self.capacity)
        filled, out = np.zeros(windows, np.int64), []
        for (doc, start, doc_tokens, ids), w in zip(self.pieces, window):
            out.append((doc, start, len(ids), doc_tokens, next_sequence + int(w), int(filled[w]), ids.tobytes()))
            filled[w] += len(ids)
        return out, next_sequence + windows


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, windows: int = 64,
         longest_piece: int = 256) -> DataFrame:
    """Cut and pack the texts of ``docs`` (doc_id, text; other columns are left out).

    A document is its ids, then ``end_id``; a null or empty text is that id
    alone. Whole windows of long documents become sequences of their own; the
    rest is cut into even pieces of at most ``longest_piece`` and packed in
    groups of about ``windows`` sequences, inside the tasks that read the
    documents, so nothing is shuffled and memory stays at one group. A repeated
    row is packed again. Sequence ids are unique; they hold the input part in
    their upper bits. An empty table gives no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                            for name, kind in (f.split() for f in PIECES.split(", "))])
        out: list[tuple] = []
        group = _Group(capacity, windows, longest_piece)

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

        for rows in slices(batches, most_bytes=BATCH_BYTES):
            ids, at = encoder(tokenizer)(rows.column("text"), end=end_id)
            for i, doc in enumerate(rows.column("doc_id").to_pylist()):
                own = ids[at[i]:at[i + 1]]
                done = len(own) // capacity * capacity
                for start in range(0, done, capacity):
                    out.append((doc, start, capacity, len(own), sequence, 0, own[start:start + capacity].tobytes()))
                    sequence += 1
                while done < len(own):
                    done += group.add(doc, done, own[done:], len(own))
                    if group.total == group.room:
                        more, sequence = group.rows(sequence)
                        out += more
                        group = _Group(capacity, windows, longest_piece)
                if len(out) > 4096:
                    yield batch()
                    out = []
        if group.pieces:
            out += group.rows(sequence)[0]
        if out:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)
