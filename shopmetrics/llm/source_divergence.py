"""How much the words of each source differ from those of the other sources of its language.

Every source's word counts over a language's vocabulary are one column of
numbers. The vocabulary is ordered so that words with equal counts stand
together, and each column is kept as runs of equal values. Two sources are
compared run by run: one difference, times the run's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from shopmetrics.llm.storage import keep
from shopmetrics.llm.wordscan import find_words, slices

_NO_LETTER = np.ones(256, dtype=bool)  # all but A-Z, a-z and the bytes of characters beyond ASCII
_NO_LETTER[ord("A"):ord("Z") + 1] = _NO_LETTER[ord("a"):ord("z") + 1] = _NO_LETTER[128:] = False
_CELLS = 4 << 20                       # numbers held together when columns are compared


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, and the sum of each of ``values`` per key."""
    found, at = np.unique(keys, return_inverse=True)
    return found, *(np.bincount(at, v, len(found)).astype(np.int64) for v in values)


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with it); some rows more than once.

    A term is a run of letters and non-ASCII characters, A-Z in lower case.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = find_words(rows.column("text"), lower=True, separator=_NO_LETTER)
            ends = np.concatenate([[0], np.cumsum(words.stop - words.start)]).astype(np.int64)
            letters = words.data[~_NO_LETTER[words.data]]
            terms = pa.LargeStringArray.from_buffers(len(words.start), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
            term, text = terms.indices.to_numpy().astype(np.int64), words.text_of_word()
            lang, source = rows.column("lang").dictionary_encode(), rows.column("source").dictionary_encode()
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            kinds = max(1, len(terms.dictionary))
            pairs, n = _sums(text * kinds + term, np.ones(len(term)))
            keys, n, documents = _sums(group[pairs // kinds] * kinds + pairs % kinds, n, np.ones(len(pairs)))
            group = keys // kinds
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary))),
                 terms.dictionary.take(pa.array(keys % kinds)).cast(pa.string()), pa.array(n), pa.array(documents)],
                ["lang", "source", "term", "n", "docs"])

    return docs.select("text", "lang", "source").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a word, in billionths plus one, exactly."""
    return F.call_function("div", (n + 5).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)"), (total + 5 * terms).cast("decimal(20,0)")) + 1


def _runs(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values of a column start."""
    return np.concatenate([[0], np.flatnonzero(np.diff(column)) + 1]).astype(np.int64)


def _compare(columns: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Sum of the absolute differences between every two columns; row i counts ``times[i]`` times."""
    before = np.concatenate([[0], np.cumsum(times)])
    starts = [_runs(c) for c in columns]
    out = np.zeros((len(columns), len(columns)), np.int64)
    for a in range(len(columns)):
        for b in range(a):
            at = np.union1d(starts[a], starts[b])
            length = np.diff(before[np.append(at, len(times))])
            out[a, b] = np.abs(columns[a][at] - columns[b][at]) @ length
    return out


def _differences(vocabulary: DataFrame) -> DataFrame:
    """lang, a, b, value: parts of the difference between sources a and b (by number, a > b) of each language.

    ``vocabulary`` has one row per set of words with equal shares: lang, times,
    absent (each source's share of a word it lacks), shares (source number and
    share where it has it). Rows should be sorted; every language has at least one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            cuts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]] + [len(names)]
            for first, last in zip(cuts, cuts[1:]):
                absent = np.array(batch.column("absent")[first].as_py(), np.int64)
                step = max(1, _CELLS // max(1, len(absent)))
                total = np.zeros((len(absent), len(absent)), np.int64)
                for i in range(first, last, step):
                    part = batch.slice(i, min(step, last - i))
                    columns = np.repeat(absent[:, None], part.num_rows, axis=1)
                    shares = part.column("shares")
                    cells = shares.flatten()
                    columns[cells.field("number").to_numpy(), np.repeat(np.arange(part.num_rows), shares.value_lengths().to_numpy())] = cells.field("share").to_numpy()
                    total += _compare(columns, part.column("times").to_numpy())
                a, b = np.tril_indices(len(absent), -1)
                yield pa.RecordBatch.from_arrays([pa.array([names[first]] * len(a), pa.string()), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)),
                                                  pa.array(total[a, b])], ["lang", "a", "b", "value"])

    return vocabulary.select("lang", "times", "absent", "shares").mapInArrow(run, "lang string, a int, b int, value long")


def divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value, rank for every source of every language in ``docs`` (text, lang, source).

    Part ``pair``: the other sources of the language, by how much their word
    shares differ in all. Part ``term``: the ``top`` words that the source uses
    more than the language as a whole, by how much. Words in fewer than
    ``least_docs`` documents of the language are left out. Ranks run from the
    largest value, ties by name. Nulls count as empty text; a source without
    words still has its pairs. Repeated rows count each time.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = count_terms(docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # One entry per source of a language at most.
    words = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
    words = words.where(F.col("docs") >= least_docs).select("lang", "term", "lang_n", F.posexplode("sources").alias("place", "in"))
    words = keep(words.select("lang", "term", "lang_n", "place", "in.source", "in.n"), "words")

    totals = words.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = words.where("place = 0").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
               .fillna(0, ["total", "terms", "lang_total"]))
    # The largest sources come first, so that the order of words follows them.
    number = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("total"), "source")) - 1
    sources = keep(sources.withColumn("number", number), "sources")

    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    shares = words.join(sources, ["lang", "source"]).select("lang", "source", "number", "term", p.alias("share"), q.alias("lang_share"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where("share > lang_share")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    columns = keep(sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("number", "source", absent.alias("absent")))).alias("columns")), "columns")
    alike = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("number", "share"))).alias("shares")).groupBy("lang", "shares").agg(F.count("*").alias("times"))
    none = columns.select("lang", F.lit([]).cast("array<struct<number:int,share:bigint>>").alias("shares"), F.lit(0).cast("long").alias("times"))
    vocabulary = keep(alike.union(none).join(columns.select("lang", F.col("columns.absent").alias("absent")), "lang"), "vocabulary")
    found = _differences(vocabulary.repartitionByRange("lang", "shares").sortWithinPartitions("lang", "shares")).groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).join(columns, "lang")
    name = lambda c: F.element_at("columns.source", F.col(c) + 1)
    pairs = found.select("lang", "value", F.explode(F.array(F.struct(name("a").alias("source"), name("b").alias("item")), F.struct(name("b").alias("source"), name("a").alias("item")))).alias("pair"))
    pairs = pairs.select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value").withColumn("rank", F.row_number().over(by_value))
    return pairs.unionByName(terms)
