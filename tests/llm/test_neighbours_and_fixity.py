import glob
import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.llm import fixity, neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: clusters, copies, and some without a direction."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 16))
    rows = [(i, (centres[i % 8] + rng.normal(size=16)).tolist()) for i in range(1700)]
    rows += [(2000 + i, rows[3][1]) for i in range(30)]
    rows += [(3000, None), (3001, [0.0] * 16), (3002, [None] + [1.0] * 15), (3003, [float("nan")] * 16), (3004, [1.0]), (3005, [float("inf")] * 16)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>"), rows[:-6]


def test_search_finds_all_neighbours(vectors):
    frame, good = vectors
    ids, x = np.array([r[0] for r in good]), np.array([r[1] for r in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    got = {}
    for r in neighbours.search(frame, frame.where("vec_id % 50 = 3 or vec_id >= 3000"), k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == [i for i in ids if i % 50 == 3]
    hits = 0
    for query, found in got.items():
        at = int(np.flatnonzero(ids == query)[0])
        score = x @ x[at]
        score[at] = -2
        best = ids[np.lexsort((ids, -score.round(12)))[:5]].tolist()
        hits += len(set(best) & {v for v, _ in found})
        assert all(abs(s - score[ids == v][0]) < 1e-9 for v, s in found)
    assert hits == 5 * len(got)
    assert [v for v, _ in got[3]] == [2000, 2001, 2002, 2003, 2004]  # equal vectors: smaller ids first


def test_neighbours_are_found_in_many_separate_clusters(spark):
    # Made-up vectors: 400 clusters of 30, far from one another.
    rng = np.random.default_rng(7)
    x = np.repeat(rng.normal(size=(400, 32)), 30, 0) + 0.3 * rng.normal(size=(12000, 32))
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1)[:, None]
    found = neighbours.search(frame, frame.where("vec_id % 30 = 4"), k=5).collect()
    hits = 0
    for query in range(4, 12000, 30):
        score = x @ x[query]
        score[query] = -2
        hits += len(set(np.argsort(-score)[:5].tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert hits == 5 * 400


def test_few_vectors_give_few_rows(vectors):
    frame = vectors[0].where("vec_id < 3 or vec_id = 3001")
    assert neighbours.search(frame, frame, k=5).count() == 6


def test_ties_go_to_smaller_ids(spark):
    # Made-up vectors: multiples of one, which all have the same cosine; some are tiny.
    rng = np.random.default_rng(3)
    x = rng.normal(size=16)
    rows = [(i, (x * f).tolist()) for i, f in zip(rng.permutation(300).tolist(), [*rng.uniform(0.1, 9, 290), *[1e-200] * 10])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search(frame, frame.where("vec_id in (0, 250)"), k=5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5, 0, 1, 2, 3, 4]
    assert all(r.score == pytest.approx(1) for r in found)


def test_audit_finds_every_damaged_record(spark):
    # Made-up records; the replica has a changed, a lost and an added one.
    rows = [(f"f{i % 3}" if i % 3 else None, 300_000 * i, f"record {i}") for i in range(60)] + [("f1", 7, None), ("f1", 7, "same place")]
    damaged = [r for r in rows if r[1] != 300_000 * 11] + [("f9", 0, "new")]
    damaged = [(f, o, "rotten") if o in (300_000 * 40, 300_000 * 9) else (f, o, r) for f, o, r in damaged]
    first, second = (fixity.hash_records(spark.createDataFrame(r, "file string, offset long, record string")) for r in (rows, damaged))
    found = {(r.file, r.offset, r.fault) for r in fixity.audit(first, second).collect()}
    assert found == {("f2", 3_300_000, "missing"), ("f1", 12_000_000, "changed"), ("", 2_700_000, "changed"), ("f9", 0, "extra")}
    assert fixity.audit(first, first).count() == 0
    assert fixity.audit(first.where("false"), first.where("false")).count() == 0


def test_audit_of_written_files(spark, scratch):
    # Made-up pages, among them an empty one, one that ends in blank lines and one that quotes a record.
    body = {i: f"page {i} \u00e9 " * (i * 40 + 1) for i in range(400)} | {3: None, 5: "x\r\n\r\n", 6: "a\r\n\r\nWARC/1.1\r\nb", 399: "end\r\n\r\n"}
    lost, rotten = {0, 6, 200, 398}, {10, 201}

    def written(rows, name):
        frame = spark.createDataFrame(rows, "id long, html string").coalesce(1)
        fixity.write_warc(frame.select(fixity.warc_record(F.col("id"), F.lit(None).cast("string"), F.col("html")).alias("record")), f"{scratch}/{name}")
        return fixity.read_warc(spark, f"{scratch}/{name}")

    first = written(list(body.items()), "first")
    second = written([(i, "?" + t[1:] if i in rotten else t) for i, t in body.items() if i not in lost], "second")
    found = sorted((r.record_id.removeprefix("urn:record:"), r.fault) for r in fixity.audit(first, second).collect())
    assert found == sorted([(str(i), "missing") for i in lost] + [(str(i), "changed") for i in rotten] + [("", "missing")])
    # Offsets are those of the file.
    (path,) = glob.glob(f"{scratch}/first/*.gz")
    data = gzip.open(path).read()
    offsets = {r.record_id: r.offset for r in first.collect()}
    assert all(data[offsets[f"urn:record:{i}"]:].startswith(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:%d>" % i) for i in body)
    cut = written([(1, "a"), (2, "b")], "short")
    assert fixity.audit(cut, cut).count() == 0
