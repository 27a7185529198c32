"""Order MinHash against a plain version that looks at every run for every entry."""

import random
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from shopmetrics.llm.order_minhash import ENTRIES, POINTS, fingerprint, likeness

PLACE = 26


def hashed(*values, seed=42):
    for v in values:
        data = v.encode() if isinstance(v, str) else struct.pack("<q" if v[1] else "<i", v[0])
        seed = xxhash.xxh64(data, seed=seed).intdigest()
    return seed


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def plain_fingerprint(text):
    for space in "\t\n\x0b\f\r":
        text = text.replace(space, " ")
    words, seen, runs = text.split(" "), Counter(), []
    for i in range(len(words)):
        run = signed(hashed(*words[i:i + 2])) >> PLACE
        runs.append((signed(hashed((run, True), (seen[run], False))) >> PLACE, i))
        seen[run] += 1
    out = ""
    for point in POINTS:
        two = sorted(runs, key=lambda r: ((r[0] << PLACE | r[1]) - point) % (1 << 64))[:2]
        first, last = sorted(two * 2 if len(two) == 1 else two, key=lambda r: r[1])
        out += f"{hashed((first[0], True), (last[0], True)) & 0xFFFF:04x}"
    return out


def test_fingerprints_equal_the_plain_version(spark):
    rng = random.Random(5)
    texts = ["", " ", "one", "one two", "a a a a a a", "é\t\n ü", "x " * 3000] + [" ".join(rng.choices("abcdefgh", k=n)) for n in (3, 31, 32, 33, 400, 5000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", fingerprint(F.col("text")).alias("f")).collect()
    assert {r.id: r.f for r in rows} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_likeness_follows_the_share_of_edits(spark):
    # Made-up texts of 200 words; the share of words replaced at the end is known.
    rng = random.Random(6)
    rows = []
    for i in range(300):
        words = [str(rng.randrange(10**6)) for _ in range(200)]
        rows += [(share, " ".join(words), " ".join(words[:200 - share] + [str(rng.randrange(10**6)) for _ in range(share)])) for share in (0, 20, 100)]
    frame = spark.createDataFrame(rows, "share int, a string, b string").select(
        "share", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near"))
    mean = {r.share: r.near for r in frame.groupBy("share").agg(F.avg("near").alias("near")).collect()}
    # Both chosen runs must lie in the part that stayed: of 220 and 300 runs in all, 180 and 100 are shared.
    assert ENTRIES == 32 and mean[0] == 1
    assert abs(mean[20] - (180 / 220) ** 2) < 0.03 and abs(mean[100] - (100 / 300) ** 2) < 0.03
