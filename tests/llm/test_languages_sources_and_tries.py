"""Language prediction, source divergence, subtree totals and the prefix trie against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shopmetrics.llm import language_id
from shopmetrics.llm.prefix_trie import prefix_trie, turn_digests
from shopmetrics.llm.source_divergence import divergence
from shopmetrics.llm.subtree_totals import subtree_totals

DOCS = "doc_id long, text string, lang string, source string"


# ---------------------------------------------------------------- languages


def plain_costs(texts, order):
    """Bits of a text's bytes by the counts of ``texts``, one byte at a time."""
    seen = defaultdict(Counter)
    for text in texts:
        data = b"\0" * order + text.lower().encode()
        for i in range(order, len(data)):
            for k in range(order + 1):
                seen[data[i - k:i]][data[i]] += 1

    def cost(text):
        data, bits = b"\0" * order + text.lower().encode(), 0.0
        for i in range(order, len(data)):
            for k in range(order, -1, -1):
                after = seen.get(data[i - k:i])
                if after and data[i] in after:
                    bits -= math.log2(after[data[i]] / (sum(after.values()) + len(after)))
                    break
                if after:
                    bits -= math.log2(len(after) / (sum(after.values()) + len(after)))
            else:
                bits += 8
        return bits

    return cost


def test_code_lengths_equal_a_plain_context_tree(spark):
    taught = {"aa": ["the thin hen", "then the tenth", "ünter"], "bb": ["la casa sola", "los casos", "la"]}
    docs = spark.createDataFrame([(0, t, lang, "s") for lang, texts in taught.items() for t in texts], DOCS)
    model = language_id.learn(docs)
    assert model.languages == ["aa", "bb"]
    for text in ["the casa", "hen", "los tenth ünter", "zzz 9"]:
        want = [plain_costs(taught[lang], language_id.ORDER)(text) for lang in model.languages]
        got = sum(model.bits(grams).sum(axis=1) for grams, _ in language_id._grams(pa.array([text])))
        assert got == pytest.approx(want)


def test_odd_texts_get_a_defined_language(spark):
    docs = spark.createDataFrame([(1, "the hen and the fox", "en", "s"), (2, "la casa de los osos", "es", "s"), (3, None, "fr", "s"), (4, "le", None, "s")], DOCS)
    model = language_id.learn(docs)
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "the hen " * 40000), (5, "casa"), (6, "中")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.predict(asked.selectExpr("*", "1 as score", "2 as lang_pred"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "en", "es"]
    assert got[6].lang_pred in ("en", "es") and all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.predict(asked, language_id.learn(docs.limit(0)))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


def test_held_out_texts_are_recognised(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language_id.predict(docs, language_id.learn(docs.where("doc_id % 4 != 2"))).join(docs.select("doc_id", "lang"), "doc_id")
    asked = found.where("doc_id % 4 = 2 and lang is not null and lang_pred != 'und'")
    assert asked.where("lang = lang_pred").count() >= 0.97 * asked.count() > 0


# ---------------------------------------------------------------- sources


def plain_divergence(docs, least, top):
    docs = [tuple(v or "" for v in d) for d in docs]
    out = []
    for lang in {d[1] for d in docs}:
        terms = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), s) for t, g, s in docs if g == lang]
        spread = Counter(w for words, _ in terms for w in set(words))
        kept = sorted((w for w, n in spread.items() if n >= least), key=str.encode)
        counts = {s: Counter() for _, s in terms}
        for words, s in terms:
            counts[s].update(w for w in words if spread[w] >= least)
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (c.total() + 5 * len(kept)) for w in kept}
        whole, own = share(sum(counts.values(), Counter())), {s: share(c) for s, c in counts.items()}
        for s in counts:
            pairs = [(o, sum(abs(own[s][w] - own[o][w]) for w in kept)) for o in counts if o != s]
            more = [(w, own[s][w] - whole[w]) for w in kept if counts[s][w] and own[s][w] > whole[w]]
            for part, items in (("pair", pairs), ("term", more)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, v, i + 1) for i, (item, v) in enumerate(items) if part == "pair" or i < top]
    return sorted(out)


def test_divergence_equals_plain_counts(spark):
    rng = random.Random(3)
    words = ["a", "B", "b", "été", "naïve", "x-y", "q9r", "漢", "the", "The"]
    docs = [(" ".join(rng.choices(words, weights=range(1, 11), k=rng.randrange(12))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None])) for _ in range(150)]
    docs += [(None, "en", "quiet"), ("", "xx", "s1"), ("one word", "xx", "s2"), ("long " * 50000, "de", "s1")] + [("a b a", "en", "s1")] * 60
    frame = spark.createDataFrame([(*d, 7) for d in docs], "text string, lang string, source string, rank int")
    got = sorted(map(tuple, divergence(frame, least_docs=6, top=3).collect()))
    assert got == plain_divergence(docs, 6, 3)
    assert divergence(frame.limit(0)).count() == 0


# ---------------------------------------------------------------- trees


def test_totals_of_chains_stars_and_random_trees(spark):
    rng = random.Random(5)
    parent = {0: None, **{i: i - 1 for i in range(1, 60)}, **{i: 0 for i in range(60, 160)}, **{i: rng.randrange(160, i) if i > 160 else None for i in range(160, 260)}}
    own = {i: rng.randrange(9) for i in parent}
    want = dict(own)
    for i in sorted(parent, reverse=True):  # every child has a larger number
        if parent[i] is not None:
            want[parent[i]] += want[i]
    tree = spark.createDataFrame([(i, p, own[i], 1) for i, p in parent.items()], "node long, parent long, weight long, one long")
    got = {r.node: (r.weight, r.one) for r in subtree_totals(tree, ["weight", "one"]).collect()}
    assert {i: w for i, (w, _) in got.items()} == want
    assert got[0][1] == 160 and len(got) == 260
    assert subtree_totals(tree.limit(0), ["one"]).count() == 0


def plain_trie(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = Counter(n[:-1] for n in members if n)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], sum(not children[n] for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                     hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_trie_equals_plain_prefixes(spark):
    rng = random.Random(8)
    # Made-up chat turns; few different ones, so that openings repeat.
    talk = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "yes", "", "né 漢"])) for _ in range(rng.randrange(1, 6))] for c in range(80)}
    talk |= {c: [("user", "hi"), ("assistant", "yes")] for c in range(80, 140)}
    talk[200] = [("user", str(i)) for i in range(40)]
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in talk.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = turn_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string"))
    ids = spark.createDataFrame([(c,) for c in [*talk, 300]], "conv_id long")
    got = sorted(map(tuple, prefix_trie(turns, ids).collect()), key=repr)
    assert got == plain_trie(talk | {300: []})
    assert prefix_trie(turns.limit(0), ids.limit(0)).count() == 0
