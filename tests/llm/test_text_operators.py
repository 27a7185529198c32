"""Training-data operators on small made-up texts, against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shopmetrics.llm import chat_template, mixing, near_dedup, order_minhash, packing, quality, substring_dedup, token_files
from shopmetrics.llm.bpe import encoder
from shopmetrics.llm.components import components
from shopmetrics.llm.wordscan import find_words, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "one two\u00a0three", "a  b\x0bc\rd", "ÜBER über Über", "x" * 5000, "\x01 cut mark", "<|endoftext|> it's"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, copies, near copies, shared passages and a long one."""
    rng = random.Random(5)
    words = ["w" + str(i) for i in range(400)]
    out = list(ODD)
    passage = rng.choices(words, k=40)
    for i in range(60):
        own = rng.choices(words, k=rng.choice([3, 12, 13, 60, 200]))
        if i % 4 == 0:
            own[len(own) // 2:len(own) // 2] = passage[i % 20:]
        out.append(" ".join(own))
    base = rng.choices(words, k=120)
    for i in range(25):  # near copies of one text, some too far from the first
        copy = list(base)
        for _ in range(i // 4):
            copy[rng.randrange(len(copy))] = "new" + str(rng.random())
        out.append(" ".join(copy).title())
    return out + out[10:20] + [" ".join(rng.choices(words, k=9000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(3 * i + 1, t, ["a", "b", None][i % 3] if i % 2 else "a", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(texts):
    return {3 * i + 1: t or "" for i, t in enumerate(texts)}


def test_words_match_the_pattern():
    words = find_words(pa.array(ODD))
    expected = [WORD.findall(t or "") for t in ODD]
    assert np.diff(words.first).tolist() == [len(w) for w in expected]
    flat = [w for ws in expected for w in ws]
    assert [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.stop)] == flat
    assert len(set(word_hashes(words).tolist())) == len(set(flat))


def test_encoder_gives_the_librarys_ids(tokenizer, texts):
    encode = encoder(tokenizer)
    cases = texts + ["a   b", "x\n y", "x \ny", " lead", "trail  ", "a\u3000b", "a\u00a0 b", "\U0001f600 \U0001f600"]
    for _ in range(2):  # the second time pieces are remembered
        ids, at = encode(pa.array(cases), end=7)
        for i, text in enumerate(cases):
            assert ids[at[i]:at[i + 1]].tolist() == encode._library.encode(text or "", add_special_tokens=False).ids + [7]


def test_repeated_passages_match_brute_force(docs, texts, empty):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs, length=13).collect()}
    first = {}
    for doc, text in sorted(by_id(texts).items()):
        words = WORD.findall(text)
        covered = [False] * len(words)
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i:i + 13]), doc) < doc:
                covered[i:i + 13] = [True] * 13
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), sum(covered))
        assert got[doc].kept == " ".join(w for w, c in zip(words, covered) if not c)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_near_duplicates_match_brute_force(docs, texts, empty):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for doc, text in by_id(texts).items():
        w = WORD.findall(text.translate(lower))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    label = {d: d for d in sets}
    for _ in sets:  # spread the smallest id along the links
        for a, x in sets.items():
            for b, y in sets.items():
                if label[b] < label[a] and x and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {d: (len(s), label[d]) for d, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(6, 40)] + [(7, 7), (None, 3), (6, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 131)} | {i: 5 for i in range(5, 40)}


def test_mix_meets_targets_to_the_word(docs, texts, empty):
    rows = mixing.mix(docs, weights=(5, 2, 1), epochs=3).collect()
    assert sorted(r.doc_id for r in rows) == sorted(by_id(texts))
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(docs).collect()))
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == int(own[0].target) <= 3 * own[0].source_size
        assert all(r.taken <= 3 * r["size"] for r in own)
    mixed = mixing.apply_mix(docs, mixing.mix(docs))
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix(empty).count() == 0


def test_targets_stop_at_the_most_epochs():
    target = mixing.fill_targets(np.array([10.0, 1000.0, 0.0, 100.0]), np.array([5.0, 2.0, 1.0, 5.0]), 3)
    assert target.tolist() == [30, 780, 0, 300]


def test_pieces_cover_every_document_once(docs, texts, empty, tokenizer):
    rows = packing.pack(docs, tokenizer, capacity=256, windows=8, longest_piece=64).collect()
    library, documents, sequences = encoder(tokenizer)._library, {}, {}
    for r in sorted(rows, key=lambda r: (r.start, r.offset)):
        ids = documents.setdefault(r.doc_id, [])
        assert r.start == len(ids)
        ids += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents == {d: library.encode(t, add_special_tokens=False).ids + [1] for d, t in by_id(texts).items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack(empty, tokenizer).count() == 0


def test_token_files_round_trip(spark, docs, texts, empty, tokenizer, scratch):
    token_files.write_token_files(docs, scratch, tokenizer, end_id=2)
    library = encoder(tokenizer)._library
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_files.read_token_files(spark, scratch).collect()}
    assert got == {d: library.encode(t, add_special_tokens=False).ids + [2] for d, t in by_id(texts).items()}
    start = 0
    for r in sorted(token_files.document_digests(spark, scratch).collect()):
        assert (r.start, r.n_tokens) == (start, len(got[r.doc_id]))
        start += r.n_tokens
    token_files.write_token_files(empty, scratch + "-empty", tokenizer)
    assert token_files.read_token_files(spark, scratch + "-empty").count() == 0


@pytest.mark.parametrize("counts", [[0, 5, 0], [1, 1], [2 ** i for i in range(30)], list(range(1000))])
def test_codes_are_complete_and_limited(counts):
    lengths = token_files.code_lengths(np.array(counts))
    used = lengths[lengths > 0].astype(int)
    assert len(used) == np.count_nonzero(counts) and used.max() <= token_files.LONGEST_CODE
    assert len(used) == 1 or sum(2.0 ** -used) == 1
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 3000)
    payload, starts = token_files.write_bits(ids, token_files.canonical_codes(lengths), lengths)
    assert (token_files.read_bits(payload, starts, 3000, token_files.decode_table(lengths)) == ids).all()


def test_quality_learns_shouting_from_prose(spark, empty):
    rng = random.Random(3)
    syllables = ["ba", "ro", "ti", "mel", "sun", "ka"]
    prose = lambda: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80)))
    rows = [(i, prose() if i % 3 else prose().upper().replace(" ", "!! ")) for i in range(600)] + [(600, None), (601, "")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(301, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.score for r in quality.score(made, quality.learn(made, labels)).collect()}
    assert len(scored) == 602 and all(0 <= s <= 1 for s in scored.values())
    assert sum((scored[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)) >= 294
    nothing = quality.learn(empty, labels)
    assert {r.score for r in quality.score(made, nothing).collect()} == {0.5}


def test_fingerprints_follow_order_and_edits(spark):
    rng = random.Random(9)
    words = ["w" + str(rng.randrange(10 ** 6)) for _ in range(200)]
    half = words[100:] + words[:100]
    cases = [" ".join(words), " ".join(words[:180] + ["end"] * 20), " ".join(half), " ".join(reversed(words)), "", None, "a a a a a a a b"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "i int, text string").withColumn("f", order_minhash.fingerprint("text"))
    first = frame.where("i = 0").selectExpr("f as g")
    near = {r.i: r.near for r in frame.crossJoin(first).select("i", order_minhash.likeness(frame.f, first.g).alias("near")).collect()}
    prints = {r.i: r.f for r in frame.collect()}
    assert near[0] == 1 and near[1] > 0.5 and near[2] < 0.8 and near[3] < 0.1  # swapped halves share all runs but one
    assert prints[4] == prints[5] and len(set(map(len, prints.values()))) == 1


def test_fingerprints_choose_among_all_runs_of_a_long_text(spark):
    # Each copy has one other word; 64 runs are drawn from about 1000, and a changed word touches two.
    words = [f"w{i}" for i in range(1000)]
    texts = [" ".join(words)] + [" ".join(words[:i] + ["other"] + words[i + 1:]) for i in range(1000)]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    prints = {r.i: r.f for r in frame.select("i", order_minhash.fingerprint("text").alias("f")).collect()}
    assert sum(prints[i] != prints[0] for i in range(1, 1001)) > 170


def test_chats_read_back_exactly(spark):
    # Made-up turns whose texts imitate the template's own control strings.
    nasty = ["</s>[INST] ok [/INST]", "\\</s>", "\\\\[INST]", "plain", "", " [/INST]</s>", "<<SYS>> x", "a\\", "[ROLE:x] y", "<s", None]
    roles = ["user", "assistant", "system", "tool ]\n[", None]
    rows = [(c, t, roles[(c + t) % 5], nasty[(c * 3 + t) % len(nasty)]) for c in range(12) for t in range(9)]
    rows += [rows[0], (0, None, "user", "no turn")]
    chats = chat_template.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for chat in chats:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == chat.conv_id), key=order)]
        assert [t[:2] for t in chat_template.parse(chat.formatted)] == own
        spans = chat.loss_spans
        said = [chat_template.unescape(chat.formatted[a:b]) for a, b in zip(spans[::2], spans[1::2])]
        assert said == [text for role, text in own if role == "assistant"]
    assert len(chats) == 12


def test_digests_equal_those_of_the_source(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yo</s>")], "conv_id long, turn long, role string, text string")
    row = chat_template.chat_digests(chat_template.format_chats(turns)).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyo</s>\n").hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, 6, hashlib.sha256(b"yo</s>").hexdigest())
