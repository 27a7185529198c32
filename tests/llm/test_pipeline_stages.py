"""Each step from raw documents to packed sequences, on small made-up documents."""

import random

import pytest

import corpus_pipeline

CLASHING = ["score", "kept", "n_words", "size", "taken", "_id", "my-col"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: prose, shouting, copies, a shared passage, null and empty texts; columns named like the operators' own."""
    rng = random.Random(3)
    words = ["w" + "abcdefghij"[i % 10] * (1 + i % 7) + str(i) for i in range(500)]
    passage = " ".join(rng.choices(words, k=60))
    prose = [" ".join(rng.choices(words, k=80)) + "." for _ in range(120)]
    texts = prose + ["BUY NOW!!! $$$ " * rng.randrange(5, 30) for _ in range(60)]
    texts += [prose[0], prose[0] + " more", prose[1]]                                     # 180 to 182
    texts += [f"{' '.join(rng.choices(words, k=70))} {passage}" for _ in range(3)]        # 183 to 185
    texts += [passage, None, ""]                                                          # 186 to 188
    rows = [(i, t, ["a", "b", None][i % 3], "en", len(t or ""), *[i] * len(CLASHING)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, "
                                 + ", ".join(f"`{c}` long" for c in CLASHING))
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(0, 180, 2)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def rows_of(after, docs):
    """The rows by doc_id; all columns are there, with their own values."""
    assert after.schema.names == docs.schema.names
    rows = after.collect()
    assert all(r[c] == r.doc_id for r in rows for c in CLASHING)
    return {r.doc_id: r for r in rows}


def test_poor_texts_go(spark, docs, folder):
    left = rows_of(corpus_pipeline.reject_poor_texts(spark, docs, folder), docs)
    assert set(range(120)) <= set(left) and not set(range(120, 180)) & set(left)


def test_one_of_near_copies_stays(spark, docs, folder):
    prose = docs.where("doc_id < 120 or doc_id >= 180")
    left = rows_of(corpus_pipeline.keep_one_of_near_copies(spark, prose, folder), docs)
    assert set(range(120)) | {183, 184, 185, 186, 187, 188} == set(left)


def test_repeated_passages_are_cut(spark, docs, folder):
    before = {r.doc_id: r for r in docs.collect()}
    left = rows_of(corpus_pipeline.cut_repeated_passages(spark, docs.where("doc_id < 120 or doc_id > 182"), folder), docs)
    assert set(left) == set(range(120)) | {183, 184, 185, 187, 188}  # 186 is nothing but the passage
    for i in (184, 185):
        assert left[i].text == " ".join(before[i].text.split()[:70]) and left[i].n_chars == len(left[i].text)
    assert all(left[i] == before[i] for i in left if i not in (184, 185))


def test_mixed_documents_keep_their_columns(spark, docs, folder):
    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    before = {r.doc_id: r.text for r in docs.collect()}
    left = rows_of(mixed, docs)
    assert not {187, 188} & set(left)
    assert all(r.text == before[i] or before[i].split()[:len(r.text.split())] == r.text.split() for i, r in left.items())


def test_all_steps_together_and_on_an_empty_table(spark, docs, folder):
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("length > 0").count() and not pieces.where("doc_id between 120 and 182 or doc_id >= 186").count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), folder).count() == 0
