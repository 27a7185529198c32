"""Rows dropped before a join, and token ids of texts that spell out special tokens."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopmetrics.llm import mixing, near_dedup
from shopmetrics.llm.bloom import only_likely
from shopmetrics.llm.bpe import encoder
from shopmetrics.session import new_run_dir


def test_no_wanted_row_is_dropped(spark):
    rows = spark.range(200_000).selectExpr("if(id % 1000 = 7, null, id * 7 - 500000) as k", "cast(id as string) as text")
    keys = rows.where("k % 50 = 0").select("k")
    kept = only_likely(rows, "k", keys.union(spark.createDataFrame([(None,)], "k long")))
    assert kept.where("k % 50 = 0").count() == keys.count()
    assert kept.count() < 1.01 * keys.count()
    assert only_likely(rows, "k", keys.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_special_tokens_in_texts_get_the_ids_of_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y z", "plain text here", "", None]
    ids, at = encoder(path)(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[at[i]:at[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_task_needs_one_python_worker_at_most(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"one two three four five {i}", "a") for i in range(50)], "doc_id long, text string, source string")
    monkeypatch.setattr(near_dedup, "keep", lambda df, label: df)
    sets = near_dedup._sets(docs, docs.where("doc_id < 5").select(F.col("doc_id").alias("id")))
    assert plan(sets).count("MapInArrow") == 1
    assert {r.id: len(r.keys) for r in sets.where("id < 5").collect()} == dict.fromkeys(range(5), 2 * 8)
    # Rows made from Python objects would start further workers for the mix.
    path = new_run_dir(spark, "texts")
    docs.write.parquet(path)
    assert "ExistingRDD" not in plan(mixing.mix(spark.read.parquet(path)))
