"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the rows for the next
one, which reads them from Parquet. ``folder`` holds the documents' labels.

``doc_id`` must be unique and not null. All stages but the last keep every
column, whatever its name and values, and take empty tables. Null and empty
texts are scored like others, are never near copies, and aren't in the mix,
since they have no words.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.llm import mixing, near_dedup, packing, quality, substring_dedup
from shopmetrics.llm.names import with_plain_names
from shopmetrics.llm.storage import keep


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least 0.3, by a model learned from the labelled ones."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    return with_plain_names(docs, lambda plain: quality.score(plain, model).where("score >= 0.3"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = near_dedup.near_duplicates(docs, percent=75).where("doc_id != component_id")
    return with_plain_names(docs, lambda plain: plain.join(groups.select("doc_id"), "doc_id", "left_anti"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one has too; those with nothing else go."""

    def cut(plain: DataFrame) -> DataFrame:
        cleaned = substring_dedup.remove_repeats(plain, length=13).where("n_removed = 0 or n_removed < n_words")
        changed = F.col("n_removed") > 0
        cleaned = cleaned.withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text")))
        return cleaned.withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))

    return with_plain_names(docs, cut)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that the sources come near their target shares."""
    return mixing.apply_mix(docs, mixing.mix(docs, weights=(5, 2, 1), epochs=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences of 2048 tokens, with their ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048, end_id=1)


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
