"""Runnable jobs: one ``(spark, folder) -> DataFrame`` function per operator.

``folder`` holds the tables ``documents``, ``labels``, ``conversations``,
``embeddings`` and ``pages`` as Parquet. Each job applies its operator to the
whole table and returns a digest of its output, one row per unit of work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.llm import language_id, mixing, near_dedup, neighbours, packing, quality, source_divergence, substring_dedup, token_files
from shopmetrics.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2, 1 in turn and repeated three times at most, takes of each document."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=(5, 2, 1), epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(_table(spark, folder, "documents"), _tokenizer(), capacity=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def code_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to coded token files and report, from the files, where each document's ids begin and their checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer(), end_id=2)
    return token_files.document_digests(spark, path)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels; the others are marked as held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.learn(docs, _table(spark, folder, "labels").where(~held_out), "quality")
    scored = quality.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one kept of the group."""
    groups = near_dedup.near_duplicates(_table(spark, folder, "documents"), percent=75)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in windows of 13 that an earlier document has too, and a digest of the rest."""
    cleaned = substring_dedup.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, by cosine."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a lang; the others are marked as held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.predict(docs, language_id.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of its language's other sources, and which words it overuses."""
    return source_divergence.divergence(_table(spark, folder, "documents"))
