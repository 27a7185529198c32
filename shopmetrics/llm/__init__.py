"""Operators for preparing language-model training data at scale.

Quality scoring, near-duplicate and repeated-passage removal, source mixing,
packing, coded token files, chat formatting, text fingerprints, archive
fixity audits, nearest-neighbour search, language identification, comparison of
sources and a trie of conversations, all as Spark jobs. ``jobs`` has one
``(spark, folder) -> DataFrame`` function per operator.
"""
