"""The reference list of marketing channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Seed rows of the channel dimension: (channel_id, channel_name, channel_type).
# 'social' and 'organic' are synonyms of 'social_media' and 'organic_search'.
CHANNEL_SEED = [
    (1, "email", "owned"),
    (2, "paid_search", "paid"),
    (3, "organic_search", "organic"),
    (4, "social_media", "paid"),
    (5, "display_ads", "paid"),
    (6, "affiliate", "paid"),
    (7, "referral", "organic"),
    (8, "direct", "organic"),
    (9, "social", "paid"),
    (10, "organic", "organic"),
]
SYNONYM_CHANNELS = ["social", "organic"]

CHANNEL_SCHEMA = "channel_id int, channel_name string, channel_type string"


def build_channels_raw(spark: SparkSession) -> DataFrame:
    """All ten seed rows, synonyms included."""
    return spark.createDataFrame(CHANNEL_SEED, CHANNEL_SCHEMA)


def build_channels(spark: SparkSession) -> DataFrame:
    """The eight canonical channels used by every report."""
    return spark.createDataFrame([r for r in CHANNEL_SEED if r[1] not in SYNONYM_CHANNELS], CHANNEL_SCHEMA)
