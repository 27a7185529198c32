"""Which product categories the same customers buy."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.text import canon_key, is_blank
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import kept


def categories_bought_together(w: Warehouse, least: str = "0.01") -> DataFrame:
    """Rules "who bought these also bought that" for sets of categories in at least the share ``least`` of baskets.

    A basket is every category that a customer has ever ordered. Sets of every
    size are mined by frequent-pattern growth; a rule takes one category out of
    a set.
    """
    bought = w.transactions.where(~is_blank(F.col("product_category"))).select("customer_id", canon_key(F.col("product_category")).alias("category")).distinct()
    baskets = kept(bought.groupBy("customer_id").agg(F.collect_list("category").alias("items")).select("items"), "baskets")
    total = baskets.count()
    # Half a basket less than the exact least count, so that rounding can't raise it.
    enough = (max(1, ceil(Fraction(least) * total)) - 0.5) / max(1, total)
    found = FPGrowth(itemsCol="items", minSupport=enough).fit(baskets).freqItemsets
    sets = kept(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")), "sets")

    text = lambda items: F.array_join(items, " + ")
    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("also_bought"))
    rules = rules.withColumn("rest", F.array_except("items", F.array("also_bought"))).select("rest", "also_bought", "baskets")
    with_rest = sets.select(F.col("items").alias("rest"), F.col("baskets").alias("n_rest"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("also_bought"), F.col("baskets").alias("n_also"))
    confidence = F.col("baskets") / F.col("n_rest")
    return rules.join(with_rest, "rest").join(alone, "also_bought").select(
        text("rest").alias("bought"), "also_bought", "baskets", (F.col("baskets") / total).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_also") / total)).alias("lift"))
