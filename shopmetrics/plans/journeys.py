"""Revenue credited to traffic sources by how many purchases would be lost without them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.text import canon_key, is_blank
from shopmetrics.operators.running_totals import with_previous
from shopmetrics.plans.dq import count_rows
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.tables import kept

NO_VISIT = "(none)"


def journey_steps(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """channel (NULL for a purchase), revenue and ``previous``: every visit and purchase with the one before it.

    The orders of a customer and day are one purchase, after that day's visits.
    """
    seen = visits.where(F.col("customer_id").isNotNull() & F.col("session_date").isNotNull() & ~is_blank(F.col("traffic_source"))).select(
        "customer_id", F.col("session_date").alias("day"), F.lit(0).alias("kind"), F.col("session_start_time").alias("time"), "session_id",
        canon_key(F.col("traffic_source")).alias("channel"), F.lit(0).cast("decimal(30,2)").alias("revenue"))
    bought = orders.where("transaction_date is not null").groupBy("customer_id", F.col("transaction_date").alias("day")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue"))
    bought = bought.select("customer_id", "day", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("time"), F.lit(None).cast("bigint").alias("session_id"),
                           F.lit(None).cast("string").alias("channel"), "revenue")
    return with_previous(seen.union(bought), ["day", "kind", "time", "session_id"], ["kind", "channel"], within=["customer_id"])


def purchase_chances(moves: np.ndarray, buys: np.ndarray, starts: np.ndarray) -> tuple[float, np.ndarray]:
    """The chance that a journey ends in a purchase, and the same chance without each channel.

    ``moves[i, j]`` is the chance to go from channel i to j, ``buys[i]`` to a
    purchase, ``starts[i]`` that a journey starts in i. A journey that would enter
    a removed channel ends without a purchase.
    """
    def chance(left: np.ndarray) -> float:
        inside = moves[np.ix_(left, left)]
        return float(starts[left] @ np.linalg.solve(np.eye(len(left)) - inside, buys[left])) if len(left) else 0.0

    every = np.arange(len(starts))
    return chance(every), np.array([chance(np.delete(every, i)) for i in every])


def removal_effects(steps: DataFrame) -> list[tuple[str, int, float | None]]:
    """channel, visits, removal_effect, from the counted steps between channels.

    Only these counts, one per pair of channels that follow each other, reach the driver.
    """
    start = F.col("previous").isNull() | (F.col("previous.kind") == 1)
    counts = steps.groupBy(F.when(~start, F.col("previous.channel")).alias("source"), "channel").agg(count_rows().alias("n")).collect()
    names = sorted({r.channel for r in counts if r.channel is not None})
    at = {name: i for i, name in enumerate(names)}
    moves, buys, starts = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    for r in counts:
        if r.source is None and r.channel is not None:
            starts[at[r.channel]] = r.n
        elif r.source is not None and r.channel is None:
            buys[at[r.source]] = r.n
        elif r.source is not None:
            moves[at[r.source], at[r.channel]] = r.n
    visits = starts + moves.sum(axis=0)
    if not names:
        return []
    whole, without = purchase_chances(moves / visits[:, None], buys / visits, starts / starts.sum())
    return [(name, int(visits[i]), 1 - float(without[i]) / whole if whole else None) for name, i in at.items()]


def attribute_revenue_to_journeys(w: Warehouse) -> DataFrame:
    """Per traffic source: visits, the share of purchases lost without it, and its part of the revenue.

    Journeys form a first-order Markov chain over the sources of their visits,
    whether or not they end in a purchase. Revenue of purchases that no visit
    came before stands in a row of its own.
    """
    steps = kept(journey_steps(w.website_sessions, w.transactions), "steps")
    spark = steps.sparkSession
    effects = removal_effects(steps)
    total = sum(effect or 0 for _, _, effect in effects)
    rows = [(name, visits, effect, (effect or 0) / total if total else 0.0, True) for name, visits, effect in effects] + [(NO_VISIT, 0, None, 1.0, False)]
    shares = spark.createDataFrame(rows, "channel string, visits bigint, removal_effect double, share double, visited boolean")
    visited = F.col("previous").isNotNull() & (F.col("previous.kind") == 0)
    revenue = steps.where("kind = 1").groupBy(F.coalesce(visited, F.lit(False)).alias("visited")).agg(F.sum("revenue").cast("double").alias("revenue"))
    return shares.join(revenue, "visited", "left").select(
        "channel", "visits", "removal_effect", (F.coalesce("revenue", F.lit(0.0)) * F.col("share")).alias("revenue"))
