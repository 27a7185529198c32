"""Customers linked by shared addresses, on made-up customers."""

import random

from shopmetrics.operators.components import smallest_linked
from shopmetrics.plans.identities import merge_customer_identities
from shopmetrics.plans.warehouse import Warehouse


def plain_groups(links):
    """Smallest member of each node's group, by merging sets."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {n: min(g) for n, g in group.items() if n != min(g)}


def test_groups_equal_merged_sets(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(1000, 1200), 200)
    links = [(0, i) for i in range(1, 300)] + list(zip(shuffled, shuffled[1:])) + [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)] + [(5, 5)]
    links += [(b, a) for a, b in links[::3]]
    got = smallest_linked(spark.createDataFrame([*links, (None, 3), (7, None)], "x long, y long"))
    assert {r.node: r.smallest for r in got.collect()} == plain_groups(links)
    assert got.count() == got.select("node").distinct().count()
    assert smallest_linked(spark.createDataFrame([(4, 4)], "x long, y long")).count() == 0


def test_chains_crowds_and_placeholders(spark, scratch):
    customers = [(i, f"c{i}@mail.net") for i in range(1, 31)]             # a chain, each also mailed at the next one's address
    events = [(i, f" C{i + 1}@Mail.net") for i in range(1, 30)]
    customers += [(i, "shop@office.net") for i in range(100, 3100)]       # thousands at one address
    customers += [(5000, "test@x.net"), (5001, "test@x.net"), (5002, ""), (5003, ""), (5004, "solo@gmail.com")]
    events += [(5004, "solo@gmial.com"), (5004, "solo@work.net"), (5004, None), (5002, "n/a"), (9999, "c1@mail.net")]
    w = Warehouse({"customers": lambda: spark.createDataFrame(customers, "customer_id long, email string"),
                   "email_events": lambda: spark.createDataFrame(events, "customer_id long, email string")})
    got = {r.customer_id: tuple(r)[1:] for r in merge_customer_identities(w, scratch).collect()}
    assert len(got) == len(customers)
    assert {got[i] for i in range(1, 31)} == {(1, 30, 30)}
    assert {got[i] for i in range(100, 3100)} == {(100, 3000, 1)}
    assert got[5000] == (5000, 1, 0) and got[5001] == (5001, 1, 0) and got[5002] == (5002, 1, 0)
    assert got[5004] == (5004, 1, 2)
    mapping = spark.read.parquet(f"{scratch}/person_ids/*")
    assert {r.customer_id: r.person_id for r in mapping.collect()} == {c: p[0] for c, p in got.items()}
