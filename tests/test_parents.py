"""Parent checks: one left join whose NULL keys neither match nor gather in one partition."""

import pytest

from shopmetrics.operators.parents import null_unknown_parent, with_parent_flag

CHILD = [
    (1, 10, "a"),
    (2, 11, "b"),
    (3, None, "c"),
    (4, None, "c"),
    (4, None, "c"),  # exact copy of the row above
    (5, 99, "d"),
    (6, 0, "e"),
]


@pytest.fixture(params=["broadcast", "shuffle"])
def join_kind(spark, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if request.param == "shuffle":
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_flag_and_null_unknown(spark, join_kind):
    child = spark.createDataFrame(CHILD, "row_id int, parent_id bigint, label string").repartition(3)
    parents = spark.createDataFrame([(10,), (11,), (0,), (12,)], "id bigint")
    flagged = sorted(tuple(r) for r in with_parent_flag(child, "parent_id", parents, "has_parent").collect())
    assert flagged == [
        (1, 10, "a", True), (2, 11, "b", True), (3, None, "c", None), (4, None, "c", None),
        (4, None, "c", None), (5, 99, "d", False), (6, 0, "e", True),
    ]
    resolved = sorted(tuple(r) for r in null_unknown_parent(child, "parent_id", parents).collect())
    assert resolved == [(1, 10, "a"), (2, 11, "b"), (3, None, "c"), (4, None, "c"), (4, None, "c"), (5, None, "d"), (6, 0, "e")]


def test_null_keys_spread_over_partitions(spark, join_kind):
    if join_kind == "broadcast":
        pytest.skip("a broadcast join does not shuffle the child")
    rows = [(i, None) for i in range(2000)] + [(i, i % 7) for i in range(2000, 2100)]
    child = spark.createDataFrame(rows, "row_id int, parent_id bigint")
    parents = spark.createDataFrame([(k,) for k in range(3)], "id bigint")
    flagged = with_parent_flag(child, "parent_id", parents, "has_parent")
    assert "SortMergeJoin" in flagged._jdf.queryExecution().executedPlan().toString()
    # Keep the shuffle's partitions as they are, so their sizes show the spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = flagged.rdd.glom().map(len).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 2100
    assert max(sizes) < 2000
    assert flagged.filter("has_parent IS NULL").count() == 2000
