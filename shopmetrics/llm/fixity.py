"""Fixity audit of replicas of a web archive with Merkle trees.

The records of each WARC file are hashed and summed up over ordered ranges of
offsets, level by level, to one root per file. Two replicas are compared from
the roots down; only ranges that differ are opened, so an audit reads little
more than the roots while replicas agree. In opened ranges records are matched
by their id, since a lost record moves all that follow it in its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from shopmetrics.llm.storage import keep

RANGE_BYTES = 1 << 20  # of a file, per lowest range
FANOUT = 16            # ranges under one of the next level
LEVELS = 5             # one range covers 64 GB; larger files have several roots

FIRST_LINE, END = "WARC/1.1\r\n", "\r\n\r\n"
_BETWEEN = END + FIRST_LINE


def warc_record(record_id: Column, uri: Column, content: Column) -> Column:
    """A WARC/1.1 resource record; null fields count as empty."""
    body = F.coalesce(content, F.lit(""))
    return F.concat(F.lit(FIRST_LINE + "WARC-Type: resource\r\nWARC-Record-ID: <urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit(END), body, F.lit(END))


def write_warc(records: DataFrame, path: str) -> None:
    """Write the column ``record`` as compressed WARC files, one per partition, in its order."""
    # The writer adds a line feed to each value, which is the record's last character.
    records.select(F.expr("left(record, char_length(record) - 1)")).write.option("compression", "gzip").text(path)


def _record_id(record: Column) -> Column:
    return F.regexp_extract(record, r"(?i)WARC-Record-ID: *<([^>\r\n]*)>", 1)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """file, offset, record_id, hash of every record of the WARC files in ``path``, plain or compressed.

    Offsets count uncompressed bytes. A file written by Spark is called by its
    part number, so that replicas have the same names. Where a page itself
    holds the line that starts a record, what follows counts as a record
    without an id: all bytes are hashed.
    """
    text, size = F.col("value"), F.octet_length("value").cast("long") + len(_BETWEEN)
    text = F.when(text.startswith(FIRST_LINE), F.substring(text, len(FIRST_LINE) + 1, 1 << 30)).otherwise(text)
    name = F.regexp_replace(F.col("_metadata.file_name"), r"^(part-\d+)-.*", "$1")
    rows = spark.read.option("lineSep", _BETWEEN).text(path).select(
        name.alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), size.alias("size"),
        _record_id(F.substring(text, 1, 4096)).alias("record_id"), F.sha2(text, 256).alias("hash"),
        F.when(text.endswith(END), F.sha2(F.substring(text, F.lit(1), F.char_length(text) - len(END)), 256)).alias("closed"))
    rows = keep(rows, "records")
    order = Window.partitionBy("file").orderBy("block", "at")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)) - len(FIRST_LINE)
    # Only a file's last record still has its end; without it the file was cut off.
    last = F.lead("at").over(order).isNull()
    whole = F.when(last, F.coalesce("closed", F.sha2("hash", 256))).otherwise(F.col("hash"))
    return rows.select("file", F.coalesce(before, F.lit(0)).alias("offset"), "record_id", whole.alias("hash"))


def hash_records(records: DataFrame) -> DataFrame:
    """The same of ``records`` (file, offset, record). A null record or file name counts as empty."""
    record = F.coalesce("record", F.lit(""))
    return records.select(F.coalesce("file", F.lit("")).alias("file"), F.col("offset").cast("long").alias("offset"),
                          _record_id(record).alias("record_id"), F.sha2(record, 256).alias("hash"))


def merkle_tree(leaves: DataFrame) -> list[DataFrame]:
    """Per level, the lowest first: file, range, hash of every range that holds a record; the last level has the roots.

    Hashes that fall on one offset are all counted in, in their own order.
    """
    nodes = leaves.select("file", F.expr(f"offset div {RANGE_BYTES}").alias("range"), F.struct(F.col("offset").alias("at"), "hash").alias("child"))
    levels = []
    for _ in range(LEVELS):
        children = F.transform(F.sort_array(F.collect_list("child")), lambda c: F.concat_ws(" ", c["at"], c["hash"]))
        tier = nodes.groupBy("file", "range").agg(F.sha2(F.array_join(children, "\n"), 256).alias("hash"))
        tier = keep(tier, "tree")
        levels.append(tier)
        nodes = tier.select("file", F.expr(f"range div {FANOUT}").alias("range"), F.struct(F.col("range").alias("at"), "hash").alias("child"))
    return levels


def _numbered(records: DataFrame, *same: str) -> DataFrame:
    """Add ``n``, which tells records apart that agree in ``same``."""
    return records.withColumn("n", F.row_number().over(Window.partitionBy(*same).orderBy("offset", "hash")))


def audit(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Where two replicas differ: file, offset, record_id, fault ('changed', 'missing', 'extra'), expected_hash, actual_hash.

    Both come from ``read_warc`` or ``hash_records``. The offset is that in the
    expected replica, or in the other for an extra record. Records that only
    moved are no fault. Of several records with one id, equal ones are matched
    first, the others in their order. No row means that nothing is damaged.
    """
    left, right = (keep(r, "hashes") for r in (expected, actual))
    trees = [merkle_tree(left), merkle_tree(right)]
    suspect = None
    for level in range(LEVELS - 1, -1, -1):
        a, b = (t[level].select("file", "range", "hash") for t in trees)
        if suspect is not None:  # only what lies under a range that differs
            a, b = (t.join(suspect, (t.file == suspect.in_file) & (F.expr(f"range div {FANOUT}") == suspect.above), "left_semi") for t in (a, b))
        both = a.withColumnRenamed("hash", "x").join(b.withColumnRenamed("hash", "y"), ["file", "range"], "full")
        suspect = keep(both.where(~F.col("x").eqNullSafe(F.col("y"))).select(F.col("file").alias("in_file"), F.col("range").alias("above")), "suspect")
    opened = [t.join(suspect, (t.file == suspect.in_file) & (F.expr(f"offset div {RANGE_BYTES}") == suspect.above), "left_semi") for t in (left, right)]
    x, y = (keep(_numbered(t, "file", "record_id", "hash"), "opened") for t in opened)
    same = ["file", "record_id", "hash", "n"]
    x, y = (_numbered(t.join(other.select(*same), same, "left_anti"), "file", "record_id") for t, other in ((x, y), (y, x)))
    x = x.select("file", "record_id", "n", F.col("offset").alias("there"), F.col("hash").alias("expected_hash"))
    y = y.select("file", "record_id", "n", F.col("offset").alias("here"), F.col("hash").alias("actual_hash"))
    fault = F.when(F.col("actual_hash").isNull(), "missing").when(F.col("expected_hash").isNull(), "extra").otherwise("changed")
    return x.join(y, ["file", "record_id", "n"], "full").select(
        "file", F.coalesce("there", "here").alias("offset"), "record_id", fault.alias("fault"), "expected_hash", "actual_hash")
