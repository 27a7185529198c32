"""A warehouse that moves on by batches, and raw exports that arrive as CSV."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmetrics.plans import incremental, update
from shopmetrics.plans.warehouse import Warehouse
from shopmetrics.sources.raw import RAW_COLUMNS, RAW_SCHEMAS, RawExports, SchemaMismatch, control_totals, land_csv_exports, read_raw


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_batch_leaves_the_tables_of_a_full_load(spark, odd_dir, scratch, monkeypatch):
    raw = RawExports.read(spark, odd_dir)
    late = F.xxhash64(*[F.col(c) for c in ("customer_id",)]) % 2 == 0  # parents and children come in different batches

    def part(batch):
        return RawExports.of({
            name: df.where(F.coalesce(late if name != "raw_email_campaigns" else F.lit(False), F.lit(False)) == (batch == 2)) if "customer_id" in df.columns
            else df.where(F.lit(batch == 1)) if name == "raw_email_campaigns" else df.where((F.crc32(F.coalesce("date", F.lit(""))) % 2 == 0) == (batch == 2))
            for name, df in raw.by_name().items()})

    first = update.update_warehouse(spark, part(1), scratch, "one")
    reported = sorted(map(tuple, first.collect()), key=repr)

    # The second run stops after some of its tables.
    write, written = update.write_batch, []

    def stopping(df, table_dir, name):
        if len(written) == 3:
            raise KeyboardInterrupt
        written.append(table_dir)
        write(df, table_dir, name)

    monkeypatch.setattr(update, "write_batch", stopping)
    with pytest.raises(KeyboardInterrupt):
        update.update_warehouse(spark, part(2), scratch, "two")
    monkeypatch.setattr(update, "write_batch", write)
    report = {r.table_name: r for r in update.update_warehouse(spark, part(2), scratch, "two").collect()}

    got, want = update.updated_warehouse(spark, scratch), Warehouse.from_raw(spark, raw)
    for table in update.TABLES:
        assert same_rows(got.table(table), want.table(table)), table
        assert report[table].loaded_rows == want.table(table).count()
    assert report["website_sessions"].customer_rows == want.website_sessions.where("customer_id is not null").count()
    assert report["marketing_spend"].customer_rows is None
    assert sum(r[1] for r in reported) + sum(r.arrived_rows for r in report.values()) == sum(df.count() for df in raw.by_name().values())
    assert sorted(map(tuple, update.update_warehouse(spark, part(1), scratch, "one").collect()), key=repr) == reported


def test_counting_rows_leaves_the_other_columns_unread(spark):
    ids = spark.range(1, 5)
    made_up = lambda name: ids.select(*[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS[name]], F.lit("2024-01-02").cast("timestamp_ntz").alias("ingested_at"))
    raw = RawExports.of({name: made_up(name) for name in ("raw_email_events", "raw_transactions")})
    campaigns, customers = ids.select(F.col("id").alias("campaign_id")), ids.where("id < 4").select(F.col("id").alias("customer_id"))
    w = Warehouse({
        "email_events": lambda: incremental.events_from(incremental.valid_events(raw.email_events), campaigns, customers),
        "transactions": lambda: incremental.transactions_from(incremental.valid_transactions(raw.transactions), customers)})
    for table in ("email_events", "transactions"):
        report = update._table_report(w, raw, table)
        assert [tuple(r) for r in report.collect()] == [(table, 4, 3, 3)]
        assert w.table(table).where("customer_id is null").count() == 0
        assert "max(" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_csv_values_land_as_they_were(spark, scratch):
    # Made-up values that are hard to carry through a text file.
    hard = [" edge ", 'say "hi", ok', "back\\slash\\", "two\nlines", "win\r\nlines", "\U0001F525 né", "n/a", "'", '"', "#no comment", ",", "\\\"", "1,5", "NULL"]
    frames = {}
    for name, columns in RAW_COLUMNS.items():
        rows = [tuple(hard[(i + j) % len(hard)] for j in range(len(columns))) for i in range(len(hard))]
        rows += [tuple(None if j else "x" for j in range(len(columns))), tuple("" if j else "x" for j in range(len(columns))), rows[0]]
        if len(RAW_SCHEMAS[name].fields) > len(columns):
            rows = [(*r, dt.datetime(2024, 2, 29, 1, 2, 3, 456789)) for r in rows]
        frames[name] = spark.createDataFrame(rows, RAW_SCHEMAS[name])
        lines = [",".join(f.name for f in RAW_SCHEMAS[name].fields)]
        for r in rows:
            fields = ["" if v is None else str(v) for v in r]
            lines.append(",".join('"' + v.replace('"', '""') + '"' if set(v) & set(',"\r\n') else v for v in fields))
        text = spark.createDataFrame([("\n".join(lines),)], "value string")
        text.coalesce(1).write.text(f"{scratch}/csv/{name}.csv")
    totals = land_csv_exports(spark, f"{scratch}/csv", f"{scratch}/landed")
    for name, df in frames.items():
        want = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_COLUMNS[name]], *df.columns[len(RAW_COLUMNS[name]):])
        assert same_rows(read_raw(spark, f"{scratch}/landed", name), want), name
        assert same_rows(totals.where(F.col("table_name") == name), control_totals(df, name))
    assert totals.count() == sum(map(len, RAW_COLUMNS.values()))


def test_a_missing_csv_column_fails(spark, scratch):
    spark.createDataFrame([("1", "a@b.c")], "customer_id string, email string").write.option("header", True).csv(f"{scratch}/csv/raw_customers.csv")
    with pytest.raises(SchemaMismatch):
        land_csv_exports(spark, f"{scratch}/csv", f"{scratch}/landed")
