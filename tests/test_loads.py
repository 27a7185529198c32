"""Loads, keep rules, conflict rules and the load reconciliation."""

import pytest
from pyspark.sql import functions as F
from shopmetrics.operators import clean as C
from shopmetrics.plans import loads
from shopmetrics.plans.warehouse import LOAD_ORDER, Warehouse, refresh_warehouse
from shopmetrics.session import new_run_dir
from shopmetrics.sources.raw import RawExports, SchemaMismatch, land_raw_exports, read_raw
from shopmetrics.sources.tables import list_versions

KEYS = {
    "customers": ["customer_id"],
    "email_campaigns": ["campaign_id"],
    "email_events": ["event_id"],
    "transactions": ["transaction_id"],
    "marketing_spend": ["spend_date", "channel"],
    "website_sessions": ["session_id"],
}


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    raw = RawExports.read(spark, odd_dir)
    return raw, Warehouse.from_raw(spark, raw)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("table", list(KEYS))
def test_one_row_per_key(odd, table):
    _, w = odd
    df = w.table(table)
    assert df.count() == df.select(*KEYS[table]).distinct().count()
    assert df.filter(" OR ".join(f"{k} IS NULL" for k in KEYS[table])).count() == 0


def test_parents_exist(odd):
    _, w = odd
    assert w.email_events.join(w.email_campaigns, "campaign_id", "left_anti").count() == 0
    assert w.email_events.join(w.customers, "customer_id", "left_anti").count() == 0
    assert w.transactions.join(w.customers, "customer_id", "left_anti").count() == 0
    known = w.website_sessions.filter(F.col("customer_id").isNotNull())
    assert known.join(w.customers, "customer_id", "left_anti").count() == 0


def test_transaction_conflict_rule_against_brute_force(odd):
    raw, w = odd
    kept = (
        loads.cleaned_transactions(raw.transactions)
        .filter(F.col("reject_reason").isNull())
        .join(w.customers.select("customer_id"), "customer_id", "left_semi")
        .select("transaction_id", "revenue", "ingested_at")
        .toPandas()
    )
    kept["has_revenue"] = kept["revenue"].notna()
    kept["rev"] = kept["revenue"].astype(float)
    best = kept.sort_values(["ingested_at", "has_revenue", "rev"], ascending=False).drop_duplicates("transaction_id")
    want = {(int(r.transaction_id), None if r.revenue is None else float(r.revenue)) for r in best.itertuples()}
    got = {(r.transaction_id, None if r.revenue is None else float(r.revenue)) for r in w.transactions.collect()}
    assert got == want


def test_event_conflict_rule_against_brute_force(odd):
    raw, w = odd
    kept = (
        loads.cleaned_events(raw.email_events)
        .filter(F.col("reject_reason").isNull())
        .join(w.email_campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .join(w.customers.select("customer_id"), "customer_id", "left_semi")
        .select("event_id", "ingested_at", "open_timestamp", "sent_status")
        .toPandas()
    )
    kept["no_open"] = kept["open_timestamp"].isna()
    best = kept.sort_values(["ingested_at", "no_open", "open_timestamp"], ascending=[False, True, True]).drop_duplicates(
        "event_id"
    )
    want = {(int(r.event_id), str(r.ingested_at)) for r in best.itertuples()}
    got_rows = loads.keep_latest_event(
        loads.cleaned_events(raw.email_events)
        .filter(F.col("reject_reason").isNull())
        .join(w.email_campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .join(w.customers.select("customer_id"), "customer_id", "left_semi")
    ).select("event_id", "ingested_at").toPandas()
    got = {(int(r.event_id), str(r.ingested_at)) for r in got_rows.itertuples()}
    assert got == want


def test_spend_sums_every_line(odd):
    raw, w = odd
    lines = loads.cleaned_spend(raw.marketing_spend).filter(F.col("reject_reason").isNull()).toPandas()
    lines["amount"] = lines["spend_amount"].astype(float)
    want = lines.groupby(["spend_date", "channel"])["amount"].sum(min_count=1)
    got = {(r.spend_date, r.channel): r.spend_amount for r in w.marketing_spend.collect()}
    assert len(got) == len(want)
    for key, value in want.items():
        assert (got[key] is None) == (value != value)
        if got[key] is not None:
            assert float(got[key]) == pytest.approx(value, abs=0.005)


def test_spend_id_is_md5_of_day_and_channel(odd):
    _, w = odd
    row = w.marketing_spend.first()
    import hashlib

    assert row.spend_id == hashlib.md5(f"{row.spend_date:%Y-%m-%d}|{row.channel}".encode()).hexdigest()


def test_rerun_gives_same_tables(spark, odd_dir):
    a = Warehouse.from_raw(spark, RawExports.read(spark, odd_dir))
    b = Warehouse.from_raw(spark, RawExports.read(spark, odd_dir))
    for table in ["customers", "email_campaigns", "transactions"]:
        assert same_rows(a.table(table), b.table(table))


def test_refresh_restart_skips_committed_tables(spark, tiny_dir):
    target = new_run_dir(spark, "refresh-test")
    first = {r.table_name: (r.raw_rows, r.loaded_rows) for r in refresh_warehouse(spark, tiny_dir, target, run_id="r1").collect()}
    versions = {t: list_versions(spark, f"{target}/{t}") for t in LOAD_ORDER}
    again = {r.table_name: (r.raw_rows, r.loaded_rows) for r in refresh_warehouse(spark, tiny_dir, target, run_id="r1").collect()}
    assert first == again
    assert versions == {t: list_versions(spark, f"{target}/{t}") for t in LOAD_ORDER}
    assert first["channels"] == (10, 8)


def test_land_raw_exports_and_schema_check(spark, tiny_dir, scratch):
    report = {r.table_name: r for r in land_raw_exports(spark, tiny_dir, f"{scratch}/landing").collect()}
    assert len(report) == 6 and all(r.columns_ok for r in report.values())
    assert report["raw_customers"].rows_read == spark.read.parquet(f"{tiny_dir}/raw_customers.parquet").count()
    broken = f"{scratch}/broken"
    spark.read.parquet(f"{tiny_dir}/raw_customers.parquet").drop("email").write.parquet(f"{broken}/raw_customers.parquet")
    with pytest.raises(SchemaMismatch):
        read_raw(spark, broken, "raw_customers")


def test_customer_conflict_rule_against_brute_force(odd):
    raw, w = odd
    kept = loads.cleaned_customers(raw.customers).filter(F.col("reject_reason").isNull()).select(*C.CUSTOMER_COLUMNS).toPandas()
    best = kept.sort_values(["customer_id", "email", "first_name", "last_name"]).drop_duplicates("customer_id")
    want = {(int(r.customer_id), r.email, r.first_name, r.last_name) for r in best.itertuples()}
    got = {(r.customer_id, r.email, r.first_name, r.last_name) for r in w.customers.collect()}
    assert got == want


def test_session_rules_against_brute_force(odd):
    raw, w = odd
    known = {r.customer_id for r in w.customers.select("customer_id").collect()}
    kept = loads.cleaned_sessions(raw.web_sessions).filter(F.col("reject_reason").isNull()).toPandas()
    assert kept["is_bot"].isna().any() and (kept["is_bot"].fillna(0) == 0).all()
    kept["pages"] = kept["pages_viewed"].fillna(-1)
    best = kept.sort_values(["ingested_at", "pages"], ascending=False).drop_duplicates("session_id")
    want = {}
    for r in best.itertuples():
        cid = None if r.customer_id != r.customer_id or r.customer_id is None else int(r.customer_id)
        want[int(r.session_id)] = cid if cid in known else None
    got = {r.session_id: r.customer_id for r in w.website_sessions.collect()}
    assert got == want
