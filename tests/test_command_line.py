"""Jobs started from the command line."""

import pytest

from shopmetrics.__main__ import main
from shopmetrics.plans.loads import load_marketing_spend


def test_batches_arrive_one_after_the_other_also_as_csv(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/raw_marketing_spend.parquet")
    early = raw.where("ingested_at < timestamp_ntz'2024-01-01'")
    early.write.parquet(f"{scratch}/first/raw_marketing_spend.parquet")
    raw.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/all/raw_marketing_spend.csv")
    for arrived in ("first", "all"):
        main(["incremental_load_spend", f"{scratch}/{arrived}", "--target", f"{scratch}/spend", "--out", f"{scratch}/out-{arrived}", "--local"])
    got, want = spark.read.parquet(f"{scratch}/out-all"), load_marketing_spend(raw)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_reports_take_no_target(odd_dir):
    with pytest.raises(SystemExit):
        main(["fin_roas", odd_dir, "--target", "x", "--local"])
