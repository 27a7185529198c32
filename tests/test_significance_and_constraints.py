"""The A/B test statistics and the declared constraints, on small rows made up for the tests."""

from statistics import NormalDist

import pytest
from shopmetrics.plans.significance import ab_test_significance
from shopmetrics.plans.warehouse import Warehouse


def warehouse(spark, **tables):
    return Warehouse({n: (lambda rows=rows, schema=schema: spark.createDataFrame(rows, schema)) for n, (rows, schema) in tables.items()})


def test_variants_are_compared_per_test_and_together(spark):
    campaigns = [(1, "Spring_A", "A"), (2, "Spring_B", "B"), (3, "Solo", "B"), (4, None, "A"), (5, "Quiet_A", "A"), (6, "Quiet_B", "B")]
    stats = [(1, 100, 10, 0), (2, 120, 40, 0), (3, 30, 1, 1), (4, 0, 0, 0), (5, 10, 10, 0), (6, 10, 10, 0)]
    w = warehouse(spark, email_campaigns=(campaigns, "campaign_id long, campaign_name string, variant string"),
                  event_stats=(stats, "campaign_id long, delivered long, delivered_opened long, delivered_clicked long"))
    got = {(r.test_name, r.metric): r for r in ab_test_significance(w).collect()}
    assert set(got) == {(t, m) for t in ("Spring", "Quiet", "(all)") for m in ("open", "click")}
    spring = got["Spring", "open"]
    pooled = 50 / 220
    z = (40 / 120 - 10 / 100) / (pooled * (1 - pooled) * (1 / 100 + 1 / 120)) ** 0.5
    assert spring.z_score == pytest.approx(z) and spring.winner == "B"
    assert spring.p_value == pytest.approx(2 * NormalDist().cdf(-z), abs=1e-6)
    assert got["Quiet", "open"][6:] == got["Spring", "click"][6:] == (None, None, "none")
    assert got["(all)", "open"][2:6] == (110, 160, 20, 51)
