"""E-commerce marketing analytics on Spark.

Raw, all-text exports of customers, e-mail campaigns, e-mail events, orders,
ad spend and web sessions are cleaned into typed warehouse tables, checked for
data quality and turned into marketing reports (A/B tests, acquisition cost,
lifetime value, return on ad spend, funnels, trends and segments).

Every step is a lazy DataFrame plan built from Spark's own functions, so the
same code runs on a laptop sample and on a cluster.
"""

from shopmetrics.params import ReportWindow

__all__ = ["ReportWindow"]
