"""Check reports and models against hand-calculated results for an example shop."""

from datetime import date

import pytest

from tests.support import rows
from tillwise.churn.features import churn_feature_matrix
from tillwise.reports import business
from tillwise.reports.dashboard import kpi_summary
from tillwise.reports.quality import dataset_profile


def test_top_customers_breaks_spend_ties_by_lowest_id(spark, worked_example):
    assert rows(
        business.top_customers(spark, worked_example, count=2), "customer_id"
    ) == [(1,), (2,)]


def test_churn_status_respects_status_as_of_and_churn_days(spark, worked_example):
    churn_status = business.customer_churn_status(
        spark,
        worked_example,
        status="returned",
        as_of=date(2024, 11, 12),
        churn_days=10,
    )
    assert rows(churn_status, "customer_id", "days_since_order", "churn_status") == [
        (4, 11, "Churned")
    ]
