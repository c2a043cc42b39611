"""Retention, prices, classes, the dashboard cube and recommendations against SQL."""

from __future__ import annotations

import pytest

from salescope.plans import insights
from tests.conftest import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (insights.list_price_realisation, insights.LIST_PRICE_REALISATION_SQL),
        (insights.dashboard_sales_cube, insights.DASHBOARD_SALES_CUBE_SQL),
        (insights.customer_cohort_retention, insights.CUSTOMER_COHORT_RETENTION_SQL),
        (insights.product_sales_classes, insights.PRODUCT_SALES_CLASSES_SQL),
        (insights.recommend_products, insights.RECOMMEND_PRODUCTS_SQL),
    ],
)
def test_insights_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    check_against_sql(job(spark, folder), sql, folder)


def test_cube_deals_the_joined_lines_over_tasks(spark, small_dir):
    plan = insights.dashboard_sales_cube(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RepartitionByExpression") < plan.index("Join")
