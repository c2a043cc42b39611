"""Buying habits, late sales and dropped records against SQL, and their laws."""

from __future__ import annotations

import pytest

from salescope.plans import habits, products, workforce
from salescope.sources.tables import read_workers
from tests.conftest import check_against_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (habits.customer_repeat_rate, habits.CUSTOMER_REPEAT_RATE_SQL),
        (habits.products_bought_together, habits.PRODUCTS_BOUGHT_TOGETHER_SQL),
        (habits.late_line_impact, habits.LATE_LINE_IMPACT_SQL),
    ],
)
def test_habits_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    check_against_sql(job(spark, folder), sql, folder)


def test_every_record_is_clean_or_dropped(spark, small_dir):
    ids = lambda df: sorted(r.record_id for r in df.select("record_id").collect())
    dropped, clean = workforce.dropped_worker_records(spark, small_dir), workforce.clean_worker_records(spark, small_dir)
    assert ids(dropped.select("record_id").unionByName(clean.select("record_id"))) == ids(read_workers(spark, small_dir))


def test_predicted_product_sales_give_the_reported_error(spark, small_dir):
    scores = products.product_sales_regression(spark, small_dir).first()
    pairs = products.actual_vs_predicted_product_sales(spark, small_dir).toPandas()
    assert len(pairs) == scores.n_test
    assert ((pairs.actual - pairs.predicted) ** 2).mean() == pytest.approx(scores.mse, rel=1e-6, abs=1e-9)
