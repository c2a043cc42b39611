"""Physical-plan checks: relational jobs stay on the JVM, partition their windows and prune scans."""

from __future__ import annotations

import pytest

from salescope.plans import sales, workforce

RELATIONAL = [
    sales.current_order_lines,
    sales.late_order_lines,
    sales.order_file_quality,
    sales.orphan_order_lines,
    sales.sales_fact,
    sales.customer_orders,
    sales.product_orders,
    sales.sales_by_customer,
    sales.sales_by_product_name,
    sales.best_seller_by_sales,
    sales.monthly_lag_features,
    sales.segment_summary,
    sales.lag_features,
    sales.product_one_hot,
    sales.customer_holdout_split,
    sales.approx_customers_per_category_month,
    sales.approx_sales_quantiles,
    workforce.worker_stratified_split,
    workforce.worker_cv_folds,
    workforce.worker_team_attainment,
    workforce.department_count,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(df):
    """Every node of the physical plan, looking inside adaptive wrappers."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.inputPlan())
            continue
        yield node
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))


def unpartitioned_windows(df) -> int:
    return sum(1 for n in plan_nodes(df) if n.nodeName() == "Window" and n.partitionSpec().isEmpty())


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_and_partitioned_windows(spark, small_dir, job):
    df = job(spark, small_dir)
    plan = plan_of(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert unpartitioned_windows(df) == 0


def test_grid_folds_have_no_unpartitioned_window(spark, small_dir):
    from salescope.operators import sampling

    metrics = sales.product_month_metrics(spark, small_dir)
    assert unpartitioned_windows(sampling.stratified_folds(metrics, None, ["product_id", "order_month"])) == 0


def test_window_check_sees_the_top_k_rank(spark, small_dir):
    assert unpartitioned_windows(sales.top_customers(spark, small_dir)) == 1


def test_top_k_window_runs_after_limit(spark, small_dir):
    plan = plan_of(sales.top_customers(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(sales.sales_fact(spark, small_dir))
    customer_scans = [l for l in plan.split("\n") if "shop_customers" in l and "ReadSchema" in l]
    assert customer_scans and all("customer_name" not in l and "balance" not in l for l in customer_scans)
    product_scans = [l for l in plan.split("\n") if "shop_products" in l and "ReadSchema" in l]
    assert product_scans and all("list_price" not in l for l in product_scans)
