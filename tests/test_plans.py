"""Physical plans: Python only where it is needed, no single-task steps over
sale-sized data, and pruning that reaches the Parquet scan."""

from __future__ import annotations

import pytest

from cartledger.plans import message_jobs, sale_jobs, store_jobs, user_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas")

PER_SALE_JOBS = [
    message_jobs.parse_sales, message_jobs.entry_spend_by_age, message_jobs.late_messages,
    message_jobs.resent_lines, message_jobs.latest_profile_by_message_time,
    sale_jobs.user_sales, sale_jobs.running_user_totals, sale_jobs.user_profile_changes,
    sale_jobs.product_popularity, sale_jobs.category_purchases_by_age,
    store_jobs.cells_to_rows, store_jobs.rows_to_cells,
]

REPORT_JOBS = [
    user_reports.spend_by_age, user_reports.dashboard, user_reports.demographic_cube,
    user_reports.top_spenders_by_city, user_reports.view_stay_purchases,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PER_SALE_JOBS + REPORT_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_heavy_hitters_read_the_sales_once_without_python(spark, sf001):
    plan = plan_of(sale_jobs.approx_top_products(spark, sf001))
    assert plan.count("FileScan") == 1 and not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", PER_SALE_JOBS, ids=lambda j: j.__name__)
def test_no_single_partition_exchange_over_sales(spark, sf001, job):
    assert "SinglePartition" not in plan_of(job(spark, sf001))


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = plan_of(user_reports.spend_by_age(spark, sf001))
    assert "ReadSchema: struct<age:string,money_spend:double,no_of_purchase:bigint>" in plan


def test_dashboard_is_one_aggregation_over_one_scan(spark, sf001):
    plan = plan_of(user_reports.dashboard(spark, sf001))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1 and "Expand" in plan


def test_top_spenders_by_city_limit_each_task_before_the_shuffle(spark, sf001):
    plan = plan_of(user_reports.top_spenders_by_city(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(user_reports.top_spenders(spark, sf001))
    assert "PushedFilters: [IsNotNull(money_spend)" in plan
