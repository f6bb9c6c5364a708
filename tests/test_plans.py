"""Physical-plan properties: pruning, pushdown, top-k, no Python in the KPI plans."""

import pytest

from orderlens.plans import jobs

KPI_JOBS = [
    jobs.repeat_customers_sql, jobs.repeat_customers_frame, jobs.monthly_trends_sql,
    jobs.monthly_trends_frame, jobs.regional_revenue_sql, jobs.regional_revenue_frame,
    jobs.top_spenders_sql, jobs.top_spenders_frame, jobs.top_spenders_by_region,
    jobs.customer_cohorts, jobs.late_lines_by_month, jobs.kpi_reconciliation,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", KPI_JOBS, ids=[j.__name__ for j in KPI_JOBS])
def test_kpi_plans_have_no_python(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_cutoff_reaches_the_scan(spark, small_dir):
    text = plan(jobs.top_spenders_sql(spark, small_dir))
    assert "TakeOrderedAndProject" in text
    assert "GreaterThanOrEqual(order_date_time,2025-11-20T12:00)" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(jobs.regional_revenue_sql(spark, small_dir))
    assert "source_file" not in text and "received_at" not in text and "sku_id" not in text
    assert "customer_name" not in text


def test_distinct_headers_aggregate_before_the_shuffle(spark, small_dir):
    text = plan(jobs.order_headers(spark, small_dir))
    assert text.count("HashAggregate") >= 2


@pytest.mark.parametrize("job", [jobs.monthly_trends_frame, jobs.kpi_reconciliation], ids=lambda j: j.__name__)
def test_reports_read_the_order_lines_once(spark, small_dir, job):
    assert plan(job(spark, small_dir)).count("order_lines.parquet") == 1


def test_hot_keys_take_the_salted_join(spark, small_dir):
    from orderlens.operators import normalize
    from orderlens.sources import tables

    headers = normalize.order_headers(tables.order_lines(spark, small_dir))
    customers = normalize.customers(tables.customer_records(spark, small_dir))
    hot = [r.mobile_number for r in headers.groupBy("mobile_number").count().orderBy("count", ascending=False).limit(1).collect()]
    split = normalize.enrich_inner(headers, customers, hot_keys=hot)
    plain = normalize.enrich_inner(headers, customers, hot_keys=[])
    assert "_salt" in plan(split) and "_salt" not in plan(plain)
    assert "Union" in plan(split)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
