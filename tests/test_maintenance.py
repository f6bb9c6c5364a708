"""Table-writing jobs: upserts, change history, identity groups, header merge, full refresh."""

import datetime as dt
import os
import tempfile

import pytest
from compare import duck_rows, spark_rows
from orderlens.operators import kpis, normalize
from orderlens.plans import jobs, reports
from orderlens.sources import tables


def _fresh():
    return tempfile.mkdtemp(prefix="orderlens-wh-")


def test_sql_statements_equal_dataframe_kpis(spark, odd_dir):
    customers = normalize.customers(tables.customer_records(spark, odd_dir))
    headers = normalize.order_headers(tables.order_lines(spark, odd_dir))
    sql = reports.sql_report_frames(spark, customers, headers)
    assert spark_rows(sql["repeat_customers"].orderBy("customer_name", "mobile_number")) == spark_rows(
        kpis.repeat_customers(headers, customers, "sql").orderBy("customer_name", "mobile_number"))
    assert spark_rows(sql["monthly_trends"]) == spark_rows(kpis.monthly_trends(headers, semantics="sql"))
    assert spark_rows(sql["regional_revenue"]) == spark_rows(kpis.regional_revenue(headers, customers, "sql"))
    assert spark_rows(sql["top_spenders"]) == spark_rows(kpis.top_spenders(headers, customers, "sql"))


def test_extract_normalize_counts(spark, odd_dir):
    got = spark_rows(jobs.extract_normalize(spark, odd_dir))
    want = duck_rows(odd_dir, """SELECT (SELECT COUNT(*) FROM customer_records), (SELECT COUNT(*) FROM order_lines),
        (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, mobile_number, order_date_time, total_amount FROM order_lines)),
        (SELECT COUNT(*) FROM order_lines)""")
    assert got == want


def test_rule_failures_warn_or_raise(spark, odd_dir):
    from orderlens.operators import quality

    report = jobs.data_quality_report(spark, odd_dir)
    with pytest.warns(UserWarning, match="data rules failed"):
        broken = quality.enforce_rules(report)
    assert broken
    with pytest.raises(ValueError, match="data rules failed"):
        quality.enforce_rules(report, fail=True)


class _Stopped(Exception):
    pass
