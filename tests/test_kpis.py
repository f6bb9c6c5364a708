"""KPI jobs against DuckDB statements of the same results, on clean and odd data."""

import pytest
from compare import assert_same

from orderlens.operators import kpis
from orderlens.plans import jobs

CASES = [
    (jobs.repeat_customers_sql, kpis.REPEAT_CUSTOMERS_INNER_SQL, False),
    (jobs.repeat_customers_frame, kpis.REPEAT_CUSTOMERS_LEFT_SQL, True),
    (jobs.monthly_trends_sql, kpis.MONTHLY_TRENDS_HEADERS_SQL, True),
    (jobs.monthly_trends_frame, kpis.MONTHLY_TRENDS_LEFT_SQL, True),
    (jobs.regional_revenue_sql, kpis.REGIONAL_REVENUE_INNER_SQL, True),
    (jobs.regional_revenue_frame, kpis.REGIONAL_REVENUE_LEFT_SQL, True),
    (jobs.top_spenders_sql, kpis.TOP_SPENDERS_INNER_SQL, True),
    (jobs.top_spenders_frame, kpis.TOP_SPENDERS_LEFT_SQL, True),
    (jobs.recent_orders, kpis.RECENT_ORDERS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_kpi_matches_sql(spark, request, which, job, sql, ordered):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql, ordered=ordered)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reports_match_sql(spark, request, which):
    from orderlens.plans import reports

    base = request.getfixturevalue(which)
    assert_same(jobs.sql_report(spark, base), base, reports.SQL_REPORT_SQL)
    assert_same(jobs.frame_report(spark, base), base, reports.FRAME_REPORT_SQL)
