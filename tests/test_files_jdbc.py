"""File round trips, file guards and the JDBC export, checked against the input tables."""

import os
import tempfile
from collections import Counter

import pytest
from compare import duck_rows, spark_rows

from orderlens.operators import kpis
from orderlens.plans import jobs


def test_csv_roundtrip_is_exact(spark, odd_dir):
    got = Counter(spark_rows(jobs.scan_csv_roundtrip(spark, odd_dir)))
    want = Counter(duck_rows(odd_dir, "SELECT customer_id, customer_name, mobile_number, region FROM customer_records"))
    assert got == want


def test_xml_roundtrip_is_exact(spark, odd_dir):
    got = Counter(spark_rows(jobs.scan_xml_roundtrip(spark, odd_dir)))
    want = Counter(duck_rows(odd_dir, "SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount FROM order_lines"))
    assert got == want


def test_jdbc_export_counts(spark, small_dir):
    got = dict(spark_rows(jobs.export_jdbc(spark, small_dir)))
    want = dict(duck_rows(small_dir, """
        SELECT 'customers', COUNT(*) FROM customer_records UNION ALL
        SELECT 'order_headers', COUNT(*) FROM (SELECT DISTINCT order_id, mobile_number, order_date_time, total_amount FROM order_lines)
        UNION ALL SELECT 'order_items', COUNT(*) FROM order_lines"""))
    assert got == want


def test_jdbc_kpi_equals_spark_kpi(spark, odd_dir):
    got = Counter(spark_rows(jobs.jdbc_kpi_query(spark, odd_dir)))
    want = Counter(duck_rows(odd_dir, kpis.REGIONAL_REVENUE_INNER_SQL))
    assert got == want


def test_clock_cutoff_finds_no_old_orders(spark, small_dir):
    from orderlens.operators import normalize
    from orderlens.sources import tables

    headers = normalize.order_headers(tables.order_lines(spark, small_dir))
    # The tables end in 2025, so nothing is recent by today's clock, in both semantics.
    assert kpis.recent_headers(headers, as_of=None).count() == 0
