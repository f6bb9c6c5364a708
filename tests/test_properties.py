"""Properties of the KPIs: copies of lines and partitioning change nothing; totals agree."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.operators import kpis, normalize
from orderlens.sources import tables


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return tables.order_lines(spark, odd_dir), normalize.customers(tables.customer_records(spark, odd_dir))


def _all_kpis(lines, customers):
    headers = normalize.order_headers(lines)
    out = {}
    for sem in ("sql", "frame"):
        out[f"repeat_{sem}"] = Counter(tuple(r) for r in kpis.repeat_customers(headers, customers, sem).collect())
        out[f"monthly_{sem}"] = [tuple(r) for r in kpis.monthly_trends(headers, customers, sem).collect()]
        out[f"regional_{sem}"] = [tuple(r) for r in kpis.regional_revenue(headers, customers, sem).collect()]
        out[f"top_{sem}"] = [tuple(r) for r in kpis.top_spenders(headers, customers, sem).collect()]
    return out


def test_copied_lines_and_partitioning_change_nothing(inputs):
    lines, customers = inputs
    base = _all_kpis(lines, customers)
    copied = lines.unionByName(lines.where(F.pmod(F.xxhash64("order_id", "sku_id"), F.lit(7)) == 0))
    assert _all_kpis(copied, customers) == base
    assert _all_kpis(lines.repartition(3), customers.repartition(5)) == base


def test_monthly_revenue_sums_to_header_total(inputs):
    lines, _ = inputs
    headers = normalize.order_headers(lines)
    monthly = kpis.monthly_trends(headers, semantics="sql").agg(F.sum("total_revenue"), F.sum("total_orders")).first()
    total = headers.agg(F.sum("total_amount"), F.count("*")).first()
    assert monthly[0] == total[0] and monthly[1] == total[1]


def test_items_equal_lines(inputs):
    lines, _ = inputs
    assert normalize.order_items(lines).count() == lines.count()
