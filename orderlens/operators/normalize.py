"""Normalization of raw inputs into customers, order headers and order items.

An order line repeats its order's total, so revenue must be summed over
distinct order headers, never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.operators.joins import split_skew_join
from orderlens.schemas import CUSTOMER_COLUMNS, HEADER_COLUMNS, ITEM_COLUMNS


def customers(records: DataFrame) -> DataFrame:
    """The customers table: every record's four business columns, copies kept."""
    return records.select(*CUSTOMER_COLUMNS)


def order_headers(lines: DataFrame) -> DataFrame:
    """Distinct ``(order_id, mobile_number, order_date_time, total_amount)`` tuples.

    Nulls compare equal. An order whose lines disagree on mobile, time or
    total keeps one header per variant. The distinct is a hash aggregate on
    all four columns, so partial aggregation removes the repeated lines of
    an order before the shuffle and no single key dominates a task.
    """
    return lines.select(*HEADER_COLUMNS).distinct()


def order_items(lines: DataFrame) -> DataFrame:
    """The item table: ``(order_id, sku_id, sku_count)`` for every line, copies kept."""
    return lines.select(*ITEM_COLUMNS)


def enrich_inner(
    headers: DataFrame, customer_rows: DataFrame, hot_keys: list | None = None
) -> DataFrame:
    """Each header paired with every customer row of an equal, non-null mobile.

    ``hot_keys`` lists mobiles to spread over many tasks; by default they
    are sampled from ``headers``.
    """
    detail = customer_rows.select("mobile_number", "customer_id", "customer_name", "region")
    return split_skew_join(
        headers, detail, "mobile_number", how="inner", null_safe=False, hot_keys=hot_keys
    )


def enrich_left(
    headers: DataFrame, customer_rows: DataFrame, hot_keys: list | None = None
) -> DataFrame:
    """Every header paired with each customer row of the same mobile, null matching null.

    A header without such a customer keeps null customer columns.
    """
    detail = customer_rows.select("mobile_number", "customer_id", "customer_name", "region")
    return split_skew_join(
        headers, detail, "mobile_number", how="left", null_safe=True, hot_keys=hot_keys
    )


ORDER_HEADERS_SQL = """
SELECT DISTINCT order_id, mobile_number, order_date_time, total_amount FROM order_lines"""

ORDER_ITEMS_SQL = "SELECT order_id, sku_id, sku_count FROM order_lines"

ENRICH_INNER_SQL = """
WITH headers AS (SELECT DISTINCT order_id, mobile_number, order_date_time, total_amount FROM order_lines)
SELECT h.order_id, h.mobile_number, h.order_date_time, h.total_amount,
       c.customer_id, c.customer_name, c.region
FROM headers h JOIN customer_records c ON h.mobile_number = c.mobile_number"""

ENRICH_LEFT_SQL = """
WITH headers AS (SELECT DISTINCT order_id, mobile_number, order_date_time, total_amount FROM order_lines)
SELECT h.order_id, h.mobile_number, h.order_date_time, h.total_amount,
       c.customer_id, c.customer_name, c.region
FROM headers h LEFT JOIN customer_records c ON h.mobile_number IS NOT DISTINCT FROM c.mobile_number"""
