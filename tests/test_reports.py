"""Profiling, data-quality and analytics jobs against DuckDB statements."""

import duckdb
import pytest
from compare import duck_rows, spark_rows
from conftest import duck

from orderlens.operators import  normalize, quality
from orderlens.plans import jobs


def test_sample_rows_is_repeatable_and_contained(spark, odd_dir):
    first = spark_rows(jobs.sample_rows(spark, odd_dir, n=5, seed=3))
    again = spark_rows(jobs.sample_rows(spark, odd_dir, n=5, seed=3))
    other = spark_rows(jobs.sample_rows(spark, odd_dir, n=5, seed=4))
    assert first == again and len(first) == 5
    assert first != other
    everything = duck_rows(odd_dir, "SELECT * FROM customer_records")
    from collections import Counter

    assert not Counter(first) - Counter(everything)


def test_sample_rows_takes_all_when_small(spark, small_dir):
    got = spark_rows(jobs.sample_rows(spark, small_dir, n=10_000, seed=1))
    assert len(got) == len(duck_rows(small_dir, "SELECT * FROM customer_records"))


def test_approx_distinct_buyers_within_bounds(spark, odd_dir):
    got = dict(spark_rows(jobs.approx_distinct_buyers_by_month(spark, odd_dir)))
    exact = dict(
        duck_rows(
            odd_dir,
            "SELECT strftime(order_date_time, '%Y-%m'), COUNT(DISTINCT mobile_number) FROM order_lines "
            "WHERE mobile_number IS NOT NULL AND order_date_time IS NOT NULL GROUP BY 1",
        )
    )
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.1 * n


def test_approx_quantiles_within_rank_error(spark, odd_dir):
    got = {r[0]: r[1:] for r in spark_rows(jobs.approx_order_total_quantiles(spark, odd_dir))}
    con = duck(odd_dir)
    rows = con.execute(
        """WITH headers AS (SELECT DISTINCT order_id, mobile_number, order_date_time, total_amount FROM order_lines)
        SELECT c.region, list(h.total_amount ORDER BY h.total_amount) FROM headers h
        JOIN customer_records c ON h.mobile_number = c.mobile_number
        WHERE h.total_amount IS NOT NULL GROUP BY c.region"""
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for region, values in rows:
        n = len(values)
        for q, est in zip((0.5, 0.9, 0.99), got[region]):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * n
            # some rank of the estimate lies within 1% of n from q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_feed_daily_intake_adds_up(spark, odd_dir):
    intake = spark_rows(jobs.feed_daily_intake(spark, odd_dir))
    status = spark_rows(jobs.validate_order_feed(spark, odd_dir))
    assert sum(r[1] for r in intake) == len(status)
    assert sum(r[2] for r in intake) == sum(1 for r in status if r[2] == "ok")
    assert sum(r[5] for r in intake) == jobs.parse_order_feed(spark, odd_dir).count()
    days = duck_rows(odd_dir, "SELECT DISTINCT CAST(received_at AT TIME ZONE 'UTC' AS DATE) FROM order_feed_files")
    assert sorted(r[0] for r in intake) == sorted(d[0] for d in days)


def test_distinct_buyer_estimates_are_exact_when_small(spark):
    import datetime as dt

    from orderlens.schemas import ORDER_LINE

    # Made-up lines: month m (1..12) has 10*m - 7 distinct mobiles, each on two lines.
    rows = []
    for m in range(1, 13):
        for i in range(10 * m - 7):
            mobile = 6_000_000_000 + m * 1_000_003 + i * 7_919
            for _ in range(2):
                rows.append(("O", mobile, dt.datetime(2024, m, 15), "S", 1, None))
    lines = spark.createDataFrame(rows, ORDER_LINE)
    from orderlens.operators import approx as approx_ops

    got = dict(tuple(r) for r in approx_ops.approx_distinct_buyers_by_month(lines).collect())
    assert got == {f"2024-{m:02d}": 10 * m - 7 for m in range(1, 13)}
