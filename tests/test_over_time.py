"""Reports over time spans, by collation and by inferred schema, against plain versions of what they promise."""

import datetime as dt
import random
from decimal import Decimal

from compare import assert_same

from orderlens.operators import kpis, profiling, quality
from orderlens.plans import jobs
from orderlens.schemas import CUSTOMER, ORDER_LINE

START = dt.datetime(2024, 1, 1)


def test_orders_are_reconnected(spark, odd_dir, mid_dir):
    for folder in (odd_dir, mid_dir):
        assert_same(jobs.reconnect_unmatched_orders(spark, folder), folder, quality.RECONNECTED_ORDERS_SQL)


def test_kpis_by_collation_merge_spellings(spark):
    # Made-up customers whose names and regions differ by case, accents, spaces and punctuation.
    customers = [("a", "José Test", 1, "West"), ("b", "JOSE TEST", 1, "west"), ("c", "Jose-Test", 2, " West"), ("d", None, 3, None)]
    orders = [("O1", 1, 5), ("O2", 1, 7), ("O3", 2, 1), ("O4", 3, None), ("O5", None, 9)]
    lines = [(o, m, dt.datetime(2025, 12, 1), "S", 1, None if a is None else Decimal(a)) for o, m, a in orders]
    headers, rows = spark.createDataFrame(lines, ORDER_LINE), spark.createDataFrame(customers, CUSTOMER)
    got = {tuple(r) for r in kpis.kpis_by_collation(headers, rows).collect()}
    both, one = Decimal("24.00"), Decimal("1.00")
    assert got == {
        ("repeat_customers", "JOSE TEST", 1, 4, None),
        ("regional_revenue", "West", None, None, both), ("regional_revenue", " West", None, None, one), ("regional_revenue", None, None, None, None),
        ("top_spenders", "JOSE TEST", None, None, both), ("top_spenders", "Jose-Test", None, None, one), ("top_spenders", None, None, None, None),
    }


def test_drift_is_close_to_the_exact_shift(spark):
    chance = random.Random(9)
    lines = []
    for day in [*range(12), 60]:
        for i in range(chance.choice([1, 40, 300])):
            amount = None if day == 3 else Decimal(chance.randrange(1, 90_000)) / 100 + (500 if day == 8 else 0)
            lines.append((day, chance.choice([None, 1, 1, 1, 2, 3, -1]), amount))
    utc = START.replace(tzinfo=dt.timezone.utc)
    table = spark.createDataFrame([(utc + dt.timedelta(days=d, hours=23), n, a) for d, n, a in lines], "received_at timestamp, sku_count bigint, total_amount decimal(18,2)")
    got = profiling.delivery_drift(profiling.delivery_profiles(table.repartition(5)).cache()).collect()
    assert len(got) == 2 * len({d for d, *_ in lines})
    for r in got:
        day, column = (r.received_date - START.date()).days, 1 if r.column_name == "sku_count" else 2
        own = [x[column] for x in lines if x[0] == day]
        values, before = [v for v in own if v is not None], [x[column] for x in lines if day - 30 <= x[0] < day and x[column] is not None]
        assert (r.non_nulls, r.nulls) == (len(values), len(own) - len(values))
        if values:
            assert r.median in values and max(sum(v < r.median for v in values), sum(v > r.median for v in values)) <= 0.51 * len(values)
        share = lambda side, x: sum(v <= x for v in side) / len(side)
        want = max(abs(share(values, x) - share(before, x)) for x in {*values, *before}) if values and before else None
        assert (r["shift"] is None) == (want is None) and abs((r["shift"] or 0) - (want or 0)) <= 0.02
