"""Hand-built customers and order lines that separate the two KPI semantics.

The rows are made up for the test: shared names, a null region, a shared
mobile, a null name, a null mobile on both sides, only-null amounts, a
customer without orders, an empty month, a conflicting total and a null time.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.operators import kpis, normalize
from orderlens.schemas import CUSTOMER, ORDER_LINE

D = Decimal
T = dt.datetime.fromisoformat

CUSTOMERS = [
    ("C1", "Ana", 9000000001, "West"),
    ("C2", "Ana", 9000000002, "North"),
    ("C3", "Bo", 9000000003, None),
    ("C4", "Cy", 9000000004, "South"),
    ("C5", "Di", 9000000004, "East"),
    ("C6", None, 9000000006, "West"),
    ("C7", "Ed", None, "Central"),
    ("C8", "Flo", 9000000008, "Coast"),
    ("C9", "Gus", 9000000009, "Hills"),
]

LINES = [
    ("O1", 9000000001, T("2024-01-31T23:59:59"), "S1", 1, D("100")),
    ("O1", 9000000001, T("2024-01-31T23:59:59"), "S1", 1, D("100")),
    ("O1", 9000000001, T("2024-01-31T23:59:59"), "S2", 2, D("100")),
    ("O2", 9000000002, T("2024-03-31T12:00:00"), "S1", 1, D("200")),
    ("O3", 9000000003, T("2024-03-31T11:59:59"), "S1", 1, D("300")),
    ("O4", 9000000004, T("2024-04-10T00:00:00"), "S1", 1, D("400")),
    ("O5", 9000000006, T("2024-04-11T00:00:00"), "S1", 1, D("50")),
    ("O6", None, T("2024-04-12T00:00:00"), "S1", 1, D("60")),
    ("O7", 9000000099, T("2024-04-13T00:00:00"), "S1", 1, D("70")),
    ("O8", 9000000008, T("2024-04-14T00:00:00"), "S1", 1, None),
    ("O9", 9000000003, T("2024-05-01T00:00:00"), "S1", 1, D("10")),
    ("O9", 9000000003, T("2024-05-01T00:00:00"), "S2", 1, D("11")),
    ("O10", 9000000006, None, "S1", 1, D("5")),
]

AS_OF = "2024-04-30T12:00:00"


@pytest.fixture(scope="module")
def frames(spark):
    customers = spark.createDataFrame(CUSTOMERS, CUSTOMER)
    lines = spark.createDataFrame(LINES, ORDER_LINE)
    return normalize.order_headers(lines), customers, lines


def rows(df):
    return [tuple(r) for r in df.collect()]


def amounts(rs):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rs]


def test_counts(frames):
    headers, customers, lines = frames
    assert lines.count() == 13
    assert headers.count() == 11
    assert normalize.order_items(lines).count() == 13
    assert normalize.enrich_inner(headers, customers).count() == 10
    assert normalize.enrich_left(headers, customers).count() == 12


def test_repeat_customers(frames):
    headers, customers, _ = frames
    got = set(rows(kpis.repeat_customers(headers, customers, "sql")))
    assert got == {("Bo", 9000000003, 3), (None, 9000000006, 2)}
    assert rows(kpis.repeat_customers(headers, customers, "frame")) == [("Ana", 2), ("Bo", 3)]


def test_monthly_trends(frames):
    headers, customers, _ = frames
    assert amounts(rows(kpis.monthly_trends(headers, semantics="sql"))) == [
        (None, 1, 5.0), ("2024-01", 1, 100.0), ("2024-03", 2, 500.0),
        ("2024-04", 5, 580.0), ("2024-05", 2, 21.0),
    ]
    assert amounts(rows(kpis.monthly_trends(headers, customers, "frame"))) == [
        ("2024-01", 1, 100.0), ("2024-02", 0, 0.0), ("2024-03", 2, 500.0),
        ("2024-04", 6, 980.0), ("2024-05", 2, 21.0),
    ]


def test_regional_revenue(frames):
    headers, customers, _ = frames
    assert amounts(rows(kpis.regional_revenue(headers, customers, "sql"))) == [
        ("East", 400.0), ("South", 400.0), (None, 321.0), ("North", 200.0),
        ("West", 155.0), ("Coast", None),
    ]
    assert amounts(rows(kpis.regional_revenue(headers, customers, "frame"))) == [
        ("East", 400.0), ("South", 400.0), ("North", 200.0), ("West", 155.0),
        ("Central", 60.0), ("Coast", 0.0),
    ]


def test_top_spenders(frames):
    headers, customers, _ = frames
    assert amounts(rows(kpis.top_spenders(headers, customers, "sql", as_of=AS_OF))) == [
        ("Cy", 400.0), ("Di", 400.0), ("Ana", 200.0), (None, 50.0), ("Bo", 21.0), ("Flo", None),
    ]
    assert amounts(rows(kpis.top_spenders(headers, customers, "frame", as_of=AS_OF))) == [
        ("Cy", 400.0), ("Di", 400.0), ("Ana", 200.0), ("Ed", 60.0), ("Bo", 21.0), ("Flo", 0.0),
    ]


def test_hot_key_split_gives_the_same_pairs(frames):
    headers, customers, _ = frames
    from orderlens.operators.joins import split_skew_join

    detail = customers.select("mobile_number", "customer_id", "customer_name", "region")
    for how, null_safe in (("inner", False), ("left", True)):
        plain = sorted(map(repr, rows(split_skew_join(headers, detail, "mobile_number", how, null_safe, hot_keys=[]))))
        for hot in ([9000000004], [None, 9000000003], [9000000004, 9000000006, None]):
            split = sorted(map(repr, rows(split_skew_join(
                headers, detail, "mobile_number", how, null_safe, salt_buckets=3, hot_keys=hot))))
            assert split == plain
