"""Orders delivered with times and amounts in other notations, and the sampling of tables with many copies."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from compare import spark_rows

from orderlens.operators import profiling

DOCS = "file_path string, received_at timestamp, content string"


def order(order_id, time, amount, sku="S1"):
    return (f"<order><order_id>{order_id}</order_id><mobile_number>8800550081</mobile_number><order_date_time>{time}</order_date_time>"
            f"<sku_id>{sku}</sku_id><sku_count>1</sku_count><total_amount>{amount}</total_amount></order>")


@pytest.fixture
def docs(spark):
    # Made-up documents: usual ones, other notations, and values that no notation makes readable.
    texts = {
        "usual": order("A", "2026-01-05T10:00:00", "5.00"),
        "mixed": order("B", "05/01/2026 10:30", "1,299.00") + order("B", "05/01/2026 10:30", "1,299.00", "S2") + order("A", "05/01/2026 10:00", "5"),
        "gap": order("C", "08/03/2026 02:30", "12,345,678.5"),  # an hour that clocks skip in New York
        "again": order("B", "2026-01-05T10:30:00", "1,299.00"),
        "no_such_day": order("D", "31/02/2026 10:00", "5"),
        "odd_groups": order("E", "05/01/2026 10:00", "12,99.00"),
        "seconds": order("F", "05/01/2026 10:00:30", "5"),
        "half": order("G", "05/01/2026 10:00", "5") + order("G", "soon", "5"),
    }
    rows = [(name, datetime(2026, 1, 9 - i), f"<orders>{text}</orders>") for i, (name, text) in enumerate(texts.items())]
    return spark.createDataFrame(rows, DOCS)


def test_sample_counts_copies_as_rows(spark, monkeypatch):
    monkeypatch.setattr(profiling, "FEW_ROWS", 3)  # go down to single rows, and to copies that no hash parts
    rows = [("hot", None)] * 600 + [(f"v{i}", i) for i in range(299)] + [(None, None)]
    df = spark.createDataFrame(rows, "a string, draw int").repartition(7)
    one = profiling.sample_n(df, 300, 1)
    assert one.columns == df.columns and Counter(spark_rows(one)) <= Counter(rows) and one.count() == 300
    assert Counter(spark_rows(one)) == Counter(spark_rows(profiling.sample_n(df.coalesce(1), 300, 1)))
    assert 160 <= one.where("a = 'hot'").count() <= 240  # two thirds of the rows, give or take five deviations
    assert Counter(spark_rows(profiling.sample_n(df, 5000, 2))) == Counter(rows)
    assert profiling.sample_n(df.limit(0), 5, 1).count() == 0
