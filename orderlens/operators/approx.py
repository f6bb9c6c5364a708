"""Approximate reports: distinct buyers per month, order-total quantiles, frequent SKUs.

Each uses a mergeable summary computed map-side, so the shuffle carries one
small sketch per group and partition instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import month_label
from orderlens.operators.joins import split_skew_join
from orderlens.schemas import AMOUNT


def approx_distinct_buyers_by_month(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct mobiles per order month with an HLL sketch.

    The sketch keeps exact coupons while a month's cardinality is small, so
    small counts come out exact; with ``lg_config_k=14`` the relative
    standard error of large counts is about 0.8%.
    """
    return (
        lines.where(F.col("mobile_number").isNotNull() & F.col("order_date_time").isNotNull())
        .groupBy(month_label("order_date_time").alias("order_month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mobile_number", lg_config_k)).alias("buyers"))
    )


def approx_order_total_quantiles(
    headers: DataFrame,
    customer_rows: DataFrame,
    accuracy: int = 10_000,
    hot_keys: list | None = None,
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile order totals per region.

    ``percentile_approx`` returns values of the group whose rank error is at
    most ``1 / accuracy`` of the group size.
    """
    pairs = split_skew_join(
        headers.select("mobile_number", "total_amount").where(F.col("total_amount").isNotNull()),
        customer_rows.select("mobile_number", "region"),
        "mobile_number",
        how="inner",
        hot_keys=hot_keys,
    )
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.groupBy("region")
        .agg(q.alias("_q"))
        .select(
            "region",
            F.col("_q")[0].cast(AMOUNT).alias("p50"),
            F.col("_q")[1].cast(AMOUNT).alias("p90"),
            F.col("_q")[2].cast(AMOUNT).alias("p99"),
        )
    )


def frequent_skus(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """SKUs on at least ``min_share`` of all order lines, with their line counts.

    SKU ids form a small key space, so partial aggregation already reduces
    each partition to one row per SKU before the shuffle; the counts are
    exact, which satisfies any error bound. The line total is a scalar
    subquery evaluated once.
    """
    total = lines.agg(F.count(F.lit(1))).scalar()
    return (
        lines.groupBy("sku_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= total * F.lit(min_share))
    )


FREQUENT_SKUS_SQL = """
SELECT sku_id, COUNT(*) AS lines FROM order_lines GROUP BY sku_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM order_lines)"""
