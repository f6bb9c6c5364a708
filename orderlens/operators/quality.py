"""Data-quality checks on customers and order lines.

These expose the cases that make KPIs disagree or inflate: shared mobiles,
orders whose lines disagree, unmatched orders and customers, copied lines,
region spellings, and the proposed validity rules.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators import kpis
from orderlens.operators.joins import split_skew_join, split_skew_membership
from orderlens.schemas import CUSTOMER_COLUMNS, MONEY_SUM, ORDER_LINE_COLUMNS


def bad_mobile(col: str = "mobile_number"):
    """True for a null mobile or one without exactly ten digits."""
    m = F.col(col)
    return m.isNull() | (m < F.lit(1_000_000_000)) | (m > F.lit(9_999_999_999))


def data_quality_report(customer_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows checked and rows failing each rule, per table.

    Rules: a mobile number has ten digits; an order total is above zero.
    """
    cust = customer_rows.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(bad_mobile()).alias("mobile_fail"),
    ).select(
        F.lit("customer_records").alias("table_name"),
        F.lit("mobile_ten_digits").alias("rule"),
        "checked_rows",
        F.col("mobile_fail").alias("failed_rows"),
    )
    line_stats = lines.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(bad_mobile()).alias("mobile_fail"),
        F.count_if(
            F.col("total_amount").isNull() | (F.col("total_amount") <= F.lit(0))
        ).alias("amount_fail"),
    )
    per_line = line_stats.select(
        F.lit("order_lines").alias("table_name"),
        F.inline(
            F.array(
                F.struct(F.lit("mobile_ten_digits").alias("rule"), F.col("checked_rows"),
                         F.col("mobile_fail").alias("failed_rows")),
                F.struct(F.lit("amount_positive").alias("rule"), F.col("checked_rows"),
                         F.col("amount_fail").alias("failed_rows")),
            )
        ),
    )
    return cust.unionByName(per_line)


def enforce_rules(report: DataFrame, fail: bool = False) -> list[tuple[str, str, int]]:
    """Warns, or raises with ``fail``, for every rule with failing rows.

    The report has at most one row per (table, rule), so collecting it is safe.
    """
    broken = [
        (r["table_name"], r["rule"], r["failed_rows"])
        for r in report.where(F.col("failed_rows") > 0).collect()
    ]
    if broken:
        message = "; ".join(f"{t}.{rule}: {n} rows" for t, rule, n in broken)
        if fail:
            raise ValueError(f"data rules failed: {message}")
        warnings.warn(f"data rules failed: {message}", stacklevel=2)
    return broken


DATA_QUALITY_SQL = """
SELECT 'customer_records' AS table_name, 'mobile_ten_digits' AS rule, COUNT(*) AS checked_rows,
       COUNT(*) FILTER (WHERE mobile_number IS NULL OR mobile_number NOT BETWEEN 1000000000 AND 9999999999) AS failed_rows
FROM customer_records
UNION ALL
SELECT 'order_lines', 'mobile_ten_digits', COUNT(*),
       COUNT(*) FILTER (WHERE mobile_number IS NULL OR mobile_number NOT BETWEEN 1000000000 AND 9999999999)
FROM order_lines
UNION ALL
SELECT 'order_lines', 'amount_positive', COUNT(*),
       COUNT(*) FILTER (WHERE total_amount IS NULL OR total_amount <= 0)
FROM order_lines"""


def mobile_conflicts(customer_rows: DataFrame) -> DataFrame:
    """Mobiles held by two or more distinct customer ids."""
    return (
        customer_rows.where(F.col("mobile_number").isNotNull())
        .groupBy("mobile_number")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count(F.lit(1)).alias("record_count"),
        )
        .where(F.col("customer_count") >= 2)
    )


MOBILE_CONFLICTS_SQL = """
SELECT mobile_number, COUNT(DISTINCT customer_id) AS customer_count, COUNT(*) AS record_count
FROM customer_records WHERE mobile_number IS NOT NULL
GROUP BY mobile_number HAVING COUNT(DISTINCT customer_id) >= 2"""


def conflicting_order_totals(headers: DataFrame) -> DataFrame:
    """Orders with more than one header, with the range of their totals."""
    return (
        headers.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("header_count"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
        )
        .where(F.col("header_count") >= 2)
    )


CONFLICTING_ORDER_TOTALS_SQL = f"""WITH {kpis.HEADERS_CTE}
SELECT order_id, COUNT(*) AS header_count, MIN(total_amount) AS min_total, MAX(total_amount) AS max_total
FROM headers GROUP BY order_id HAVING COUNT(*) >= 2"""


def unmatched_orders(
    headers: DataFrame, customer_rows: DataFrame, hot_keys: list | None = None
) -> DataFrame:
    """Headers whose mobile is null or held by no customer record."""
    mobiles = customer_rows.select("mobile_number").where(F.col("mobile_number").isNotNull())
    return split_skew_membership(
        headers, mobiles, "mobile_number", how="left_anti", hot_keys=hot_keys
    )


UNMATCHED_ORDERS_SQL = f"""WITH {kpis.HEADERS_CTE}
SELECT * FROM headers h
WHERE h.mobile_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.mobile_number = h.mobile_number)"""


def customers_without_orders(customer_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct customer records whose mobile is null or on no order line."""
    order_mobiles = lines.select("mobile_number").where(F.col("mobile_number").isNotNull()).distinct()
    return (
        customer_rows.select(*CUSTOMER_COLUMNS)
        .distinct()
        .join(order_mobiles, "mobile_number", "left_anti")
        .select(*CUSTOMER_COLUMNS)
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT customer_id, customer_name, mobile_number, region FROM customer_records c
WHERE c.mobile_number IS NULL
   OR NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.mobile_number = c.mobile_number)"""


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Business-value combinations of order lines that occur at least twice."""
    return (
        lines.groupBy(*ORDER_LINE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_LINES_SQL = """
SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount, COUNT(*) AS copies
FROM order_lines
GROUP BY ALL HAVING COUNT(*) >= 2"""


def normalized_region(col="region"):
    """Region text in lower case without the white space around it, no-break and wide spaces included."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def region_spelling_variants(customer_rows: DataFrame) -> DataFrame:
    """Each raw region text, its normalized form, and how many spellings share it.

    The window runs over the distinct raw spellings only, never over records.
    """
    spellings = (
        customer_rows.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .withColumn("normalized", normalized_region())
    )

    return spellings.select(
        "region",
        "normalized",
        "record_count",
        F.count(F.lit(1)).over(Window.partitionBy("normalized")).alias("spellings"),
    )


REGION_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT region, lower(regexp_replace(region, '^\\s+|\\s+$', '', 'g')) AS normalized, COUNT(*) AS record_count
  FROM customer_records WHERE region IS NOT NULL GROUP BY region
)
SELECT region, normalized, record_count, COUNT(*) OVER (PARTITION BY normalized) AS spellings FROM s"""


def kpi_reconciliation(headers: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Regional revenue under both semantics side by side, with their difference.

    One join serves both: a pair without a mobile counts only for the data-frame side,
    a pair without a region only for the database side.
    """
    hdr = headers.groupBy("mobile_number").agg(F.sum("total_amount").alias("_amount"))
    cust = customer_rows.groupBy(F.col("mobile_number").alias("_m"), "region").agg(F.count(F.lit(1)).alias("_rows"))
    with_mobile = F.col("mobile_number").isNotNull()
    amount = F.col("_rows") * F.col("_amount")
    regions = (
        hdr.join(cust, F.col("mobile_number").eqNullSafe(F.col("_m")))
        .where(with_mobile | F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.sum(F.when(with_mobile, amount)).cast(MONEY_SUM).alias("sql_revenue"),
            F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM).alias("_all"),
        )
    )
    frame = F.when(F.col("region").isNotNull(), F.col("_all"))
    difference = F.coalesce(frame, F.lit(0)) - F.coalesce("sql_revenue", F.lit(0))
    return regions.select(
        "region", "sql_revenue", frame.alias("frame_revenue"), difference.cast(MONEY_SUM).alias("difference")
    )


KPI_RECONCILIATION_SQL = f"""WITH {kpis.HEADERS_CTE},
s AS (
  SELECT c.region, SUM(h.total_amount) AS v FROM headers h
  JOIN customer_records c ON h.mobile_number = c.mobile_number GROUP BY c.region
),
f AS (
  SELECT c.region, COALESCE(SUM(h.total_amount), 0) AS v FROM headers h
  LEFT JOIN customer_records c ON h.mobile_number IS NOT DISTINCT FROM c.mobile_number
  WHERE c.region IS NOT NULL GROUP BY c.region
)
SELECT COALESCE(f.region, s.region) AS region,
       CAST(s.v AS DECIMAL(28,2)) AS sql_revenue,
       CAST(f.v AS DECIMAL(28,2)) AS frame_revenue,
       CAST(COALESCE(f.v, 0) - COALESCE(s.v, 0) AS DECIMAL(28,2)) AS difference
FROM s FULL OUTER JOIN f ON s.region IS NOT DISTINCT FROM f.region"""


def order_size_stats(lines: DataFrame) -> DataFrame:
    """Lines, distinct SKUs and total quantity per order."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.size(F.collect_set("sku_id")).cast("bigint").alias("distinct_skus"),
        F.sum("sku_count").alias("total_quantity"),
    )


ORDER_SIZE_STATS_SQL = """
SELECT order_id, COUNT(*) AS line_count, COUNT(DISTINCT sku_id) AS distinct_skus,
       CAST(SUM(sku_count) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY order_id"""


def reconnected_orders(headers: DataFrame, customer_rows: DataFrame, country_code: int = 91, hot_keys: list | None = None) -> DataFrame:
    """Unmatched headers with each customer whose mobile differs only by the country code.

    A mobile of twelve digits that begins with ``country_code`` stands for its last ten digits.
    """
    whole, code = F.col("mobile_number"), country_code * 10**10
    plain = F.when((whole >= code) & (whole < code + 10**10), whole - code).otherwise(whole).alias("_plain")
    unmatched = unmatched_orders(headers, customer_rows, hot_keys).where(whole.isNotNull())
    holders = customer_rows.where(whole.isNotNull()).select(plain, "customer_id").distinct()
    return split_skew_join(unmatched.select("*", plain), holders, "_plain").drop("_plain")


RECONNECTED_ORDERS_SQL = f"""WITH {kpis.HEADERS_CTE},
c AS (
  SELECT DISTINCT customer_id, mobile_number,
         CASE WHEN mobile_number BETWEEN 910000000000 AND 919999999999 THEN mobile_number - 910000000000 ELSE mobile_number END AS plain
  FROM customer_records WHERE mobile_number IS NOT NULL
)
SELECT DISTINCT h.*, c.customer_id
FROM headers h JOIN c ON c.plain = CASE WHEN h.mobile_number BETWEEN 910000000000 AND 919999999999
                                        THEN h.mobile_number - 910000000000 ELSE h.mobile_number END
WHERE NOT EXISTS (SELECT 1 FROM customer_records r WHERE r.mobile_number = h.mobile_number)"""
