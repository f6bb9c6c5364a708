"""The four order KPIs under ``sql`` and ``frame`` semantics.

``sql``: headers join customer rows with an equal, non-null mobile; a null
group key is a group of its own; a sum over only nulls is null.

``frame``: every header is paired with each customer row of the same mobile,
a null mobile matching every null mobile, and unmatched headers are kept with
null customer fields; rows whose group key is null are dropped; a sum over
only nulls is zero.

Every join-based KPI aggregates before it joins. Headers are reduced to one
row per mobile (or per mobile and month) and customers to one row per mobile
and group key, and a joined pair is weighted by the customer row count. The
join then sees one row per key on each side, so a mobile holding a third of
all orders costs no more than any other, and the result equals aggregating
the full header-customer pairs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import DEFAULT_AS_OF, cutoff_literal, month_label
from orderlens.schemas import MONEY_SUM

HEADERS_CTE = """headers AS (
  SELECT DISTINCT order_id, mobile_number, order_date_time, total_amount
  FROM order_lines
)"""


def _money(col: Column) -> Column:
    return col.cast(MONEY_SUM)


def _mobile_join(left: DataFrame, right: DataFrame, null_safe: bool) -> DataFrame:
    """Join two per-mobile aggregates; keeps one ``mobile_number`` column."""
    r = right.withColumnRenamed("mobile_number", "_m")
    if null_safe:
        cond = F.col("mobile_number").eqNullSafe(F.col("_m"))
    else:
        cond = F.col("mobile_number") == F.col("_m")
    return left.join(r, cond, "inner").drop("_m")


def _header_totals(headers: DataFrame, *keys: str | Column) -> DataFrame:
    return headers.groupBy(*keys).agg(
        F.count("order_id").alias("_orders"),
        F.sum("total_amount").alias("_amount"),
    )


def _customer_counts(customer_rows: DataFrame, *keys: str) -> DataFrame:
    return customer_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def recent_headers(
    headers: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Headers placed at or after ``as_of`` minus ``days``; later orders pass too."""
    return headers.where(F.col("order_date_time") >= cutoff_literal(as_of, days))


RECENT_ORDERS_SQL = f"""WITH {HEADERS_CTE}
SELECT * FROM headers
WHERE order_date_time >= TIMESTAMP '2025-11-20 12:00:00'"""


# ---------------------------------------------------------------- repeat customers


def repeat_customers(
    headers: DataFrame, customer_rows: DataFrame, semantics: str = "sql", min_orders: int = 2
) -> DataFrame:
    """Customers with at least ``min_orders`` orders.

    ``sql`` groups by ``(customer_name, mobile_number)`` over the inner join;
    ``frame`` groups by ``customer_name`` alone over the left join, merging
    customers that share a name, and orders rows by name.
    """
    if semantics == "sql":
        cust = _customer_counts(
            customer_rows.where(F.col("mobile_number").isNotNull()),
            "customer_name",
            "mobile_number",
        )
        hdr = _header_totals(headers.where(F.col("mobile_number").isNotNull()), "mobile_number")
        joined = _mobile_join(cust, hdr, null_safe=False)
        return (
            joined.select(
                "customer_name",
                "mobile_number",
                (F.col("_rows") * F.col("_orders")).alias("order_count"),
            )
            .where(F.col("order_count") >= min_orders)
        )
    if semantics == "frame":
        cust = _customer_counts(
            customer_rows.where(F.col("customer_name").isNotNull()),
            "customer_name",
            "mobile_number",
        )
        hdr = _header_totals(headers, "mobile_number")
        joined = _mobile_join(cust, hdr, null_safe=True)
        return (
            joined.groupBy("customer_name")
            .agg(F.sum(F.col("_rows") * F.col("_orders")).alias("order_count"))
            .where(F.col("order_count") >= min_orders)
            .orderBy(F.asc("customer_name"))
        )
    raise ValueError(f"unknown semantics {semantics!r}")


REPEAT_CUSTOMERS_INNER_SQL = f"""WITH {HEADERS_CTE}
SELECT c.customer_name, c.mobile_number, COUNT(h.order_id) AS order_count
FROM headers h JOIN customer_records c ON h.mobile_number = c.mobile_number
GROUP BY c.customer_name, c.mobile_number
HAVING COUNT(h.order_id) > 1"""

REPEAT_CUSTOMERS_LEFT_SQL = f"""WITH {HEADERS_CTE}
SELECT c.customer_name, COUNT(h.order_id) AS order_count
FROM headers h LEFT JOIN customer_records c
  ON h.mobile_number IS NOT DISTINCT FROM c.mobile_number
WHERE c.customer_name IS NOT NULL
GROUP BY c.customer_name
HAVING COUNT(h.order_id) > 1
ORDER BY c.customer_name"""


# ---------------------------------------------------------------- monthly trends


def monthly_trends(
    headers: DataFrame, customer_rows: DataFrame | None = None, semantics: str = "sql"
) -> DataFrame:
    """Orders and revenue per 'yyyy-MM' month of order time.

    ``sql`` works on headers alone: only months with headers appear and null
    times form a null month. ``frame`` counts header-customer pairs of the
    left join, drops null times, and fills every month between the first and
    the last with zeros.
    """
    if semantics == "sql":
        return (
            headers.groupBy(month_label("order_date_time").alias("order_month"))
            .agg(
                F.count("order_id").alias("total_orders"),
                _money(F.sum("total_amount")).alias("total_revenue"),
            )
            .orderBy(F.asc_nulls_first("order_month"))
        )
    if semantics != "frame":
        raise ValueError(f"unknown semantics {semantics!r}")
    if customer_rows is None:
        raise ValueError("frame semantics needs the customer rows")
    month_start = F.trunc("order_date_time", "month").alias("month_start")
    hdr = _header_totals(
        headers.where(F.col("order_date_time").isNotNull()), "mobile_number", month_start
    )
    per_mobile = _customer_counts(customer_rows, "mobile_number").withColumnRenamed(
        "mobile_number", "_m"
    )
    # A header without customers still counts once.
    weighted = hdr.join(
        per_mobile, F.col("mobile_number").eqNullSafe(F.col("_m")), "left"
    ).withColumn("_weight", F.coalesce(F.col("_rows"), F.lit(1)))
    months = weighted.groupBy("month_start").agg(
        F.sum(F.col("_orders") * F.col("_weight")).alias("total_orders"),
        F.sum(F.col("_amount") * F.col("_weight")).alias("_revenue"),
    )
    return every_month(months)


def every_month(months: DataFrame) -> DataFrame:
    """Monthly totals with zeros for the empty months between the first and the last.

    ``months`` has one row per ``month_start`` with ``total_orders`` and ``_revenue``. Each
    month also gives the empty ones up to the next, so the totals are computed once.
    """
    following = F.lead("month_start").over(Window.partitionBy(F.lit(0)).orderBy("month_start"))
    last = F.coalesce(F.add_months("_next", -1), F.col("month_start"))
    filled = months.withColumn("_next", following).select(
        "*", F.explode(F.sequence("month_start", last, F.expr("INTERVAL 1 MONTH"))).alias("_month")
    )
    own = F.col("_month") == F.col("month_start")
    return filled.select(
        month_label("_month").alias("order_month"),
        F.when(own, F.col("total_orders")).otherwise(0).cast("bigint").alias("total_orders"),
        _money(F.coalesce(F.when(own, F.col("_revenue")), F.lit(0))).alias("total_revenue"),
    ).orderBy("order_month")


MONTHLY_TRENDS_HEADERS_SQL = f"""WITH {HEADERS_CTE}
SELECT strftime(order_date_time, '%Y-%m') AS order_month,
       COUNT(order_id) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM headers
GROUP BY 1
ORDER BY 1 NULLS FIRST"""

MONTHLY_TRENDS_LEFT_SQL = f"""WITH {HEADERS_CTE},
pairs AS (
  SELECT h.* FROM headers h LEFT JOIN customer_records c
    ON h.mobile_number IS NOT DISTINCT FROM c.mobile_number
  WHERE h.order_date_time IS NOT NULL
),
months AS (
  SELECT date_trunc('month', order_date_time) AS m,
         COUNT(order_id) AS n, SUM(total_amount) AS s
  FROM pairs GROUP BY 1
),
spine AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM months
)
SELECT strftime(spine.m, '%Y-%m') AS order_month,
       COALESCE(n, 0) AS total_orders,
       CAST(COALESCE(s, 0) AS DECIMAL(28,2)) AS total_revenue
FROM spine LEFT JOIN months USING (m)
ORDER BY 1"""


# ---------------------------------------------------------------- regional revenue


def regional_revenue(
    headers: DataFrame, customer_rows: DataFrame, semantics: str = "sql"
) -> DataFrame:
    """Revenue per customer region, highest first, ties by region."""
    if semantics == "sql":
        cust = _customer_counts(
            customer_rows.where(F.col("mobile_number").isNotNull()), "mobile_number", "region"
        )
        hdr = _header_totals(headers.where(F.col("mobile_number").isNotNull()), "mobile_number")
        revenue = F.sum(F.col("_rows") * F.col("_amount"))
        order = [F.desc_nulls_last("total_revenue"), F.asc_nulls_first("region")]
    elif semantics == "frame":
        cust = _customer_counts(
            customer_rows.where(F.col("region").isNotNull()), "mobile_number", "region"
        )
        hdr = _header_totals(headers, "mobile_number")
        revenue = F.coalesce(F.sum(F.col("_rows") * F.col("_amount")), F.lit(0))
        order = [F.desc("total_revenue"), F.asc("region")]
    else:
        raise ValueError(f"unknown semantics {semantics!r}")
    joined = _mobile_join(cust, hdr, null_safe=(semantics == "frame"))
    return (
        joined.groupBy("region")
        .agg(_money(revenue).alias("total_revenue"))
        .orderBy(*order)
    )


REGIONAL_REVENUE_INNER_SQL = f"""WITH {HEADERS_CTE}
SELECT c.region, CAST(SUM(h.total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM headers h JOIN customer_records c ON h.mobile_number = c.mobile_number
GROUP BY c.region
ORDER BY total_revenue DESC NULLS LAST, c.region ASC NULLS FIRST"""

REGIONAL_REVENUE_LEFT_SQL = f"""WITH {HEADERS_CTE}
SELECT c.region, CAST(COALESCE(SUM(h.total_amount), 0) AS DECIMAL(28,2)) AS total_revenue
FROM headers h LEFT JOIN customer_records c
  ON h.mobile_number IS NOT DISTINCT FROM c.mobile_number
WHERE c.region IS NOT NULL
GROUP BY c.region
ORDER BY total_revenue DESC, c.region"""


# ---------------------------------------------------------------- top spenders


def top_spenders(
    headers: DataFrame,
    customer_rows: DataFrame,
    semantics: str = "sql",
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
    k: int = 10,
) -> DataFrame:
    """Top ``k`` customer names by spend on orders since ``as_of`` minus ``days``.

    Customers sharing a name merge in both semantics. The sort with a limit
    plans as a per-partition top-k followed by one merge of k rows per
    partition, never a global sort.
    """
    recent = recent_headers(headers, as_of, days)
    if semantics == "sql":
        cust = _customer_counts(
            customer_rows.where(F.col("mobile_number").isNotNull()),
            "customer_name",
            "mobile_number",
        )
        hdr = _header_totals(recent.where(F.col("mobile_number").isNotNull()), "mobile_number")
        spend = F.sum(F.col("_rows") * F.col("_amount"))
        order = [F.desc_nulls_last("total_spend"), F.asc_nulls_first("customer_name")]
    elif semantics == "frame":
        cust = _customer_counts(
            customer_rows.where(F.col("customer_name").isNotNull()),
            "customer_name",
            "mobile_number",
        )
        hdr = _header_totals(recent, "mobile_number")
        spend = F.coalesce(F.sum(F.col("_rows") * F.col("_amount")), F.lit(0))
        order = [F.desc("total_spend"), F.asc("customer_name")]
    else:
        raise ValueError(f"unknown semantics {semantics!r}")
    joined = _mobile_join(cust, hdr, null_safe=(semantics == "frame"))
    return (
        joined.groupBy("customer_name")
        .agg(_money(spend).alias("total_spend"))
        .orderBy(*order)
        .limit(k)
    )


TOP_SPENDERS_INNER_SQL = f"""WITH {HEADERS_CTE}
SELECT c.customer_name, CAST(SUM(h.total_amount) AS DECIMAL(28,2)) AS total_spend
FROM headers h JOIN customer_records c ON h.mobile_number = c.mobile_number
WHERE h.order_date_time >= TIMESTAMP '2025-11-20 12:00:00'
GROUP BY c.customer_name
ORDER BY total_spend DESC NULLS LAST, c.customer_name ASC NULLS FIRST
LIMIT 10"""

TOP_SPENDERS_LEFT_SQL = f"""WITH {HEADERS_CTE}
SELECT c.customer_name, CAST(COALESCE(SUM(h.total_amount), 0) AS DECIMAL(28,2)) AS total_spend
FROM headers h LEFT JOIN customer_records c
  ON h.mobile_number IS NOT DISTINCT FROM c.mobile_number
WHERE h.order_date_time >= TIMESTAMP '2025-11-20 12:00:00'
  AND c.customer_name IS NOT NULL
GROUP BY c.customer_name
ORDER BY total_spend DESC, c.customer_name
LIMIT 10"""


# ---------------------------------------------------------------- all four from one join


def paired_totals(
    headers: DataFrame,
    customer_rows: DataFrame,
    as_of: str | dt.datetime | None = DEFAULT_AS_OF,
    days: int = 30,
) -> DataFrame:
    """Totals per mobile and month beside each customer name and region of that mobile.

    All four KPIs follow from this table under either semantics, so a report that
    stores it reads the orders once. ``_rows`` counts the customer rows; it is null
    for headers without a customer, which keep one row.
    """
    recent = F.col("order_date_time") >= cutoff_literal(as_of, days)
    hdr = headers.groupBy("mobile_number", F.trunc("order_date_time", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("total_amount").alias("_amount"),
        F.count_if(recent).alias("_recent_orders"),
        F.sum(F.when(recent, F.col("total_amount"))).alias("_recent_amount"),
    )
    cust = _customer_counts(customer_rows, "mobile_number", "customer_name", "region").withColumnRenamed(
        "mobile_number", "_m"
    )
    return hdr.join(cust, F.col("mobile_number").eqNullSafe(F.col("_m")), "left").drop("_m")


def kpis_of_pairs(totals: DataFrame, semantics: str, k: int = 10, min_orders: int = 2) -> dict[str, DataFrame]:
    """The four KPIs from ``paired_totals``; the columns are those of the single KPI functions."""
    if semantics not in ("sql", "frame"):
        raise ValueError(f"unknown semantics {semantics!r}")
    frame = semantics == "frame"
    weight = F.coalesce("_rows", F.lit(1))
    orders = F.sum(F.col("_orders") * weight)
    pairs = totals if frame else totals.where(F.col("mobile_number").isNotNull() & F.col("_rows").isNotNull())

    def total(amount: str) -> Column:
        summed = F.sum(F.col(amount) * weight)
        return _money(F.coalesce(summed, F.lit(0)) if frame else summed)

    named = pairs.where(F.col("customer_name").isNotNull()) if frame else pairs
    placed = pairs.where(F.col("region").isNotNull()) if frame else pairs
    if frame:
        months = every_month(
            totals.where(F.col("month_start").isNotNull())
            .groupBy("month_start")
            .agg(orders.alias("total_orders"), F.sum(F.col("_amount") * weight).alias("_revenue"))
        )
    else:
        # A mobile's months repeat for each of its customers; headers alone count once.
        alone = totals.groupBy("mobile_number", "month_start").agg(
            F.max("_orders").alias("_orders"), F.max("_amount").alias("_amount")
        )
        months = (
            alone.groupBy(month_label("month_start").alias("order_month"))
            .agg(F.sum("_orders").alias("total_orders"), _money(F.sum("_amount")).alias("total_revenue"))
            .orderBy(F.asc_nulls_first("order_month"))
        )
    repeat_keys = ["customer_name"] if frame else ["customer_name", "mobile_number"]
    return {
        "repeat_customers": named.groupBy(*repeat_keys)
        .agg(orders.alias("order_count"))
        .where(F.col("order_count") >= min_orders)
        .orderBy(*repeat_keys),
        "monthly_trends": months,
        "regional_revenue": placed.groupBy("region")
        .agg(total("_amount").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("region")),
        "top_spenders": named.where(F.col("_recent_orders") > 0)
        .groupBy("customer_name")
        .agg(total("_recent_amount").alias("total_spend"))
        .orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_first("customer_name"))
        .limit(k),
    }


def report_difference(totals: DataFrame) -> DataFrame:
    """Every KPI under both semantics side by side per key, and frame minus sql."""
    sides = {}
    for semantics in ("sql", "frame"):
        frames = kpis_of_pairs(totals, semantics)
        frames["repeat_customers"] = (
            frames["repeat_customers"].groupBy("customer_name").agg(F.sum("order_count").alias("order_count"))
        )
        parts = [
            df.select(
                F.lit(kpi).alias("kpi"),
                F.lit(measure).alias("measure"),
                F.col(df.columns[0]).alias("key"),
                _money(F.col(measure)).alias(f"{semantics}_value"),
            )
            for kpi, df in frames.items()
            for measure in df.columns[1:]
        ]
        sides[semantics] = reduce(DataFrame.unionByName, parts)
    sql, frame = sides["sql"].alias("s"), sides["frame"].alias("f")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("kpi", "measure", "key")]
    difference = F.coalesce("frame_value", F.lit(0)) - F.coalesce("sql_value", F.lit(0))
    return sql.join(frame, same, "full_outer").select(
        *[F.coalesce(f"s.{c}", f"f.{c}").alias(c) for c in ("kpi", "measure", "key")],
        "sql_value",
        "frame_value",
        _money(difference).alias("difference"),
    )


REPORT_DIFFERENCE_SQL = f"""
WITH s AS (
  SELECT 'repeat_customers' AS kpi, 'order_count' AS measure, customer_name AS key, SUM(order_count) AS v
  FROM ({REPEAT_CUSTOMERS_INNER_SQL}) GROUP BY customer_name
  UNION ALL SELECT 'monthly_trends', 'total_orders', order_month, total_orders FROM ({MONTHLY_TRENDS_HEADERS_SQL})
  UNION ALL SELECT 'monthly_trends', 'total_revenue', order_month, total_revenue FROM ({MONTHLY_TRENDS_HEADERS_SQL})
  UNION ALL SELECT 'regional_revenue', 'total_revenue', region, total_revenue FROM ({REGIONAL_REVENUE_INNER_SQL})
  UNION ALL SELECT 'top_spenders', 'total_spend', customer_name, total_spend FROM ({TOP_SPENDERS_INNER_SQL})
), f AS (
  SELECT 'repeat_customers' AS kpi, 'order_count' AS measure, customer_name AS key, order_count AS v
  FROM ({REPEAT_CUSTOMERS_LEFT_SQL})
  UNION ALL SELECT 'monthly_trends', 'total_orders', order_month, total_orders FROM ({MONTHLY_TRENDS_LEFT_SQL})
  UNION ALL SELECT 'monthly_trends', 'total_revenue', order_month, total_revenue FROM ({MONTHLY_TRENDS_LEFT_SQL})
  UNION ALL SELECT 'regional_revenue', 'total_revenue', region, total_revenue FROM ({REGIONAL_REVENUE_LEFT_SQL})
  UNION ALL SELECT 'top_spenders', 'total_spend', customer_name, total_spend FROM ({TOP_SPENDERS_LEFT_SQL})
)
SELECT COALESCE(s.kpi, f.kpi) AS kpi, COALESCE(s.measure, f.measure) AS measure, COALESCE(s.key, f.key) AS key,
       CAST(s.v AS DECIMAL(28,2)) AS sql_value, CAST(f.v AS DECIMAL(28,2)) AS frame_value,
       CAST(COALESCE(f.v, 0) - COALESCE(s.v, 0) AS DECIMAL(28,2)) AS difference
FROM s FULL OUTER JOIN f
  ON s.kpi = f.kpi AND s.measure = f.measure AND s.key IS NOT DISTINCT FROM f.key"""


# ---------------------------------------------------------------- text compared by collation


def kpis_by_collation(
    headers: DataFrame,
    customer_rows: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    days: int = 30,
    k: int = 10,
    collation: str = "UNICODE_CI_AI",
) -> DataFrame:
    """``kpi, label, mobile_number, orders, amount``: KPIs per name and region as a collation groups text.

    By default neither case nor accents matter. ``label`` is the least spelling of a
    group, by code point. Semantics are those of the inner join; both sides are reduced per mobile before it.
    """
    recent = F.col("order_date_time") >= cutoff_literal(as_of, days)
    sales = headers.where(F.col("mobile_number").isNotNull()).groupBy("mobile_number").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_amount"),
        F.count_if(recent).alias("_recent_orders"), F.sum(F.when(recent, F.col("total_amount"))).alias("_recent"),
    )
    pairs = _mobile_join(_customer_counts(customer_rows, "customer_name", "region", "mobile_number"), sales, null_safe=False)

    def report(kpi: str, rows: DataFrame, text: str, mobile: list[str], orders: Column | None, amount: Column | None) -> DataFrame:
        grouped = rows.groupBy(F.collate(text, collation).alias("_key"), *mobile).agg(
            F.min(text).alias("label"),
            (F.sum(orders) if orders is not None else F.lit(None)).cast("bigint").alias("orders"),
            _money(F.sum(amount) if amount is not None else F.lit(None)).alias("amount"),
        )
        number = F.col("mobile_number") if mobile else F.lit(None).cast("bigint").alias("mobile_number")
        return grouped.select(F.lit(kpi).alias("kpi"), "label", number, "orders", "amount")

    rows = F.col("_rows")
    spenders = report("top_spenders", pairs.where("_recent_orders > 0"), "customer_name", [], None, rows * F.col("_recent"))
    return (
        report("repeat_customers", pairs, "customer_name", ["mobile_number"], rows * F.col("_orders"), None).where("orders > 1")
        .union(report("regional_revenue", pairs, "region", [], None, rows * F.col("_amount")))
        .union(spenders.orderBy(F.desc_nulls_last("amount"), F.asc_nulls_first("label")).limit(k))
    )
