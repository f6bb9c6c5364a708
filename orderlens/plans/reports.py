"""The two KPI reports.

``sql_report`` runs the four ``sql``-semantics KPIs as Spark SQL statements
over the stored customers and order headers tables; ``frame_report`` runs
the four ``frame``-semantics KPIs through the DataFrame API. Both return one
long table, ``kpi`` naming the KPI, so a report can be stored or compared as a
whole; the ``*_frames`` forms return the four KPIs separately, in their order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import DEFAULT_AS_OF, _parse_ntz
from orderlens.operators import kpis
from orderlens.plans.storage import cut_lineage
from orderlens.schemas import MONEY_SUM

# Spark SQL statements of the sql-semantics KPIs. Each side of a join is
# aggregated per mobile first, so a hot mobile meets the other side as one row.
REPEAT_CUSTOMERS_STATEMENT = """
WITH c AS (
  SELECT customer_name, mobile_number, COUNT(*) AS n_rows
  FROM {customers} WHERE mobile_number IS NOT NULL
  GROUP BY customer_name, mobile_number
), h AS (
  SELECT mobile_number, COUNT(*) AS n_orders
  FROM {headers} WHERE mobile_number IS NOT NULL
  GROUP BY mobile_number
)
SELECT c.customer_name, c.mobile_number, c.n_rows * h.n_orders AS order_count
FROM c JOIN h ON c.mobile_number = h.mobile_number
WHERE c.n_rows * h.n_orders > :min_orders_less_one
"""

MONTHLY_TRENDS_STATEMENT = """
SELECT date_format(order_date_time, 'yyyy-MM') AS order_month,
       COUNT(*) AS total_orders,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS total_revenue
FROM {headers}
GROUP BY order_month
ORDER BY order_month ASC NULLS FIRST
"""

REGIONAL_REVENUE_STATEMENT = """
WITH c AS (
  SELECT mobile_number, region, COUNT(*) AS n_rows
  FROM {customers} WHERE mobile_number IS NOT NULL
  GROUP BY mobile_number, region
), h AS (
  SELECT mobile_number, SUM(total_amount) AS amount
  FROM {headers} WHERE mobile_number IS NOT NULL
  GROUP BY mobile_number
)
SELECT c.region, CAST(SUM(c.n_rows * h.amount) AS DECIMAL(28,2)) AS total_revenue
FROM c JOIN h ON c.mobile_number = h.mobile_number
GROUP BY c.region
ORDER BY total_revenue DESC NULLS LAST, c.region ASC NULLS FIRST
"""

TOP_SPENDERS_STATEMENT = """
WITH c AS (
  SELECT customer_name, mobile_number, COUNT(*) AS n_rows
  FROM {customers} WHERE mobile_number IS NOT NULL
  GROUP BY customer_name, mobile_number
), h AS (
  SELECT mobile_number, SUM(total_amount) AS amount
  FROM {headers}
  WHERE mobile_number IS NOT NULL
    AND order_date_time >= CAST(:cutoff AS TIMESTAMP_NTZ)
  GROUP BY mobile_number
)
SELECT c.customer_name, CAST(SUM(c.n_rows * h.amount) AS DECIMAL(28,2)) AS total_spend
FROM c JOIN h ON c.mobile_number = h.mobile_number
GROUP BY c.customer_name
ORDER BY total_spend DESC NULLS LAST, c.customer_name ASC NULLS FIRST
LIMIT :k
"""

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("kpi", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("mobile_number", T.LongType()),
        T.StructField("order_month", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("amount", MONEY_SUM),
    ]
)


def sql_report_frames(
    spark: SparkSession,
    customers: DataFrame,
    headers: DataFrame,
    as_of: str | dt.datetime | None = DEFAULT_AS_OF,
    days: int = 30,
    k: int = 10,
    min_orders: int = 2,
) -> dict[str, DataFrame]:
    """The four sql-semantics KPIs, each from a parameterized Spark SQL statement.

    With ``as_of=None`` the moment is the session's current local time.
    """
    if as_of is None:
        as_of = spark.range(1).select(F.localtimestamp()).first()[0]
    cutoff = (_parse_ntz(as_of) - dt.timedelta(days=days)).isoformat(sep=" ")
    return {
        "repeat_customers": spark.sql(
            REPEAT_CUSTOMERS_STATEMENT,
            args={"min_orders_less_one": min_orders - 1},
            customers=customers,
            headers=headers,
        ),
        "monthly_trends": spark.sql(MONTHLY_TRENDS_STATEMENT, headers=headers),
        "regional_revenue": spark.sql(
            REGIONAL_REVENUE_STATEMENT, customers=customers, headers=headers
        ),
        "top_spenders": spark.sql(
            TOP_SPENDERS_STATEMENT,
            args={"cutoff": cutoff, "k": k},
            customers=customers,
            headers=headers,
        ),
    }


def frame_report_frames(
    customers: DataFrame,
    headers: DataFrame,
    as_of: str | dt.datetime | None = DEFAULT_AS_OF,
    days: int = 30,
    k: int = 10,
) -> dict[str, DataFrame]:
    """The four frame-semantics KPIs from one shared left join, which is stored first."""
    totals = cut_lineage(kpis.paired_totals(headers, customers, as_of, days))
    return kpis.kpis_of_pairs(totals, "frame", k)


_MEASURES = {
    "order_count": "order_count",
    "total_orders": "order_count",
    "total_revenue": "amount",
    "total_spend": "amount",
}


def combine(frames: dict[str, DataFrame]) -> DataFrame:
    """The KPIs stacked in one table of ``REPORT_SCHEMA``, ``kpi`` naming each."""
    out = None
    for name, df in frames.items():
        present = {_MEASURES.get(c, c): c for c in df.columns}
        cols = [F.lit(name).alias("kpi")]
        for field in REPORT_SCHEMA.fields[1:]:
            if field.name in present:
                cols.append(F.col(present[field.name]).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def _report_sql(repeat: str, monthly: str, regional: str, top: str, with_mobile: bool) -> str:
    mobile = "mobile_number" if with_mobile else "CAST(NULL AS BIGINT)"
    return f"""
SELECT 'repeat_customers' AS kpi, customer_name, {mobile} AS mobile_number,
       CAST(NULL AS VARCHAR) AS order_month, CAST(NULL AS VARCHAR) AS region,
       order_count, CAST(NULL AS DECIMAL(28,2)) AS amount
FROM ({repeat})
UNION ALL
SELECT 'monthly_trends', NULL, NULL, order_month, NULL, total_orders, total_revenue FROM ({monthly})
UNION ALL
SELECT 'regional_revenue', NULL, NULL, NULL, region, NULL, total_revenue FROM ({regional})
UNION ALL
SELECT 'top_spenders', customer_name, NULL, NULL, NULL, NULL, total_spend FROM ({top})"""


# The combined reports stated over the input tables, KPI by KPI.
SQL_REPORT_SQL = _report_sql(
    kpis.REPEAT_CUSTOMERS_INNER_SQL,
    kpis.MONTHLY_TRENDS_HEADERS_SQL,
    kpis.REGIONAL_REVENUE_INNER_SQL,
    kpis.TOP_SPENDERS_INNER_SQL,
    with_mobile=True,
)
FRAME_REPORT_SQL = _report_sql(
    kpis.REPEAT_CUSTOMERS_LEFT_SQL,
    kpis.MONTHLY_TRENDS_LEFT_SQL,
    kpis.REGIONAL_REVENUE_LEFT_SQL,
    kpis.TOP_SPENDERS_LEFT_SQL,
    with_mobile=False,
)
