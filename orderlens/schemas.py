"""Declared schemas of the inputs and of the normalized tables."""

from pyspark.sql import types as T

# Customer record as read from a CSV export.
CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("mobile_number", T.LongType()),
        T.StructField("region", T.StringType()),
    ]
)

# One <order> element of the XML order feed: an order line.
ORDER_LINE = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("mobile_number", T.LongType()),
        T.StructField("order_date_time", T.TimestampNTZType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(18, 2)),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER.fields]
ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINE.fields]
HEADER_COLUMNS = ["order_id", "mobile_number", "order_date_time", "total_amount"]
ITEM_COLUMNS = ["order_id", "sku_id", "sku_count"]
CUSTOMER_DETAIL_COLUMNS = ["customer_id", "customer_name", "region"]

AMOUNT = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
