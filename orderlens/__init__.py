"""orderlens: order analytics on Spark.

Customers arrive as CSV records, order lines as XML ``<order>`` elements.
The library normalizes them into customers, order headers and order items,
stores or exports those tables, profiles them, and reports four KPIs (repeat
customers, monthly trends, regional revenue, top recent spenders) under two
semantics:

* ``sql``: inner joins on equal, non-null mobile numbers; null group keys form
  their own group; a sum over only nulls is null.
* ``frame``: a left join where a null mobile matches every null mobile; rows
  with a null group key are dropped; a sum over only nulls is zero.

Every operator is a function from DataFrames to DataFrames, built from
built-in Spark operators so that Catalyst plans it and executors run it.
"""

__all__ = ["schemas"]
