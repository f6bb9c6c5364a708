"""Jobs over the stored tables of one folder.

Each job takes a SparkSession and the folder holding the Parquet tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import analytics, approx, kpis, normalize, profiling, quality
from orderlens.operators import customers as customer_ops
from orderlens.operators.joins import sample_hot_keys
from orderlens.plans import maintenance, reports
from orderlens.plans.storage import cut_lineage, fresh_dir
from orderlens.sources import csv_feed, files, jdbc, tables, xml_feed


def _headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.order_headers(tables.order_lines(spark, base_dir))


def _customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalize.customers(tables.customer_records(spark, base_dir))


def order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct order headers of the order lines."""
    return _headers(spark, base_dir)


def order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items: one row per order line."""
    return normalize.order_items(tables.order_lines(spark, base_dir))


def _hot_mobiles(spark: SparkSession, base_dir: str) -> list:
    """Mobiles holding a large share of order lines, sampled from the lines."""
    return sample_hot_keys(tables.order_lines(spark, base_dir), "mobile_number")


def enrich_orders_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers with the details of every customer of an equal, non-null mobile."""
    return normalize.enrich_inner(
        _headers(spark, base_dir), _customers(spark, base_dir), _hot_mobiles(spark, base_dir)
    )


def enrich_orders_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every header with the details of its customers, null mobiles matching."""
    return normalize.enrich_left(
        _headers(spark, base_dir), _customers(spark, base_dir), _hot_mobiles(spark, base_dir)
    )


def recent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers placed in the 30 days before the default moment, or later."""
    return kpis.recent_headers(_headers(spark, base_dir))


def repeat_customers_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers (name and mobile) with more than one order, inner join on mobile."""
    return kpis.repeat_customers(_headers(spark, base_dir), _customers(spark, base_dir), "sql")


def repeat_customers_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer names with more than one order, left join with null mobiles matching."""
    return kpis.repeat_customers(_headers(spark, base_dir), _customers(spark, base_dir), "frame")


def monthly_trends_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per month over headers alone; empty months absent."""
    return kpis.monthly_trends(_headers(spark, base_dir), semantics="sql")


def monthly_trends_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per month after the left join, every month present."""
    return kpis.monthly_trends(_headers(spark, base_dir), _customers(spark, base_dir), "frame")


def regional_revenue_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per region over the inner join, highest first."""
    return kpis.regional_revenue(_headers(spark, base_dir), _customers(spark, base_dir), "sql")


def regional_revenue_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per region over the left join, null regions dropped, highest first."""
    return kpis.regional_revenue(_headers(spark, base_dir), _customers(spark, base_dir), "frame")


def top_spenders_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten names by spend in the 30 days before the default moment, inner join."""
    return kpis.top_spenders(_headers(spark, base_dir), _customers(spark, base_dir), "sql")


def top_spenders_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten names by spend in the 30 days before the default moment, left join."""
    return kpis.top_spenders(_headers(spark, base_dir), _customers(spark, base_dir), "frame")


# ---------------------------------------------------------------- profiling


def _inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, base_dir, name) for name in tables.INPUT_TABLES}


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and cells of each input table."""
    return profiling.table_shape(_inputs(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null values per column of each input table."""
    return profiling.null_counts(_inputs(spark, base_dir))


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, type and non-null count per column of each input table."""
    return profiling.column_profile(_inputs(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten order lines in full-column sort order."""
    return profiling.preview(tables.order_lines(spark, base_dir), 10)


def sample_rows(spark: SparkSession, base_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Five customer records drawn uniformly, fixed by the seed."""
    return profiling.sample_n(tables.customer_records(spark, base_dir), n, seed)


# ---------------------------------------------------------------- data quality


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows checked and failing per data rule and table, with a warning for each rule that fails."""
    report = cut_lineage(
        quality.data_quality_report(
            tables.customer_records(spark, base_dir), tables.order_lines(spark, base_dir)
        )
    )
    quality.enforce_rules(report)
    return report


def mobile_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mobiles held by two or more customer ids."""
    return quality.mobile_conflicts(tables.customer_records(spark, base_dir))


def conflicting_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders whose lines disagree on mobile, time or total."""
    return quality.conflicting_order_totals(_headers(spark, base_dir))


def unmatched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers whose mobile is null or held by no customer."""
    return quality.unmatched_orders(
        _headers(spark, base_dir), _customers(spark, base_dir), _hot_mobiles(spark, base_dir)
    )


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records whose mobile is on no order line."""
    return quality.customers_without_orders(
        tables.customer_records(spark, base_dir), tables.order_lines(spark, base_dir)
    )


def duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines repeated with identical business values."""
    return quality.duplicate_lines(tables.order_lines(spark, base_dir))


def region_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw region spellings with their normalized form."""
    return quality.region_spelling_variants(tables.customer_records(spark, base_dir))


def kpi_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional revenue under both semantics and their difference."""
    return quality.kpi_reconciliation(_headers(spark, base_dir), _customers(spark, base_dir))


def order_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct SKUs and quantity per order."""
    return quality.order_size_stats(tables.order_lines(spark, base_dir))


# ---------------------------------------------------------------- analytics


def late_lines_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per order month received after the month closed, and the longest delay."""
    return analytics.late_lines_by_month(tables.order_lines(spark, base_dir))


def order_count_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per customer id and mobile, zero included."""
    return analytics.order_count_by_customer(
        tables.customer_records(spark, base_dir), _headers(spark, base_dir)
    )


def mobile_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, spend, first and last order per mobile."""
    return analytics.mobile_lifetime_value(_headers(spark, base_dir))


def monthly_regional_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per month and region, inner join."""
    return analytics.monthly_regional_revenue(_headers(spark, base_dir), _customers(spark, base_dir))


def top_spenders_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three names by recent spend within each region."""
    return analytics.top_spenders_by_region(_headers(spark, base_dir), _customers(spark, base_dir))


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers, repeat buyers and revenue by month of first order."""
    return analytics.customer_cohorts(_headers(spark, base_dir))


def sku_quantity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, orders and quantity per SKU text."""
    return analytics.sku_quantity_totals(tables.order_lines(spark, base_dir))


def approx_distinct_buyers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying mobiles per month."""
    return approx.approx_distinct_buyers_by_month(tables.order_lines(spark, base_dir))


def approx_order_total_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order totals per region."""
    return approx.approx_order_total_quantiles(
        _headers(spark, base_dir), _customers(spark, base_dir), hot_keys=_hot_mobiles(spark, base_dir)
    )


def approx_top_skus(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs on at least one percent of order lines, with their line counts."""
    return approx.frequent_skus(tables.order_lines(spark, base_dir))


# ---------------------------------------------------------------- delivered files


def parse_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines of every valid delivered XML document; the others are set aside in a new folder."""
    return maintenance.load_order_documents(
        tables.order_feed_files(spark, base_dir), fresh_dir(spark, "quarantine")
    )


def validate_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and complete order count of every delivered XML document."""
    return xml_feed.validate_order_documents(tables.order_feed_files(spark, base_dir))


def order_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invalid delivered XML document, whole, with the reason it is set aside."""
    scanned = xml_feed.scan_order_documents(tables.order_feed_files(spark, base_dir))
    return xml_feed.quarantined_documents(scanned).select("file_path", "received_at", "status", "content")


def rejected_customer_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected delivered CSV document, whole, with its bad records and the reason."""
    return csv_feed.rejected_documents(
        csv_feed.scan_customer_documents(tables.customer_csv_files(spark, base_dir))
    )


def parse_customer_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer records of every accepted delivered CSV document; the others are set aside in a new folder."""
    return maintenance.load_customer_documents(
        tables.customer_csv_files(spark, base_dir), fresh_dir(spark, "rejected-customers")
    )


def validate_customer_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record counts and status of every delivered CSV document."""
    return csv_feed.validate_customer_documents(tables.customer_csv_files(spark, base_dir))


# ---------------------------------------------------------------- table maintenance


def upsert_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers merged with the delivered changes, written to a new warehouse."""
    return maintenance.upsert_customers(
        tables.customer_records(spark, base_dir),
        tables.customer_csv_files(spark, base_dir),
        fresh_dir(spark, "warehouse"),
    )


def customer_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history of every customer id, written to a new warehouse."""
    return maintenance.customer_change_history(
        tables.customer_records(spark, base_dir),
        tables.customer_csv_files(spark, base_dir),
        fresh_dir(spark, "warehouse"),
    )


def customer_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer ids grouped into identities through shared ids or mobiles."""
    return customer_ops.identity_groups(tables.customer_records(spark, base_dir))


def merge_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored headers after merging the delivered XML documents into them."""
    warehouse = fresh_dir(spark, "warehouse")
    maintenance.load_order_tables(tables.order_lines(spark, base_dir), warehouse)
    maintenance.merge_order_documents(tables.order_feed_files(spark, base_dir), warehouse)
    return maintenance.read_stored(spark, warehouse, "order_headers")


#: Notations found in documents that were set aside.
MENDED = xml_feed.Notation(("dd/MM/yyyy HH:mm",), grouped_amounts=True)


def redeliver_mended_orders(spark: SparkSession, base_dir: str, notation: xml_feed.Notation = MENDED) -> DataFrame:
    """Orders regained from delivered documents whose times or amounts are in another notation."""
    warehouse = fresh_dir(spark, "warehouse")
    maintenance.load_order_tables(tables.order_lines(spark, base_dir), warehouse)
    maintenance.merge_order_documents(tables.order_feed_files(spark, base_dir), warehouse)
    return maintenance.redeliver_mended_orders(spark, warehouse, notation)


def full_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace customers, headers and items in a new warehouse and run both reports."""
    return maintenance.full_refresh(
        tables.customer_records(spark, base_dir),
        tables.order_lines(spark, base_dir),
        fresh_dir(spark, "warehouse"),
    )


def refresh_from_files(
    spark: SparkSession,
    base_dir: str,
    warehouse: str | None = None,
    as_of: str | None = "2026-02-15T12:00:00",
    database: str | None = None,
) -> DataFrame:
    """Tables and KPIs built from the delivered documents, in ``warehouse`` or a new folder."""
    return maintenance.refresh_from_files(
        tables.customer_csv_files(spark, base_dir),
        tables.order_feed_files(spark, base_dir),
        warehouse or fresh_dir(spark, "warehouse"),
        as_of,
        database,
    )


def extract_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage typed tables and report customers read, lines read, headers and items kept."""
    return maintenance.extract_normalize(
        tables.customer_records(spark, base_dir),
        tables.order_lines(spark, base_dir),
        fresh_dir(spark, "staging"),
    )


def sql_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four sql-semantics KPIs as Spark SQL over freshly stored tables."""
    staging = fresh_dir(spark, "staging")
    _customers(spark, base_dir).write.parquet(f"{staging}/customers")
    _headers(spark, base_dir).write.parquet(f"{staging}/order_headers")
    stored = [spark.read.parquet(f"{staging}/{name}") for name in ("customers", "order_headers")]
    return reports.combine(reports.sql_report_frames(spark, *stored))


def frame_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four frame-semantics KPIs over one shared set of normalized tables."""
    return reports.combine(
        reports.frame_report_frames(_customers(spark, base_dir), _headers(spark, base_dir))
    )


# ---------------------------------------------------------------- files and databases


def scan_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer records written as CSV files to a new folder and read back."""
    folder = fresh_dir(spark, "customers-csv")
    files.write_customers_csv(tables.customer_records(spark, base_dir), folder)
    return files.read_customers_csv(spark, folder)


def scan_xml_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines written as XML documents to a new folder and read back by tag."""
    folder = fresh_dir(spark, "orders-xml")
    files.write_order_lines_xml(tables.order_lines(spark, base_dir), folder)
    return files.read_order_lines_xml(spark, folder)


DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def embedded_database_url() -> str:
    """An embedded database in a new folder of this machine, seen only by this process.

    It stands in for a database server; pass a server's URL to the
    ``jdbc`` functions to export to a shared database instead.
    """
    return f"jdbc:derby:{tempfile.mkdtemp(prefix='orderlens-db-')}/orders;create=true"


def _export(spark: SparkSession, base_dir: str, url: str) -> None:
    jdbc.export_tables(
        {
            "customers": _customers(spark, base_dir),
            "order_headers": _headers(spark, base_dir),
            "order_items": order_items(spark, base_dir),
        },
        url,
        DERBY_DRIVER,
    )


def export_jdbc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export customers, headers and items to a database; row counts read back from it."""
    url = embedded_database_url()
    _export(spark, base_dir, url)
    return jdbc.table_counts(spark, url, ["customers", "order_headers", "order_items"], DERBY_DRIVER)


def jdbc_kpi_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional revenue computed by the database holding the exported tables."""
    url = embedded_database_url()
    jdbc.export_tables(
        {"customers": _customers(spark, base_dir), "order_headers": _headers(spark, base_dir)},
        url,
        DERBY_DRIVER,
    )
    return jdbc.regional_revenue_in_database(spark, url, DERBY_DRIVER)


def monthly_revenue_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional revenue per month beside the previous calendar month's."""
    return analytics.monthly_revenue_growth(_headers(spark, base_dir), _customers(spark, base_dir))


def feed_daily_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, valid and quarantined documents, retries and lines per delivery day."""
    return xml_feed.daily_intake(tables.order_feed_files(spark, base_dir))


def customer_feed_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered customer document: status, records, updates and additions."""
    return csv_feed.change_summary(
        tables.customer_csv_files(spark, base_dir), tables.customer_records(spark, base_dir)
    )


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers scored 1 to 5 on how recently, how often and for how much they ordered."""
    return analytics.customer_rfm_scores(cut_lineage(analytics.buyers(_headers(spark, base_dir))))


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's orders and revenue grew as late orders arrived."""
    return analytics.revenue_restatements(tables.order_lines(spark, base_dir))


def skus_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU pairs on the same order, how often, and their lift over chance."""
    return analytics.skus_bought_together(tables.order_lines(spark, base_dir))


def kpi_report_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every KPI under both semantics side by side per key."""
    totals = kpis.paired_totals(_headers(spark, base_dir), _customers(spark, base_dir))
    return kpis.report_difference(cut_lineage(totals))


def regional_revenue_at_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by the region customers had when ordering, beside the region they have now."""
    delivered = xml_feed.parse_order_documents(tables.order_feed_files(spark, base_dir))
    headers = _headers(spark, base_dir).unionByName(normalize.order_headers(delivered)).distinct()
    changes = csv_feed.parse_customer_documents(tables.customer_csv_files(spark, base_dir))
    records = tables.customer_records(spark, base_dir)
    versions = cut_lineage(
        customer_ops.version_intervals(customer_ops.latest_per_moment(changes, records))
    )
    return analytics.regional_revenue_at_order_time(headers, versions)


def apply_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional orders and revenue before and after the delivered documents are applied, in a new warehouse."""
    warehouse = fresh_dir(spark, "warehouse")
    maintenance.load_tables(
        tables.customer_records(spark, base_dir), tables.order_lines(spark, base_dir), warehouse
    )
    return maintenance.regions_before_and_after(
        tables.customer_csv_files(spark, base_dir), tables.order_feed_files(spark, base_dir), warehouse
    )


def top_spenders_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who had spent most in the 30 days up to each day of the order history."""
    return analytics.top_spenders_by_day(_headers(spark, base_dir), _customers(spark, base_dir))


def kpi_report_by_collation(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per customer name and region, without regard to case or accents."""
    return kpis.kpis_by_collation(_headers(spark, base_dir), _customers(spark, base_dir))


def reconnect_unmatched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of orders that match nobody only because of a country code."""
    return quality.reconnected_orders(
        _headers(spark, base_dir), _customers(spark, base_dir), hot_keys=_hot_mobiles(spark, base_dir)
    )


def order_feed_schema_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Types of the elements of delivered orders, and when each was first and last delivered."""
    return xml_feed.element_types(tables.order_feed_files(spark, base_dir))


def scan_xml_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """All orders of the delivered documents, one column per child element, with types inferred from their texts."""
    return xml_feed.read_orders_inferred(tables.order_feed_files(spark, base_dir))


def delivery_drift(spark: SparkSession, base_dir: str, profiles: str | None = None) -> DataFrame:
    """Each day's received values and how far they shifted against the thirty days before.

    The days' profiles are stored in ``profiles`` or a new folder, so that later deliveries can be compared with them.
    """
    folder = profiles or fresh_dir(spark, "delivery-profiles")
    profiling.delivery_profiles(tables.order_lines(spark, base_dir)).write.parquet(folder)
    return profiling.delivery_drift(spark.read.parquet(folder))
