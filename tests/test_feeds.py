"""Delivered XML and CSV documents: statuses, parsed values, brute-force comparisons."""

import csv
import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
from decimal import Decimal

import pyarrow as pa
import pytest

from orderlens.sources import tables

ORDER = (
    "<order><order_id>{id}</order_id><mobile_number>{m}</mobile_number>"
    "<order_date_time>{t}</order_date_time><sku_id>{s}</sku_id>"
    "<sku_count>{c}</sku_count><total_amount>{a}</total_amount></order>"
)


def order(id="ORD-1", m="8800550081", t="2026-01-03T21:42:14", s="SKU-1", c="2", a="10.50"):
    return ORDER.format(id=id, m=m, t=t, s=s, c=c, a=a)


# Made-up documents, one per status and format quirk.
DOCS = [
    ("ok_plain.xml", f"<orders>{order()}{order(id='ORD-2', a='7')}</orders>", "ok", 2),
    ("ok_batch.xml", f"<orders>\r\n<!-- batch one --><batch>{order()}</batch>\r\n</orders>\r\n", "ok", 1),
    ("ok_empty.xml", "<orders><order><order_id>X</order_id><total_amount/></order></orders>", "ok", 1),
    ("unclosed.xml", f"<orders>{order()}", "unclosed_root", 1),
    ("unclosed_batch.xml", f"<orders><batch>{order()}", "unclosed_root", 1),
    ("cut_inside.xml", f"<orders>{order()}<order><order_id>Y</order_id>", "malformed", 1),
    ("cut_tag.xml", f"<orders>{order()}<order><order_i", "malformed", 1),
    ("no_orders.xml", "<orders><!-- nothing today --></orders>", "no_orders", 0),
    ("bad_amount.xml", f"<orders>{order(a='1,299.00')}</orders>", "bad_value", 1),
    ("bad_time.xml", f"<orders>{order(t='31/01/2026 10:15')}</orders>", "bad_value", 1),
    ("bad_places.xml", f"<orders>{order(a='1.234')}</orders>", "bad_value", 1),
    ("bad_count.xml", f"<orders>{order(c='two')}</orders>", "bad_value", 1),
]


@pytest.fixture(scope="module")
def doc_frame(spark):
    rows = [(p, dt.datetime(2026, 1, 5), c) for p, c, _, _ in DOCS]
    return spark.createDataFrame(rows, "file_path string, received_at timestamp, content string")


def _brute_force_lines(content):
    root = ET.fromstring(content)
    out = []
    for o in root.iter("order"):
        vals = {}
        for child in o:
            vals[child.tag] = child.text if child.text else None
        out.append(vals)
    return out


# Made-up customer documents: quoting, CRLF, a short record, a bad mobile, no final line end.
CSV_DOCS = [
    ("a.csv", 'customer_id,customer_name,mobile_number,region\nC1,"Lindqvist, Oda",8800550081,West\nC2,,8800550082,NA\n', "ok"),
    ("b.csv", 'customer_id,customer_name,mobile_number,region\r\nC3,"Say ""hi""",,  North \r\nC4,Bo,8800550084,South', "ok"),
    ("c.csv", "customer_id,customer_name,mobile_number,region\nC5,Cy\nC6,Di,8800550086,East\n", "rejected"),
    ("d.csv", "customer_id,customer_name,mobile_number,region\nC7,Ed,91234x,East\n", "rejected"),
    ("e.csv", "customer_id,customer_name,mobile_number,region\n", "ok"),
]


@pytest.fixture(scope="module")
def csv_frame(spark):
    rows = [(p, dt.datetime(2026, 1, 5, i), c) for i, (p, c, _) in enumerate(CSV_DOCS)]
    return spark.createDataFrame(rows, "file_path string, received_at timestamp, content string")


def _csv_brute_force(content):
    reader = csv.reader(io.StringIO(content, newline=""))
    recs = list(reader)[1:]
    out = []
    for i, rec in enumerate(recs, start=1):
        vals = [v if v != "" else None for v in rec]
        bad = len(vals) != 4 or (vals[2] is not None and not re.fullmatch(r"\s*[+-]?\d+\s*", vals[2]))
        out.append((i, vals, bad))
    return out


def test_documents_set_aside_keep_their_text(spark, odd_dir):
    from orderlens.plans import jobs

    for job, table, good in (
        (jobs.order_feed_quarantine, tables.order_feed_files, jobs.validate_order_feed),
        (jobs.rejected_customer_documents, tables.customer_csv_files, jobs.validate_customer_feed),
    ):
        bad = {r.file_path for r in good(spark, odd_dir).where("status <> 'ok'").collect()}
        text = {r.file_path: r.content for r in table(spark, odd_dir).collect() if r.file_path in bad}
        assert bad and {r.file_path: r.content for r in job(spark, odd_dir).collect()} == text


def test_sample_does_not_depend_on_the_folder(spark, small_dir, tmp_path):
    from orderlens.operators import profiling

    records = tables.customer_records(spark, small_dir)
    records.repartition(3).write.parquet(str(tmp_path / "moved"))
    draws = [profiling.sample_n(x, 5, 42).collect() for x in (records, spark.read.parquet(str(tmp_path / "moved")))]
    assert draws[0] == draws[1] and len(draws[0]) == 5
