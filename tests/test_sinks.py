"""Sinks written and read back: CSV reports, JSON outbox, versioned snapshots."""

from __future__ import annotations

import csv
import io
import json
from decimal import Decimal as D

from shoplens.plans import report_jobs as RJ
from shoplens.plans import wallet_jobs as W
from shoplens.operators.periods import report_periods
from shoplens.sinks.csv_reports import BOM, write_report_files


def _file_text(spark, df) -> str:
    """The report file's own text, read byte for byte (line readers drop a leading BOM)."""
    (path,) = df.inputFiles()
    with open(path.removeprefix("file:"), encoding="utf-8", newline="") as handle:
        return handle.read()


def test_product_csv_round_trip(spark, sf_dir):
    report, has_comparison = RJ.product_report(spark, sf_dir)
    expected = {r.name: r for r in report.collect()}
    text = _file_text(spark, RJ.run_export_product_report_csv(spark, sf_dir))
    assert text.startswith(BOM + '"Product Analysis Report"')
    rows = list(csv.reader(io.StringIO(text[len(BOM):])))
    assert rows[1] == ["Filter: all"] and rows[3] == []
    header = rows[4]
    assert header[:3] == ["Product Name", "Current Units", "Current Revenue"]
    assert has_comparison and header[3:] == ["Previous Units", "Previous Revenue", "Units Change %", "Revenue Change %"]
    body = rows[5:]
    assert len(body) == len(expected)
    for name, units, sales, prev_units, prev_sales, uc, sc in body:
        r = expected[name]
        assert int(units) == r.units and D(sales) == r.net_sales
        assert int(prev_units) == r.prev_units and D(prev_sales) == r.prev_net_sales
        assert uc.endswith("%") and float(uc[:-1]) == r.units_change
        assert sc.endswith("%") and float(sc[:-1]) == r.sales_change
    # rows come in rank order: net sales descending
    sales = [D(r[2]) for r in body]
    assert sales == sorted(sales, reverse=True)


def test_long_reports_are_several_files_in_order(spark, tmp_path):
    head = spark.createDataFrame([(0, 0, "title"), (1, 0, "header")], "section int, row int, line string")
    body = spark.range(1, 26).selectExpr("2 as section", "cast(id as int) as row", "concat('line ', id) as line")
    files = write_report_files(body.repartition(7).unionByName(head), str(tmp_path / "report"), "sales.csv", lines_per_file=10)
    assert [f.rsplit("/", 1)[1] for f in files] == ["sales.csv", "sales-2.csv", "sales-3.csv"]
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert text.splitlines() == ["title", "header", *(f"line {i}" for i in range(1, 26))]


def test_product_csv_without_comparison_sales_has_three_columns(spark, sf_dir):
    early = report_periods("first", "2021-01-01", "2021-06-30", "previous_year")  # the shop had no orders the year before
    rows = list(csv.reader(io.StringIO(_file_text(spark, RJ.run_export_product_report_csv(spark, sf_dir, periods=early)))))
    assert rows[4] == ["Product Name", "Current Units", "Current Revenue"]
    assert len(rows) > 5 and {len(r) for r in rows[5:]} == {3}


def test_customer_csv_sections(spark, sf_dir):
    text = _file_text(spark, RJ.run_export_customer_report_csv(spark, sf_dir))
    rows = list(csv.reader(io.StringIO(text[len(BOM):])))
    titles = [r[0] for r in rows if len(r) == 1]
    for prefix in (
        "Client Analysis Report",
        "Revenue Analysis",
        "Customer Insights - Current Period",
        "Customer Insights - Comparison Period",
        "Segments (Lifetime) - Current Period",
        "Segments (Lifetime) - Comparison Period",
        "Segments (Selected Period) - Current Period",
        "Segments (Selected Period) - Comparison Period",
        "Payment Methods - Current Period",
        "Payment Methods - Comparison Period",
    ):
        assert any(t.startswith(prefix) for t in titles), prefix
    revenue = {r[0]: r for r in rows if r and r[0] in ("Total Revenue (Net)", "Total Tax")}
    assert revenue["Total Tax"][3] == "-"
    net = revenue["Total Revenue (Net)"][1]
    assert "," in net and D(net.replace(",", "")) > 1000
    segments = [r for r in rows if len(r) == 4 and r[1] in ("First-time customers", "10+ orders")]
    assert len(segments) == 8


def test_profile_outbox_is_json(spark, sf_dir):
    rows = W.run_birthday_profile_updates(spark, sf_dir).collect()
    assert rows
    for r in rows:
        doc = json.loads(r.payload)
        assert doc["data"]["type"] == "profile" and doc["data"]["id"] == r.profile_id
        assert set(doc["data"]["attributes"]["properties"]) == {"Compleanno"}
