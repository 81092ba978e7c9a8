"""CSV imports of hand-made extracts with every kind of bad field."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from parcelstar.functions.numeric import parse_number
from parcelstar.plans.imports import import_tables, imported_table
from parcelstar.sources.schemas import RAW_SCHEMAS

LINES = '''order_line_id,order_id,product_id,Quantity,unit price,discount,line_total
OL1,ORD1,"P,1 ""x""",3,10.5,0.1,28.35
OL2, ord 1 ,n/a,2.5,1e2,NaN,1.5f
OL3,"two
lines",,+4,"1,000",-.5,none
OL4,NULL,P4,99999999999,N/A,0,
'''
HEADERS = """order_id,customer_id,order_date,expected_delivery_date,actual_delivery_date,carrier_id,warehouse_id,region,country,order_status,shipping_cost,order_value,priority_level,extracted_at,record_no
ORD1,C1,2024-02-29,2023-02-29,24-1-2,CAR1,WH1,,None,  Lost ,1,2,nan,2024-03-01 10:20:30.123456,1
ORD2,C1,not-a-date,NA,2024-03-01,CAR1,WH1,#N/A,DE,Pending,x,2,High,2024,2
"""


@pytest.fixture
def extracts(tmp_path):
    texts = {name: ",".join(schema.names) + "\n" for name, schema in RAW_SCHEMAS.items()}
    for name, text in {**texts, "order_lines": LINES, "order_headers": HEADERS}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return tmp_path


def test_missing_and_unparseable_fields(spark, extracts):
    dest = f"{extracts}/imported"
    report = {(r.table_name, r.column_name): (r.rows, r.missing, r.unparseable) for r in import_tables(spark, str(extracts), dest).collect()}
    assert len(report) == sum(len(s) for s in RAW_SCHEMAS.values())
    assert {c: n for (t, c), n in report.items() if t == "order_lines"} == {
        "order_line_id": (4, 0, 0), "order_id": (4, 1, 0), "product_id": (4, 2, 0), "quantity": (4, 0, 2), "unit_price": (4, 1, 1),
        "discount": (4, 1, 0), "line_total": (4, 1, 2)}
    assert {c: n for (t, c), n in report.items() if t == "order_headers" and n != (2, 0, 0)} == {
        "order_date": (2, 0, 1), "expected_delivery_date": (2, 1, 1), "actual_delivery_date": (2, 0, 1), "region": (2, 2, 0),
        "country": (2, 1, 0), "shipping_cost": (2, 0, 1), "priority_level": (2, 1, 0), "extracted_at": (2, 0, 1)}
    assert report["carriers", "carrier_id"] == (0, 0, 0)
    lines = {r.order_line_id: tuple(r)[1:] for r in imported_table(spark, dest, "order_lines").collect()}
    assert lines == {"OL1": ("ORD1", 'P,1 "x"', 3, 10.5, 0.1, 28.35), "OL2": (" ord 1 ", None, None, 100.0, None, None),
                     "OL3": ("two\nlines", None, 4, None, -0.5, None), "OL4": (None, "P4", None, None, 0.0, None)}
    first = imported_table(spark, dest, "order_headers").orderBy("record_no").first()
    assert (first.order_date, first.expected_delivery_date, first.order_status) == (dt.date(2024, 2, 29), None, "  Lost ")
    assert first.extracted_at == dt.datetime(2024, 3, 1, 10, 20, 30, 123456)


def test_import_replaces_the_tables_only_when_it_is_whole(spark, extracts):
    dest, lines = f"{extracts}/imported", extracts / "order_lines.csv"
    import_tables(spark, str(extracts), dest)
    lines.write_text(LINES.replace("discount", "rebate"))
    with pytest.raises(ValueError, match="discount"):
        import_tables(spark, str(extracts), dest)
    assert imported_table(spark, dest, "order_lines").count() == 4
    lines.write_text("\n".join(LINES.splitlines()[:2]))
    import_tables(spark, str(extracts), dest)
    assert imported_table(spark, dest, "order_lines").count() == 1
    os.rename(lines, f"{lines}.gone")
    with pytest.raises(Exception, match="order_lines"):
        import_tables(spark, str(extracts), dest)
    assert imported_table(spark, dest, "order_lines").count() == 1


def test_numbers_that_dont_parse_take_the_fill(spark):
    fields = spark.createDataFrame([("1.5",), ("abc",), ("",), (None,), ("7",)], "field string")
    assert [r[0] for r in fields.select(parse_number("field", fill=0.0)).collect()] == [1.5, 0.0, 0.0, 0.0, 7.0]
    assert [r[0] for r in fields.select(parse_number("field", "int")).collect()] == [None, None, None, None, 7]
