from collections import Counter

import pytest
from pyspark.sql import functions as F

from salestally.sources.store_files import parse_store_files
from salestally.sources.tables import read_table
from tests import plain_python as pp


def _parse(spark, tables_dir, chunk_lines=1024):
    return parse_store_files(read_table(spark, tables_dir, "store_files"),
                             read_table(spark, tables_dir, "store_lines"), chunk_lines)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_records_match_csv_module(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = Counter((r.file_name, r.line_no, r.product_id, r.quantity, r.sale_amount, r.reason,
                   r.raw_record) for r in _parse(spark, tables_dir).records.collect())
    records, _ = pp.read_store_files(pp.table(tables_dir, "store_files"),
                                     pp.table(tables_dir, "store_lines"))
    want = Counter((r["file"]["file_name"], r["line_no"], r["product_id"], r["quantity"],
                    r["sale_amount"], r["reason"], r["raw_record"]) for r in records)
    assert got == want


def test_header_facts_match(spark, sf001):
    got = {r.file_name: (r.header_ok, r.header_line) for r in _parse(spark, sf001).files.collect()}
    _, facts = pp.read_store_files(pp.table(sf001, "store_files"), pp.table(sf001, "store_lines"))
    assert got == {k: (v["header_ok"], v["header_line"]) for k, v in facts.items()}


def _lines_frame(spark, files: dict[str, list[str]]):
    files_rows = [(name, "ST1", None, None) for name in files]
    line_rows = [(name, i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    f = spark.createDataFrame(files_rows, "file_name string, store_code string, "
                                          "business_date date, delivered_at timestamp")
    lines = spark.createDataFrame(line_rows, "file_name string, line_no int, line string")
    return f, lines


# Small invented files covering the CSV rules: quoted line breaks, doubled
# quotes, CRLF endings, a byte-order mark, blank lines, tokens, short and
# long records, bad numbers and a header missing a column.
FILES = {
    "a.csv": ["﻿note,quantity,product_id,sale_amount\r",
              '"multi\r', 'line, with ""quotes""",2,101,40.00\r',
              "\r",
              ",3.0,102,46.50\r",
              "x,NA,101,8.00\r",
              "x,1,9007199254740993,1.005\r",
              "x,3.5,101,1\r",
              "x,1,101,inf\r",
              "x,1,101,1,234.50\r",
              "short,1,101\r"],
    "b.csv": ["product_id,qty,sale_amount", "1,2,3"],
    "c.csv": ["product_id,quantity,sale_amount,note",
              '1,1,1.00,"opens', "", "still open", 'closes"', "2,2,2.00,plain",
              '3,3,3.00,"a ""quoted"" word"'],
}


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1024])
def test_handmade_files_any_chunk_size(spark, chunk_lines):
    files, lines = _lines_frame(spark, FILES)
    parse = parse_store_files(files, lines, chunk_lines)
    got = sorted((r.file_name, r.line_no, r.product_id, r.quantity,
                  None if r.sale_amount is None else str(r.sale_amount), r.reason)
                 for r in parse.records.collect())
    assert got == [
        ("a.csv", 2, 101, 2, "40.00", None),
        ("a.csv", 5, 102, 3, "46.50", None),
        ("a.csv", 6, 101, None, "8.00", None),
        ("a.csv", 7, 9007199254740993, 1, "1.01", None),
        ("a.csv", 8, None, None, None, "bad_number"),
        ("a.csv", 9, None, None, None, "bad_number"),
        ("a.csv", 10, None, None, None, "extra_fields"),
        ("a.csv", 11, 101, 1, None, None),
        ("c.csv", 2, 1, 1, "1.00", None),
        ("c.csv", 6, 2, 2, "2.00", None),
        ("c.csv", 7, 3, 3, "3.00", None),
    ]
    raw = {(r.file_name, r.line_no): r.raw_record for r in parse.records.collect()}
    assert raw[("a.csv", 2)] == '"multi\nline, with ""quotes""",2,101,40.00'
    assert raw[("c.csv", 2)] == '1,1,1.00,"opens\n\nstill open\ncloses"'
    rejected = sorted((r.file_name, r.line_no, r.reason) for r in parse.rejected().collect())
    assert rejected == [("a.csv", 8, "bad_number"), ("a.csv", 9, "bad_number"),
                        ("a.csv", 10, "extra_fields"), ("b.csv", 1, "missing_column")]


def test_column_helpers(spark):
    from decimal import Decimal

    from salestally.functions import cell_at, csv_cells, null_if_missing, parse_number

    # Invented records: a quoted cell with a comma and doubled quotes, a token.
    df = spark.createDataFrame([('7,"a, ""b""",3.0,1.005', 3), ("8,x,NA,2", 3)], "r string, p int")
    out = (df.withColumn("cells", csv_cells("r"))
           .withColumn("second", cell_at("cells", "p"))
           .withColumn("qty_text", F.element_at("cells", 3))
           .withColumn("qty_text", null_if_missing("qty_text"))
           .withColumn("qty", parse_number("quantity", "qty_text"))
           .withColumn("amount", parse_number("sale_amount", "second")))
    rows = out.select("cells", "qty", "amount").collect()
    assert rows[0].cells == ["7", '"a, ""b"""', "3.0", "1.005"]
    assert (rows[0].qty, rows[0].amount) == (3, Decimal("3.00"))
    assert (rows[1].qty, rows[1].amount) == (None, None)
    two = out.select(cell_at("cells", "p").alias("c")).collect()
    assert [r.c for r in two] == ["3.0", "NA"]
    amount = spark.range(1).select(F.lit("1.005").alias("x")).select(
        parse_number("sale_amount", "x").alias("a")).collect()[0].a
    assert amount == Decimal("1.01")


# Invented files with quotes where a CSV reader takes them literally (in the
# middle of an unquoted cell) or ends a quoted field early.
STRAY = {
    "s.csv": ["product_id,quantity,sale_amount,note",
              '1,1,1.00,he said "hi',
              "2,2,2.00,plain",
              '3,3,3.00,x"y"z',
              '4,4,4.00,"opens',
              '"" still inside, a ""quote""',
              'closes here" and more,',
              '5,5,5.00,"a""b"c',
              '6,6,6.00,"opens again',
              'x"y',
              "7,7,7.00,end"],
    "t.csv": ["note,product_id,quantity,sale_amount",
              'a"b,1,1,1.00',
              '"open, 2,2,2.00',
              "",
              '3,3,3.00"',
              "4,4,4,4.00"],
}


@pytest.mark.parametrize("chunk_lines", [1, 2, 3, 1024])
def test_stray_quotes_read_like_csv_module(spark, chunk_lines):
    files, lines = _lines_frame(spark, STRAY)
    got = Counter((r.file_name, r.line_no, r.product_id, r.quantity, r.sale_amount, r.reason,
                   r.raw_record)
                  for r in parse_store_files(files, lines, chunk_lines).records.collect())
    file_rows = [dict(file_name=n, store_code="ST1", business_date=None, delivered_at=None)
                 for n in STRAY]
    line_rows = [dict(file_name=n, line_no=i + 1, line=t)
                 for n, ls in STRAY.items() for i, t in enumerate(ls)]
    records, _ = pp.read_store_files(file_rows, line_rows)
    want = Counter((r["file"]["file_name"], r["line_no"], r["product_id"], r["quantity"],
                    r["sale_amount"], r["reason"], r["raw_record"]) for r in records)
    assert got == want
