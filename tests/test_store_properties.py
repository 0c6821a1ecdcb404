import csv
import io
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salestally.sources.store_files import parse_store_files
from tests import plain_python as pp

COLUMNS = ["product_id", "quantity", "sale_amount", "note", "till"]
# Invented cell values: numbers, tokens, bad numbers and notes with commas,
# quotes and line breaks.
NOTE = st.text(alphabet=st.sampled_from(list('ab ,"\n\r')), max_size=12)
CELL = {
    "product_id": st.one_of(st.integers(-5, 10**18).map(str), st.sampled_from(["", "NA", "x1"])),
    "quantity": st.one_of(st.integers(-3, 9).map(str), st.sampled_from(["2.0", "3.5", "null"])),
    "sale_amount": st.one_of(st.decimals(-999, 999, places=3, allow_nan=False,
                                         allow_infinity=False).map(str),
                             st.sampled_from(["inf", "N/A", "1e3"])),
    "note": NOTE,
    "till": st.integers(0, 9).map(str),
}


@st.composite
def store_file(draw):
    header = draw(st.permutations(COLUMNS))
    rows = draw(st.lists(st.tuples(*[CELL[c] for c in header]), max_size=8))
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(header)
    for row in rows:
        writer.writerow(row)
        if draw(st.booleans()) and draw(st.booleans()):
            out.write("\n")
    lines = out.getvalue().split("\n")[:-1]
    if draw(st.booleans()):
        lines = [line + "\r" for line in lines]
    return lines


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(store_file(), min_size=1, max_size=3), chunk_lines=st.integers(1, 6))
def test_random_files_read_like_csv_module(spark, files, chunk_lines):
    names = [f"f{i}.csv" for i in range(len(files))]
    file_rows = [dict(file_name=n, store_code="S", business_date=None, delivered_at=None)
                 for n in names]
    line_rows = [dict(file_name=n, line_no=i + 1, line=t)
                 for n, lines in zip(names, files) for i, t in enumerate(lines)]
    store_files = spark.createDataFrame(
        [(r["file_name"], "S", None, None) for r in file_rows],
        "file_name string, store_code string, business_date date, delivered_at timestamp")
    store_lines = spark.createDataFrame(
        [(r["file_name"], r["line_no"], r["line"]) for r in line_rows],
        "file_name string, line_no int, line string")
    got = Counter((r.file_name, r.line_no, r.product_id, r.quantity, r.sale_amount, r.reason,
                   r.raw_record)
                  for r in parse_store_files(store_files, store_lines, chunk_lines).records.collect())
    records, _ = pp.read_store_files(file_rows, line_rows)
    want = Counter((r["file"]["file_name"], r["line_no"], r["product_id"], r["quantity"],
                    r["sale_amount"], r["reason"], r["raw_record"]) for r in records)
    assert got == want
