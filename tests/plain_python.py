"""Plain-Python versions of the jobs, used as test oracles.

They read the Parquet tables with pyarrow into Python values and follow
the job definitions literally, one row at a time, with the standard csv
module and exact decimals. Slow, but obviously right at test sizes.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
          "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
REQUIRED = ("product_id", "quantity", "sale_amount")
UTC = dt.timezone.utc


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _as_utc(ts: dt.datetime) -> dt.datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def read_store_files(files: list[dict], lines: list[dict], names: dict | None = None):
    """(records, file_facts): records carry reason and raw text, like the parser.

    ``names`` says what misnamed header cells mean; the cells of receipt_no come along as text.
    """
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    records, facts = [], {}
    for f in files:
        name = f["file_name"]
        rows = [t for _, t in sorted(by_file.get(name, []))]
        rows = [t[:-1] if t.endswith("\r") else t for t in rows]
        if rows and rows[0].startswith("﻿"):
            rows[0] = rows[0][1:]
        header_line = rows[0] if rows else None
        reader = csv.reader(io.StringIO("\n".join(rows), newline="\n"))
        header, previous = None, 0
        ok = False
        for cells in reader:
            start, previous = previous + 1, reader.line_num
            if header is None:
                header = renamed(cells, names or {})
                ok = all(c in header for c in REQUIRED)
                if not ok:
                    break
                continue
            if cells == []:
                continue
            raw = "\n".join(rows[start - 1:previous])
            records.append(dict(file=f, line_no=start, **type_cells(header, cells), raw_record=raw,
                                receipt_no=cell(header, cells, "receipt_no") if "receipt_no" in header else None))
        facts[name] = dict(f, header_ok=ok, header_line=header_line)
    return records, facts


def renamed(header: list[str], names: dict) -> list[str]:
    out = list(header)
    for column in REQUIRED:
        found = [i for i, c in enumerate(header) if names.get(c) == column]
        if column not in header and len(found) == 1:
            out[found[0]] = column
    return out


def cell(header: list[str], cells: list[str], column: str) -> str | None:
    i = header.index(column)
    v = cells[i] if i < len(cells) else None
    return None if v is None or v in TOKENS else v


def type_cells(header: list[str], cells: list[str]) -> dict:
    pid, qty, amt = (cell(header, cells, c) for c in REQUIRED)
    if len(cells) > len(header):
        return dict(product_id=None, quantity=None, sale_amount=None, reason="extra_fields")
    ok_p = pid is None or (re.fullmatch(r"[+-]?[0-9]+", pid.strip()) and -2**63 <= int(pid) < 2**63)
    ok_q = qty is None or (re.fullmatch(r"[+-]?[0-9]+(\.0*)?", qty.strip())
                           and -2**63 <= int(qty.strip().split(".")[0]) < 2**63)
    ok_a = amt is None or (re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", amt.strip())
                           and abs(Decimal(amt.strip())) < Decimal(10) ** 16)
    if not (ok_p and ok_q and ok_a):
        return dict(product_id=None, quantity=None, sale_amount=None, reason="bad_number")
    return dict(
        product_id=int(pid) if pid is not None else None,
        quantity=int(qty.strip().split(".")[0]) if qty is not None else None,
        sale_amount=(Decimal(amt.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
                     if amt is not None else None),
        reason=None)


def complete(r) -> bool:
    return all(r[c] is not None for c in REQUIRED)


def online_recent(online: list[dict], run_date: dt.date) -> list[dict]:
    cutoff = run_date - dt.timedelta(days=1)
    return [r for r in online if r["sale_date"] is not None and r["sale_date"] >= cutoff]


def totals(rows, key=lambda r: (r["product_id"],)) -> dict:
    out = {}
    for r in rows:
        if not complete(r):
            continue
        k = key(r)
        q, a = out.get(k, (0, Decimal("0.00")))
        out[k] = (q + r["quantity"], a + r["sale_amount"])
    return out


def consolidate(tables_dir: str, run_date: dt.date) -> dict:
    online = online_recent(table(tables_dir, "online_sales"), run_date)
    records, _ = read_store_files(table(tables_dir, "store_files"), table(tables_dir, "store_lines"))
    store = [r for r in records if r["reason"] is None]
    return totals(online + store)


def refresh(target: list[dict], new: dict) -> dict:
    out = {r["product_id"]: (r["total_quantity"], r["total_sale_amount"]) for r in target}
    for (pid,), v in new.items():
        out[pid] = v
    return out


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
