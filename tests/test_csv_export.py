"""The bootstrap jobs on a real export agree with a plain-Python reading of
the same rules (``csv`` module for quoting, explicit type checks)."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stratum.plans import bootstrap
from stratum.schema import SPECS


def python_records(lines):
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    out = []
    for name, rows in by_file.items():
        rows.sort()
        cur, start, open_q = [], None, False
        for no, line in rows:
            if not open_q:
                start, cur = no, []
            cur.append(line)
            open_q ^= line.count('"') % 2 == 1
            if not open_q:
                out.append((name, start, "\n".join(cur)))
        if open_q:
            out.append((name, start, "\n".join(cur)))
    return out


def check(value, typ, bound):
    if value is None:
        return None
    if typ == "bigint":
        ok = re.fullmatch(r"-?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        return None if ok else "type"
    if typ.startswith("decimal"):
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
            return "type"
        p = int(typ[8:typ.index(",")])
        d = Decimal(value).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return "overflow" if len(str(abs(d)).split(".")[0].lstrip("0")) > p - 2 else None
    if typ == "timestamp_ntz":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value):
            return "type"
        try:
            datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "type"
        return None
    return "length" if len(value) > bound else None


def python_rejects(lines):
    bad = set()
    headers = {}
    recs = python_records(lines)
    for name, start, text in recs:
        if start == 1:
            headers[name] = len(next(csv.reader([text])))
    for name, start, text in recs:
        m = re.search(r"(?:^|/)raw/([^/]+)/", name)
        if start == 1 or not m or m.group(1) not in SPECS:
            continue
        spec = SPECS[m.group(1)]
        fields = next(csv.reader([text], strict=False)) if text else [""]
        fields = [f if f != "" else None for f in fields]
        if len(fields) != headers[name] or len(fields) != len(spec.names):
            bad.add((name, start, None, "fields"))
            continue
        for (col, typ), v in zip(spec.columns, fields):
            reason = check(v, typ, spec.text_bound(col))
            if reason:
                bad.add((name, start, col, reason))
                break
    return bad


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return bootstrap._lines(spark, f"{data_dir}/sf0.01")


def test_rejects_match_python_reading(lines):
    got = {tuple(r) for r in bootstrap.rejects(lines).select("file_name", "line_no", "column", "reason").collect()}
    assert got == python_rejects(lines.collect())
    assert got


def test_typed_employees_match_python_reading(lines):
    rows = lines.collect()
    bad = {(n, s) for n, s, _, _ in python_rejects(rows)}
    want = set()
    for name, start, text in python_records(rows):
        if "/employees/" in name and start > 1 and (name, start) not in bad:
            want.add((name, start))
    got = {(r["file_name"], r["line_no"]) for r in bootstrap.typed_entity(bootstrap.file_records(lines), "employees").collect()}
    assert got == want


def test_load_report_matches_python_reading(spark, lines, data_dir):
    from collections import Counter

    rows = lines.collect()

    def entity(name):
        return re.search(r"(?:^|/)raw/([^/]+)/", name).group(1)

    files, data = Counter(), Counter()
    for name, start, _ in python_records(rows):
        (files if start == 1 else data)[entity(name)] += 1
    bad = Counter(entity(n) for n, *_ in python_rejects(rows))
    want = {
        e: (files[e], data[e], bad[e], 0 if bad[e] else data[e], "failed" if bad[e] else ("loaded" if data[e] else "empty"))
        for e in files
    }
    got = {r["entity"]: tuple(r)[1:] for r in bootstrap.bootstrap_csv_load(spark, f"{data_dir}/sf0.01").collect()}
    assert got == want
