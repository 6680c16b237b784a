"""Plain-Python restatements of the CSV rules and the sequential bulk load, used as test oracles."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
DECIMAL = re.compile(r"^[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
STAMP = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$")


def clean(line_number: int, line: str) -> str:
    if line_number == 1 and line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split(text: str):
    """Fields by walking the characters: commas split outside quotes; None for unbalanced quotes."""
    if text.count('"') % 2:
        return None
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if f == "":
            out.append(None)
        elif len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            out.append(f[1:-1].replace('""', '"'))
        else:
            out.append(f)
    return out


def timestamp(text):
    if text is None:
        return None
    m = STAMP.match(text)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def pd_bytes(text):
    if text is None:
        return None, True
    if not DECIMAL.match(text):
        return None, False
    try:
        value = Decimal(text).quantize(Decimal("0.000000001"))
    except InvalidOperation:
        return None, False
    if abs(value) >= Decimal(10) ** 29:
        return None, False
    return value, True


def pd_int(text):
    if text is None:
        return None, True
    if not INTEGER.match(text):
        return None, False
    value = int(text)
    if not -(2**31) <= value < 2**31:
        return None, False
    return value, True


def _records(lines, columns, header=None):
    """(ok, records) of one file's lines without headers: ok is False if any line is malformed."""
    out = []
    for line_number, line in sorted(lines):
        text = clean(line_number, line)
        if text in ("", header):
            continue
        fields = split(text)
        if fields is None or len(fields) != len(columns):
            return False, []
        out.append((line_number, dict(zip(columns, fields))))
    return True, out


def sequential_load(raw, stored_ids=(), exports=False):
    """Load files one by one in name order, as the bulk load must behave.

    ``stored_ids`` are imports known before; ``exports`` loads exported usage files too.
    """
    files = {}
    for file_name, line_number, line in raw:
        files.setdefault(file_name, []).append((line_number, line))
    ledger, imports, usage, attributes = {}, {}, [], {}

    for name in sorted(f for f in files if f.startswith("copy/general/")):
        ok, recs = _records(files[name], ["id", "account_id", "target_timestamp"])
        seen = set()
        for _, r in recs:
            if not ok:
                break
            ts = timestamp(r["target_timestamp"])
            if r["id"] is None or r["account_id"] is None or ts is None:
                ok = False
            elif not UUID.match(r["id"]) or not UUID.match(r["account_id"]):
                ok = False
            elif r["id"].lower() in {*seen, *imports} or r["id"].lower() in stored_ids:
                ok = False
            else:
                seen.add(r["id"].lower())
        if ok:
            for _, r in recs:
                imports[r["id"].lower()] = (r["account_id"].lower(), timestamp(r["target_timestamp"]), name)
        ledger[name] = ("imports", ok, len(recs) if ok else 0)

    columns = [
        "general_id", "rd_bill_cycle_date", "rd_account_number", "rd_wireless_number", "rd_item_category",
        "rd_date", "rd_item_type", "rd_item_description", "rd_share_description", "rd_usage_period",
        "rd_allowance", "rd_used", "pd_used_in_bytes", "pd_used",
    ]
    folders = ("copy/usage/", "export/usage/") if exports else ("copy/usage/",)
    for name in sorted(f for f in files if f.startswith(folders)):
        ok, recs = _records(files[name], columns, ",".join(columns) if name.startswith("export/") else None)
        loaded = []
        for line_number, r in recs:
            if not ok:
                break
            b, good_b = pd_bytes(r["pd_used_in_bytes"])
            i, good_i = pd_int(r["pd_used"])
            if any(r[c] is None for c in columns[:12]) or not UUID.match(r["general_id"]):
                ok = False
            elif not (good_b and good_i) or r["general_id"].lower() not in {*imports, *stored_ids}:
                ok = False
            else:
                loaded.append((name, line_number, r["general_id"].lower(), *[r[c] for c in columns[1:12]], b, i))
        if ok:
            usage += loaded
        ledger[name] = ("usage_items", ok, len(recs) if ok else 0)

    for name in sorted(f for f in files if f.startswith("copy/attributes/")):
        ok, recs = _records(files[name], ["wireless_number", "created_at", "model"])
        seen = set()
        for _, r in recs:
            if not ok:
                break
            if r["wireless_number"] is None or timestamp(r["created_at"]) is None:
                ok = False
            elif r["wireless_number"] in seen or r["wireless_number"] in attributes:
                ok = False
            else:
                seen.add(r["wireless_number"])
        if ok:
            for _, r in recs:
                attributes[r["wireless_number"]] = (timestamp(r["created_at"]), r["model"], name)
        ledger[name] = ("line_attributes", ok, len(recs) if ok else 0)
    return ledger, imports, usage, attributes
