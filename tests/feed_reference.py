"""A plain-Python reading of landed export lines, used to check the Spark parser."""

from __future__ import annotations

import csv
import datetime as dt
import re

from ratelens.schema import FEED_HEADER

HEADER = ",".join(FEED_HEADER)
INT_COLS = {0: 2**63, 3: 2**31, 4: 2**63, 5: 2**63, 6: 2**31, 7: 2**31, 9: 2**31}
DATE_COLS = {1, 2}


def fields(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True, strict=False))


def parse_date(s: str):
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})", s)
    if m:
        mo, d, y, h, mi = map(int, m.groups())
        if h > 23 or mi > 59:
            return None
        try:
            return dt.date(y, mo, d)
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", s)
    if m:
        try:
            return dt.date(*map(int, m.groups()))
        except ValueError:
            return None
    return None


def parse_int(s: str, bound: int):
    if not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -bound <= v < bound else None


def typed(line: str):
    """(values, valid) for one data line."""
    fs = fields(line)
    vals, ok = [], len(fs) == 10
    for i in range(10):
        raw = fs[i] if i < len(fs) else ""
        raw = None if raw == "" else raw
        if raw is None:
            vals.append(None)
            continue
        if i in DATE_COLS:
            v = parse_date(raw)
        elif i in INT_COLS:
            v = parse_int(raw, INT_COLS[i])
        else:
            v = raw
        ok = ok and v is not None
        vals.append(v)
    return vals, ok


def is_data(line_no: int, line: str) -> bool:
    return line_no != 1 and line.strip() != ""
