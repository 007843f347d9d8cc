"""An independent, plain-Python reading of the accepted ISO-8601 grammar,
used to check the Spark expression on many texts."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

# Date forms, longest first; each yields (year, month, day) or raises.
_DATES = [
    (re.compile(r"(\d{4})-(\d{2})-(\d{2})"), "ymd"),
    (re.compile(r"(\d{4})(\d{2})(\d{2})"), "ymd"),
    (re.compile(r"(\d{4})-W(\d{2})(?:-(\d))?"), "week"),
    (re.compile(r"(\d{4})W(\d{2})(\d)?"), "week"),
    (re.compile(r"(\d{4})-(\d{3})"), "ordinal"),
    (re.compile(r"(\d{4})(\d{3})"), "ordinal"),
    (re.compile(r"(\d{4})-(\d{2})"), "ym"),
    (re.compile(r"(\d{4})"), "y"),
]
_TIME = re.compile(
    r"(\d{2})(?::(\d{2})(?::(\d{2}))?|(\d{2})(\d{2})?)?(?:[.,](\d+))?"
    r"(?:([+-])(\d{2})(?::?(\d{2}))?|([Zz]))?")


def _date(kind, g):
    y = int(g[0])
    if kind == "ymd":
        return date(y, int(g[1]), int(g[2]))
    if kind == "ym":
        return date(y, int(g[1]), 1)
    if kind == "y":
        return date(y, 1, 1)
    if kind == "ordinal":
        n = int(g[1])
        if not 1 <= n <= (366 if (y % 4 == 0 and y % 100 != 0) or y % 400 == 0 else 365):
            raise ValueError
        return date(y, 1, 1) + timedelta(days=n - 1)
    week, day = int(g[1]), int(g[2] or 1)
    if not (1 <= week <= 53 and 1 <= day <= 7):
        raise ValueError
    jan4 = date(y, 1, 4)
    return jan4 - timedelta(days=jan4.isoweekday() - 1) + timedelta(weeks=week - 1, days=day - 1)


def _time(text):
    m = _TIME.fullmatch(text)
    if not m:
        raise ValueError
    h, mi_e, s_e, mi_b, s_b, frac, sign, oh, om, z = m.groups()
    minute = int(mi_e or mi_b or 0)
    second = int(s_e or s_b or 0)
    if frac is not None and s_e is None and s_b is None:
        raise ValueError
    micros = int((frac or "")[:6].ljust(6, "0") or 0)
    hour = int(h)
    if hour == 24:
        if minute or second or micros:
            raise ValueError
    elif not (hour < 24 and minute < 60 and second < 60):
        raise ValueError
    offset = 0
    if sign:
        oh_, om_ = int(oh), int(om or 0)
        if om_ >= 60 or oh_ * 3600 + om_ * 60 > 18 * 3600:
            raise ValueError
        offset = (1 if sign == "+" else -1) * (oh_ * 3600 + om_ * 60)
    return timedelta(hours=hour, minutes=minute, seconds=second, microseconds=micros), offset


def parse(text: str) -> datetime | None:
    """The UTC instant of ``text`` or None when it is not valid."""
    for pattern, kind in _DATES:
        m = pattern.match(text)
        if not m:
            continue
        rest = text[m.end():]
        try:
            d = _date(kind, m.groups())
        except (ValueError, OverflowError):
            # A date written in full but out of range is invalid; it is not
            # re-read as a shorter date followed by a time.
            return None
        if rest == "":
            return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
        try:
            clock, offset = _time(rest[1:])
        except (ValueError, OverflowError):
            continue
        base = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
        return base + clock - timedelta(seconds=offset)
    return None
