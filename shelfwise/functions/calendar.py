"""Calendar keys and fair trading windows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import col_

# A fair opens this long before its registered start.
OPENING_LEAD = "INTERVAL 4 HOURS"


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """Half-open [1 Jan, next 1 Jan): a range Parquet can prune, unlike year(date) = y."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year(c, year: int) -> Column:
    lo, hi = year_range(year)
    c = col_(c)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def year_month(c) -> Column:
    return F.date_format(col_(c), "yyyy-MM")


def month_day(c) -> Column:
    return F.date_format(col_(c), "MM-dd")


def _ts_from_match(text: Column, pattern: str) -> Column:
    """Zone-free parse: pull y, M, d, H, m[, s] out of ``pattern`` and build a
    timestamp_ntz; null when the text does not match or names no real time."""
    def part(i):
        return F.regexp_extract(text, pattern, i).try_cast("int")
    n_groups = re.compile(pattern).groups
    seconds = part(6) if n_groups >= 6 else F.lit(0)
    built = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds)
    return F.when(text.rlike(pattern), built)


DAY = r"^\d{4}-\d{1,2}-\d{1,2}$"
MINUTE_TS = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2})$"
SECOND_TS = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"


def read_minute_ts(c) -> Column:
    """``yyyy-MM-dd HH:mm`` text → timestamp_ntz; null when unreadable."""
    return _ts_from_match(col_(c), MINUTE_TS)


def read_date_time(date_col, time_col) -> Column:
    """Stored ``yyyy-MM-dd`` and ``HH:mm:ss`` texts → timestamp_ntz; null when unreadable."""
    return _ts_from_match(F.concat_ws(" ", col_(date_col), col_(time_col)), SECOND_TS)


def read_day(c) -> Column:
    """``yyyy-MM-dd`` text → date; null when unreadable."""
    return F.when(col_(c).rlike(DAY), F.try_to_date(col_(c), "yyyy-M-d"))


def format_minute_ts(c) -> Column:
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm")


def window_open(start_ts) -> Column:
    """Trading opens four hours before the registered start."""
    return col_(start_ts) - F.expr(OPENING_LEAD)


def window_close(end_ts) -> Column:
    """Trading closes at 23:59:00 on the end date (so 23:59:30 is late)."""
    end = col_(end_ts)
    return F.make_timestamp_ntz(F.year(end), F.month(end), F.dayofmonth(end),
                                F.lit(23), F.lit(59), F.lit(0))
