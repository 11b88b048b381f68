"""Column expressions for the wallet rules.

Strings compare exactly everywhere: 'CREDIT ', 'credit' and 'CREDIT' are
three different types.  Money is widened to 64 bits before any sign change or
sum, so balances beyond 32 bits stay exact.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_exact(c, value: str) -> Column:
    """True only when the string equals ``value`` exactly; null stays false."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def signed_amount(amount="amount", type_="type") -> Column:
    """Balance rule: CREDIT adds, every other type subtracts (64-bit)."""
    a = _col(amount).cast("bigint")
    return F.when(is_exact(type_, "CREDIT"), a).otherwise(-a)


def holder_signed_amount(amount="amount", type_="type") -> Column:
    """Holder rule: DEBIT subtracts, every other type adds (64-bit)."""
    a = _col(amount).cast("bigint")
    return F.when(is_exact(type_, "DEBIT"), -a).otherwise(a)


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 in UTC, independent of the session time zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_ts(text: str) -> Column:
    """A timestamp literal given as 'YYYY-MM-DD HH:MM:SS' in UTC."""
    value = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    return F.lit(value)
