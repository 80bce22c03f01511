"""Normalised keys and small text helpers, all built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Tenant name as the database compares it: case and trailing spaces ignored."""
    return F.lower(F.rtrim(_col(c)))


def email_key(c) -> Column:
    """Email trimmed of surrounding white space and lower-cased; NULL when empty."""
    k = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(k != "", k)


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(c))


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def digits_to_long(c) -> Column:
    """A BIGINT when the text is an optionally signed run of digits, else NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("bigint"))
