"""Date expressions for visit dates and landing times.

Visit dates arrive as text.  Only ``YYYY-MM-DD`` naming a real calendar day is
a date; anything else (``unknown``, other formats, impossible days) is null.
Landing times are instants; their calendar day is taken in UTC whatever the
session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visit dates of the feeds span these days (inclusive).
VISIT_SPAN = (dt.date(2025, 3, 1), dt.date(2025, 8, 31))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` as a DATE when it is a real calendar day, else null.

    ``text`` is used once: Spark moves a filter on the date below the parser, where each use
    would split the line again.
    """
    return F.try_to_date(
        F.regexp_extract(_col(text), r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})\z", 1), "yyyy-MM-dd"
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar day in UTC of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates)."""
    return F.datediff(_col(later), _col(earlier))
