"""Epoch-millisecond and text date-time conversions.

Text is read and written in the session time zone, which the library's session
defaults pin to UTC (``affinis.session.apply_defaults``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy-MM-dd"
CLOCK_FORMAT = "HH:mm:ss"
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_millis(ts_ms, pattern: str) -> Column:
    """Render epoch milliseconds as text."""
    return F.date_format(F.timestamp_millis(_col(ts_ms)), pattern)


def parse_millis(text, pattern: str) -> Column:
    """Read text back as epoch milliseconds; unparsable text gives NULL."""
    return F.unix_millis(F.try_to_timestamp(_col(text), F.lit(pattern)))
