"""IPv4 expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"


def ipv4_to_long(ip) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted IPv4 of four decimal parts 0-255.

    Anything else (spaces, signs, fewer parts, a part above 255) gives NULL.
    """
    c = F.col(ip) if isinstance(ip, str) else ip
    parts = [F.regexp_extract(c, _IPV4, i).cast("long") for i in range(1, 5)]
    valid = c.rlike(_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    value = (F.shiftleft(parts[0], 24) + F.shiftleft(parts[1], 16)
             + F.shiftleft(parts[2], 8) + parts[3])
    return F.when(valid, value)
