"""Web-log analytics and IP-range geolocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.functions.net import ipv4_to_long
from affinis.functions.text import split_fields, split_fields_trailing_dropped

EMPTY_REFERRER = '"-"'
# One bucket per /16 block: a range spans at most (its /16 blocks), so the
# bucketed range table has at most (ranges + 65,536) rows however wide they are.
BUCKET_SHIFT = 16


def access_fields(log: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields``: the line split on single spaces, trailing empty fields dropped."""
    return log.withColumn("fields", split_fields_trailing_dropped(F.col(line), " "))


def referrers(log: DataFrame) -> DataFrame:
    """Field 10 (quotes kept) of lines with more than 10 fields, the empty referrer excluded."""
    f = access_fields(log)
    return (f.where((F.size("fields") > 10) & (F.col("fields")[10] != EMPTY_REFERRER))
            .select(F.col("fields")[10].alias("referrer")))


def referrer_segments(refs: DataFrame) -> DataFrame:
    """Referrer split on '/', trailing empty parts dropped; host = segment 2 or NULL."""
    seg = split_fields_trailing_dropped(F.col("referrer"), "/")
    return refs.select("referrer", seg.alias("segments")).withColumn("host", F.get("segments", 2))


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent values with hits and rank (ties by value code points).

    Counting is a partial-then-final aggregate; the top k is a per-task heap
    merged on the driver (TakeOrderedAndProject), so only k rows per task move.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("hits"))
    top = counts.orderBy(F.desc("hits"), F.asc(column)).limit(k)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("hits"), F.asc(column))).cast("int"))


def client_ips(log: DataFrame) -> DataFrame:
    """Field 0 of each line (exact text, no validation)."""
    return access_fields(log).select(F.get("fields", 0).alias("ip"))


def request_hours(log: DataFrame) -> DataFrame:
    """UTC hour of each parsable ``[dd/Mon/yyyy:HH:mm:ss +hhmm]`` request time."""
    f = access_fields(log)
    return (f.where(F.get("fields", 3).isNotNull() & F.get("fields", 4).isNotNull())
            .select(F.date_trunc("hour", _request_time()).alias("hour")).where(F.col("hour").isNotNull()))


def _request_time() -> F.Column:
    stamp = F.concat_ws(" ", F.get("fields", 3), F.get("fields", 4))
    return F.try_to_timestamp(F.regexp_extract(stamp, r"^\[(.+)\]$", 1), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def visits_by_source(log: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Visits, visitors, lines and one-line visits per site that sent the visitor ("-" if unknown).

    A visit goes on while no more than ``idle_seconds`` pass between a visitor's
    lines; its source is the referrer host of its first line. All lines within a
    slot of that length belong to one visit, so lines are reduced to a row per
    visitor and slot first, and one visitor with very many lines is no burden.
    Lines without a valid time are skipped.
    """
    host = F.replace(F.get(F.split(F.get("fields", 10), "/"), 2), F.lit('"'), F.lit(""))
    lines = access_fields(log).select(F.get("fields", 0).alias("visitor"), F.unix_seconds(_request_time()).alias("at"),
                                      F.coalesce(F.nullif(host, F.lit("")), F.lit("-")).alias("host")).where("at is not null")
    slots = lines.groupBy("visitor", F.floor(F.col("at") / idle_seconds).alias("slot")).agg(
        F.min(F.struct("at", (F.col("host") == "-").alias("unknown"), "host")).alias("first"),
        F.max("at").alias("last"), F.count("*").alias("lines"))
    in_order = Window.partitionBy("visitor").orderBy("slot")
    before = F.lag("last").over(in_order)
    opens = F.when(before.isNull() | (F.col("first.at") - before > idle_seconds), F.col("first"))
    visits = slots.withColumn("opens", opens).withColumn("visit", F.last("opens", True).over(in_order)) \
        .groupBy("visitor", "visit").agg(F.sum("lines").alias("lines"))
    return visits.groupBy(F.col("visit.host").alias("source"), "visitor").agg(
        F.count("*").alias("visits"), F.sum("lines").alias("lines"), F.count_if(F.col("lines") == 1).alias("single")) \
        .groupBy("source").agg(F.sum("visits").alias("visits"), F.count("*").alias("visitors"),
                               F.sum("lines").alias("page_views"), F.sum("single").alias("single_page"))


def request_ips(requests: DataFrame, line: str = "line") -> DataFrame:
    """(ip, ip_long) of each request line: field 1 of the '|'-split line."""
    ip = F.get(split_fields(F.col(line), "|"), 1)
    return requests.select(ip.alias("ip")).withColumn("ip_long", ipv4_to_long("ip"))


def range_buckets(ranges: DataFrame) -> DataFrame:
    """Each inclusive range once per /16 block it touches: (bucket, lo, hi, city, x, y)."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("lo", BUCKET_SHIFT), F.shiftright("hi", BUCKET_SHIFT))).alias("bucket"),
        "lo", "hi", "city", "x", "y")


def locate(ips: DataFrame, ranges: DataFrame) -> DataFrame:
    """Left range join: city, x, y of the range holding ``ip_long``; NULL when none.

    ``range_lo`` is the matched range's lower bound (NULL when unlocated).

    An equi-join on the /16 bucket plus a BETWEEN check replaces a nested-loop
    range join. The bucketed side has at most ranges + 65,536 rows. Spark
    broadcasts it if its measured size allows; otherwise both sides shuffle on
    the bucket and AQE splits hot buckets (one client may own a large share of
    the requests). Ranges must not overlap, so each request matches at most
    one range.
    """
    buckets = range_buckets(ranges)
    keyed = ips.withColumn("_bucket", F.shiftright("ip_long", BUCKET_SHIFT))
    cond = (keyed["_bucket"] == buckets["bucket"]) & keyed["ip_long"].between(buckets["lo"], buckets["hi"])
    return keyed.join(buckets, cond, "left").select(
        *ips.columns, "city", "x", "y", buckets["lo"].alias("range_lo"))


def range_problems(ranges: DataFrame) -> DataFrame:
    """Ranges that cannot serve a lookup: ``inverted`` (lo > hi) or
    ``overlap`` (sharing an address with a range that starts earlier).

    Two ranges that overlap share a /16 block, so each block is checked on its
    own: a running maximum of the upper bounds of the ranges before it (by lo)
    in the block. A block holds at most 65,536 ranges, so no window partition
    grows with the table.
    """
    inverted = ranges.where(F.col("lo") > F.col("hi")).select(F.lit("inverted").alias("problem"), "lo", "hi")
    ordered = Window.partitionBy("bucket").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    proper = ranges.where(F.col("lo") <= F.col("hi"))
    overlaps = (range_buckets(proper)
                .withColumn("_reach", F.max("hi").over(ordered))
                .where(F.col("lo") <= F.col("_reach"))
                .select(F.lit("overlap").alias("problem"), "lo", "hi").distinct())
    return inverted.unionByName(overlaps)
