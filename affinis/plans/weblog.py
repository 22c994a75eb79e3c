"""Web-log and IP geolocation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.operators import weblog as wl
from affinis.session import work_dir
from affinis.sources.delimited import ip_ranges
from affinis.sources.sinks import stage, write_text
from affinis.sources.tables import read_table


def _access(spark, root):
    return read_table(spark, root, "access_log")


def page_views(spark: SparkSession, root: str) -> DataFrame:
    """Number of access-log lines, whatever their shape."""
    return _access(spark, root).agg(F.count("*").alias("page_views"))


def unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct count of field 0 (the client address)."""
    return wl.client_ips(_access(spark, root)).agg(F.count_distinct("ip").alias("unique_visitors"))


def approx_unique_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct client addresses."""
    return wl.client_ips(_access(spark, root)).agg(
        F.approx_count_distinct("ip", rsd).cast("long").alias("approx_visitors"))


def top_referrers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-empty referrers."""
    return wl.top_values(wl.referrers(_access(spark, root)), "referrer", k).select("referrer", "hits", "rank")


def referrer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each non-empty referrer split on slashes, with its host segment."""
    return wl.referrer_segments(wl.referrers(_access(spark, root)))


def top_referrer_hosts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` referrer hosts with the most lines."""
    hosts = wl.referrer_segments(wl.referrers(_access(spark, root))).where(F.col("host").isNotNull())
    return wl.top_values(hosts, "host", k).select("host", "hits", "rank")


def hourly_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Lines per UTC hour of their request time."""
    return wl.request_hours(_access(spark, root)).groupBy("hour").agg(F.count("*").alias("page_views"))


def referrer_visits(spark: SparkSession, root: str) -> DataFrame:
    """Whole visits credited to the site that sent the visitor, and how many end after one page."""
    return wl.visits_by_source(_access(spark, root))


def ip_to_long(spark: SparkSession, root: str) -> DataFrame:
    """Each request's client IP and its integer form."""
    return wl.request_ips(read_table(spark, root, "request_log"))


def ip_ranges_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Location ranges typed by position."""
    return ip_ranges(read_table(spark, root, "ip_ranges"))


def _located(spark, root):
    ranges = ip_ranges(read_table(spark, root, "ip_ranges"))
    return wl.locate(wl.request_ips(read_table(spark, root, "request_log")), ranges)


def ip_range_join(spark: SparkSession, root: str) -> DataFrame:
    """Each request with the city and coordinates of the range holding its IP."""
    return _located(spark, root).select("ip", "ip_long", "city", "x", "y")


def geo_counts(spark: SparkSession, root: str) -> DataFrame:
    """The IP geolocation job: requests per located city and coordinates.

    Also writes a one-line report of requests that found no range and of
    invalid addresses.
    """
    ranges = ip_ranges(read_table(spark, root, "ip_ranges"))
    ips = wl.request_ips(read_table(spark, root, "request_log"))
    return geolocate_counts(wl.locate(ips, ranges), work_dir(spark, "geo"))


def geolocate_counts(located: DataFrame, folder: str) -> DataFrame:
    """Requests per located (city, x, y); how many found no range goes to ``folder/report``.

    The join runs once: its counts, with those of unlocated requests, are
    written to ``folder/counts``, and both results are read from there.
    """
    counts = stage(located.groupBy("city", "x", "y", F.col("range_lo").isNotNull().alias("located"),
                                   F.col("ip_long").isNull().alias("invalid")).agg(F.count("*").alias("requests")),
                   f"{folder}/counts")
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("requests"))), F.lit(0))
    summary = counts.agg(total(~F.col("located")).alias("unlocated"), total(F.col("invalid")).alias("invalid_ip"),
                         total(F.lit(True)).alias("requests"))
    write_text(summary.select(F.to_json(F.struct("*")).alias("value")), f"{folder}/report")
    return counts.where("located").select("city", "x", "y", "requests")


def geo_miss_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests that found no location, by reason: ``invalid`` address, ``gap``
    between ranges, ``above`` every range, ``below`` every range."""
    ranges = ip_ranges(read_table(spark, root, "ip_ranges"))
    located = wl.locate(wl.request_ips(read_table(spark, root, "request_log")), ranges)
    first_lo = ranges.agg(F.min("lo")).scalar()
    last_hi = ranges.agg(F.max("hi")).scalar()
    reason = (F.when(F.col("ip_long").isNull(), "invalid")
              .when(F.col("ip_long") > last_hi, "above")
              .when(F.col("ip_long") < first_lo, "below")
              .otherwise("gap"))
    return (located.where(F.col("range_lo").isNull()).select(reason.alias("reason"))
            .groupBy("reason").agg(F.count("*").alias("requests")))


def ip_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Location ranges that would break the lookup: inverted or overlapping."""
    return wl.range_problems(ip_ranges(read_table(spark, root, "ip_ranges")))
