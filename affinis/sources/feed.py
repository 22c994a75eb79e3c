"""Click and impression log lines (JSON objects) to typed interactions.

Only ``deviceId``, ``newsid`` and ``ts`` are read, with an explicit schema:
inferring one would clash on ``deviceId`` versus ``deviceid``, which are
different fields. Extra keys are skipped by the parser without being built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinis.functions.scoring import DAY_MS
from affinis.functions.jsonline import one_object, string_of
from affinis.functions.text import strip_trailing_ws

FIELDS = "deviceId: variant, newsid: variant, ts: string"

EVENT_KINDS = ("click", "inview")


def _staged(feed: DataFrame, line: str) -> tuple[DataFrame, list[str]]:
    keep = [c for c in feed.columns if c != line]
    return feed.select(*keep, F.col(line), one_object(strip_trailing_ws(F.col(line)), FIELDS).alias("_j")), keep


def parse_feed(feed: DataFrame, line: str = "line") -> DataFrame:
    """Tolerant parse: one row per input row.

    Adds ``device_id`` and ``news_id`` (NULL unless they are JSON strings),
    ``ts`` (text; a bare JSON number in decimal) and ``corrupt`` (the original
    line when it is not one JSON object, else NULL). The parsed struct comes out
    of a generator, so later filters and projections read its fields instead of
    re-running the parser per reference.
    """
    staged, keep = _staged(feed, line)
    record = F.struct(string_of(F.col("_j.deviceId")).alias("device_id"), string_of(F.col("_j.newsid")).alias("news_id"),
                      F.col("_j.ts").alias("ts"), F.when(F.col("_j").isNull(), F.col(line)).alias("corrupt"))
    return staged.select(*keep, F.col(line), F.inline(F.array(record))) \
        .select(*keep, "device_id", "news_id", "ts", "corrupt", line)


def parse_feed_strict(feed: DataFrame, line: str = "line") -> DataFrame:
    """Strict parse: the first line that is not one JSON object fails the job.

    The check is a filter, so it runs on every row even when no parsed column
    is selected (a count still fails on a malformed line).
    """
    staged, keep = _staged(feed, line)
    check = F.assert_true(F.col("_j").isNotNull(), F.concat(F.lit("malformed feed line: "), F.col(line)))
    record = F.struct(string_of(F.col("_j.deviceId")).alias("device_id"), string_of(F.col("_j.newsid")).alias("news_id"),
                      F.col("_j.ts").alias("ts"), check.alias("_ok"))
    return (staged.select(*keep, F.inline(F.array(record)))
            .where(F.col("_ok").isNull()).drop("_ok"))


def valid_events(parsed: DataFrame) -> DataFrame:
    """Typed interactions from a tolerant parse: (user_id, item_id, kind, ts_ms, log_day).

    Keeps rows whose user and item are non-empty strings and whose ts is all
    decimal digits; repeats stay repeated.
    """
    ts_ms = F.when(F.col("ts").rlike("^[0-9]+$"), F.col("ts").try_cast("long"))
    return (parsed
            .where(F.col("corrupt").isNull()
                   & (F.col("device_id") != "") & (F.col("news_id") != ""))
            .select(F.col("device_id").alias("user_id"),
                    F.col("news_id").alias("item_id"),
                    F.col("kind"),
                    ts_ms.alias("ts_ms"),
                    F.col("log_day"))
            .where(F.col("ts_ms").isNotNull()))


def quality_report(feed: DataFrame, line: str = "line") -> DataFrame:
    """Per day folder and kind: how many lines there are, and how many have which fault.

    Copies of a line share their faults, so lines are first reduced to one row
    per different line (by its SHA-256) with its number of copies.
    """
    keys = ["log_day", "kind"]
    parsed = parse_feed(feed, line)
    good, ts = F.col("corrupt").isNull(), F.col("ts").rlike(r"\A[0-9]+\z")
    has = lambda c: F.coalesce(F.col(c) != "", F.lit(False))
    day = F.unix_date(F.try_to_timestamp(F.when(F.col("log_day").rlike(r"\A[0-9]{8}\z"), F.col("log_day")), F.lit("yyyyMMdd"))
                      .cast("date"))
    valid = good & has("device_id") & has("news_id") & F.coalesce(ts, F.lit(False))
    late = F.coalesce(F.floor(F.col("ts").try_cast("long") / F.lit(DAY_MS)) < day, F.lit(False))
    faults = {"malformed": ~good, "no_user": good & ~has("device_id"), "no_item": good & ~has("news_id"),
              "bad_time": good & ~F.coalesce(ts, F.lit(False)), "valid": valid, "late": valid & late}
    lines = parsed.select(*keys, F.sha2(F.col(line), 256).alias("digest"), *[c.alias(name) for name, c in faults.items()]) \
        .groupBy(*keys, "digest").agg(F.count("*").alias("copies"), *[F.first(name).alias(name) for name in faults])
    return lines.groupBy(*keys).agg(
        F.sum("copies").alias("lines"), *[F.sum(F.when(F.col(name), F.col("copies")).otherwise(0)).alias(name) for name in faults],
        (F.sum("copies") - F.count("*")).alias("repeated"))


def feed_events(feed: DataFrame, line: str = "line") -> DataFrame:
    """Raw feed rows to valid typed interactions (user_id, item_id, kind, ts_ms, log_day)."""
    return valid_events(parse_feed(feed, line))


def select_days(feed: DataFrame, days: str | list[str]) -> DataFrame:
    """Rows of the day folders named in a comma-separated list (or a list).

    Empty entries are ignored and a day listed twice is read once. At file
    level the same list becomes the folder paths of ``affinis.sources.text``.
    """
    wanted = parse_day_list(days)
    return feed.where(F.col("log_day").isin(wanted))


def parse_day_list(days: str | list[str]) -> list[str]:
    items = days.split(",") if isinstance(days, str) else list(days)
    seen: list[str] = []
    for d in (i.strip() for i in items):
        if d and d not in seen:
            seen.append(d)
    return seen
