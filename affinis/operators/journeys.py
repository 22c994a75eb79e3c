"""What users do over time: visits, the impressions behind clicks, and returning users.

Events are typed interactions (user_id, item_id, kind, ts_ms). One user or item
may own a large share of them, so no step sorts all events of a user: time is
cut into slots, events are reduced within (user, slot), and only the summaries
of the slots, whose number the calendar bounds, are put in order per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.functions.scoring import DAY_MS

IDLE_MS = 30 * 60 * 1000
HOUR_MS = 60 * 60 * 1000


def distinct_events(events: DataFrame) -> DataFrame:
    """Events that differ in user, item, kind or instant; copies count once."""
    return events.select("user_id", "item_id", "kind", "ts_ms").distinct()


def _slot(length_ms: int) -> F.Column:
    return F.floor(F.col("ts_ms") / F.lit(length_ms)).cast("long")


def sessions(events: DataFrame, materialize, idle_ms: int = IDLE_MS) -> DataFrame:
    """One row per visit: a user's events with no more than ``idle_ms`` between neighbours.

    All events of a user in a slot of ``idle_ms`` belong to one visit. So visits
    are found from each slot's first and last event alone: a slot starts a visit
    if the user's last event before it is too long ago. ``materialize`` writes
    the per-slot item rows, which are read twice.
    """
    parts = materialize(
        distinct_events(events).withColumn("slot", _slot(idle_ms)).groupBy("user_id", "slot", "item_id").agg(
            F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"),
            F.count(F.when(F.col("kind") == "inview", 1)).alias("views"),
            F.count(F.when(F.col("kind") == "click", 1)).alias("clicks")))
    slots = parts.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("last").over(in_order)
    opened = F.when(before.isNull() | (F.col("first") - before > idle_ms), F.col("first"))
    slots = slots.withColumn("opened", opened).select("user_id", "slot", F.last("opened", True).over(in_order).alias("started"))
    items = parts.join(slots, ["user_id", "slot"]).groupBy("user_id", "started", "item_id").agg(
        F.max("last").alias("last"), F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
    return items.groupBy("user_id", "started").agg(
        F.max("last").alias("ended"), F.sum("views").alias("views"), F.sum("clicks").alias("clicks"),
        F.count("*").alias("items")).select(
        "user_id", F.timestamp_millis("started").alias("started_at"), F.timestamp_millis("ended").alias("ended_at"),
        "views", "clicks", "items")


def attributed_clicks(events: DataFrame, materialize) -> DataFrame:
    """Every click with the latest impression of the same user and item at or before it.

    An as-of join in time order. Within an hour, one pass over clicks and
    impressions carries the latest impression forward; hours without an earlier
    one take it from the last hour that had any. Clicks without an impression
    keep NULL. ``materialize`` writes the distinct events, which are read twice.
    """
    keys = ["user_id", "item_id"]
    seen = materialize(distinct_events(events).withColumn("hour", _slot(HOUR_MS)))
    viewed = F.when(F.col("kind") == "inview", F.col("ts_ms"))
    hours = seen.groupBy(*keys, "hour").agg(F.max(viewed).alias("view"), F.count_if(F.col("kind") == "click").alias("clicks"))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("earlier", F.max("view").over(earlier)).where("clicks > 0 and earlier is not null")
    # a range up to the current row holds everything at the same instant, in whatever order it is stored
    so_far = Window.partitionBy(*keys, "hour").orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, 0)
    clicks = seen.withColumn("view", F.max(viewed).over(so_far)).where("kind = 'click'")
    return clicks.join(hours.select(*keys, "hour", "earlier"), [*keys, "hour"], "left").select(
        *keys, "ts_ms", F.coalesce("view", "earlier").alias("view")).select(
        *keys, F.timestamp_millis("ts_ms").alias("clicked_at"), F.timestamp_millis("view").alias("viewed_at"),
        (F.col("ts_ms") - F.col("view")).alias("delay_ms"))


def exposure_click_rates(events: DataFrame, materialize) -> DataFrame:
    """How often an item is clicked after a user's first, second and every later impression of it.

    A click belongs to the latest impression of the same user and item at or
    before it; clicks without one are left out. Impressions are numbered within
    an hour and the hours before it are added as counts, so that no window holds
    all events of a pair. ``materialize`` writes the distinct events, which are read twice.
    """
    keys = ["user_id", "item_id"]
    seen = materialize(distinct_events(events).withColumn("hour", _slot(HOUR_MS)))
    shown = F.count_if(F.col("kind") == "inview")
    earlier = F.sum("views").over(Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = seen.groupBy(*keys, "hour").agg(shown.alias("views")).withColumn("earlier", F.coalesce(earlier, F.lit(0)))
    so_far = Window.partitionBy(*keys, "hour").orderBy("ts_ms").rangeBetween(Window.unboundedPreceding, 0)
    numbered = seen.withColumn("so_far", shown.over(so_far)).join(hours, [*keys, "hour"]) \
        .groupBy(*keys, (F.col("earlier") + F.col("so_far")).alias("exposure")).agg(F.max(F.col("kind") == "click").alias("clicked"))
    return numbered.where("exposure > 0").groupBy("exposure").agg(
        F.count("*").alias("shown"), F.count_if("clicked").alias("clicked")) \
        .withColumn("click_rate", F.col("clicked") / F.col("shown"))


def retention(events: DataFrame) -> DataFrame:
    """For the users first seen on a day, the share of them active on each day since.

    Only distinct (user, day) pairs are shuffled, and a user has at most one row per day.
    """
    days = events.select("user_id", F.floor(F.col("ts_ms") / F.lit(DAY_MS)).cast("int").alias("day")).distinct()
    first = days.withColumn("cohort", F.min("day").over(Window.partitionBy("user_id")))
    counts = first.groupBy("cohort", (F.col("day") - F.col("cohort")).alias("days_since")).agg(F.count("*").alias("users"))
    size = F.first("users").over(Window.partitionBy("cohort").orderBy("days_since"))
    return counts.select(F.date_from_unix_date("cohort").alias("cohort_day"), "days_since", "users",
                         (F.col("users") / size).alias("retention"))
