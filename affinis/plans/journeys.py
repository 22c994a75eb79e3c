"""Named queries on users' visits, clicks and returns, and on what their interests are good for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.scoring import DAY_MS
from affinis.operators import audience as au
from affinis.operators import backtest as bt
from affinis.operators import facets as fc
from affinis.operators import interactions as ia
from affinis.operators import journeys as jo
from affinis.operators import scoring as sc
from affinis.operators import titles as tt
from affinis.plans.profiling import AS_OF_MS, written
from affinis.sources.feed import feed_events as valid_feed_events
from affinis.sources.items import item_titles, items_with_id, parse_items
from affinis.sources.tables import read_table

TAG = fc.Facet("tag", "array", "tag")
CATEGORY = fc.Facet("category", "array", "category")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return valid_feed_events(read_table(spark, root, "feed_events"))


def _features(spark: SparkSession, root: str, facet: fc.Facet) -> DataFrame:
    """Distinct (item_id, <facet name>) of the catalogue."""
    items = items_with_id(parse_items(read_table(spark, root, "content_items")))
    return fc.item_features(items, (facet,)).select("item_id", F.col("feature").alias(facet.name))


def feed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits: clicks and impressions with no idle time of over thirty minutes."""
    return jo.sessions(_events(spark, root), written(spark, "session_parts"))


def click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the impression that led to it and the time between them."""
    return jo.attributed_clicks(_events(spark, root), written(spark, "attribution_events"))


def exposure_click_rate(spark: SparkSession, root: str) -> DataFrame:
    """How the click rate changes each time the same news is shown to the same user again."""
    return jo.exposure_click_rates(_events(spark, root), written(spark, "exposure_events"))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each day's new users come back on every later day."""
    return jo.retention(_events(spark, root))


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """For every tag the ten tags most often clicked by the same users."""
    pairs = _events(spark, root).where("kind = 'click'").select("user_id", "item_id").distinct()
    user_tags = pairs.join(_features(spark, root, TAG), "item_id").select("user_id", "tag").distinct()
    return au.related_tags(written(spark, "user_tags")(user_tags)).select(
        "tag", "related_tag", "users", "similarity", "rank")


def title_tags(spark: SparkSession, root: str) -> DataFrame:
    """Known tags in the titles of items that have none, so that clicks on them can count in the profiles."""
    return tt.title_tags(written(spark, "item_titles")(item_titles(read_table(spark, root, "content_items"))))


def personal_front_page(spark: SparkSession, root: str, candidates: int = 200) -> DataFrame:
    """For every user, the 20 best of the last day's most clicked news, by their tag scores."""
    clicks = written(spark, "clicks")(_events(spark, root).where("kind = 'click'").groupBy("user_id", "item_id", "kind", "ts_ms")
                                      .agg(F.count("*").alias("copies")))
    tags = written(spark, "item_tags")(_features(spark, root, TAG))
    chosen = written(spark, "page_candidates")(tags.join(
        au.most_clicked_items(clicks, tags, AS_OF_MS - DAY_MS, AS_OF_MS, candidates), "item_id"))
    stats = sc.interest_stats(written(spark, "interactions")(ia.dedup_interactions(clicks, AS_OF_MS)),
                              tags.select("item_id", F.lit("tag").alias("facet"), F.col("tag").alias("feature")),
                              written(spark, "tag_weights"))
    scores = sc.score(stats, "cs").select("user_id", F.col("feature").alias("tag"), "score")
    return au.front_pages(scores, chosen, clicks.select("user_id", "item_id").distinct())


def starter_page(spark: SparkSession, root: str) -> DataFrame:
    """Each day's twenty items that together reach the most readers, for devices without a profile."""
    known = items_with_id(parse_items(read_table(spark, root, "content_items"))).select(F.col("id").alias("item_id"))
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(DAY_MS)).cast("int"))
    clicks = _events(spark, root).where("kind = 'click'").select(day.alias("day"), "item_id", "user_id").distinct()
    return au.starter_pages(clicks.join(known, "item_id", "left_semi").select("day", "item_id", "user_id"),
                            written(spark, "starter_page"))


def profile_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well each profile score of the day before ranks the last day's clicked news above the skipped news."""
    events = written(spark, "backtest_events")(_events(spark, root).select("user_id", "item_id", "kind", "ts_ms").distinct())
    items = items_with_id(parse_items(read_table(spark, root, "content_items")))
    features = written(spark, "backtest_features")(fc.item_features(items, fc.NEWS_FACETS))
    split = AS_OF_MS - DAY_MS
    interactions = written(spark, "interactions")(ia.dedup_interactions(events.where(F.col("ts_ms") < split), split))
    stats = sc.interest_stats(interactions, features, written(spark, "backtest_weights"))
    metrics = ("cs", "ck", "ck_smooth")
    shown = written(spark, "backtest_shown")(bt.shown_items(events, split, AS_OF_MS))
    return bt.ranking_quality(shown, features, sc.scores_long(stats, {m: m for m in metrics}),
                              [(f.name, m) for f in fc.NEWS_FACETS for m in metrics])


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    """All clicking users in eight segments of similar category interests."""
    pairs = _events(spark, root).where("kind = 'click'").select("user_id", "item_id").distinct()
    shares = written(spark, "interest_shares")(au.interest_shares(pairs, _features(spark, root, CATEGORY)))
    return au.segments(shares, written(spark, "interest_vectors"))
