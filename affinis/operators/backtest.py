"""Do a profile's scores rank the news a user clicks above the news they skip?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shown_items(events: DataFrame, since_ms: int, until_ms: int) -> DataFrame:
    """(user_id, item_id, hit) of the items each user viewed from ``since_ms`` up to before ``until_ms``.

    ``hit`` says whether the user clicked the item in that time. Only users with
    both hits and misses are kept: no ranking of the others can be right or wrong.
    """
    pairs = events.where((F.col("ts_ms") >= since_ms) & (F.col("ts_ms") < until_ms)).groupBy("user_id", "item_id").agg(
        F.max(F.col("kind") == "inview").alias("viewed"), F.max(F.col("kind") == "click").alias("hit")).where("viewed")
    both = pairs.groupBy("user_id").agg(F.max("hit").alias("some"), F.min("hit").alias("every")).where("some and not every")
    return pairs.join(both, "user_id", "left_semi").select("user_id", "item_id", "hit")


def ranking_quality(shown: DataFrame, features: DataFrame, scores: DataFrame, wanted: list[tuple[str, str]]) -> DataFrame:
    """Per (facet, metric) in ``wanted``: the users in ``shown`` and their mean AUC.

    An item scores the sum of the user's ``scores`` (user_id, facet, metric, feature, score)
    over its ``features`` (item_id, facet, feature), 0 without any. A user's AUC is the share of (hit, miss)
    pairs in which the hit scores higher, equal scores (at 6 decimals) counting half. It comes
    from running sums over the user's different scores, so no pair is ever built. AUC is NULL without users.
    """
    series = F.array(*[F.struct(F.lit(f).alias("facet"), F.lit(m).alias("metric")) for f, m in wanted])
    keys = ["facet", "metric"]
    own = scores.join(shown.select("user_id").distinct(), "user_id", "left_semi")
    found = shown.join(features, "item_id").join(own, ["user_id", "facet", "feature"]) \
        .select("user_id", "item_id", "hit", *keys, "score")
    nothing = shown.select("user_id", "item_id", "hit", F.inline(series), F.lit(0.0).alias("score"))
    items = found.union(nothing).groupBy("user_id", "item_id", "hit", *keys).agg(F.round(F.sum("score"), 6).alias("score"))
    levels = items.groupBy("user_id", *keys, "score").agg(
        F.count_if("hit").alias("hits"), F.count_if(~F.col("hit")).alias("misses"))
    up_to = Window.partitionBy("user_id", *keys).orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    won = F.col("hits") * (F.sum("misses").over(up_to) - F.col("misses") / 2)
    users = levels.withColumn("won", won).groupBy("user_id", *keys).agg(
        (F.sum("won") / (F.sum("hits").cast("double") * F.sum("misses"))).alias("auc"))
    every = shown.sparkSession.range(1).select(F.inline(series))
    return every.join(users, keys, "left").groupBy(*keys).agg(F.count("user_id").alias("users"), F.avg("auc").alias("auc"))
