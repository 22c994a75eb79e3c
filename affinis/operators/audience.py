"""Uses of interest data: related tags, pages of news for known and new users, and audience segments."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tags of one user that are paired in one row; users with more have several blocks.
BLOCK_TAGS = 256


def related_tags(user_tags: DataFrame, most: int = 10, block_tags: int = BLOCK_TAGS) -> DataFrame:
    """For every tag, the ``most`` tags clicked by the most similar set of users (cosine).

    ``user_tags`` holds distinct (user_id, tag). Multiplying this sparse matrix
    by itself pairs the tags of each user. A user's tags are dealt to blocks of
    about ``block_tags``, and blocks are paired, so a user with very many tags
    becomes many rows of bounded size. Pairs are counted before they are shuffled.
    """
    sizes = user_tags.groupBy("user_id").agg(F.ceil(F.count("*") / block_tags).cast("int").alias("blocks"))
    blocks = user_tags.join(sizes, "user_id") \
        .groupBy("user_id", F.pmod(F.xxhash64("tag"), "blocks").alias("block")) \
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    other = blocks.select("user_id", F.col("block").alias("other"), F.col("tags").alias("others"))
    met = blocks.join(other, "user_id").where("block <= other")
    pairs = met.select("block", "other", "others", F.explode("tags").alias("x")) \
        .select("block", "other", "x", F.explode("others").alias("y")).where("block < other or x < y") \
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("users"))
    totals = user_tags.groupBy("tag").agg(F.count("*").alias("n"))
    pairs = pairs.join(totals.select(F.col("tag").alias("a"), F.col("n").alias("n_a")), "a") \
        .join(totals.select(F.col("tag").alias("b"), F.col("n").alias("n_b")), "b") \
        .withColumn("similarity", F.col("users") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b")))
    both = F.explode(F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related_tag")),
                             F.struct(F.col("b").alias("tag"), F.col("a").alias("related_tag"))))
    best = Window.partitionBy("tag").orderBy(F.round("similarity", 9).desc(), "related_tag")
    return pairs.select(both.alias("p"), "users", "similarity").select("p.*", "users", "similarity") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def most_clicked_items(clicks: DataFrame, item_tags: DataFrame, since_ms: int, until_ms: int, most: int) -> DataFrame:
    """The ``most`` tagged items (item_id) that the most users clicked from ``since_ms`` up to before ``until_ms``."""
    users = clicks.where((F.col("ts_ms") >= since_ms) & (F.col("ts_ms") < until_ms)).select("item_id", "user_id").distinct()
    return users.groupBy("item_id").agg(F.count("*").alias("users")) \
        .join(item_tags.select("item_id").distinct(), "item_id", "left_semi") \
        .orderBy(F.desc("users"), "item_id").limit(most).select("item_id")


def front_pages(scores: DataFrame, candidates: DataFrame, clicked: DataFrame, most: int = 20) -> DataFrame:
    """Each user's ``most`` best candidates, by the summed scores of their tags; items once clicked are left out.

    ``scores`` has (user_id, tag, score), ``candidates`` (item_id, tag) for a
    bounded number of items, ``clicked`` distinct (user_id, item_id).
    """
    page = F.broadcast(candidates)  # as few items as a page is chosen from
    own = clicked.join(F.broadcast(candidates.select("item_id").distinct()), "item_id", "left_semi")
    scored = scores.join(page, "tag").groupBy("user_id", "item_id").agg(F.sum("score").alias("score")) \
        .where("score > 0").join(own, ["user_id", "item_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), "item_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most) \
        .select("user_id", "item_id", "score", "rank")


def interest_shares(user_items: DataFrame, item_categories: DataFrame) -> DataFrame:
    """Each user's clicks per category as shares of their sum: user_id and ``shares``, an array in category order.

    ``user_items`` and ``item_categories`` hold distinct pairs. A catalogue has few
    categories, and k-means holds a number for each in the driver anyway.
    """
    counts = user_items.join(item_categories, "item_id").groupBy("user_id", "category").agg(F.count("*").alias("n"))
    every = sorted(row[0] for row in item_categories.select("category").distinct().collect())
    maps = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("own"),
                                         F.sum("n").alias("total"))
    share = F.transform(F.lit(every), lambda c: F.coalesce(F.try_element_at("own", c), F.lit(0)) / F.col("total"))
    return maps.select("user_id", share.alias("shares"))


def segments(shares: DataFrame, materialize, k: int = 8, seeds: int = 20) -> DataFrame:
    """Users in ``k`` segments (0 to k - 1) of similar ``shares``, by k-means; none is empty.

    Equal vectors are clustered once, weighted by their users. With no more than
    ``k`` different vectors, each is a segment of its own.
    """
    points = materialize(shares.groupBy("shares").agg(F.count("*").cast("double").alias("users")))
    few = points.select("shares").limit(k + 1).collect()
    if len(few) <= k:
        place = F.row_number().over(Window.orderBy("shares")) - 1  # at most k rows
        found = points.withColumn("segment", place)
    else:
        points = points.withColumn("vector", array_to_vector("shares"))
        for seed in range(seeds):
            model = KMeans(k=k, featuresCol="vector", weightCol="users", predictionCol="segment", seed=seed,
                           maxIter=300, tol=1e-9).fit(points)
            if len(model.clusterCenters()) == k and all(model.summary.clusterSizes):
                break
        else:
            raise RuntimeError(f"no division into {k} segments found from {seeds} starts")
        found = model.transform(points)
    return shares.join(found.select("shares", "segment"), "shares").select("user_id", F.col("segment").cast("int"))


def starter_pages(clicks: DataFrame, materialize, most: int = 20) -> DataFrame:
    """For each day, up to ``most`` items that together reach the most users, chosen one after another.

    ``clicks`` has distinct (day, item_id, user_id). Every step takes each day's item with the most
    users not reached yet (ties: the smaller id) and then drops all clicks of the users it reaches, so later
    steps read less and less. ``materialize`` writes what a step leaves: a lost executor costs one step.
    """
    left, chosen = materialize(clicks), []
    for rank in range(1, most + 1):
        counts = left.groupBy("day", "item_id").agg(F.count("*").alias("users"))
        best = materialize(counts.groupBy("day").agg(F.min(F.struct((-F.col("users")).alias("less"), "item_id")).alias("b"))
                           .select("day", F.lit(rank).alias("rank"), "b.item_id", (-F.col("b.less")).alias("new_users")))
        if rank > 1 and best.isEmpty():
            break
        chosen.append(best)
        if rank < most:
            reached = left.join(F.broadcast(best.select("day", "item_id")), ["day", "item_id"], "left_semi")  # a row a day
            left = materialize(left.join(reached.select("day", "user_id"), ["day", "user_id"], "left_anti"))
    so_far = Window.partitionBy("day").orderBy("rank")  # at most ``most`` rows a day
    return reduce(DataFrame.union, chosen).withColumn("reached", F.sum("new_users").over(so_far))
