"""Per-user, per-feature interest statistics and scores, with facet as a column.

Symbols, all within one facet (u user, f feature):

  C[u,f], V[u,f]  click and impression weight of u over items carrying f
  C[u]            sum over f of C[u,f] (an item with three tags counts three times)
  C[f], V[f]      sums over users
  T[f]            sum of C[u] over the users with C[u,f] > 0

Every facet of a profile runs through the same plan at once. The pipeline is
shaped for skew: a hot user or a hot feature never gathers into a window
partition. User totals and feature totals are partial-then-final aggregates
joined back; AQE broadcasts the totals when their measured size allows and
splits skewed partitions of the sort-merge joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinis.functions.scoring import whole_count, wilson_lower, wilson_whole

STAT_COLUMNS = ("user_id", "facet", "feature", "click_weight", "inview_weight",
                "user_clicks", "feature_clicks", "feature_inviews", "cohort_clicks",
                "cohort_rate", "view_rate")

# Interactions of one user that one task can take; a dozen or more features come with each.
BUSY_USER = 50_000


def interaction_features(interactions: DataFrame, features: DataFrame) -> DataFrame:
    """Every feature of the interacted item on each weighted interaction.

    Inner equi-join on item id: unknown items and items without features drop.
    Both sides are sorted and merged. The features come out of arrays, so their
    number is far above what the size of the items suggests to Spark, which
    would else send all of them through the driver to every executor.
    """
    return interactions.join(features.hint("merge"), "item_id").select(
        "user_id", "item_id", "kind", "facet", "feature", "weight")


def user_feature_weights(joined: DataFrame) -> DataFrame:
    """C[u,f] and V[u,f]: one conditional aggregate; NULL where a kind is absent.

    The rows are dealt out by user, as the user totals need them, so that both
    take one shuffle.
    """
    return _feature_sums(joined.repartition("user_id"))


def interest_weights(interactions: DataFrame, features: DataFrame, materialize=None,
                     busy: int = BUSY_USER) -> DataFrame:
    """C[u,f] and V[u,f] straight from interactions and distinct item features."""
    return weights_with_user_totals(interactions, features, materialize, busy).drop("user_clicks")


def weights_with_user_totals(interactions: DataFrame, features: DataFrame, materialize=None,
                             busy: int = BUSY_USER) -> DataFrame:
    """C[u,f], V[u,f] and C[u] (``user_clicks``).

    An interaction goes to its user with all features of the item, listed by
    facet, and is taken apart there: a shuffle of one row per interaction, not
    per feature. With ``materialize``, the lists are written first: Spark splits
    the events of a very popular item over several tasks only where both sides
    of the join come straight from a shuffle. Users with more than ``busy``
    interactions are then summed apart from the others: each task takes a share
    of such a user's items, and the shares' sums meet by feature, so that no task
    holds all features of the user. ``interactions`` are read several times, so
    they should be a written table too.
    """
    per_item = (features.repartition("item_id")
                .groupBy("item_id", "facet").agg(F.collect_list("feature").alias("features"))
                .groupBy("item_id").agg(F.collect_list(F.struct("facet", "features")).alias("facets")))
    heavy = None
    if materialize is not None:
        per_item = materialize(per_item)
        heavy = materialize(interactions.groupBy("user_id").agg(F.ceil(F.count("*") / busy).alias("shares"))
                            .where(F.col("shares") > 1))
        if heavy.isEmpty():
            heavy = None
    others = interactions.join(heavy, "user_id", "left_anti") if heavy is not None else interactions
    weights = with_user_totals(_feature_sums(_taken_apart(_with_facets(others, per_item).repartition("user_id"))))
    if heavy is None:
        return weights
    shared = interactions.join(heavy, "user_id").withColumn("share", F.pmod(F.xxhash64("item_id"), "shares"))
    sums = materialize(_feature_sums(_taken_apart(_with_facets(shared, per_item, "share").repartition("user_id", "share"))))
    return weights.unionByName(sums.join(user_click_totals(sums), ["user_id", "facet"], "left"))


def _with_facets(interactions: DataFrame, per_item: DataFrame, *more: str) -> DataFrame:
    return interactions.join(per_item.hint("merge"), "item_id").select("user_id", "kind", "weight", "facets", *more)


def _taken_apart(dealt: DataFrame) -> DataFrame:
    return (dealt.select("user_id", "kind", "weight", F.inline("facets"))
            .select("user_id", "kind", "weight", "facet", F.explode("features").alias("feature")))


def _feature_sums(joined: DataFrame) -> DataFrame:
    return joined.groupBy("user_id", "facet", "feature").agg(
        F.sum(F.when(F.col("kind") == "click", F.col("weight"))).alias("click_weight"),
        F.sum(F.when(F.col("kind") == "inview", F.col("weight"))).alias("inview_weight"))


def user_click_totals(weights: DataFrame) -> DataFrame:
    """C[u] per (user_id, facet), over clicked features only."""
    return (weights.where(F.col("click_weight") > 0)
            .groupBy("user_id", "facet").agg(F.sum("click_weight").alias("user_clicks")))


def feature_totals(weights_with_user: DataFrame) -> DataFrame:
    """C[f], V[f] and T[f] per (facet, feature) in one aggregate, with the
    feature-level Wilson bounds W(T[f], C[f]) (``cohort_rate``) and
    W(V[f], C[f]) (``view_rate``, missing clicks as 0), computed once per
    feature instead of once per user."""
    totals = weights_with_user.groupBy("facet", "feature").agg(
        F.sum("click_weight").alias("feature_clicks"),
        F.sum("inview_weight").alias("feature_inviews"),
        F.sum(F.when(F.col("click_weight") > 0, F.col("user_clicks"))).alias("cohort_clicks"))
    return totals.withColumn("cohort_rate", wilson_lower("cohort_clicks", "feature_clicks")) \
        .withColumn("view_rate", wilson_lower("feature_inviews", F.coalesce(F.col("feature_clicks"), F.lit(0.0))))


def with_user_totals(weights: DataFrame) -> DataFrame:
    """Attach C[u] to every (user, facet, feature) row.

    A window sum per (user, facet) over the aggregated weights: one window
    partition holds one user's distinct features of one facet, which the item
    catalogue bounds however many events the user has. A join back of
    separately aggregated totals would make Spark recompute the weights (column
    pruning gives the two branches different plans, so no exchange is reused).
    """
    per_user = Window.partitionBy("user_id", "facet")
    return weights.withColumn(
        "user_clicks", F.sum(F.when(F.col("click_weight") > 0, F.col("click_weight"))).over(per_user))


def interest_stats(interactions: DataFrame, features: DataFrame, materialize=None) -> DataFrame:
    """All statistics lined up on each (user, facet, feature) with any weight.

    Shuffles: the weight aggregate, the per-user window, the partial-then-final
    feature aggregate, and the join back on (facet, feature), which AQE turns
    into a broadcast when the feature totals are small and splits on hot
    features otherwise. The per-user weights feed both the feature aggregate
    and the join; ``materialize`` (e.g. writing them as a table and reading it
    back) makes both read one computed copy instead of recomputing the join
    and aggregates for each branch.
    """
    weights = weights_with_user_totals(interactions, features, materialize)
    totals = feature_totals(weights)
    if materialize is not None:
        weights = materialize(weights)
        totals = feature_totals(weights)  # one row per feature; Spark picks the join by its size
        totals = materialize(totals)
    return weights.join(totals, ["facet", "feature"]).select(*STAT_COLUMNS)


def whole_counts(stats: DataFrame) -> DataFrame:
    """Add the rounded-up whole counts the per-row Wilson bounds take, once per row."""
    return (stats.withColumn("_k_click", whole_count("click_weight").cast("double"))
            .withColumn("_n_user", whole_count("user_clicks").cast("double"))
            .withColumn("_n_view", whole_count("inview_weight").cast("double")))


def cs_score() -> F.Column:
    """CS = W(C[u], C[u,f]) / W(T[f], C[f]): lift of u's click share over the cohort's."""
    return F.try_divide(wilson_whole("_n_user", "_k_click"), F.col("cohort_rate"))


def ck_score() -> F.Column:
    """CK = W(V[u,f], C[u,f]) / W(V[f], C[f]): lift of u's click-through over the global rate."""
    return F.try_divide(wilson_whole("_n_view", "_k_click"), F.col("view_rate"))


def ck_smooth_score() -> F.Column:
    """((C[u,f] + 0.1) / V[u,f]) / W(V[f], C[f]); missing clicks count 0; 0 when W is 0."""
    clicks = F.coalesce(F.col("click_weight"), F.lit(0.0))
    divisor = F.col("view_rate")
    raw = F.try_divide(F.try_divide(clicks + 0.1, F.col("inview_weight")), divisor)
    return F.when(divisor == 0, F.lit(0.0)).otherwise(F.coalesce(raw, F.lit(0.0)))


def cs_smooth_score() -> F.Column:
    """((C[u,f] + 3) / (C[u] + 3 T[f] / C[f])) / (C[f] / T[f])."""
    c_uf, c_u = F.col("click_weight"), F.col("user_clicks")
    c_f, t_f = F.col("feature_clicks"), F.col("cohort_clicks")
    return F.try_divide(F.try_divide(c_uf + 3.0, c_u + 3.0 * F.try_divide(t_f, c_f)),
                        F.try_divide(c_f, t_f))


def ck_prior_score(prior: str = "prior_avg") -> F.Column:
    """W(V[u,f], C[u,f] + avg[f]) / W(V[f], C[f]); missing clicks and priors count 0."""
    clicks = F.coalesce(F.col("click_weight"), F.lit(0.0)) + F.coalesce(F.col(prior), F.lit(0.0))
    divisor = F.col("view_rate")
    raw = F.try_divide(wilson_lower("inview_weight", clicks), divisor)
    return F.when(divisor == 0, F.lit(0.0)).otherwise(F.coalesce(raw, F.lit(0.0)))


def clicked() -> F.Column:
    return F.col("click_weight") > 0


def viewed() -> F.Column:
    return F.col("inview_weight") > 0


# metric name -> (row condition, score expression builder)
METRICS = {
    "cs": (clicked, cs_score),
    "ck": (lambda: clicked() & viewed(), ck_score),
    "ck_smooth": (viewed, ck_smooth_score),
    "cs_smooth": (clicked, cs_smooth_score),
}


def score(stats: DataFrame, metric: str) -> DataFrame:
    """(user_id, facet, feature, score) for the rows a metric is defined on."""
    cond, expr = METRICS[metric]
    return whole_counts(stats.where(cond())).select("user_id", "facet", "feature", expr().alias("score"))


def scores_long(stats: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Several metrics as one long table (user_id, facet, metric, feature, score).

    ``metrics`` maps the output metric label to a metric of ``METRICS``, e.g.
    {"cs": "cs", "ck": "ck_smooth"} for the smoothed news profile. One pass:
    each stats row emits one entry per metric it qualifies for.
    """
    entries = []
    for label, name in metrics.items():
        cond, expr = METRICS[name]
        entries.append(F.when(cond(), F.struct(F.lit(label).alias("metric"), expr().alias("score"))))
    return (whole_counts(stats).select("user_id", "facet", "feature",
                                       F.explode(F.array_compact(F.array(*entries))).alias("m"))
            .select("user_id", "facet", F.col("m.metric").alias("metric"), "feature",
                    F.col("m.score").alias("score")))
