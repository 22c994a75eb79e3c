"""Physical-plan properties: no Python evaluation, no cartesian or nested-loop
joins, filters and column pruning reach the Parquet scan."""

import pytest
from pyspark.sql import functions as F
from affinis.operators import scoring as sc
from affinis.plans import profiling, weblog
from affinis.session import apply_defaults, work_dir
from affinis.sources.sinks import stage

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, r: profiling._stats(s, r),
    lambda s, r: sc.scores_long(profiling._stats(s, r), profiling.NEWS.metrics),
    lambda s, r: profiling.top_n_per_user(s, r),
    lambda s, r: weblog.ip_range_join(s, r),
    lambda s, r: weblog.top_referrers(s, r),
])
def test_no_python_or_cross_joins(spark, sf001, build):
    text = plan_text(build(spark, sf001))
    for bad in BANNED:
        assert bad not in text, bad


def test_range_join_is_an_equi_join(spark, sf001):
    text = plan_text(weblog.ip_range_join(spark, sf001))
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text


def test_capped_ranking_limits_before_shuffle(spark, sf001):
    text = plan_text(profiling.top_n_per_user(spark, sf001))
    assert "WindowGroupLimit" in text


def _weights(spark):
    interactions = spark.createDataFrame([("u", "i", "click", 1.0), ("u", "j", "inview", 0.5)],
                                         "user_id string, item_id string, kind string, weight double")
    features = spark.createDataFrame([("i", "tag", "a"), ("j", "tag", "a")], "item_id string, facet string, feature string")
    return sc.user_feature_weights(sc.interaction_features(interactions, features.distinct()))


def test_features_are_not_broadcast(spark):
    """However small the items look, their features may be too many for one process."""
    weights = _weights(spark)
    assert "Broadcast" not in plan_text(weights)
    assert [tuple(r) for r in weights.collect()] == [("u", "tag", "a", 1.0, 0.5)]


def test_weights_and_user_totals_share_a_shuffle(spark):
    shuffles = lambda df: plan_text(df).count("Exchange hashpartitioning")
    weights = _weights(spark)
    assert shuffles(sc.with_user_totals(weights)) == shuffles(weights)


def test_weights_move_one_row_per_interaction(spark):
    """Features are taken apart after the shuffle by user, and give the sums of the joined rows."""
    interactions = spark.createDataFrame([("u", "i", "click", 1.0), ("u", "j", "inview", 0.5), ("v", "i", "inview", 0.5)],
                                         "user_id string, item_id string, kind string, weight double")
    features = spark.createDataFrame([("i", "tag", "a"), ("i", "tag", "b"), ("i", "from", "a"), ("j", "tag", "a")],
                                     "item_id string, facet string, feature string").distinct()
    weights = sc.interest_weights(interactions, features)
    text = plan_text(weights)
    assert text.index("Generate") < text.index("Exchange hashpartitioning(user_id")
    assert "Broadcast" not in text
    joined = sc.user_feature_weights(sc.interaction_features(interactions, features))
    assert sorted(map(tuple, weights.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)
    assert weights.count() == 6


def test_tasks_do_not_grow_with_a_shuffle(spark):
    """A larger shuffle gets more tasks, not larger ones, whatever number of partitions the session has."""
    apply_defaults(spark)
    dealt = spark.range(8_000_000).repartition("id").select(F.spark_partition_id().alias("task"))
    assert dealt.distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_busy_users_are_summed_over_several_tasks(spark):
    """No task holds all features of a user with very many interactions, and the sums stay the same."""
    interactions = spark.range(400).select(
        F.when(F.col("id") < 300, "busy").otherwise(F.concat(F.lit("u"), F.col("id") % 7)).alias("user_id"),
        F.concat(F.lit("i"), F.col("id")).alias("item_id"),
        F.when(F.col("id") % 3 == 0, "click").otherwise("inview").alias("kind"), F.lit(0.5).alias("weight"))
    features = interactions.select("item_id", F.inline(F.array(
        F.struct(F.lit("tag").alias("facet"), F.col("item_id").alias("feature")),
        F.struct(F.lit("category").alias("facet"), F.right("item_id", F.lit(1)).alias("feature"))))).distinct()
    tables = []

    def materialize(df):
        tables.append(stage(df, work_dir(spark, "busy_user")))
        return tables[-1]

    expected = sc.with_user_totals(sc.user_feature_weights(sc.interaction_features(interactions, features)))
    got = sc.weights_with_user_totals(interactions, features, materialize, busy=50)
    assert sorted(map(tuple, got.select(expected.columns).collect()), key=str) == \
        sorted(map(tuple, expected.collect()), key=str)
    assert [tuple(r) for r in tables[1].collect()] == [("busy", 6)]
    assert {r.user_id for r in tables[2].select("user_id").distinct().collect()} == {"busy"}


def test_coverage_deals_out_scores_by_facet(spark, sf0001):
    """One user's scores of all facets need not fit into one task."""
    text = plan_text(profiling.profile_facet_coverage(spark, sf0001))
    assert "Exchange hashpartitioning(user_id" in text
    dealt = [line for line in text.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert all("facet" in line and "metric" in line for line in dealt)
