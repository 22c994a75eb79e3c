"""The profiling queries against their per-aggregate reference SQL."""

import pytest

from affinis.plans import profiling as P
from affinis.plans import profiling_sql as S
from support import compare_with_sql

CASES = {
    "event_normalize": S.EVENT_NORMALIZE_SQL,
    "time_decay": S.TIME_DECAY_SQL,
    "dedup_interactions": S.DEDUP_INTERACTIONS_SQL,
    "lookback_filter": S.LOOKBACK_FILTER_SQL,
    "user_pv": S.USER_PV_SQL,
    "facet_array": S.FACET_ARRAY_SQL,
    "facet_scalar": S.FACET_SCALAR_SQL,
    "facet_cross_scalar": S.FACET_CROSS_SCALAR_SQL,
    "facet_cross_array": S.FACET_CROSS_ARRAY_SQL,
    "facet_topics": S.FACET_TOPICS_SQL,
    "video_facets": S.VIDEO_FACETS_SQL,
    "items_complete": S.ITEMS_COMPLETE_SQL,
    "event_facet_join": S.EVENT_FACET_JOIN_SQL,
    "user_feature_weight": S.USER_FEATURE_WEIGHT_SQL,
    "user_click_total": S.USER_CLICK_TOTAL_SQL,
    "feature_total": S.FEATURE_TOTAL_SQL,
    "cohort_total": S.COHORT_TOTAL_SQL,
    "stats_left_join": S.STATS_LEFT_JOIN_SQL,
    "wilson_rate": S.WILSON_RATE_SQL,
    "score_cs": S.SCORE_CS_SQL,
    "score_ck": S.SCORE_CK_SQL,
    "score_ck_smooth": S.SCORE_CK_SMOOTH_SQL,
    "score_cs_smooth": S.SCORE_CS_SMOOTH_SQL,
    "metrics_wide": S.METRICS_WIDE_SQL,
    "prior_lookup_join": S.PRIOR_LOOKUP_JOIN_SQL,
    "score_ck_prior": S.SCORE_CK_PRIOR_SQL,
    "top_n_per_user": S.TOP_N_PER_USER_SQL,
    "dislike_overflow": S.DISLIKE_OVERFLOW_SQL,
    "feature_key_format": S.FEATURE_KEY_FORMAT_SQL,
    "feature_key_parse": S.FEATURE_KEY_PARSE_SQL,
    "feature_prior_build": S.FEATURE_PRIOR_BUILD_SQL,
    "profile_facet_coverage": S.PROFILE_FACET_COVERAGE_SQL,
    "profile_day_over_day": S.PROFILE_DAY_OVER_DAY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql_sf001(spark, sf001, name):
    compare_with_sql(getattr(P, name)(spark, sf001), CASES[name], sf001)


@pytest.mark.parametrize("name", ["score_cs", "score_ck", "score_ck_smooth", "user_pv", "facet_array",
                                  "facet_scalar", "top_n_per_user", "feature_key_parse"])
def test_against_sql_odd(spark, odd, name):
    compare_with_sql(getattr(P, name)(spark, odd), CASES[name], odd)


PROFILES = {
    "news_profile": S.NEWS_PROFILE_SQL,
    "news_profile_smooth": S.NEWS_PROFILE_SMOOTH_SQL,
    "video_profile": S.VIDEO_PROFILE_SQL,
    "topic_profile": S.TOPIC_PROFILE_SQL,
    "tag_smooth_profile": S.TAG_SMOOTH_PROFILE_SQL,
}


@pytest.mark.parametrize("name", sorted(PROFILES))
def test_profile_jobs(spark, sf001, name):
    compare_with_sql(getattr(P, name)(spark, sf001), PROFILES[name], sf001)


def test_news_profile_odd(spark, odd):
    compare_with_sql(P.news_profile(spark, odd), S.NEWS_PROFILE_SQL, odd)


def test_profile_maps_and_json_hold_the_entries(spark, sf001):
    import json
    from pyspark.sql import functions as F
    maps = P.profile_assemble(spark, sf001).select("user_id", F.explode("profile").alias("token", "value"))
    compare_with_sql(maps, S.NEWS_PROFILE_SQL, sf001)
    docs = [json.loads(r.json) for r in P.profile_json(spark, sf001).collect()]
    flat = [(d["deviceId"], k, float(v)) for d in docs for k, v in d.items() if k != "deviceId"]
    import pandas as pd
    from support import assert_same, duck
    assert_same(pd.DataFrame(flat, columns=["user_id", "token", "value"]),
                duck(sf001).execute(S.NEWS_PROFILE_SQL).df())


def test_tag_cap_binds_at_sf01(spark, data_dir):
    import os
    root = os.path.join(data_dir, "sf0.1")
    compare_with_sql(P.dislike_overflow(spark, root), S.DISLIKE_OVERFLOW_SQL, root)
