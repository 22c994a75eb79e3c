"""Reference SQL (DuckDB dialect) for the profiling queries.

Each constant restates one query's result in the plain, per-aggregate form of
the definitions (six separate aggregates joined together), independent of the
fused Spark plan, so tests can compare the two. Tables are views named after
the tables.
"""

from __future__ import annotations

from affinis.functions.scoring import WILSON_Z

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _wilson(n: str, k: str) -> str:
    K = f"ceil(round({k}, 9))"
    N = f"greatest(ceil(round({n}, 9)), {K})"
    z, z2 = repr(WILSON_Z), repr(WILSON_Z * WILSON_Z)
    p = f"({K} / {N})"
    return (f"(CASE WHEN {k} IS NULL OR {n} IS NULL THEN NULL WHEN {K} = 0 THEN 0.0 ELSE "
            f"({p} + {z2} / (2 * {N}) - {z} * sqrt({p} * (1 - {p}) / {N} + {z2} / (4 * {N} * {N})))"
            f" / (1 + {z2} / {N}) END)")


VALID_EVENTS_CTE = f"""
fe AS (
  SELECT log_day, kind, rtrim(line, {_WS}) AS l FROM feed_events
),
fj AS (
  SELECT log_day, kind, l FROM fe WHERE json_valid(l) AND json_type(l) = 'OBJECT'
),
valid AS (
  SELECT json_extract_string(l, '$.deviceId') AS user_id,
         json_extract_string(l, '$.newsid') AS item_id,
         kind, log_day,
         TRY_CAST(json_extract_string(l, '$.ts') AS BIGINT) AS ts_ms
  FROM fj
  WHERE json_type(l, '$.deviceId') = 'VARCHAR' AND json_extract_string(l, '$.deviceId') <> ''
    AND json_type(l, '$.newsid') = 'VARCHAR' AND json_extract_string(l, '$.newsid') <> ''
    AND json_type(l, '$.ts') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
    AND regexp_full_match(json_extract_string(l, '$.ts'), '[0-9]+')
    AND TRY_CAST(json_extract_string(l, '$.ts') AS BIGINT) IS NOT NULL
)"""

_DEDUP_CTE = """
w AS (
  SELECT user_id, item_id, kind, max(pow(0.99, ceil((1711929600000 - ts_ms) / 86400000.0))) AS weight
  FROM valid WHERE kind IN ('click', 'inview') GROUP BY user_id, item_id, kind
)"""


def _arr(field: str) -> str:
    return (f"CASE WHEN json_type(line, '$.{field}') = 'ARRAY' "
            f"THEN json_extract_string(line, '$.{field}[*]') END AS {field}")


ITEMS_CTE = f"""
it AS (
  SELECT json_extract_string(line, '$.id') AS id,
         {_arr('category')}, {_arr('secondCate')}, {_arr('tag')}, {_arr('outercate')},
         {_arr('outertag')}, {_arr('t64')}, {_arr('t128')}, {_arr('t256')}, {_arr('t512')},
         {_arr('t1000')},
         nullif(nullif(regexp_replace(json_extract_string(line, '$.from'),
                '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ''), 'null') AS pub
  FROM content_items
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.id') = 'VARCHAR'
)"""

_NEWS_FEATURES_CTE = """
feat AS (
  SELECT DISTINCT id AS item_id, facet, feature FROM (
    SELECT id, 'category' AS facet, unnest(category) AS feature FROM it
    UNION ALL SELECT id, 'secondCate', unnest(secondCate) FROM it
    UNION ALL SELECT id, 'tag', unnest(tag) FROM it
    UNION ALL SELECT id, 'from', pub FROM it
    UNION ALL SELECT id, 'categoryDfrom', c || '-' || pub FROM it, unnest(it.category) AS u(c)
    UNION ALL SELECT id, 'categoryTag', c || '-' || t FROM it, unnest(it.category) AS u(c), unnest(it.tag) AS v(t)
  ) WHERE feature IS NOT NULL
)"""

_STATS_CTES = f"""
j AS (
  SELECT w.user_id, f.facet, f.feature, w.kind, w.weight FROM w JOIN feat f ON w.item_id = f.item_id
),
ucf AS (
  SELECT user_id, facet, feature,
         sum(CASE WHEN kind = 'click' THEN weight END) AS c_uf,
         sum(CASE WHEN kind = 'inview' THEN weight END) AS v_uf
  FROM j GROUP BY user_id, facet, feature
),
cu AS (SELECT user_id, facet, sum(c_uf) AS c_u FROM ucf WHERE c_uf > 0 GROUP BY user_id, facet),
cf AS (SELECT facet, feature, sum(c_uf) AS c_f, sum(v_uf) AS v_f FROM ucf GROUP BY facet, feature),
tf AS (
  SELECT u.facet, u.feature, sum(cu.c_u) AS t_f
  FROM ucf u JOIN cu ON u.user_id = cu.user_id AND u.facet = cu.facet
  WHERE u.c_uf > 0 GROUP BY u.facet, u.feature
),
stats AS (
  SELECT u.user_id, u.facet, u.feature, u.c_uf, u.v_uf, cu.c_u, cf.c_f, cf.v_f, tf.t_f
  FROM ucf u
  LEFT JOIN cu ON u.user_id = cu.user_id AND u.facet = cu.facet
  JOIN cf ON u.facet = cf.facet AND u.feature = cf.feature
  LEFT JOIN tf ON u.facet = tf.facet AND u.feature = tf.feature
)"""

_CS = f"({_wilson('c_u', 'c_uf')} / {_wilson('t_f', 'c_f')})"
_CK = f"({_wilson('v_uf', 'c_uf')} / {_wilson('v_f', 'c_f')})"
_CK_SMOOTH = (f"(CASE WHEN {_wilson('v_f', 'coalesce(c_f, 0.0)')} = 0 THEN 0.0 ELSE "
              f"((coalesce(c_uf, 0.0) + 0.1) / v_uf) / {_wilson('v_f', 'coalesce(c_f, 0.0)')} END)")
_CS_SMOOTH = "(((c_uf + 3) / (c_u + 3 * t_f / c_f)) / (c_f / t_f))"

_PRIOR_CTE = """
prior AS (
  SELECT regexp_extract(target, '^([^_]*)_(.*)_(cs_smooth|cs|ck)$', 1) AS facet,
         regexp_extract(target, '^([^_]*)_(.*)_(cs_smooth|cs|ck)$', 2) AS feature,
         max(avg) AS prior_avg
  FROM feature_prior
  WHERE pday = '20240331' AND regexp_matches(target, '^([^_]*)_(.*)_ck$')
  GROUP BY 1, 2
)"""

_BASE = "WITH " + VALID_EVENTS_CTE + "," + _DEDUP_CTE + "," + ITEMS_CTE + "," + _NEWS_FEATURES_CTE
_STATS = _BASE + "," + _STATS_CTES

EVENT_NORMALIZE_SQL = ("WITH " + VALID_EVENTS_CTE + "\nSELECT user_id, item_id, kind, "
                       "make_timestamp(ts_ms * 1000) AS ts, log_day FROM valid")

TIME_DECAY_SQL = ("WITH " + VALID_EVENTS_CTE + "\nSELECT user_id, item_id, kind, ts_ms, "
                  "pow(0.99, ceil((1711929600000 - ts_ms) / 86400000.0)) AS weight FROM valid")

DEDUP_INTERACTIONS_SQL = "WITH " + VALID_EVENTS_CTE + "," + _DEDUP_CTE + "\nSELECT * FROM w"

LOOKBACK_FILTER_SQL = ("WITH " + VALID_EVENTS_CTE + "\nSELECT user_id, item_id, kind, ts_ms FROM valid "
                       "WHERE ts_ms BETWEEN 1711929600000 - 7 * 86400000 AND 1711929600000")

USER_PV_SQL = ("WITH " + VALID_EVENTS_CTE + "\nSELECT user_id, "
               "nullif(count(DISTINCT CASE WHEN kind = 'click' THEN item_id END), 0) AS click_pv, "
               "nullif(count(DISTINCT CASE WHEN kind = 'inview' THEN item_id END), 0) AS inview_pv "
               "FROM valid GROUP BY user_id")

FACET_ARRAY_SQL = (_BASE + "\nSELECT item_id, facet, feature FROM feat "
                   "WHERE facet IN ('category', 'secondCate', 'tag')")
FACET_SCALAR_SQL = _BASE + "\nSELECT item_id, facet, feature FROM feat WHERE facet = 'from'"
FACET_CROSS_SCALAR_SQL = _BASE + "\nSELECT item_id, facet, feature FROM feat WHERE facet = 'categoryDfrom'"
FACET_CROSS_ARRAY_SQL = _BASE + "\nSELECT item_id, facet, feature FROM feat WHERE facet = 'categoryTag'"

FACET_TOPICS_SQL = ("WITH " + ITEMS_CTE + """
SELECT DISTINCT id AS item_id, facet, feature FROM (
  SELECT id, 't64' AS facet, unnest(t64) AS feature FROM it
  UNION ALL SELECT id, 't128', unnest(t128) FROM it
  UNION ALL SELECT id, 't256', unnest(t256) FROM it
  UNION ALL SELECT id, 't512', unnest(t512) FROM it
  UNION ALL SELECT id, 't1000', unnest(t1000) FROM it
) WHERE feature IS NOT NULL""")

VIDEO_FACETS_SQL = ("WITH " + ITEMS_CTE + """
SELECT DISTINCT id AS item_id, facet, feature FROM (
  SELECT id, 'tag' AS facet, unnest(tag) AS feature FROM it
  UNION ALL SELECT id, 'outertag', unnest(outertag) FROM it
  UNION ALL SELECT id, 'outercate', unnest(outercate) FROM it
  UNION ALL SELECT id, 'from', pub FROM it
) WHERE feature IS NOT NULL""")

ITEMS_COMPLETE_SQL = ("WITH " + ITEMS_CTE + """
SELECT DISTINCT id AS item_id FROM it
WHERE len(category) > 0 AND len(secondCate) > 0 AND len(tag) > 0 AND len(t64) > 0
  AND len(t128) > 0 AND len(t256) > 0 AND len(t512) > 0 AND len(t1000) > 0""")

EVENT_FACET_JOIN_SQL = (_BASE + "\nSELECT w.user_id, w.item_id, w.kind, f.facet, f.feature, w.weight "
                        "FROM w JOIN feat f ON w.item_id = f.item_id")

USER_FEATURE_WEIGHT_SQL = (_STATS + "\nSELECT user_id, facet, feature, c_uf AS click_weight, "
                           "v_uf AS inview_weight FROM ucf")
USER_CLICK_TOTAL_SQL = _STATS + "\nSELECT user_id, facet, c_u AS click_total FROM cu"
FEATURE_TOTAL_SQL = (_STATS + "\nSELECT facet, feature, c_f AS click_weight, v_f AS inview_weight FROM cf")
COHORT_TOTAL_SQL = (_STATS + "\nSELECT cf.facet, cf.feature, tf.t_f AS cohort_total FROM cf "
                    "JOIN tf ON cf.facet = tf.facet AND cf.feature = tf.feature WHERE cf.c_f > 0")
STATS_LEFT_JOIN_SQL = (_STATS + "\nSELECT user_id, facet, feature, v_uf AS inview_weight, "
                       "coalesce(c_uf, 0.0) AS click_weight, v_f AS feature_inviews, "
                       "coalesce(c_f, 0.0) AS feature_clicks FROM stats WHERE v_uf > 0")
WILSON_RATE_SQL = (_STATS + "\nSELECT facet, feature, v_f AS trials, coalesce(c_f, 0.0) AS successes, "
                   f"{_wilson('v_f', 'coalesce(c_f, 0.0)')} AS wilson FROM cf WHERE v_f > 0")
SCORE_CS_SQL = _STATS + f"\nSELECT user_id, facet, feature, {_CS} AS score FROM stats WHERE c_uf > 0"
SCORE_CK_SQL = (_STATS + f"\nSELECT user_id, facet, feature, {_CK} AS score FROM stats "
                "WHERE c_uf > 0 AND v_uf > 0")
SCORE_CK_SMOOTH_SQL = (_STATS + f"\nSELECT user_id, facet, feature, {_CK_SMOOTH} AS score "
                       "FROM stats WHERE v_uf > 0")
SCORE_CS_SMOOTH_SQL = (_STATS + f"\nSELECT user_id, facet, feature, {_CS_SMOOTH} AS score "
                       "FROM stats WHERE c_uf > 0")
METRICS_WIDE_SQL = (_STATS + f"\nSELECT user_id, facet, feature, {_CS} AS cs, {_CK} AS ck, "
                    f"{_CS_SMOOTH} AS cs_smooth FROM stats WHERE c_uf > 0 AND v_uf > 0")
PRIOR_LOOKUP_JOIN_SQL = (_STATS + "," + _PRIOR_CTE + "\nSELECT s.user_id, s.facet, s.feature, p.prior_avg "
                         "FROM stats s LEFT JOIN prior p ON s.facet = p.facet AND s.feature = p.feature "
                         "WHERE s.v_uf > 0")
_CK_PRIOR_DIV = _wilson("v_f", "coalesce(c_f, 0.0)")
SCORE_CK_PRIOR_SQL = (_STATS + "," + _PRIOR_CTE + "\nSELECT s.user_id, s.facet, s.feature, "
                      f"CASE WHEN {_CK_PRIOR_DIV} = 0 THEN 0.0 ELSE "
                      f"{_wilson('v_uf', 'coalesce(c_uf, 0.0) + coalesce(p.prior_avg, 0.0)')} / {_CK_PRIOR_DIV} "
                      "END AS score FROM stats s LEFT JOIN prior p ON s.facet = p.facet AND s.feature = p.feature "
                      "WHERE s.v_uf > 0")

_SCORES_CTE = f"""
scores AS (
  SELECT user_id, facet, 'cs' AS metric, feature, {_CS} AS score FROM stats WHERE c_uf > 0
  UNION ALL
  SELECT user_id, facet, 'ck', feature, {_CK} FROM stats WHERE c_uf > 0 AND v_uf > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, facet, metric ORDER BY score DESC, feature) AS rank
  FROM scores
),
capped AS (
  SELECT * FROM ranked
  WHERE rank <= CASE facet WHEN 'tag' THEN 500 WHEN 'from' THEN 100 WHEN 'categoryDfrom' THEN 200
                           ELSE 2147483647 END
)"""

TOP_N_PER_USER_SQL = (_STATS + "," + _SCORES_CTE + "\nSELECT user_id, facet, metric, feature, score, "
                      "CAST(rank AS INTEGER) AS rank FROM capped")
DISLIKE_OVERFLOW_SQL = (_STATS + "," + _SCORES_CTE + "\nSELECT user_id, 'dislikeTag' AS facet, metric, "
                        "feature, score, CAST(rank AS INTEGER) AS rank FROM ranked "
                        "WHERE facet = 'tag' AND rank > 500")
PROFILE_FACET_COVERAGE_SQL = (_STATS + "," + _SCORES_CTE + "\nSELECT facet, metric, "
                              "count(DISTINCT user_id) AS users, count(*) AS scores, "
                              "count(*) / count(DISTINCT user_id) AS scores_per_user FROM capped GROUP BY 1, 2")
FEATURE_KEY_FORMAT_SQL = (_STATS + "," + _SCORES_CTE + "\nSELECT user_id, "
                          "facet || '_' || replace(feature, '\"', '') || '_' || metric AS token, "
                          "max(score) AS score FROM capped GROUP BY 1, 2")
NEWS_PROFILE_SQL = (_STATS + "," + _SCORES_CTE + """
SELECT user_id, facet || '_' || replace(feature, '"', '') || '_' || metric AS token, max(score) AS value
FROM capped GROUP BY 1, 2
UNION ALL
SELECT user_id, 'click_pv_stat', count(DISTINCT item_id) FROM valid WHERE kind = 'click' GROUP BY user_id
UNION ALL
SELECT user_id, 'inview_pv_stat', count(DISTINCT item_id) FROM valid WHERE kind = 'inview' GROUP BY user_id""")

FEATURE_KEY_PARSE_SQL = r"""
SELECT target,
       CASE WHEN regexp_matches(target, '^([^_]*)_(.*)_(cs_smooth|cs|ck)$')
            THEN regexp_extract(target, '^([^_]*)_(.*)_(cs_smooth|cs|ck)$', 1) END AS facet,
       CASE WHEN regexp_matches(target, '^([^_]*)_(.*)_(cs_smooth|cs|ck)$')
            THEN regexp_extract(target, '^([^_]*)_(.*)_(cs_smooth|cs|ck)$', 2) END AS feature,
       CASE WHEN regexp_matches(target, '^([^_]*)_(.*)_(cs_smooth|cs|ck)$')
            THEN regexp_extract(target, '^([^_]*)_(.*)_(cs_smooth|cs|ck)$', 3) END AS metric,
       avg, pday
FROM feature_prior"""

_VIDEO_FEATURES_CTE = """
feat AS (
  SELECT DISTINCT id AS item_id, facet, feature FROM (
    SELECT id, 'tag' AS facet, unnest(tag) AS feature FROM it
    UNION ALL SELECT id, 'outertag', unnest(outertag) FROM it
    UNION ALL SELECT id, 'outercate', unnest(outercate) FROM it
    UNION ALL SELECT id, 'from', pub FROM it
  ) WHERE feature IS NOT NULL
)"""

_T1000_FEATURES_CTE = """
feat AS (
  SELECT DISTINCT id AS item_id, 't1000' AS facet, feature FROM (SELECT id, unnest(t1000) AS feature FROM it)
  WHERE feature IS NOT NULL
)"""

_TAG_FEATURES_CTE = """
feat AS (
  SELECT DISTINCT id AS item_id, 'tag' AS facet, feature FROM (SELECT id, unnest(tag) AS feature FROM it)
  WHERE feature IS NOT NULL
)"""

_PV_TOKENS = """
UNION ALL
SELECT user_id, 'click_pv_stat', count(DISTINCT item_id) FROM valid WHERE kind = 'click' GROUP BY user_id
UNION ALL
SELECT user_id, 'inview_pv_stat', count(DISTINCT item_id) FROM valid WHERE kind = 'inview' GROUP BY user_id"""


def _profile_sql(features_cte: str, metrics: dict, caps: str) -> str:
    parts = []
    for label, (expr, cond) in metrics.items():
        parts.append(f"SELECT user_id, facet, '{label}' AS metric, feature, {expr} AS score FROM stats WHERE {cond}")
    scores = "\nUNION ALL\n".join(parts)
    head = ("WITH " + VALID_EVENTS_CTE + "," + _DEDUP_CTE + "," + ITEMS_CTE + "," + features_cte + ","
            + _STATS_CTES)
    return head + f""",
scores AS ({scores}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, facet, metric ORDER BY score DESC, feature) AS rank
  FROM scores
),
capped AS (SELECT * FROM ranked WHERE rank <= CASE facet {caps} ELSE 2147483647 END)
SELECT user_id, facet || '_' || replace(feature, '"', '') || '_' || metric AS token, max(score) AS value
FROM capped GROUP BY 1, 2""" + _PV_TOKENS


NEWS_PROFILE_SMOOTH_SQL = _profile_sql(
    _NEWS_FEATURES_CTE, {"cs": (_CS, "c_uf > 0"), "ck": (_CK_SMOOTH, "v_uf > 0")},
    "WHEN 'tag' THEN 500 WHEN 'from' THEN 100 WHEN 'categoryDfrom' THEN 200")
VIDEO_PROFILE_SQL = _profile_sql(
    _VIDEO_FEATURES_CTE, {"cs": (_CS, "c_uf > 0"), "ck": (_CK, "c_uf > 0 AND v_uf > 0")},
    "WHEN 'tag' THEN 300 WHEN 'outertag' THEN 300 WHEN 'outercate' THEN 30 WHEN 'from' THEN 100")
TOPIC_PROFILE_SQL = _profile_sql(
    _T1000_FEATURES_CTE, {"cs": (_CS, "c_uf > 0"), "ck": (_CK, "c_uf > 0 AND v_uf > 0")},
    "WHEN 't1000' THEN 500")
TAG_SMOOTH_PROFILE_SQL = _profile_sql(
    _TAG_FEATURES_CTE, {"cs_smooth": (_CS_SMOOTH, "c_uf > 0")}, "WHEN 'tag' THEN 300")

# The prior table of 2024-03-31: CK as of 2024-03-31 00:00 UTC over the events seen by then.
_PRIOR_AS_OF = "1711843200000"
FEATURE_PRIOR_BUILD_SQL = (
    "WITH " + VALID_EVENTS_CTE.replace("AND TRY_CAST(json_extract_string(l, '$.ts') AS BIGINT) IS NOT NULL",
                                       "AND TRY_CAST(json_extract_string(l, '$.ts') AS BIGINT) IS NOT NULL\n"
                                       f"    AND TRY_CAST(json_extract_string(l, '$.ts') AS BIGINT) <= {_PRIOR_AS_OF}")
    + "," + _DEDUP_CTE.replace("1711929600000", _PRIOR_AS_OF) + "," + ITEMS_CTE + "," + _NEWS_FEATURES_CTE
    + "," + _STATS_CTES
    + f"\nSELECT facet || '_' || replace(feature, '\"', '') || '_ck' AS target, avg({_CK}) AS avg, "
    "'20240331' AS pday FROM stats WHERE c_uf > 0 AND v_uf > 0 GROUP BY facet, feature")


def _news_profile_as_of(as_of: str) -> str:
    """The news profile entries of a run as of ``as_of`` that sees only events up to it."""
    return (NEWS_PROFILE_SQL
            .replace("AND TRY_CAST(json_extract_string(l, '$.ts') AS BIGINT) IS NOT NULL",
                     "AND TRY_CAST(json_extract_string(l, '$.ts') AS BIGINT) IS NOT NULL\n"
                     f"    AND TRY_CAST(json_extract_string(l, '$.ts') AS BIGINT) <= {as_of}")
            .replace("1711929600000", as_of))


PROFILE_DAY_OVER_DAY_SQL = (
    "WITH prev AS (" + _news_profile_as_of(_PRIOR_AS_OF) + "),\n"
    "cur AS (" + _news_profile_as_of("1711929600000") + ")\n"
    "SELECT coalesce(p.user_id, c.user_id) AS user_id, coalesce(p.token, c.token) AS token, "
    "p.value AS previous, c.value AS current, c.value - p.value AS change "
    "FROM prev p FULL OUTER JOIN cur c ON p.user_id = c.user_id AND p.token = c.token")
