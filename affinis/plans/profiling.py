"""Interest-profile jobs and the named queries over their stages.

Every query function takes (spark, root), where ``root`` is a folder holding
the tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.keys import parse_profile_key, profile_key
from affinis.functions.scoring import wilson_lower
from affinis.operators import facets as fc
from affinis.operators import interactions as ia
from affinis.operators import profile as pr
from affinis.operators import ranking as rk
from affinis.operators import scoring as sc
from affinis.session import apply_defaults, work_dir
from affinis.sources.feed import feed_events, parse_feed, valid_events
from affinis.sources.items import items_with_id, parse_items
from affinis.sources.sinks import stage, write_quarantine, write_text
from affinis.sources.tables import read_table
from affinis.sources.text import read_path_list

# 2024-04-01 00:00 UTC: the end of the logged month, the profiles' as-of instant.
AS_OF_MS = 1711929600000
# The day before as-of, whose feature averages serve as priors.
PRIOR_DAY = "20240331"

# Features kept per user, facet and metric; facets not listed keep every feature.
NEWS_CAPS = {"tag": 500, "from": 100, "categoryDfrom": 200}
VIDEO_CAPS = {"tag": 300, "outertag": 300, "outercate": 30, "from": 100}


@dataclass(frozen=True)
class ProfilePreset:
    """A profile is configuration: facets, metric labels and caps per facet."""
    name: str
    facets: tuple
    metrics: dict = field(default_factory=dict)
    caps: dict = field(default_factory=dict)
    files: int = 10


NEWS = ProfilePreset("news", fc.NEWS_FACETS, {"cs": "cs", "ck": "ck"}, NEWS_CAPS, 20)
NEWS_SMOOTH = ProfilePreset("news_smooth", fc.NEWS_FACETS, {"cs": "cs", "ck": "ck_smooth"}, NEWS_CAPS, 10)
VIDEO = ProfilePreset("video", fc.VIDEO_FACETS, {"cs": "cs", "ck": "ck"}, VIDEO_CAPS, 10)
TOPIC = ProfilePreset("topic", (fc.Facet("t1000", "array", "t1000"),), {"cs": "cs", "ck": "ck"},
                      {"t1000": 500}, 10)
TAG_SMOOTH = ProfilePreset("tag_smooth", (fc.Facet("tag", "array", "tag"),),
                           {"cs_smooth": "cs_smooth"}, {"tag": 300}, 10)


PRESETS = {preset.name: preset for preset in (NEWS, NEWS_SMOOTH, VIDEO, TOPIC, TAG_SMOOTH)}


# ---------------------------------------------------------------- building blocks

def written(spark: SparkSession, name: str):
    """A materializer: write a DataFrame as a table under the work folder and read it back."""
    return lambda df: stage(df, work_dir(spark, name))


def profile_scores(events: DataFrame, items: DataFrame, preset: ProfilePreset,
                   as_of_ms: int = AS_OF_MS, materialize=None) -> DataFrame:
    """(user_id, facet, metric, feature, score): every score of a profile, and its view counts without a facet."""
    interactions = ia.dedup_interactions(events, as_of_ms)
    if materialize is not None:
        interactions = materialize(interactions)
    stats = sc.interest_stats(interactions, fc.item_features(items, preset.facets), materialize)
    return sc.scores_long(stats, preset.metrics).unionByName(pr.pv_scores(ia.distinct_item_counts(interactions)))


def profile_entries(events: DataFrame, items: DataFrame, preset: ProfilePreset,
                    as_of_ms: int = AS_OF_MS, materialize=None) -> DataFrame:
    """(user_id, token, value) of every profile: capped score tokens and view counts."""
    return _capped_tokens(profile_scores(events, items, preset, as_of_ms, materialize), preset.caps)


def _capped_tokens(scores: DataFrame, caps: dict, runs: tuple = ()) -> DataFrame:
    """Named scores within the caps. Ranking, naming and what callers assemble
    all work per user, so the scores are dealt out by user once."""
    kept = rk.within_caps(scores.repartition("user_id"), caps, (*runs, "user_id", "facet", "metric"))
    return pr.score_tokens(kept, runs)


def run_profile_job(feed: DataFrame, items: DataFrame, preset: ProfilePreset, out_dir: str,
                    as_of_ms: int = AS_OF_MS, files: int | None = None) -> DataFrame:
    """The daily profile job.

    1. Parse both inputs with explicit schemas and stage the parsed tables.
    2. Set malformed lines aside with their table under ``rejected/``.
    3. Score, cap and assemble; write the long entries as Parquet (``entries/``)
       and one text line per user (``profile/``) as a fixed number of files.
    Every output folder is replaced whole, so a rerun overwrites the output.
    Returns the written entries.
    """
    feed_parsed = stage(parse_feed(feed).drop("line"), f"{out_dir}/staging/feed_events")
    items_parsed = stage(parse_items(items), f"{out_dir}/staging/content_items")
    write_quarantine(feed_parsed.where(F.col("corrupt").isNotNull()).select("log_day", "kind", "corrupt"),
                     f"{out_dir}/rejected/feed_events")
    write_quarantine(items_parsed.where(F.col("corrupt").isNotNull()).select("corrupt"),
                     f"{out_dir}/rejected/content_items")
    steps = count(1)
    entries = stage(profile_entries(valid_events(feed_parsed), items_with_id(items_parsed), preset, as_of_ms,
                                    lambda df: stage(df, f"{out_dir}/staging/scores/{next(steps)}")),
                    f"{out_dir}/entries")
    # the per-user aggregate keeps the session's parallelism; only the final
    # lines are dealt round-robin into the fixed number of output files
    write_text(pr.profile_lines(entries), f"{out_dir}/profile", files or preset.files)
    return entries


def text_feed(spark: SparkSession, clicks: str, views: str) -> DataFrame:
    """Feed rows from comma-separated lists of click and impression log files
    or folders. A line's ``log_day`` is the name of the folder that holds its file."""
    day = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    kinds = [read_path_list(spark, paths).select(day.alias("log_day"), F.lit(kind).alias("kind"),
                                                 F.col("value").alias("line"))
             for kind, paths in (("click", clicks), ("inview", views))]
    return kinds[0].union(kinds[1])


def run_profile_on_text(spark: SparkSession, clicks: str, views: str, items: str, preset: ProfilePreset,
                        out_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """The daily profile job on raw log files: each argument is a comma-separated path list."""
    apply_defaults(spark)
    return run_profile_job(text_feed(spark, clicks, views),
                           read_path_list(spark, items).withColumnRenamed("value", "line"), preset, out_dir, as_of_ms)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return feed_events(read_table(spark, root, "feed_events"))


def _items(spark: SparkSession, root: str) -> DataFrame:
    return items_with_id(parse_items(read_table(spark, root, "content_items")))


def _interactions(spark: SparkSession, root: str) -> DataFrame:
    return ia.dedup_interactions(_events(spark, root), AS_OF_MS)


def _stats(spark: SparkSession, root: str, facets=fc.NEWS_FACETS) -> DataFrame:
    return sc.interest_stats(written(spark, "interactions")(_interactions(spark, root)), fc.item_features(_items(spark, root), facets),
                             written(spark, "user_feature_weights"))


def _weights(spark: SparkSession, root: str, weights=sc.interest_weights) -> DataFrame:
    feats = fc.item_features(_items(spark, root), fc.NEWS_FACETS)
    return weights(written(spark, "interactions")(_interactions(spark, root)), feats, written(spark, "item_features"))


def _run_job(spark: SparkSession, root: str, preset: ProfilePreset) -> DataFrame:
    out = work_dir(spark, f"{preset.name}_profile")
    return run_profile_job(read_table(spark, root, "feed_events"),
                           read_table(spark, root, "content_items"), preset, out)


def _prior(spark: SparkSession, root: str, day: str = PRIOR_DAY) -> DataFrame:
    """(facet, feature, prior_avg) of one day's click-through priors; copies count once."""
    prior = read_table(spark, root, "feature_prior").where(F.col("pday") == day)
    parts = parse_profile_key("target")
    return (prior.select(parts["facet"].alias("facet"), parts["feature"].alias("feature"),
                         parts["metric"].alias("metric"), "avg")
            .where(F.col("metric") == "ck")
            .groupBy("facet", "feature").agg(F.max("avg").alias("prior_avg")))


# ---------------------------------------------------------------- named queries

def event_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Valid click and impression lines as typed interactions."""
    return _events(spark, root).select("user_id", "item_id", "kind",
                                       F.timestamp_millis("ts_ms").alias("ts"), "log_day")


def time_decay(spark: SparkSession, root: str) -> DataFrame:
    """Each valid interaction weighted by its age in whole days before as-of."""
    return ia.weigh(_events(spark, root), AS_OF_MS).select("user_id", "item_id", "kind", "ts_ms", "weight")


def dedup_interactions(spark: SparkSession, root: str) -> DataFrame:
    """One weighted interaction per user, item and kind (the latest)."""
    return _interactions(spark, root)


def lookback_filter(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Valid interactions of the last ``days`` x 24 h up to as-of, by event time."""
    return ia.lookback(_events(spark, root), AS_OF_MS, days).select("user_id", "item_id", "kind", "ts_ms")


def facet_array(spark: SparkSession, root: str) -> DataFrame:
    """category, secondCate and tag features per item."""
    return fc.item_features(_items(spark, root), fc.ARRAY_NEWS_FACETS)


def facet_scalar(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed publisher per item as the ``from`` facet."""
    return fc.item_features(_items(spark, root), (fc.Facet("from", "publisher"),))


def facet_cross_scalar(spark: SparkSession, root: str) -> DataFrame:
    """categoryDfrom: <category>-<publisher> per item."""
    return fc.item_features(_items(spark, root), (fc.Facet("categoryDfrom", "category_publisher"),))


def facet_cross_array(spark: SparkSession, root: str) -> DataFrame:
    """categoryTag: <category>-<tag> for every pair of an item's line."""
    return fc.item_features(_items(spark, root), (fc.Facet("categoryTag", "category_tag"),))


def facet_topics(spark: SparkSession, root: str) -> DataFrame:
    """Topic-id features t64 ... t1000 per item."""
    return fc.item_features(_items(spark, root), fc.TOPIC_FACETS)


def video_facets(spark: SparkSession, root: str) -> DataFrame:
    """Video features: tag, outertag, outercate and publisher."""
    return fc.item_features(_items(spark, root), fc.VIDEO_FACETS)


def items_complete(spark: SparkSession, root: str) -> DataFrame:
    """Items whose eight feature arrays are all non-empty on some line."""
    return fc.complete_items(_items(spark, root))


def event_facet_join(spark: SparkSession, root: str) -> DataFrame:
    """Every news feature of the interacted item on each deduplicated interaction."""
    feats = fc.item_features(_items(spark, root), fc.NEWS_FACETS)
    return sc.interaction_features(_interactions(spark, root), feats)


def user_feature_weight(spark: SparkSession, root: str) -> DataFrame:
    """C[u,f] and V[u,f] per news facet and feature."""
    return _weights(spark, root)


def user_click_total(spark: SparkSession, root: str) -> DataFrame:
    """C[u] per news facet."""
    return sc.user_click_totals(_weights(spark, root)).withColumnRenamed("user_clicks", "click_total")


def feature_total(spark: SparkSession, root: str) -> DataFrame:
    """C[f] and V[f] per news feature."""
    return _weights(spark, root).groupBy("facet", "feature").agg(
        F.sum("click_weight").alias("click_weight"), F.sum("inview_weight").alias("inview_weight"))


def cohort_total(spark: SparkSession, root: str) -> DataFrame:
    """T[f]: click weight of the users who clicked each feature."""
    with_user = _weights(spark, root, sc.weights_with_user_totals)
    return (sc.feature_totals(with_user).where(F.col("feature_clicks") > 0)
            .select("facet", "feature", F.col("cohort_clicks").alias("cohort_total")))


def stats_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Viewed user-feature pairs with click and feature totals, missing clicks as 0."""
    return _stats(spark, root).where(F.col("inview_weight") > 0).select(
        "user_id", "facet", "feature", "inview_weight",
        F.coalesce("click_weight", F.lit(0.0)).alias("click_weight"),
        "feature_inviews", F.coalesce("feature_clicks", F.lit(0.0)).alias("feature_clicks"))


def wilson_rate(spark: SparkSession, root: str) -> DataFrame:
    """W(V[f], C[f]) for every viewed news feature."""
    totals = _weights(spark, root).groupBy("facet", "feature").agg(
        F.sum("inview_weight").alias("trials"), F.sum("click_weight").alias("successes"))
    return (totals.where(F.col("trials") > 0)
            .select("facet", "feature", "trials",
                    F.coalesce("successes", F.lit(0.0)).alias("successes"))
            .withColumn("wilson", wilson_lower("trials", "successes")))


def score_cs(spark: SparkSession, root: str) -> DataFrame:
    """CS for every clicked news user-feature pair."""
    return sc.score(_stats(spark, root), "cs")


def score_ck(spark: SparkSession, root: str) -> DataFrame:
    """CK for every clicked and viewed news user-feature pair."""
    return sc.score(_stats(spark, root), "ck")


def score_ck_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed CK for every viewed news user-feature pair."""
    return sc.score(_stats(spark, root), "ck_smooth")


def score_cs_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed CS for every clicked news user-feature pair."""
    return sc.score(_stats(spark, root), "cs_smooth")


def prior_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """The previous day's feature average on every viewed user-feature pair."""
    viewed = _stats(spark, root).where(F.col("inview_weight") > 0)
    return viewed.join(_prior(spark, root), ["facet", "feature"], "left").select(
        "user_id", "facet", "feature", "prior_avg")


def score_ck_prior(spark: SparkSession, root: str) -> DataFrame:
    """CK with the previous day's feature average added to the user's clicks."""
    viewed = _stats(spark, root).where(F.col("inview_weight") > 0)
    return (viewed.join(_prior(spark, root), ["facet", "feature"], "left")
            .select("user_id", "facet", "feature", sc.ck_prior_score().alias("score")))


def metrics_wide(spark: SparkSession, root: str) -> DataFrame:
    """CS, CK and smoothed CS side by side where all three exist."""
    s = sc.whole_counts(_stats(spark, root).where((F.col("click_weight") > 0) & (F.col("inview_weight") > 0)))
    return s.select("user_id", "facet", "feature", sc.cs_score().alias("cs"),
                    sc.ck_score().alias("ck"), sc.cs_smooth_score().alias("cs_smooth"))


def top_n_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Ranked CS and CK features per user and news facet within the news caps."""
    return rk.top_n(sc.scores_long(_stats(spark, root), NEWS.metrics), NEWS.caps).select(
        "user_id", "facet", "metric", "feature", "score", "rank")


def dislike_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Tags ranked beyond 500 per user and metric, re-labelled dislikeTag."""
    stats = _stats(spark, root, (fc.Facet("tag", "array", "tag"),))
    return rk.overflow(sc.scores_long(stats, NEWS.metrics), "tag", 500, "dislikeTag").select(
        "user_id", "facet", "metric", "feature", "score", "rank")


def feature_key_format(spark: SparkSession, root: str) -> DataFrame:
    """Capped news scores named by their profile key."""
    scores = sc.scores_long(_stats(spark, root), NEWS.metrics)
    return _capped_tokens(scores, NEWS.caps).withColumnRenamed("value", "score")


def _news_entries(spark: SparkSession, root: str) -> DataFrame:
    return profile_entries(_events(spark, root), _items(spark, root), NEWS,
                           materialize=written(spark, "user_feature_weights"))


def profile_assemble(spark: SparkSession, root: str) -> DataFrame:
    """One profile map per user: capped scores and distinct-item counts."""
    return pr.profile_maps(_news_entries(spark, root))


def profile_json(spark: SparkSession, root: str) -> DataFrame:
    """Each user's profile as one JSON object with deviceId."""
    return pr.profile_json(pr.profile_maps(_news_entries(spark, root)))


def user_pv(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items clicked and viewed per user, unknown items included."""
    return ia.distinct_item_counts(ia.distinct_pairs(_events(spark, root)))


def feature_key_parse(spark: SparkSession, root: str) -> DataFrame:
    """Stored prior keys split into facet, feature and metric."""
    prior = read_table(spark, root, "feature_prior")
    parts = parse_profile_key("target")
    return prior.select("target", parts["facet"].alias("facet"), parts["feature"].alias("feature"),
                        parts["metric"].alias("metric"), "avg", "pday")


def build_feature_prior(events: DataFrame, items: DataFrame, as_of_ms: int, pday: str,
                        materialize=None) -> DataFrame:
    """Per-feature average CK of a run as of ``as_of_ms``: the daily prior table
    (target = <facet>_<feature>_ck, avg, pday) that smoothed scores of the next
    day read. Only events up to the as-of instant are seen."""
    seen = events.where(F.col("ts_ms") <= as_of_ms)
    interactions = ia.dedup_interactions(seen, as_of_ms)
    if materialize is not None:
        interactions = materialize(interactions)
    stats = sc.interest_stats(interactions, fc.item_features(items, fc.NEWS_FACETS), materialize)
    ck = sc.score(stats, "ck")
    return (ck.groupBy("facet", "feature").agg(F.avg("score").alias("avg"))
            .select(profile_key("facet", "feature", F.lit("ck")).alias("target"), "avg",
                    F.lit(pday).alias("pday")))


def feature_prior_build(spark: SparkSession, root: str) -> DataFrame:
    """The prior table for the as-of day, built from a run as of the day before."""
    return build_feature_prior(_events(spark, root), _items(spark, root), AS_OF_MS - 86_400_000, PRIOR_DAY,
                               written(spark, "prior_weights"))


def profile_facet_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Health of the daily news profile per facet and metric: users holding at
    least one kept score, kept scores, and kept scores per such user."""
    kept = rk.within_caps(sc.scores_long(_stats(spark, root), NEWS.metrics).repartition("user_id", "facet", "metric"),
                          NEWS.caps)
    per_user = kept.groupBy("facet", "metric", "user_id").agg(F.count("*").alias("n"))
    return (per_user.groupBy("facet", "metric")
            .agg(F.count("*").alias("users"), F.sum("n").alias("scores"))
            .withColumn("scores_per_user", F.col("scores") / F.col("users")))


def profile_change(entries: DataFrame) -> DataFrame:
    """Per user and profile key: value in the previous and the current profile
    and the change (a key missing on one side counts as absent, change NULL).
    ``entries`` holds both profiles, told apart by ``run``."""
    return (entries.groupBy("user_id", "token")
            .agg(*[F.max(F.when(F.col("run") == run, F.col("value"))).alias(run) for run in ("previous", "current")])
            .withColumn("change", F.col("current") - F.col("previous")))


def profile_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """How each user's news profile moved between the runs as of the day
    before and as of the as-of instant (each run sees only events up to it)."""
    events, items = _events(spark, root), _items(spark, root)
    previous, current = (
        profile_scores(events.where(F.col("ts_ms") <= as_of), items, NEWS, as_of, written(spark, f"weights_{run}"))
        .withColumn("run", F.lit(run))
        for run, as_of in (("previous", AS_OF_MS - 86_400_000), ("current", AS_OF_MS)))
    return profile_change(_capped_tokens(previous.unionByName(current), NEWS.caps, ("run",)))


def news_profile(spark: SparkSession, root: str) -> DataFrame:
    """The daily news profile job; returns its written entries."""
    return _run_job(spark, root, NEWS)


def news_profile_smooth(spark: SparkSession, root: str) -> DataFrame:
    """The news profile with smoothed CK; returns its written entries."""
    return _run_job(spark, root, NEWS_SMOOTH)


def video_profile(spark: SparkSession, root: str) -> DataFrame:
    """The video profile job; returns its written entries."""
    return _run_job(spark, root, VIDEO)


def topic_profile(spark: SparkSession, root: str) -> DataFrame:
    """The dormant t1000 topic profile; returns its written entries."""
    return _run_job(spark, root, TOPIC)


def tag_smooth_profile(spark: SparkSession, root: str) -> DataFrame:
    """The dormant smoothed-CS tag profile; returns its written entries."""
    return _run_job(spark, root, TAG_SMOOTH)
