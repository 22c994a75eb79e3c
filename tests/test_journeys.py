"""Visits, attribution, retention and the uses of interest data against plain-Python versions."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from affinis.operators import audience, journeys, titles
from affinis.plans import journeys as queries
from support import feed_events, item_values, json_object

EPOCH = datetime(1970, 1, 1)
DAY = 86_400_000
AS_OF = 1711929600000


def at(ms):
    return None if ms is None else EPOCH + timedelta(milliseconds=ms)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def table():
    """Keeps what a query would write as a table."""
    return lambda df: df


def sessions(events):
    users, out = defaultdict(list), set()
    for user, item, kind, ts in events:
        users[user].append((ts, kind, item))
    for user, own in users.items():
        visit = []
        for event in sorted(own) + [(math.inf, "", "")]:
            if visit and event[0] - visit[-1][0] > 1_800_000:
                kinds = Counter(kind for _, kind, _ in visit)
                out.add((user, at(visit[0][0]), at(visit[-1][0]), kinds["inview"], kinds["click"], len({i for *_, i in visit})))
                visit = []
            visit.append(event)
    return out


def attributed(events):
    views, out = defaultdict(list), set()
    for user, item, kind, ts in events:
        if kind == "inview":
            views[user, item].append(ts)
    for user, item, kind, ts in events:
        if kind == "click":
            view = max((v for v in views[user, item] if v <= ts), default=None)
            out.add((user, item, at(ts), at(view), None if view is None else ts - view))
    return out


def same(df, want):
    got = df.collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_feed_sessions(spark, root):
    same(queries.feed_sessions(spark, root), sessions(feed_events(root)))


def test_click_attribution(spark, root):
    same(queries.click_attribution(spark, root), attributed(feed_events(root)))


def exposures(events):
    views, clicked = defaultdict(list), set()
    for user, item, kind, ts in events:
        if kind == "inview":
            views[user, item].append(ts)
    for user, item, kind, ts in events:
        if kind == "click" and (n := sum(v <= ts for v in views[user, item])):
            clicked.add((user, item, n))
    shown, hit = Counter(n for own in views.values() for n in range(1, len(own) + 1)), Counter(n for *_, n in clicked)
    return {(n, total, hit[n], hit[n] / total) for n, total in shown.items()}


def test_exposure_click_rate(spark, root):
    same(queries.exposure_click_rate(spark, root), exposures(feed_events(root)))


def test_clicks_belong_to_the_latest_exposure(spark, table):
    hour = 3_600_000
    events = {("u", "a", "inview", 0), ("u", "a", "click", 0), ("u", "a", "inview", 5), ("u", "a", "inview", 9 * hour),
              ("u", "a", "click", 40 * hour), ("u", "a", "click", 41 * hour), ("u", "b", "click", 1), ("u", "b", "inview", 2)}
    df = spark.createDataFrame(sorted(events) * 2, "user_id string, item_id string, kind string, ts_ms long")
    same(journeys.exposure_click_rates(df, table), exposures(events))
    assert exposures(events) == {(1, 2, 1, 0.5), (2, 1, 0, 0.0), (3, 1, 1, 1.0)}


def test_boundaries_of_visits_and_attribution(spark, table):
    minute = 60_000
    events = [("u", "a", "inview", 0), ("u", "a", "click", 30 * minute), ("u", "b", "click", 60 * minute + 1),
              ("u", "a", "inview", 60 * minute + 1), ("u", "b", "inview", 60 * minute + 1), ("u", "b", "click", 60 * minute),
              ("v", "a", "click", 5 * DAY), ("v", "a", "inview", 5 * DAY), ("v", "a", "inview", 5 * DAY + 1),
              ("w", "a", "inview", DAY - 1), ("w", "a", "click", DAY), ("w", "a", "click", 9 * DAY), ("w", "a", "click", 1)]
    df = spark.createDataFrame(events * 2, "user_id string, item_id string, kind string, ts_ms long")
    same(journeys.sessions(df, table), sessions(events))
    same(journeys.attributed_clicks(df, table), attributed(events))
    assert journeys.sessions(df.where("false"), table).count() == 0
    assert journeys.attributed_clicks(df.where("false"), table).count() == 0


def test_user_retention(spark, root):
    days = defaultdict(set)
    for user, _, _, ts in feed_events(root):
        days[user].add(ts // DAY)
    size = Counter(min(own) for own in days.values())
    active = Counter((min(own), day) for own in days.values() for day in own)
    same(queries.user_retention(spark, root),
         {(at(c * DAY).date(), d - c, n, n / size[c]) for (c, d), n in active.items()})


def clicked_values(root, field):
    values, users = item_values(root, field), defaultdict(Counter)
    for user, item in {(u, i) for u, i, kind, _ in feed_events(root) if kind == "click"}:
        users[user].update(values.get(item, ()))
    return {u: own for u, own in users.items() if own}


def related(user_tags, most=10):
    n, both = Counter(), Counter()
    for tags in user_tags:
        n.update(tags)
        both.update((a, b) for a in tags for b in tags if a != b)
    found, out = defaultdict(list), set()
    for (a, b), users in both.items():
        found[a].append((-round(users / math.sqrt(n[a] * n[b]), 9), b, users))
    for a, own in found.items():
        out |= {(a, b, users, -s, rank) for rank, (s, b, users) in enumerate(sorted(own)[:most], 1)}
    return out


def related_rows(df):
    return {(r.tag, r.related_tag, r.users, round(r.similarity, 9), r["rank"]) for r in df.collect()}


def test_related_tags(spark, root):
    assert related_rows(queries.related_tags(spark, root)) == related(map(set, clicked_values(root, "tag").values()))


def test_users_with_very_many_tags_are_split_not_dropped(spark):
    users = [{f"t{i}" for i in range(0, 60, step)} for step in (1, 1, 2, 3, 7)]
    rows = [(str(u), t) for u, tags in enumerate(users) for t in tags]
    df = spark.createDataFrame(rows, "user_id string, tag string")
    assert related_rows(audience.related_tags(df, 10, block_tags=4)) == related(users)


def wilson(n, k):
    k = math.ceil(round(k, 9))
    n = max(math.ceil(round(n, 9)), k)
    p, z = k / n, 1.959963984540054
    return (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)


def test_personal_front_page(spark, root):
    tags, weights, day = item_values(root, "tag"), {}, defaultdict(set)
    for user, item, kind, ts in feed_events(root):
        if kind == "click":
            weights[user, item] = max(weights.get((user, item), 0), 0.99 ** math.ceil((AS_OF - ts) / DAY))
            if AS_OF - DAY <= ts < AS_OF and tags.get(item):
                day[item].add(user)
    page = sorted(day, key=lambda i: (-len(day[i]), i))[:200]
    own = defaultdict(Counter)
    for (user, item), w in weights.items():
        for tag in tags.get(item, ()):
            own[user][tag] += w
    c, t = Counter(), Counter()
    for user in own:
        for tag, w in own[user].items():
            c[tag] += w
            t[tag] += sum(own[user].values())
    got = defaultdict(list)
    for r in sorted(queries.personal_front_page(spark, root).collect(), key=lambda r: (r.user_id, r["rank"])):
        got[r.user_id].append((r.item_id, r.score))
    expected = {}
    for user in own:
        total = sum(own[user].values())
        cs = {tag: wilson(total, w) / wilson(t[tag], c[tag]) for tag, w in own[user].items()}
        scored = [(-round(sum(cs.get(x, 0) for x in tags[i]), 9), i) for i in page if (user, i) not in weights]
        best = [(i, -s) for s, i in sorted(scored) if s < 0][:20]
        if best:
            expected[user] = best
    items = lambda pages: {user: [i for i, _ in page] for user, page in pages.items()}
    assert items(got) == items(expected)
    assert all([s for _, s in got[u]] == pytest.approx([s for _, s in expected[u]]) for u in expected)


def check_segments(rows, shares, k=8):
    names = sorted({x for own in shares.values() for x in own})
    points = {u: [own[x] / own.total() for x in names] for u, own in shares.items()}
    groups = defaultdict(list)
    for r in rows:
        groups[r.segment].append(points[r.user_id])
    mean = lambda ps: [sum(x) / len(ps) for x in zip(*ps)]
    gap = lambda p, q: sum((a - b) ** 2 for a, b in zip(p, q))
    means = {s: mean(ps) for s, ps in groups.items()}
    assert len(rows) == len(points) and set(groups) == set(range(min(k, len({tuple(p) for p in points.values()}))))
    closer = sum(min(gap(p, m) for m in means.values()) < gap(p, means[s]) - 1e-12 for s, ps in groups.items() for p in ps)
    assert closer <= math.ceil(len(points) / 100)
    within = sum(gap(p, means[s]) for s, ps in groups.items() for p in ps)
    assert within <= 0.9 * sum(gap(p, mean(list(points.values()))) for p in points.values())


def test_user_segments(spark, root):
    check_segments(queries.user_segments(spark, root).collect(), clicked_values(root, "category"))


def test_few_different_vectors_are_segments(spark, table):
    shares = [("a", [1.0, 0.0]), ("b", [0.5, 0.5]), ("c", [1.0, 0.0]), ("d", [0.0, 1.0])]
    got = {r.user_id: r.segment for r in audience.segments(
        spark.createDataFrame(shares, "user_id string, shares array<double>"), table).collect()}
    assert got["a"] == got["c"] and len(set(got.values())) == 3 == max(got.values()) + 1


def starter_rows(clicks, most=20):
    """``clicks``: {(day, item, user)}."""
    out = set()
    for day in {d for d, *_ in clicks}:
        readers, reached = defaultdict(set), set()
        for d, item, user in clicks:
            if d == day:
                readers[item].add(user)
        for rank in range(1, most + 1):
            item = min(readers, key=lambda i: (-len(readers[i] - reached), i))
            new = len(readers[item] - reached)
            if not new:
                break
            reached |= readers[item]
            out.add((day, rank, item, new, len(reached)))
    return out


def test_starter_page(spark, root):
    known = item_values(root, "tag")
    same(queries.starter_page(spark, root),
         starter_rows({(at(ts - ts % DAY).date(), i, u) for u, i, kind, ts in feed_events(root) if kind == "click" and i in known}))


def test_starter_page_ties_and_early_end(spark, table):
    clicks = {(1, "b", "u"), (1, "a", "u"), (1, "c", "v"), (1, "c", "w"), (2, "z", "u"), (2, "y", "v"), (2, "é", "x")}
    df = spark.createDataFrame(sorted(clicks), "day int, item_id string, user_id string")
    same(audience.starter_pages(df, table), starter_rows(clicks))
    same(audience.starter_pages(df, table, most=1), starter_rows(clicks, 1))
    assert audience.starter_pages(df.where("false"), table).count() == 0


def tags_in_titles(lines):
    """``lines``: (item, title, tags) as the catalogue has them."""
    known = {t for *_, tags in lines for t in tags if t.strip()}
    tagged = {i for i, _, tags in lines if known & set(tags)}
    plain = "[0-9A-Za-z]"
    rule = {t: re.compile((f"(?<!{plain})" if re.match(plain, t[0]) else "") + re.escape(t)
                          + (f"(?!{plain})" if re.match(plain, t[-1]) else "")) for t in known}
    return {(i, t) for i, title, _ in lines if i not in tagged and title for t in known if t in title and rule[t].search(title)}


def test_title_tags(spark, root):
    lines = []
    for line in pq.read_table(f"{root}/content_items.parquet").column("line").to_pylist():
        item = json_object(line)
        if item and isinstance(item.get("id"), str):
            title, tags = item.get("title"), item.get("tag")
            lines.append((item["id"], title if isinstance(title, str) else None,
                          [t for t in tags if isinstance(t, str)] if isinstance(tags, list) else []))
    same(queries.title_tags(spark, root), tags_in_titles(lines))


def test_title_tags_at_edges_and_in_long_titles(spark):
    lines = [("tagged", "art", ["art", "北京", "c++", " x", "　", "", "a b", "9", "🎈"]), ("1", "start of art", []),
             ("2", "在北京c++ ", []), ("3", "start artist 北 京", []), ("4", None, []), ("5", "", [" "]), ("6", "Art x9 9x", []),
             ("7", "é" * 63 + "art" + "é" * 61 + "a b" + "🎈" * 70 + "北京", []), ("7", "c++9", []), ("8", "c++a b", []), ("9", "art", []),
             ("9", "none", ["9"])]
    df = spark.createDataFrame(lines * 2, "item_id string, title string, tags array<string>")
    for piece in (1, 5, 64):
        same(titles.title_tags(df, piece), tags_in_titles(lines))
    assert titles.title_tags(df.where("item_id > '1' and item_id < '5'")).count() == 0


def auc(scored):
    hits, misses = ([round(s, 6) for s, hit in scored if hit is want] for want in (True, False))
    return sum((h > m) + (h == m) / 2 for h in hits for m in misses) / (len(hits) * len(misses))


def backtest(events, features, split, until):
    """``features``: {facet: {item: values}}. Mean AUC per facet and metric."""
    weight, shown, clicked = {}, defaultdict(set), set()
    for user, item, kind, ts in events:
        if ts < split:
            key = user, item, kind
            weight[key] = max(weight.get(key, 0), 0.99 ** math.ceil((split - ts) / DAY))
        elif ts < until and kind == "inview":
            shown[user].add(item)
        elif ts < until:
            clicked.add((user, item))
    shown = {u: own for u, own in shown.items() if 0 < sum((u, i) in clicked for i in own) < len(own)}
    out = {}
    for facet, values in features.items():
        c, v = defaultdict(Counter), defaultdict(Counter)
        for (user, item, kind), w in weight.items():
            for f in values.get(item, ()):
                (c if kind == "click" else v)[user][f] += w
        all_c, all_v, cohort = Counter(), Counter(), Counter()
        for user, own in c.items():
            all_c.update(own)
            cohort.update({f: sum(own.values()) for f in own})
        for own in v.values():
            all_v.update(own)
        ratio = lambda a, b: a / b if b else 0
        w = lambda n, k: wilson(n, k) if math.ceil(round(k, 9)) else 0
        metrics = {
            "cs": lambda u, f: ratio(w(sum(c[u].values()), c[u][f]), w(cohort[f], all_c[f])),
            "ck": lambda u, f: ratio(w(v[u][f], c[u][f]), w(all_v[f], all_c[f])) if v[u][f] else 0,
            "ck_smooth": lambda u, f: ratio(ratio(c[u][f] + 0.1, v[u][f]), w(all_v[f], all_c[f]))}
        for metric, score in metrics.items():
            each = [auc([(sum(score(u, f) for f in values.get(i, ())), (u, i) in clicked) for i in own]) for u, own in shown.items()]
            out[facet, metric] = len(each), sum(each) / len(each) if each else None
    return out


def test_profile_backtest(spark, root):
    lines = [item for line in pq.read_table(f"{root}/content_items.parquet").column("line").to_pylist()
             if (item := json_object(line)) and isinstance(item.get("id"), str)]
    features = {name: defaultdict(set) for name in ("category", "secondCate", "tag", "from", "categoryDfrom", "categoryTag")}
    for item in lines:
        category, second, tag = ([x for x in item.get(f) or [] if x is not None] for f in ("category", "secondCate", "tag"))
        source = (item.get("from") or "").strip()
        source = [source] if source not in ("", "null") else []
        for name, values in zip(features, (category, second, tag, source, [f"{a}-{b}" for a in category for b in source],
                                           [f"{a}-{b}" for a in category for b in tag])):
            features[name][item["id"]].update(values)
    got = {(r.facet, r.metric): (r.users, r.auc) for r in queries.profile_backtest(spark, root).collect()}
    want = backtest(feed_events(root), features, AS_OF - DAY, AS_OF)
    assert len(got) == 18 and got.keys() == want.keys()
    for key, (users, mean) in want.items():
        assert got[key] == (users, mean if mean is None else pytest.approx(mean, abs=1e-9)), key
