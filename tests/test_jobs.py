"""End-to-end jobs, writes, failure modes and small hand-built inputs."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from affinis.functions.scoring import wilson_lower
from affinis.operators import weblog as wl
from affinis.plans import cells, devicelog, profiling, weblog
from affinis.session import work_dir
from affinis.sources.tables import read_table


def test_wilson_values(spark):
    cases = [(1, 1, 0.20654931437723742), (2, 1, 0.09453120573423072), (2, 2, 0.3423802275066531),
             (3, 3, 0.4385029682449545), (4, 4, 0.5101091635454027), (10, 1, 0.01787621309507289),
             (10, 5, 0.236593090512564), (100, 10, 0.055229137060675094), (1000, 1, 0.00017654637062607817),
             (5, 0, 0.0), (1, 3, 0.4385029682449545), (0.99 * 100, 1.5, None)]
    cases[-1] = (0.99 * 100, 1.5, _w(99, 2))
    df = spark.createDataFrame([(float(n), float(k)) for n, k, _ in cases], "n double, k double")
    got = [r[0] for r in df.select(wilson_lower("n", "k")).collect()]
    for (n, k, want), value in zip(cases, got):
        assert value == pytest.approx(want, rel=1e-14, abs=1e-17)
    assert spark.createDataFrame([(None, 1.0)], "n double, k double").select(wilson_lower("n", "k")).first()[0] is None


def _w(n, k):
    """Plain-Python Wilson lower bound for whole n >= k > 0."""
    z = 1.959963984540054
    p = k / n
    return (p + z * z / (2 * n) - z * ((p * (1 - p) / n + z * z / (4 * n * n)) ** 0.5)) / (1 + z * z / n)


def test_worked_example(spark):
    # made-up events and items for the test; every event is one second old
    from affinis.operators import facets as fc, interactions as ia, scoring as sc
    as_of = 1_000_000_000
    clicks = [("u1", "i1"), ("u1", "i1"), ("u1", "i3"), ("u2", "i2"), ("u3", "i3")]
    views = [("u1", "i1"), ("u1", "i2"), ("u1", "i3"), ("u2", "i2"), ("u2", "i3"), ("u2", "i4")]
    ev = spark.createDataFrame([(u, i, "click", as_of - 1000, "d") for u, i in clicks]
                               + [(u, i, "inview", as_of - 1000, "d") for u, i in views]
                               + [("u1", "unknown", "click", as_of - 1000, "d")],
                               "user_id string, item_id string, kind string, ts_ms long, log_day string")
    items = spark.createDataFrame([("i1", ["a"]), ("i2", ["a"]), ("i3", ["b"]), ("i4", ["c"])],
                                  "id string, tag array<string>").withColumn("category", F.lit(None).cast("array<string>"))
    stats = sc.interest_stats(ia.dedup_interactions(ev, as_of), fc.item_features(items, (fc.Facet("tag", "array", "tag"),)))
    got = {}
    for metric in ("cs", "ck", "ck_smooth"):
        for r in sc.score(stats, metric).collect():
            got[(r.user_id, r.feature, metric)] = round(r.score, 6)
    assert got == {
        ("u1", "a", "cs"): 0.455222, ("u1", "b", "cs"): 0.455222, ("u2", "a", "cs"): 0.994653,
        ("u3", "b", "cs"): 0.994653, ("u1", "a", "ck"): 0.455222, ("u1", "b", "ck"): 0.603275,
        ("u2", "a", "ck"): 0.994653, ("u1", "a", "ck_smooth"): 2.650997, ("u1", "b", "ck_smooth"): 3.215753,
        ("u2", "a", "ck_smooth"): 5.301995, ("u2", "b", "ck_smooth"): 0.295023, ("u2", "c", "ck_smooth"): 0.0}


def test_cells_upsert_rerun_is_stable(spark, sf001):
    a = {tuple(r) for r in cells.cells_upsert(spark, sf001).collect()}
    b = {tuple(r) for r in cells.cells_upsert(spark, sf001).collect()}
    assert a == b


def test_cells_put_rules(spark):
    from affinis.operators import cells as ce
    schema = "row_key string, family string, qualifier string, value binary, version long"
    store = spark.createDataFrame([("r", "info", "a", b"old", 5), ("r", "info", "b", b"keep", 9)], schema)
    puts = spark.createDataFrame([("r", "info", "a", b"put", 5), ("r", "info", "a", b"zzz", 5),
                                  ("r", "info", "b", b"older", 1), ("r", "info", "c", None, 7),
                                  ("s", "info", "a", b"new", 1)], schema)
    got = {(r.row_key, r.qualifier): (bytes(r.value), r.version) for r in ce.upsert(store, puts).collect()}
    assert got == {("r", "a"): (b"zzz", 5), ("r", "b"): (b"keep", 9), ("s", "a"): (b"new", 1)}


def test_hive_load_appends(spark, sf001):
    from affinis.sources import catalog
    folder = work_dir(spark, "test_person_table")
    lines = read_table(spark, sf001, "person_lines").select("line")
    first = catalog.load_text_table(spark, "test_people", f"{folder}/data", lines).count()
    second = catalog.load_text_table(spark, "test_people", f"{folder}/data", lines).count()
    assert second == 2 * first == 2 * lines.where("line <> ''").count()


def test_ip_range_edges(spark):
    from affinis.operators import weblog as wl
    ranges = spark.createDataFrame([(100, 200, "A", None, None), (65536 * 3, 65536 * 5 + 10, "B", "1", "2")],
                                   "lo long, hi long, city string, x string, y string")
    ips = spark.createDataFrame([(v,) for v in (99, 100, 200, 201, 65536 * 4, 65536 * 5 + 10, 65536 * 5 + 11, None)],
                                "ip_long long")
    got = {r.ip_long: r.city for r in wl.locate(ips, ranges).collect()}
    assert got == {99: None, 100: "A", 200: "A", 201: None, 65536 * 4: "B", 65536 * 5 + 10: "B",
                   65536 * 5 + 11: None, None: None}


def test_ipv4_validation(spark):
    # made-up addresses for the test
    from affinis.functions.net import ipv4_to_long
    vals = ["1.2.3.4", "", "-", "300.1.2.3", "1.2.3", " 1.2.3.4", "a.b.c.d", "255.255.255.255", "+1.2.3.4"]
    df = spark.createDataFrame([(v,) for v in vals], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long("ip")).collect()]
    assert got == [16909060, None, None, None, None, None, None, 4294967295, None]


def test_range_problems(spark):
    from affinis.operators import weblog as wl
    ranges = spark.createDataFrame(
        [(0, 100, "A"), (10, 20, "B"), (30, 40, "C"), (200, 150, "D"), (300, 65536 * 3, "E"),
         (65536 * 2, 65536 * 2 + 5, "F"), (65536 * 4, 65536 * 4 + 9, "G")],
        "lo long, hi long, city string").withColumn("x", F.lit(None).cast("string")).withColumn(
        "y", F.lit(None).cast("string"))
    got = {(r.problem, r.lo) for r in wl.range_problems(ranges).collect()}
    assert got == {("overlap", 10), ("overlap", 30), ("inverted", 200), ("overlap", 65536 * 2)}


def test_profile_from_day_folders_of_text(spark, sf001, tmp_path):
    feed, items = read_table(spark, sf001, "feed_events"), read_table(spark, sf001, "content_items")
    for kind in ("click", "inview"):
        for row in feed.where(F.col("kind") == kind).select("log_day").distinct().collect():
            feed.where((F.col("kind") == kind) & (F.col("log_day") == row.log_day)).select("line") \
                .write.text(f"{tmp_path}/{kind}/{row.log_day}")
    items.select("line").write.text(f"{tmp_path}/items")
    lists = [",".join(sorted(glob.glob(f"{tmp_path}/{kind}/*"))) for kind in ("click", "inview")]
    got = profiling.run_profile_on_text(spark, lists[0] + ",", lists[1], f"{tmp_path}/items", profiling.NEWS, f"{tmp_path}/out")
    want = profiling.news_profile(spark, sf001)
    rounded = ["user_id", "token", F.round("value", 9)]
    assert got.count() == want.count() > 0
    assert got.select(*rounded).exceptAll(want.select(*rounded)).isEmpty()


def test_log_records_span_lines(spark, tmp_path):
    # made-up log text for the test
    (tmp_path / "log.txt").write_text("first\nline two\ndata_logsecond data_log \n data_logthird\n")
    got = {r.record.strip() for r in devicelog.log_records(spark, str(tmp_path)).collect()}
    assert got - {""} == {"first\nline two", "second", "third"}


def test_unlocated_requests_are_reported(spark, tmp_path):
    ips = spark.createDataFrame([("0.0.0.5", 5), ("0.0.0.5", 5), ("0.0.0.99", 99), ("x", None)], "ip string, ip_long long")
    ranges = spark.createDataFrame([(0, 9, "A", "1", None)], "lo long, hi long, city string, x string, y string")
    got = weblog.geolocate_counts(wl.locate(ips, ranges), str(tmp_path))
    assert [tuple(r) for r in got.collect()] == [("A", "1", None, 2)]
    report = spark.read.json(f"{tmp_path}/report").first()
    assert (report.unlocated, report.invalid_ip, report.requests) == (2, 1, 4)
