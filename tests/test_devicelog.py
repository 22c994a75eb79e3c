"""Device-log queries against a plain-Python reading of the same rules."""

import re
from collections import Counter
from datetime import datetime

import pytest

from affinis.operators.devicelog import peak_audience
from affinis.plans import devicelog as D
from affinis.sources.tables import read_table

EVENT = ("com", "tv", "net")


def fragments(dt, line):
    pieces = [p.rstrip(" ") for p in re.split(r"(?<!=)" + re.escape(dt) + " ", line)]
    return [p for p in pieces if len(p) > 10 and not p.startswith(("deviceProp", "debugInfo"))]


def events(dt, line):
    props, out = None, []
    for f in fragments(dt, line):
        if f.startswith(EVENT):
            out.append((props, f))
        else:
            props = f.split("data=", 1)[0]
            if "data=" in f and f.split("data=", 1)[1] != "":
                out.append((props, f.split("data=", 1)[1]))
    return out


def prop_map(props):
    m = {}
    for pair in props.split("&"):
        k = pair.split("=", 1)[0]
        v = pair.split("=", 1)[1].split("=", 1)[0] if "=" in pair else None
        if k != "":
            m[k] = v if v != "" else None
    return m


def decode(event):
    if ",{" in event:
        package, body = event.split(",{", 1)
        body = body[:-1] if body.endswith("}") else body
        fields = body.split(",")
    else:
        package, fields = event, []

    def f(k):
        if k > len(fields):
            return None
        v = fields[k - 1]
        return v[len(f"{k}="):] if v.startswith(f"{k}=") else v
    out = dict(package_name=package, start_time=None, end_time=None, origin=None, program_name=None,
               total_duration=None, duration=None)
    first = fields[0] if fields else None
    if first is not None and re.match(r"^1=[0-9]{4}-", first):
        out.update(start_time=f(1), end_time=f(2))
    elif first == "1=null":
        out.update(start_time=f(5), end_time=f(6))
    elif first == "1=qiyi":
        out.update(origin=f(1), program_name=f(3), total_duration=f(4), duration=f(5))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def raw(spark, folder):
    return [(r.dt, r.line) for r in read_table(spark, folder, "device_log").collect()]


def test_fragments(spark, folder, raw):
    want = Counter((dt, line, i, "event" if f.startswith(EVENT) else "header", f)
                   for dt, line in raw for i, f in enumerate(fragments(dt, line)))
    got = Counter(tuple(r) for r in D.devlog_fragments(spark, folder).collect())
    assert got == want


def test_attach_header(spark, folder, raw):
    want = Counter((dt, line, i, p, e) for dt, line in raw for i, (p, e) in enumerate(events(dt, line))
                   if p is not None)
    got = Counter(tuple(r) for r in D.devlog_attach_header(spark, folder).collect())
    assert got == want


def test_header_map(spark, folder, raw):
    want = Counter()
    for dt, line in raw:
        for f in fragments(dt, line):
            if not f.startswith(EVENT):
                m = prop_map(f.split("data=", 1)[0])
                want[(dt, tuple(sorted(m.items())), m.get("clienttype"), m.get("macline"), m.get("version"))] += 1
    got = Counter((r.dt, tuple(sorted(r.props.items())), r.client_type, r.mac_line, r.version)
                  for r in D.devlog_header_map(spark, folder).collect())
    assert got == want


def test_decode_and_etl(spark, folder, raw):
    cols = ("package_name", "start_time", "end_time", "origin", "program_name", "total_duration", "duration")
    want = Counter()
    for dt, line in raw:
        for _, e in events(dt, line):
            d = decode(e)
            want[(dt,) + tuple(d[c] for c in cols)] += 1
    got = Counter(tuple(r) for r in D.devlog_decode(spark, folder).select("dt", *cols).collect())
    assert got == want
    etl = D.device_log_etl(spark, folder)
    assert etl.count() == sum(want.values())


def test_program_views(spark, folder, raw):
    views, secs = Counter(), {}
    for dt, line in raw:
        for _, e in events(dt, line):
            d = decode(e)
            body = e.split(",{", 1)[1] if ",{" in e else ""
            if body.split(",")[0] == "1=qiyi":
                key = (dt, d["program_name"])
                views[key] += 1
                dur = d["duration"]
                if dur is not None and re.fullmatch(r"-?[0-9]+", dur):
                    secs[key] = secs.get(key, 0) + int(dur)
    got = {(r.dt, r.program_name): (r.views, r.watched_seconds) for r in D.devlog_program_views(spark, folder).collect()}
    assert got == {k: (v, secs.get(k)) for k, v in views.items()}


def test_payload_date_does_not_cut(spark):
    # made-up log line for the test
    line = ("2024-03-05 mac=aa&clienttype=X&macline=&version=4.0=beta&version=5&data=com.a.b,"
            "{1=2024-03-05 10:00:00,2=2024-03-05 11:00:00,3=1} 2024-03-05 short "
            "2024-03-05 tv.player,{1=null,2=a,3=b,4=c,5=s,6=e}")
    df = spark.createDataFrame([("2024-03-05", line)], "dt string, line string")
    from affinis.operators import devicelog as dl
    rows = dl.decoded_rows(df).collect()
    assert [(r.package_name, r.start_time, r.end_time) for r in rows] == [
        ("com.a.b", "2024-03-05 10:00:00", "2024-03-05 11:00:00"), ("tv.player", "s", "e")]
    assert rows[0].client_type == "X" and rows[0].mac_line is None and rows[0].version == "5"


def test_etl_rerun_replaces_only_its_day(spark, sf001):
    from pyspark.sql import functions as F
    from affinis.operators import devicelog as dl
    from affinis.session import work_dir
    path = work_dir(spark, "test_viewing_records")
    records = dl.viewing_records(read_table(spark, sf001, "device_log"))
    D.write_viewing_records(records, path)
    days = sorted(r.dt for r in records.select("dt").distinct().collect())
    before = {r.dt: r["count"] for r in spark.read.schema(dl.ETL_SCHEMA).parquet(path).groupBy("dt").count().collect()}
    D.write_viewing_records(records.where(F.col("dt") == days[0]).limit(1), path)
    after = {r.dt: r["count"] for r in spark.read.schema(dl.ETL_SCHEMA).parquet(path).groupBy("dt").count().collect()}
    assert after[days[0]] == 1
    assert {d: n for d, n in after.items() if d != days[0]} == {d: n for d, n in before.items() if d != days[0]}


@pytest.mark.parametrize("name", ["devlog_fragments", "devlog_decode", "devlog_program_views",
                                  "devlog_attach_header", "device_log_etl", "devlog_header_map"])
def test_against_sql(spark, folder, name):
    from affinis.plans import devicelog_sql
    from support import compare_with_sql
    compare_with_sql(getattr(D, name)(spark, folder), getattr(devicelog_sql, name.upper() + "_SQL"), folder)


def viewings(rows):
    """(dt, package, start, end) of every event that ends after it started."""
    stamp = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    for dt, line in rows:
        for _, event in events(dt, line):
            package, found, rest = event.partition(",{")
            fields = (rest[:-1] if rest.endswith("}") else rest).split(",") if found else [""]
            at = (0, 1) if re.match(r"1=\d{4}-", fields[0]) else (4, 5) if fields[0] == "1=null" else ()
            texts = [re.sub(f"^{i + 1}=", "", fields[i]) for i in at if i < len(fields)]
            if len(texts) == 2 and all(re.fullmatch(stamp, t) for t in texts):
                start, end = (datetime.strptime(t, "%Y-%m-%d %H:%M:%S") for t in texts)
                if end > start:
                    yield dt, package, start, end


def peaks(found):
    apps, out = {}, set()
    for dt, package, start, end in found:
        apps.setdefault((dt, package), []).append((start, end))
    for key, own in apps.items():
        level = {at: sum(s <= at < e for s, e in own) for at, _ in own}
        top = max(level.values())
        out.add((*key, len(own), top, min(at for at, n in level.items() if n == top)))
    return out


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_tv_peak_audience(spark, sf001, odd, table):
    root = sf001 if table == "sf0.01" else odd
    rows = [(r.dt, r.line) for r in read_table(spark, root, "device_log").collect()]
    got = D.tv_peak_audience(spark, root).collect()
    assert {tuple(r) for r in got} == peaks(viewings(rows)) and len(got) == len({(r.dt, r.package_name) for r in got})


def test_who_leaves_makes_room_for_who_comes(spark):
    rows = [("d", "app", 0, 10), ("d", "app", 10, 20), ("d", "app", 10, 12), ("d", "app", 15, 18), ("d", "other", 3, 4)]
    got = peak_audience(spark.createDataFrame(rows, "dt string, package_name string, start long, end long")).collect()
    assert {(r.package_name, r.viewings, r.peak, r.peak_at.second) for r in got} == {("app", 4, 2, 10), ("other", 1, 1, 3)}
