"""Visits in the access log against a plain-Python version."""

import os
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from affinis.operators import weblog
from affinis.plans import weblog as queries


def by_source(lines):
    seen, out = defaultdict(list), defaultdict(list)
    for line in lines:
        fields = line.split(" ")
        try:
            at = datetime.strptime(" ".join(fields[3:5]), "[%d/%b/%Y:%H:%M:%S %z]").timestamp()
        except ValueError:
            continue
        parts = fields[10].split("/") if len(fields) > 10 else []
        host = parts[2].replace('"', "") if len(parts) > 2 else ""
        seen[fields[0]].append((at, not host or host == "-", host or "-"))
    for visitor, own in seen.items():
        visit = []
        for line in sorted(own) + [(float("inf"), True, "-")]:
            if visit and line[0] - visit[-1][0] > 1800:
                out[visit[0][2]].append((visitor, len(visit)))
                visit = []
            visit.append(line)
    return {(source, len(v), len({x for x, _ in v}), sum(n for _, n in v), sum(n == 1 for _, n in v)) for source, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_referrer_visits(spark, sf001, odd, folder):
    root = odd if folder == "odd" else sf001
    lines = pq.read_table(os.path.join(root, "access_log.parquet"))["line"].to_pylist()
    rows = queries.referrer_visits(spark, root).collect()
    assert {tuple(r) for r in rows} == by_source(lines) and len(rows) == len(by_source(lines))


def test_visits_end_after_more_than_thirty_minutes(spark):
    line = lambda who, time, referrer: f'{who} - - [01/Feb/2024:{time} +0000] "GET / HTTP/1.1" 200 5 {referrer} "x"'
    lines = [line("a", "10:00:00", '"http://b.org/1"'), line("a", "10:00:00", '"http://a.org/1"'), line("a", "10:00:00", '"-"'),
             line("a", "10:30:00", '"http://c.org/"'), line("a", "11:00:01", '"http://c.org"'), line("b", "09:00:00", '"-"'),
             line("b", "99:00:00", '"-"'), "b", ""]
    got = {tuple(r) for r in weblog.visits_by_source(spark.createDataFrame([(x,) for x in lines], "line string")).collect()}
    assert got == by_source(lines) == {("a.org", 1, 1, 4, 0), ("c.org", 1, 1, 1, 1), ("-", 1, 1, 1, 1)}
    assert weblog.visits_by_source(spark.createDataFrame([], "line string")).count() == 0
