import gzip
import hashlib
import io
import json

from affinis.llm import warc

PAGES = "page_id long, url string, html string, payload string"


def run(spark, rows, folder):
    pages = warc.mark_revisits(spark.createDataFrame(rows, PAGES))
    done = warc.normalise(warc.write_archives(pages, f"file://{folder}/a"), f"file://{folder}/b")
    return done, {r.page_id: r for r in warc.read_archives(done).collect()}


def test_round_trip_of_odd_pages(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(5, "http://a.example/ x\r\ny", long, "z"), (3, None, long, None), (9, "u", long, None), (1, "u", None, None),
            (2, "u", "", None), (4, "u", "short", None), (6, "u", "short", None), (None, "u", "q" * 300, None)]
    done, got = run(spark, rows, tmp_path)
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), None: ("response", None),
        **{i: ("response", None) for i in (1, 2, 4, 6)}}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == \
            (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[page_id].refers_to is not None or bytes(got[page_id].payload) == payload
    assert got[5].target_uri == "http://a.example/%20x%0D%0Ay"
    for (archive,) in done.collect():
        data = open(archive[len("file://"):], "rb").read()
        index = [json.loads(x) for x in open(archive[len("file://"):] + ".idx")]
        assert sum(e["length"] for e in index) == len(data)
        assert all(gzip.decompress(data[e["offset"]:e["offset"] + e["length"]]).startswith(b"WARC/1.1") for e in index)


def test_empty_table_and_truncated_archive(spark, tmp_path):
    assert run(spark, [], tmp_path)[1] == {}
    out = io.BytesIO()
    with gzip.GzipFile(fileobj=out, mode="wb") as f:
        f.write(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    out.seek(0)
    try:
        warc.normalise_stream(out, io.BytesIO())
    except EOFError:
        return
    raise AssertionError("a truncated archive must be reported")


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    first, want = {}, {}
    for r in sorted(rows, key=lambda r: r.page_id):
        payload = (r.html or "").encode()
        seen = first.setdefault(payload, r.page_id) if len(payload) >= 100 else r.page_id
        want[r.page_id] = (len(payload), hashlib.sha256(payload).hexdigest(),
                           *(("response", None) if seen == r.page_id else ("revisit", seen)))
    assert {r[0]: tuple(r)[1:] for r in warc.archived_pages(spark, sf001).collect()} == want
