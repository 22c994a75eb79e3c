from affinis.llm import licenses


def scanned(spark, rows):
    files = spark.createDataFrame(rows, "path string, text string, licence int, term string")
    return {r.path: (r.licence, r.licence_path) for r in licenses.scan(files).collect()}


def test_own_and_inherited_licences(spark):
    prose = "some words about a license and the version of a story\n" * 3
    rows = [("LICENSE", "Released under the MIT License."), ("a/x.py", "code\n# Licensed under the Apache License, Version 2.0."),
            ("a/y.py", prose), ("a/b/COPYING.txt", "\nThis work is licensed under the GNU General Public License, version 3."),
            ("a/b/c/d/z", ""), ("a/bc/z", None), ("a/b/license.md", "nothing"), ("top", "x " * 50000), (None, "Released under the MIT License.")]
    got = scanned(spark, [(p, t, 1, "x") for p, t in rows])
    assert got == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.py": ("Apache-2.0", "a/x.py"), "a/y.py": ("MIT", "LICENSE"),
        "a/b/COPYING.txt": ("GPL-3.0", "a/b/COPYING.txt"), "a/b/c/d/z": ("GPL-3.0", "a/b/COPYING.txt"),
        "a/bc/z": ("MIT", "LICENSE"), "a/b/license.md": ("GPL-3.0", "a/b/COPYING.txt"), "top": ("MIT", "LICENSE"),
        None: (None, None)}


def test_empty_table_and_every_template_finds_itself(spark):
    assert scanned(spark, []) == {}
    rows = [(f"d{i}/f", f"intro\n{text}.\nend", 0, "") for i, (_, text) in enumerate(licenses.TEMPLATES)]
    got = scanned(spark, rows)
    assert [got[f"d{i}/f"][0] for i in range(len(rows))] == [name for name, _ in licenses.TEMPLATES]
    assert set(scanned(spark, [(f"f{i}", "plain text", 0, "") for i in range(3)]).values()) == {(None, None)}


def test_whole_table_finds_every_notice(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("string(doc_id) path", "text")
    notices = {"Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT",
               "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
               "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0"}
    want = {}
    for r in docs.collect():
        found = {notices[line] for line in r.text.split("\n") if line in notices}
        if found:
            want[r.path] = min(found)
    assert want and {r.path: r.licence for r in licenses.detect(docs).collect()} == want
