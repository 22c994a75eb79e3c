"""Relational basics on small hand-built rows."""

from pyspark.sql import functions as F

from affinis.operators import relational as rel
from affinis.functions.scoring import decay_weight


def test_map_filter_and_sort(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 11)], "x int")
    got = [r.x for r in rel.map_filter(df, "x", 2, 5).orderBy(F.desc("x")).collect()]
    assert got == [20, 18, 16, 14, 12, 10, 8, 6]


def test_set_operations_and_sum(spark):
    a = spark.createDataFrame([(7,), (7,), (None,), (20,)], "v int")
    b = spark.createDataFrame([(20,), (-1,), (None,), (20,)], "v int")
    values = lambda df: sorted((r.v for r in df.collect()), key=str)
    assert values(rel.union_distinct(a, b)) == [-1, 20, 7, None]
    assert values(rel.intersect(a, b)) == [20, None]
    assert rel.union_all(a, b).count() == 8
    assert rel.global_sum(a, "v").first()[0] == 34


def test_pair_join(spark):
    a = spark.createDataFrame([("x", 1), ("x", 2), ("y", 3), (None, 4)], "k string, a int")
    b = spark.createDataFrame([("x", 5), ("z", 6), (None, 7), ("x", 8)], "k string, b int")
    assert sorted(tuple(r) for r in rel.pair_join(a, b, "k").collect()) == \
        [("x", 1, 5), ("x", 1, 8), ("x", 2, 5), ("x", 2, 8)]


def test_decay_edges(spark):
    as_of = 10 * 86_400_000
    df = spark.createDataFrame([(as_of,), (as_of - 1,), (as_of - 86_400_000,), (as_of - 86_400_001,),
                                (as_of + 86_400_000,)], "ts long")
    got = [r[0] for r in df.select(decay_weight("ts", as_of)).collect()]
    assert got == [1.0, 0.99, 0.99, 0.99 ** 2, 1 / 0.99]


def test_rank_by_count_ties(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("é", 2)], "word string, count long")
    got = [(r.word, r.rank) for r in rel.rank_by_count(counts).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3), ("é", 4)]
    top = [(r.word, r.rank) for r in rel.rank_by_count(counts, k=2).collect()]
    assert sorted(top, key=lambda t: t[1]) == [("c", 1), ("a", 2)]
