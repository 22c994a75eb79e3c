"""Finding all similar pairs among many sets, and the groups that they link.

Sets are arrays of 64-bit hashes, named by a 64-bit id that depends on the
content alone, so equal sets are one. The steps:

1. ``band_keys`` routes: two sets that are similar enough share at least one of
   their keys, but for a stated, tiny chance.
2. ``shared_keys`` drops keys that one set has alone, and repeated groups.
3. ``links`` searches every group with an R-tree over count vectors and checks
   the survivors exactly. It returns enough links to connect all that is
   linked, not all pairs of a group.
4. ``components`` follows the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from affinis.llm.stages import discard, staged
from affinis.llm.words import mix

#: Hash groups that a set's members are counted in: the dimensions of the tree.
DIMENSIONS = 256
#: Points under one node of the tree.
FAN_OUT = 16
#: Bits of an ``IdFilter``: ids are hashes, of which it looks at the first 24 bits.
SLOTS = 1 << 24
#: Sets that one task searches; larger groups are split.
GROUP_SETS = 8192
#: One in so many groups is searched first.
FIRST_GROUPS = 4

_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def set_id(members: np.ndarray) -> int:
    """A signed 64-bit id of a set of hashes, whatever their order."""
    return int((mix(members).sum(dtype=np.uint64) + np.uint64(len(members))).astype(np.int64))


def band_keys(members: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash keys: each joins ``rows`` minima, so similarity s shares a given key with chance s ** rows."""
    factors = _FACTORS[:bands * rows, None]
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(members), 4096):
        least = np.minimum(least, (factors * members[at:at + 4096]).min(axis=1))
    key = np.arange(bands, dtype=np.uint64)
    for column in mix(least).reshape(bands, rows).T:
        key = mix(key * np.uint64(31) + column)
    return key.astype(np.int64)


class CountTree:
    """An R-tree over count vectors: how many members of a set fall into each hash group.

    The overlap of two sets is at most the sum of the smaller counts. For a node,
    the largest counts below it give a bound for all its sets at once.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.counts = np.stack([np.bincount((s % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS)
                                for s in sets]).astype(np.int32)
        # Similar sets have similar sizes and similar coarse counts, so they become neighbours.
        coarse = self.counts.reshape(len(sets), 4, -1).sum(2)
        self.order = np.lexsort((*coarse.T, self.sizes))
        self.left = np.ones(len(sets), bool)
        groups = np.arange(0, len(sets), FAN_OUT)
        self.high = np.maximum.reduceat(self.counts[self.order], groups)
        self.smallest = np.minimum.reduceat(self.sizes[self.order], groups)
        self.largest = np.maximum.reduceat(self.sizes[self.order], groups)

    def remove(self, points: np.ndarray) -> None:
        self.left[points] = False

    def search(self, point: int, percent: int) -> np.ndarray:
        """Sets left in the tree that may be at least ``percent`` similar to one of them."""
        own, size = self.counts[point], self.sizes[point]
        least = lambda other: percent * (size + other) / (100 + percent)  # the overlap that this similarity needs
        alive = np.logical_or.reduceat(self.left[self.order], np.arange(0, len(self.order), FAN_OUT))
        nodes = np.flatnonzero(alive & (self.smallest * percent <= 100 * size) & (self.largest * 100 >= percent * size))
        nodes = nodes[np.minimum(self.high[nodes], own).sum(1) >= least(self.smallest[nodes])]
        found = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        found = self.order[found[found < len(self.order)]]
        found = found[self.left[found]]
        return found[np.minimum(self.counts[found], own).sum(1) >= least(self.sizes[found])]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending sets have a Jaccard similarity of ``percent`` or more."""
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    both = int((b[at] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def spanning_links(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all sets connected by similarity: each set and the first of its component."""
    tree = CountTree(sets)
    for seed in range(len(sets)):
        if not tree.left[seed]:
            continue
        tree.remove(seed)
        reached = [seed]
        while reached:
            point = reached.pop()
            for other in tree.search(point, percent):
                if similar(sets[point], sets[other], percent):
                    tree.remove(other)
                    reached.append(other)
                    yield seed, int(other)


def shared_keys(keys: DataFrame) -> DataFrame:
    """Rows (key, id) of keys that several ids have; of keys with the same ids, one stays."""
    counted = keys.repartition("key").distinct().withColumn("n", F.count("*").over(Window.partitionBy("key")))
    shared = staged(counted.where("n > 1"), "shared-keys")
    kept = shared.groupBy("key").agg(F.first("n").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids")) \
        .groupBy("n", "ids").agg(F.min("key").alias("key"))
    groups = staged(shared.join(kept.select("key"), "key", "left_semi"), "shared-groups")
    discard(shared)
    return groups


class IdFilter:
    """A fixed-size bit map of ids: says "no" only to ids that were not put in."""

    def __init__(self, ids: DataFrame):
        words = ids.selectExpr("int(shiftrightunsigned(id, 40)) AS slot") \
            .selectExpr("int(slot DIV 32) AS word", "shiftleft(1, slot % 32) AS bit") \
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()  # at most SLOTS / 32 rows
        self.words = np.zeros(SLOTS // 32, np.int32)
        self.words[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int32)

    def has(self, ids: np.ndarray) -> np.ndarray:
        slot = (np.asarray(ids, np.int64).view(np.uint64) >> np.uint64(40)).astype(np.int64)
        return (self.words[slot // 32] >> (slot % 32).astype(np.int32)) & 1 == 1


def meetings(groups: DataFrame, tied: DataFrame, group_sets: int) -> DataFrame:
    """Where sets of split ``groups`` (key, id, parts, part) meet those of other parts: key, part, block, id.

    All sets outside a group's largest component in ``tied`` (id, component) are
    dealt to blocks of about ``group_sets``, and each block meets each part.
    """
    found = groups.join(tied, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = found.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                       (F.sum("count") - F.max("count")).alias("others")) \
        .where("others > 0").withColumn("blocks", F.ceil(F.col("others") / group_sets).cast("int")).drop("others")
    found = found.join(largest, "key")
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    parts = found.withColumn("block", upto("blocks"))
    others = found.where("component != largest").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")) \
        .withColumn("part", upto("parts"))
    names = ["key", "part", "block", "id"]
    return parts.select(names).union(others.select(names)).distinct()


def links(groups: DataFrame, sets: DataFrame, percent: int, group_sets: int = GROUP_SETS) -> DataFrame:
    """Links (a, b) between the sets (id, members) that share a key in ``groups`` (key, id, n).

    Copies meet in many groups, and each group needs their members. So a part of
    the groups is searched first. Groups whose sets are all connected by then
    have nothing to add, and only the others are searched as well.

    A group of more than ``group_sets`` is split. The parts are linked on their
    own first. Then all sets outside the group's largest component meet every
    part, block by block, so that no link between two parts is lost and no task
    holds more than a part and a block.
    """
    parts = F.ceil(F.col("n") / group_sets).cast("int")
    groups = groups.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))

    def search(table: pa.Table) -> pa.Table:
        ids, place = np.unique(table.column("id").to_numpy(), return_index=True)
        values = table.column("members").take(pa.array(place)).to_pylist()
        pairs = list(spanning_links([np.frombuffer(v, np.uint64) for v in values], percent))
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table([ids[a], ids[b]], names=["a", "b"])

    def linked(rows: DataFrame, name: str) -> DataFrame:
        return staged(rows.select("key", "part", "block", "id").join(sets, "id").groupBy("key", "part", "block")
                      .applyInArrow(search, "a long, b long").distinct(), name)

    groups = groups.withColumn("first", F.pmod(F.xxhash64("key"), F.lit(FIRST_GROUPS)) == 0)
    within = linked(groups.where("first").withColumn("block", F.lit(0)), "links-first")
    others = groups.where("NOT first")
    component = F.coalesce("component", "id")
    apart = others.join(components(within), "id", "left").groupBy("key") \
        .agg(F.min(component).alias("low"), F.max(component).alias("high")).where("low != high")
    within = within.union(linked(others.join(apart, "key", "left_semi").withColumn("block", F.lit(0)), "links"))
    split = groups.where("parts > 1")
    if split.isEmpty():
        return within
    return within.union(linked(meetings(split, components(within), group_sets), "links-across"))


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is connected to, for every id in ``edges`` (a, b).

    Each round ties an id's neighbours to the smallest of them, by turns among
    larger and smaller ids, until every id is tied to its component's smallest.
    Rounds grow with the logarithm of the longest chain. Only minima are
    gathered per id, so one with very many links is no burden to a task.
    """

    def stored(pairs: DataFrame) -> DataFrame:
        return staged(pairs.distinct(), "components")

    def all_tied(pairs: DataFrame) -> bool:
        """Whether each id is tied to a single smaller one, which is tied to none."""
        ends = pairs.selectExpr("a AS id", "1 AS up", "0 AS down").union(pairs.selectExpr("b", "0", "1"))
        ids = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return ids.where("up > 1 OR (up = 1 AND down = 1)").agg(F.count("*")).first()[0] == 0

    pairs = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not all_tied(pairs):
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least.where("a != least").select("a", F.col("least").alias("b")))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least.select("a", F.col("least").alias("b")))
        pairs = stored(smaller)
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .union(pairs.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()
