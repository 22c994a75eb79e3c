"""Passages that repeat across texts, exactly or nearly, and their removal.

Texts are cut into paragraphs at line ends, and at about every second end of a
sentence. Which ones is decided by the sentence's last word, so that a passage is
cut alike wherever it stands, also in the middle of a line. Paragraphs get
MinHash keys; those that collide are compared exactly, and all that are linked
form one component, of which only the first occurrence stays.

A long passage may hold no whole paragraph, as in verse, lists and code. So every
run of ``PASSAGE_WORDS`` words that repeats exactly is found as well, wherever it
stands, and neighbouring runs join to passages that reach to their real ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from affinis.llm.similar import _FACTORS, IdFilter, components, links, shared_keys
from affinis.llm.stages import discard, staged
from affinis.llm.words import NON_SPACE, Words, mix, runs, words_of
from affinis.sources.tables import table_path

#: Paragraphs with fewer words are common phrases, not copies.
LEAST_WORDS = 8
SHINGLE_WORDS = 5
PERCENT = 80
#: Keys of two minima: 99.8 % of paragraphs that are 80 % similar collide, and 99.995 % of those that are 90 %.
BANDS = 6
#: Passages of so many words are found wherever they begin and end.
PASSAGE_WORDS = 50
#: Each run of ``PASSAGE_WORDS`` words is looked up by one run of so many words within it.
MARK_WORDS = 20
#: Stretches whose runs a task remembers to have named.
KNOWN_STRETCHES = 100_000

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


class Paragraphs(NamedTuple):
    text: np.ndarray      # index of the text
    start: np.ndarray     # bytes [start, end) within it, with the white space that follows
    end: np.ndarray
    n_words: np.ndarray
    id: np.ndarray        # a hash of the words
    begins: np.ndarray    # hashes[begins:ends] are the paragraph's shingles
    ends: np.ndarray
    hashes: np.ndarray


def paragraphs(texts: pa.Array, least_words: int = LEAST_WORDS) -> Iterator[Paragraphs]:
    """The paragraphs of ``least_words`` or more words of all texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else None
    for words in words_of(texts, NON_SPACE):
        if len(words.hashes) < SHINGLE_WORDS:
            continue
        own = offsets[words.row:words.row + len(words.first)]
        data = np.frombuffer(texts.buffers()[2], np.uint8)[own[0]:own[-1]]
        text = np.repeat(np.arange(len(own) - 1), np.diff(words.first))
        base = own[text] - own[0]
        lines = np.concatenate([[0], np.cumsum(data == 0x0A)])
        following = np.append(words.start[1:] + base[1:], len(data))
        cut = lines[following] > lines[words.end + base]
        cut |= _ENDS_SENTENCE[data[words.end + base - 1]] & (words.hashes & np.uint64(1) == 1)
        cut[words.first[1:][np.diff(words.first) > 0] - 1] = True
        last = np.flatnonzero(cut)
        first = np.concatenate([[0], last[:-1] + 1])
        long = last - first + 1 >= max(least_words, SHINGLE_WORDS)
        first, last = first[long], last[long]
        hashes = runs(words.hashes, SHINGLE_WORDS)
        ends = last - SHINGLE_WORDS + 2
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
        within = np.minimum(following[last], own[text[last] + 1] - own[0]) - base[last]
        yield Paragraphs(words.row + text[first], words.start[first], within, last - first + 1,
                         mix(sums[ends] - sums[first] + (last - first).astype(np.uint64)).view(np.int64),
                         first, ends, hashes)


def _keys(p: Paragraphs) -> np.ndarray:
    """MinHash keys of each paragraph, as rows."""
    spans = np.stack([p.begins, p.ends], 1).ravel()
    hashes = np.append(p.hashes, np.uint64(0))  # so that the last end is a valid position
    least = [np.minimum.reduceat(hashes * factor, spans)[::2] for factor in _FACTORS[:2 * BANDS]]
    return np.stack([mix(mix(a + np.uint64(band)) + b) for band, (a, b) in enumerate(zip(least[::2], least[1::2]))],
                    1).view(np.int64)


class Stretches(NamedTuple):
    """Neighbouring runs of ``PASSAGE_WORDS`` words of one text, as positions among all words."""

    first: np.ndarray  # where the first run begins
    n_runs: np.ndarray
    mark: np.ndarray   # a hash that equal runs have in common
    sums: np.ndarray   # for ``_names``
    short: np.ndarray


def _stretches(words: Words) -> Stretches:
    """All runs, cut wherever their mark changes: the smallest hash of the shorter runs within, leftmost if equal."""
    short, span = runs(words.hashes, MARK_WORDS), PASSAGE_WORDS - MARK_WORDS + 1
    low, at = np.uint64((1 << 20) - 1), np.arange(len(short), dtype=np.uint64)
    least, width = (short & ~low) | (at & low), 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - span + width], least[span - width:])
    place = at[:len(least)] + ((least - at[:len(least)]) & low)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = np.flatnonzero(text[:len(least)] == text[PASSAGE_WORDS - 1:])
    place = place[whole].astype(np.int64)
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(short), dtype=np.uint64)])
    return Stretches(whole[begins], np.diff(begins, append=len(whole)), short[place[begins]].view(np.int64), sums, short)


def _names(of: Stretches, first: np.ndarray, n_runs: np.ndarray) -> np.ndarray:
    """A hash of all words of ``n_runs`` neighbouring runs."""
    words = of.sums[first + n_runs + PASSAGE_WORDS - MARK_WORDS] - of.sums[first]
    return mix(mix(words + n_runs.astype(np.uint64)) + of.short[first]).view(np.int64)


def _each(at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``at``, ``at`` + 1 and so on, ``n`` of them for each element."""
    return np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Passages of ``PASSAGE_WORDS`` or more words of texts (key, text) that occur more than once, word by word.

    Columns as in ``repeated_paragraphs``, with ``key`` for the text's id. Runs
    that overlap their own first occurrence are no copies of it.

    Within a passage, stretches of runs are alike in all copies and are compared
    as one. Only where the same mark stands in different stretches, as at a
    passage's ends, are single runs compared, and those of equal stretches once.
    So every occurrence of a stretch is one row, however many runs it has.
    """
    spark, key_type = docs.sparkSession, docs.schema["key"].dataType
    schema = T.StructType([T.StructField("name", T.LongType()), T.StructField("key", key_type),
                           *(T.StructField(n, T.LongType()) for n in ("at", "n", "start", "end")),
                           *(T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("starts", "ends")),
                           T.StructField("runs", T.ArrayType(T.LongType()))])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), NON_SPACE):
                if len(words.hashes) >= PASSAGE_WORDS:
                    found = _stretches(words)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.mark), pa.array(_names(found, found.first, found.n_runs).astype(np.int32))], ["id", "name"])

    repeated = staged(docs.select("text").mapInArrow(mark, "id long, name int").groupBy("id").agg(
        F.count("*").alias("n"), (F.min("name") != F.max("name")).alias("varied")).where("n > 1"), "passage-marks")
    filters = spark.sparkContext.broadcast((IdFilter(repeated.select("id")), IdFilter(repeated.where("varied").select("id"))))
    discard(repeated)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches; those of varied marks with the bytes of each run, and the runs' names where the stretch is new."""
        wanted, varied = filters.value
        known = set()
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column("text"), NON_SPACE):
                if len(words.hashes) < PASSAGE_WORDS:
                    continue
                found = _stretches(words)
                own = wanted.has(found.mark)
                at, n, times = found.first[own], found.n_runs[own], found.n_runs[own] * varied.has(found.mark[own])
                text = np.searchsorted(words.first, at, "right") - 1

                def end(run: np.ndarray, text: np.ndarray) -> np.ndarray:
                    following = run + PASSAGE_WORDS
                    return np.where(following < words.first[text + 1], np.append(words.start, 0)[np.minimum(
                        following, len(words.start))], sizes[words.row + text])

                names = _names(found, at, n)
                new = np.zeros(len(at), bool)
                new[np.unique(names, return_index=True)[1]] = True
                new &= (times > 0) & np.array([name not in known for name in names.tolist()], bool)
                if len(known) > KNOWN_STRETCHES:
                    known.clear()  # names that come again are merged later on
                known.update(names[new].tolist())
                each, start = _each(at, times), np.repeat(words.start[at], times)
                fresh = _each(at, times * new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), batch.column("key").take(pa.array(words.row + text)).cast(to_arrow_type(key_type)),
                     *(pa.array(x.astype(np.int64)) for x in (
                         at - words.first[text], n, words.start[at], end(at + n - 1, text))),
                     _lists((words.start[each] - start).astype(np.int32), times),
                     _lists((end(each, np.repeat(text, times)) - start).astype(np.int32), times),
                     _lists(_names(found, fresh, np.ones(len(fresh), np.int64)), times * new)], schema.names)

    found = staged(docs.mapInArrow(cut, schema), "passage-stretches")

    # What is compared: the runs of stretches of varied marks, and all other stretches as a whole.
    place = F.struct("key", "at")
    pieces = found.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("n").alias("n")) \
        .join(found.where("size(runs) > 0").select("name", "runs").dropDuplicates(["name"]), "name", "left") \
        .select("name", "first", "last", F.when(F.col("runs").isNull(), F.col("n")).otherwise(1).alias("n"),
                F.posexplode(F.coalesce("runs", F.array("name"))).alias("i", "piece"))
    moved = lambda to: F.struct(F.col(f"{to}.key").alias("key"), (F.col(f"{to}.at") + F.col("i")).alias("at"))
    first = pieces.groupBy("piece").agg(F.min(moved("first")).alias("first"), F.max(moved("last")).alias("last"),
                                        F.max("n").alias("n")).where("first != last") \
        .select("piece", "n", F.col("first.key").alias("first_in"), F.col("first.at").alias("first_at"))
    # The end less the runs so far is the same for all neighbours, so it names the passage.
    so_far = F.sum("n").over(Window.partitionBy("first_in").orderBy("first_at"))
    first = first.withColumn("component", F.xxhash64("first_in", F.col("first_at") + F.col("n") - so_far)).drop("n")
    # Runs ``low`` to ``high`` of a stretch are copies of those of its first text at the same distance from ``origin``.
    shared = pieces.select("name", "n", "i", "piece").join(staged(first, "passage-pieces"), "piece") \
        .groupBy("name", "component", "first_in", (F.col("first_at") - F.col("i")).alias("origin")) \
        .agg(F.min("i").cast("int").alias("low"), F.max(F.col("i") + F.col("n") - 1).cast("int").alias("high"))

    same, distance = F.col("key").eqNullSafe(F.col("first_in")), F.col("at") - F.col("origin")
    of = ["key", "component", "first_in", "removed"]
    copies = found.drop("runs", "n").join(staged(shared, "passage-copies"), "name").where(~same | (distance == 0) | (distance >= PASSAGE_WORDS)) \
        .select("key", "component", "first_in", (~same | (distance != 0)).alias("removed"),
                (F.col("at") + F.col("low")).alias("at"), (F.col("at") + F.col("high") + 1).alias("to"),
                (F.col("start") + F.coalesce(F.get("starts", "low"), F.lit(0))).alias("start"),
                F.coalesce(F.col("start") + F.get("ends", "high"), "end").alias("end")) \
        .repartition("key", "component").distinct()
    in_order = Window.partitionBy(*of).orderBy("at", "to")
    before = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return copies.withColumn("opens", F.when(before.isNull() | (F.col("at") > before), F.col("at"))) \
        .withColumn("passage", F.max("opens").over(in_order)).groupBy(*of, "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max("to") - F.min("at") + PASSAGE_WORDS - 1).alias("n_words")) \
        .select("key", "start", "end", "n_words", "component", "first_in", "removed")


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row per occurrence of a paragraph, or of a longer passage, that occurs more than once.

    ``id_col``; ``start`` and ``end``, its bytes in the UTF-8 text; ``n_words``;
    ``component``, which all its copies share; ``first_in``, the id of the text
    whose occurrence stays (smallest id, then position); and ``removed``, false
    for that occurrence. Null texts have no paragraphs. Rows that repeat an id
    and its text count as one text. Passages and paragraphs may overlap.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key_type = docs.schema["key"].dataType
    schema = T.StructType([T.StructField("key", key_type), *(T.StructField(n, T.LongType()) for n in (
        "start", "end", "n_words", "id")), T.StructField("keys", T.ArrayType(T.LongType()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in paragraphs(batch.column("text")):
                if not len(p.id):
                    continue
                new = np.zeros(len(p.id), bool)
                new[np.unique(p.id, return_index=True)[1]] = True  # equal paragraphs need their keys once
                sizes = np.concatenate([[0], np.cumsum(new * BANDS)])
                keys = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(_keys(p)[new].ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(p.text)).cast(to_arrow_type(key_type)),
                     *(pa.array(x.astype(np.int64)) for x in (p.start, p.end, p.n_words, p.id)), keys], schema.names)

    found = staged(docs.mapInArrow(cut, schema), "paragraphs")
    groups = shared_keys(found.select(F.explode("keys").alias("key"), "id"))
    wanted = spark.sparkContext.broadcast(IdFilter(groups.select("id")))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in paragraphs(batch.column("text")):
                own = np.unique(p.id, return_index=True)[1]
                own = own[wanted.value.has(p.id[own])]
                sets = [np.unique(p.hashes[p.begins[i]:p.ends[i]]).tobytes() for i in own]
                yield pa.RecordBatch.from_arrays([pa.array(p.id[own]), pa.array(sets, pa.binary())], ["id", "members"])

    sets = staged(docs.select("text").mapInArrow(members, "id long, members binary") \
        .join(groups.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "paragraph-shingles")
    linked = components(links(groups, sets, PERCENT))
    # A paragraph that is linked with no other is a component of its own. The join is written, as two steps read it.
    placed = staged(found.drop("keys").join(linked, "id", "left").select(
        "key", "start", "end", "n_words", F.coalesce("component", "id").alias("component")), "paragraph-places")
    discard(found, groups, sets)
    # A common paragraph may have very many occurrences, so they are met by an aggregate and a join.
    place = F.struct("key", "start")
    span = placed.groupBy("component").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    copies = staged(placed.join(span, "component").select(
        "key", "start", "end", "n_words", "component",
        F.col("first.key").alias("first_in"), (place != F.col("first")).alias("removed")), "paragraph-copies")
    discard(placed)
    return copies.union(repeated_runs(docs)).withColumnRenamed("key", id_col)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts without all but the first occurrence of each repeated paragraph or passage.

    Texts of which no word is left are dropped; all others stay, with all their columns.
    """
    names = docs.columns
    of, spans_col = (f"{name}{'_' * max(map(len, names))}" for name in ("of", "cuts"))  # longer than any name there is
    cuts = repeated_paragraphs(docs, id_col, text_col).where("removed") \
        .groupBy(F.col(id_col).alias(of)).agg(F.collect_set(F.struct("start", "end")).alias(spans_col))
    joined = docs.join(cuts, F.col(id_col) == F.col(of), "left").drop(of)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = batch.column(text_col).to_pylist(), []
            for i, spans in enumerate(batch.column(spans_col).to_pylist()):
                if spans:
                    data, left, at = texts[i].encode(), [], 0
                    for span in sorted(spans, key=lambda s: s["start"]):
                        left.append(data[at:max(at, span["start"])])
                        at = max(at, span["end"])
                    texts[i] = b"".join([*left, data[at:]]).decode()
                if not spans or texts[i].strip():
                    keep.append(i)
            columns = [pa.array(texts, pa.string()) if n == text_col else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names).take(pa.array(keep, pa.int64()))

    return joined.mapInArrow(shorten, docs.schema)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage that repeats within or across documents, with what is removed of it."""
    return repeated_paragraphs(spark.read.parquet(table_path(sf_dir, "documents")))
