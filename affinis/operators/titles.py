"""Tags that the catalogue knows, found in the titles of items that have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a title that one row searches; longer titles become several rows.
PIECE = 64


def _ends_word(inside: Column, outside: Column) -> Column:
    """Whether the edge between two characters cuts no run of ASCII letters and digits."""
    plain = "^[0-9A-Za-z]$"
    return ~(inside.rlike(plain) & outside.rlike(plain))


def title_tags(items: DataFrame, piece: int = PIECE) -> DataFrame:
    """Distinct (item_id, tag): known tags in the titles of items without a known tag of their own.

    ``items`` has a row per line of an item: item_id, title, tags (an array). Any
    tag that is not white space alone is known. Case and white space matter; a tag that starts or ends with an ASCII
    letter or digit must not continue a word there, other tags are found inside running text.

    Tags are found by an equi-join on the titles' substrings, so neither
    tags nor titles need to fit in one place. Only substrings as long as some tag are made.
    """
    own = items.select("item_id", F.explode("tags").alias("tag")).where(F.col("tag").rlike(r"(?U)[^\s\x1c-\x1f]"))
    known = own.select("tag").distinct()
    # different lengths, not tags: their number is bounded by the longest tag
    lengths = sorted(row[0] for row in known.select(F.length("tag")).distinct().collect())
    if not lengths:
        return own.select("item_id", "tag")
    titles = items.where("title != ''").select("item_id", "title").distinct().join(own, "item_id", "left_anti")
    # a space at both ends, so that every substring has a character before and after it
    padded = F.concat(F.lit(" "), F.col("title"), F.lit(" "))
    pieces = titles.select("item_id", padded.alias("title"), F.length("title").alias("n")) \
        .select("item_id", "title", "n", F.explode(F.sequence(F.lit(1), F.col("n"), F.lit(piece))).alias("start")) \
        .select("item_id", F.least(F.lit(piece), F.col("n") - F.col("start") + 1).alias("n"),
                F.substring("title", F.col("start"), F.lit(piece + lengths[-1] + 1)).alias("text"))
    char = lambda at: F.substring("text", at, F.lit(1))
    spots = pieces.select("item_id", "text", F.explode(F.sequence(F.lit(2), F.col("n") + 1)).alias("at")) \
        .where(_ends_word(char(F.col("at")), char(F.col("at") - 1))) \
        .select("item_id", "text", "at", F.explode(F.lit(lengths)).alias("n")) \
        .withColumn("end", F.col("at") + F.col("n")).where("end <= length(text)") \
        .where(_ends_word(char(F.col("end") - 1), char(F.col("end"))))
    found = spots.select("item_id", F.substring("text", F.col("at"), F.col("n")).alias("tag"))
    return found.join(known, "tag", "left_semi").select("item_id", "tag").distinct()
