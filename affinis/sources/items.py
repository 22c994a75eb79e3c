"""Content items (JSON objects) with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.functions.jsonline import one_object, string_of

_ARR = T.ArrayType(T.StringType())

ARRAY_FIELDS = ("category", "secondCate", "tag", "outercate", "outertag",
                "t64", "t128", "t256", "t512", "t1000")

ITEM_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("from", T.StringType())]
    + [T.StructField(f, _ARR) for f in ARRAY_FIELDS])

def parse_items(items: DataFrame, line: str = "line") -> DataFrame:
    """Tolerant parse: one row per input row.

    A line that is one JSON object gives its typed fields (a wrong-typed value is
    NULL, ``[]`` stays empty) and ``corrupt`` NULL; any other line gives NULL
    fields and ``corrupt`` = the line. Keys are matched exactly.
    """
    strings = ("id", "from")
    fields = ", ".join(f"`{f}`: variant" for f in strings) + "".join(f", {f}: array<string>" for f in ARRAY_FIELDS)
    staged = items.select(F.col(line), one_object(F.col(line), fields).alias("_j"))
    record = F.struct(*[string_of(F.col(f"_j.`{f}`")).alias(f) for f in strings],
                      *[F.col(f"_j.{f}").alias(f) for f in ARRAY_FIELDS],
                      F.when(F.col("_j").isNull(), F.col(line)).alias("corrupt"))
    # the generator evaluates the parse once per row for all the fields read below
    return staged.select(F.inline(F.array(record)))


def items_with_id(parsed: DataFrame) -> DataFrame:
    """Well-formed items that carry a string id."""
    return parsed.where(F.col("corrupt").isNull() & F.col("id").isNotNull())


def item_titles(items: DataFrame, line: str = "line") -> DataFrame:
    """(item_id, title, tags) per well-formed line with a string id; ``tags`` keeps the elements that are strings."""
    staged = items.select(one_object(F.col(line), "id: variant, title: variant, tag: array<variant>").alias("_j"))
    record = F.struct(string_of(F.col("_j.id")).alias("item_id"), string_of(F.col("_j.title")).alias("title"),
                      F.array_compact(F.transform("_j.tag", string_of)).alias("tags"))
    return staged.select(F.inline(F.array(record))).where(F.col("item_id").isNotNull())
