"""Item features per facet: one long table (item_id, facet, feature).

A facet is one item attribute used for profiling; a feature is one value of it.
All facets of a preset are built from one pass over the items: every line
yields an array of (facet, feature) structs, which is exploded once and made
distinct once, so the whole preset costs a single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinis.functions.text import jvm_trim


@dataclass(frozen=True)
class Facet:
    """name: output facet name. kind: array | publisher | category_publisher |
    category_tag. field: the item array for kind ``array``."""
    name: str
    kind: str = "array"
    field: str | None = None


# The six news facets, the four video facets and the dormant topic facets.
NEWS_FACETS = (
    Facet("category", "array", "category"),
    Facet("secondCate", "array", "secondCate"),
    Facet("tag", "array", "tag"),
    Facet("from", "publisher"),
    Facet("categoryDfrom", "category_publisher"),
    Facet("categoryTag", "category_tag"),
)
VIDEO_FACETS = (
    Facet("tag", "array", "tag"),
    Facet("outertag", "array", "outertag"),
    Facet("outercate", "array", "outercate"),
    Facet("from", "publisher"),
)
TOPIC_FACETS = tuple(Facet(t, "array", t) for t in ("t64", "t128", "t256", "t512", "t1000"))
ARRAY_NEWS_FACETS = NEWS_FACETS[:3]

_PAIR = "struct<facet:string,feature:string>"


def publisher(col: str = "from") -> Column:
    """Publisher trimmed of white space; blank, NULL or "null" is no publisher."""
    p = jvm_trim(F.col(col))
    return F.when(p.isNotNull() & (p != "") & (p != "null"), p)


def _elements(field: str) -> Column:
    return F.filter(F.coalesce(F.col(field), F.array().cast("array<string>")),
                    lambda x: x.isNotNull())


def _facet_pairs(f: Facet) -> Column:
    name = F.lit(f.name)
    if f.kind == "array":
        return F.transform(_elements(f.field), lambda x: F.struct(name.alias("facet"), x.alias("feature")))
    if f.kind == "publisher":
        p = publisher()
        return F.when(p.isNotNull(), F.array(F.struct(name.alias("facet"), p.alias("feature")))) \
            .otherwise(F.array().cast(f"array<{_PAIR}>"))
    if f.kind == "category_publisher":
        p = publisher()
        pairs = F.transform(_elements("category"),
                            lambda c: F.struct(name.alias("facet"), F.concat(c, F.lit("-"), p).alias("feature")))
        return F.when(p.isNotNull(), pairs).otherwise(F.array().cast(f"array<{_PAIR}>"))
    if f.kind == "category_tag":
        tags = _elements("tag")
        return F.flatten(F.transform(
            _elements("category"),
            lambda c: F.transform(tags, lambda t: F.struct(name.alias("facet"),
                                                            F.concat(c, F.lit("-"), t).alias("feature")))))
    raise ValueError(f"unknown facet kind {f.kind}")


def item_features(items: DataFrame, facets=NEWS_FACETS) -> DataFrame:
    """Distinct (item_id, facet, feature) over all lines of each item.

    ``items`` is the typed item table (``affinis.sources.items``) restricted to
    rows with an id. Features are kept verbatim; NULL elements and absent, NULL
    or empty arrays give nothing.
    """
    pairs = F.concat(*[_facet_pairs(f).cast(f"array<{_PAIR}>") for f in facets])
    return (items.select(F.col("id").alias("item_id"), F.explode(pairs).alias("p"))
            .select("item_id", F.col("p.facet").alias("facet"), F.col("p.feature").alias("feature"))
            .distinct())


def complete_items(items: DataFrame, fields=("category", "secondCate", "tag", "t64", "t128",
                                             "t256", "t512", "t1000")) -> DataFrame:
    """Distinct ids having a line on which every listed array is non-empty."""
    cond = None
    for f in fields:
        c = F.coalesce(F.size(F.col(f)), F.lit(-1)) > 0
        cond = c if cond is None else cond & c
    return items.where(cond).select(F.col("id").alias("item_id")).distinct()
