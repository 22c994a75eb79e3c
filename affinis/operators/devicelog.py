"""Smart-TV usage logs to flat viewing records, row by row.

A raw line holds fragments, each starting with ``<dt> ``. Everything is done
with array expressions inside each row (split, filter, a left fold to carry
the current header forward), so no window, ordering or shuffle is needed and
the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fragments starting with a package prefix are events; the noise prefixes and
# fragments of 10 characters or fewer are dropped; header keys by output column.
EVENT_PREFIXES = ("com", "tv", "net")
NOISE_PREFIXES = ("deviceProp", "debugInfo")
MIN_FRAGMENT_CHARS = 11
HEADER_KEYS = {"client_type": "clienttype", "mac_line": "macline", "version": "version"}

_EVENT_T = "struct<props:string,event:string>"


def fragments(line: Column, dt: Column) -> Column:
    """Kept fragments of a line, in order.

    The line is cut before every ``<dt> `` not preceded by '=' (a payload time
    such as ``1=2024-03-05 10:00:00`` does not cut); the prefix is removed and
    trailing spaces trimmed. Fragments of 10 characters or fewer, or starting
    deviceProp or debugInfo, are dropped.
    """
    pattern = F.concat(F.lit("(?<!=)\\Q"), dt, F.lit("\\E "))
    pieces = F.transform(F.split(line, pattern, -1), lambda p: F.rtrim(p))
    def keep(p):
        ok = F.length(p) >= MIN_FRAGMENT_CHARS
        for prefix in NOISE_PREFIXES:
            ok = ok & ~p.startswith(prefix)
        return ok
    return F.filter(pieces, keep)


def is_event(fragment: Column) -> Column:
    cond = None
    for prefix in EVENT_PREFIXES:
        c = fragment.startswith(prefix)
        cond = c if cond is None else cond | c
    return cond


def header_properties(header: Column) -> Column:
    """Text before the first ``data=`` (the whole header when there is none)."""
    return F.when(F.instr(header, "data=") > 0, F.substring_index(header, "data=", 1)).otherwise(header)


def header_first_event(header: Column) -> Column:
    """Text after the first ``data=``; NULL when there is none or it is empty."""
    pos = F.instr(header, "data=")
    return F.when(pos > 0, F.nullif(F.substr(header, pos + 5), F.lit("")))


def events_with_header(frags: Column) -> Column:
    """array<struct<props, event>>: every event with the properties of the
    nearest preceding header of its line (NULL before any header)."""
    init = F.struct(F.lit(None).cast("string").alias("props"),
                    F.array().cast(f"array<{_EVENT_T}>").alias("events"))

    def step(acc, f):
        header = ~is_event(f)
        props = F.when(header, header_properties(f)).otherwise(acc["props"])
        first = header_first_event(f)
        added = F.when(header, F.when(first.isNotNull(),
                                      F.array(F.struct(props.alias("props"), first.alias("event")))))
        added = F.when(~header, F.array(F.struct(acc["props"].alias("props"), f.alias("event")))) \
            .otherwise(added)
        return F.struct(props.alias("props"),
                        F.concat(acc["events"], F.coalesce(added, F.array().cast(f"array<{_EVENT_T}>")))
                        .alias("events"))

    return F.aggregate(frags, init, step, lambda acc: acc["events"])


def property_map(props: Column) -> Column:
    """``k=v&k=v`` to a map: key before the first '=', value up to the next '='
    (empty is NULL), empty keys skipped, a repeated key keeps its last value."""
    pairs = F.transform(F.split(props, "&", -1), lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("k"),
        F.when(F.instr(p, "=") > 0,
               F.nullif(F.substring_index(F.substr(p, F.instr(p, "=") + 1), "=", 1), F.lit("")))
        .alias("v")))
    named = F.filter(pairs, lambda kv: kv["k"] != "")
    last = F.filter(named, lambda kv, i: ~F.exists(F.slice(named, i + 2, F.size(named)),
                                                   lambda later: later["k"] == kv["k"]))
    return F.map_from_entries(last)


def decode_event(event: Column) -> dict[str, Column]:
    """Package and layout fields of one event ``<package>,{1=...,2=...}``."""
    brace = F.instr(event, ",{")
    package = F.when(brace > 0, F.substring_index(event, ",{", 1)).otherwise(event)
    body = F.when(brace > 0, F.regexp_replace(F.substr(event, brace + 2), r"\}$", ""))
    fields = F.split(body, ",", -1)

    def f(k: int) -> Column:
        return F.regexp_replace(F.get(fields, k - 1), f"^{k}=", "")

    first = F.get(fields, 0)
    dated = first.rlike(r"^1=[0-9]{4}-")
    nulled = first == "1=null"
    qiyi = first == "1=qiyi"
    none = F.lit(None).cast("string")
    return {
        "package_name": package,
        "start_time": F.when(dated, f(1)).when(nulled, f(5)).otherwise(none),
        "end_time": F.when(dated, f(2)).when(nulled, f(6)).otherwise(none),
        "origin": F.when(qiyi, f(1)).otherwise(none),
        "program_name": F.when(qiyi, f(3)).otherwise(none),
        "total_duration": F.when(qiyi, f(4)).otherwise(none),
        "duration": F.when(qiyi, f(5)).otherwise(none),
        "is_qiyi": qiyi,
    }


def fragment_rows(log: DataFrame) -> DataFrame:
    """(dt, line, pos, kind, fragment) for every kept fragment."""
    return (log.select("dt", "line", F.posexplode(fragments(F.col("line"), F.col("dt"))).alias("pos", "fragment"))
            .select("dt", "line", F.col("pos").cast("int").alias("pos"),
                    F.when(is_event(F.col("fragment")), "event").otherwise("header").alias("kind"),
                    "fragment"))


def event_rows(log: DataFrame) -> DataFrame:
    """(dt, line, seq, properties, event) for every event, header or not."""
    evs = events_with_header(fragments(F.col("line"), F.col("dt")))
    return (log.select("dt", "line", F.posexplode(evs).alias("seq", "e"))
            .select("dt", "line", F.col("seq").cast("int").alias("seq"),
                    F.col("e.props").alias("properties"), F.col("e.event").alias("event")))


def header_rows(log: DataFrame) -> DataFrame:
    """(dt, props map, client_type, mac_line, version) for every header fragment."""
    frags = fragments(F.col("line"), F.col("dt"))
    headers = F.filter(frags, lambda f: ~is_event(f))
    out = log.select("dt", F.explode(headers).alias("h")) \
        .select("dt", property_map(header_properties(F.col("h"))).alias("props"))
    return out.select("dt", "props", *[F.col("props")[k].alias(name) for name, k in HEADER_KEYS.items()])


def decoded_rows(log: DataFrame) -> DataFrame:
    """One row per event with its decoded layout fields and header values."""
    ev = event_rows(log)
    d = decode_event(F.col("event"))
    props = property_map(F.col("properties"))
    return ev.select(
        "dt", *[d[k].alias(k) for k in ("package_name", "start_time", "end_time", "origin", "program_name",
                                         "total_duration", "duration", "is_qiyi")],
        *[F.when(F.col("properties").isNotNull(), props[k]).alias(name) for name, k in HEADER_KEYS.items()])


ETL_COLUMNS = ("start_time", "end_time", "program_name", "duration", "origin", "total_duration",
               "client_type", "mac_line", "version", "dt", "package_name")
ETL_SCHEMA = ", ".join(f"{c} string" for c in ETL_COLUMNS)


def viewing_records(log: DataFrame) -> DataFrame:
    """The flat viewing records of the ETL job."""
    return decoded_rows(log).select(*ETL_COLUMNS)


def program_views(log: DataFrame) -> DataFrame:
    """Views and watched seconds per (dt, program) of qiyi events."""
    d = decoded_rows(log).where("is_qiyi")
    secs = F.when(F.col("duration").rlike(r"^-?[0-9]+$"), F.col("duration").try_cast("long"))
    return d.groupBy("dt", "program_name").agg(F.count("*").alias("views"), F.sum(secs).alias("watched_seconds"))


def viewings(log: DataFrame) -> DataFrame:
    """(dt, package_name, start, end) in seconds for every event that ends after it started."""
    event = decode_event(F.col("event"))

    def seconds(text: Column) -> Column:
        stamp = F.when(text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), text)
        return F.unix_seconds(F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")))

    return event_rows(log).select("dt", event["package_name"].alias("package_name"),
                                  seconds(event["start_time"]).alias("start"), seconds(event["end_time"]).alias("end")) \
        .where("end > start")


def peak_audience(viewings: DataFrame) -> DataFrame:
    """Per dt and package: viewings, the most that ran at once, and the first instant when they did.

    A sweep over starts (+1) and ends (-1). They are summed per second first, so
    the running sum sees at most one row per second however popular an app is,
    and who leaves at an instant makes room for who comes.
    """
    keys = ["dt", "package_name"]
    change = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    changes = viewings.select(*keys, change.alias("c")).groupBy(*keys, F.col("c.at").alias("at")).agg(
        F.sum("c.change").alias("change"), F.count_if(F.col("c.change") == 1).alias("started"))
    running = changes.withColumn("level", F.sum("change").over(Window.partitionBy(*keys).orderBy("at")))
    return running.groupBy(*keys).agg(F.sum("started").alias("viewings"), F.max(F.struct("level", -F.col("at"))).alias("top")) \
        .select(*keys, "viewings", F.col("top.level").alias("peak"), F.timestamp_seconds(-F.col("top.col2")).alias("peak_at"))


def split_records(log: DataFrame, marker: str = "data_log") -> DataFrame:
    """Multi-line records separated by ``marker`` within each stored text."""
    return (log.select("dt", F.explode(F.split(F.col("line"), "\\Q" + marker + "\\E", -1)).alias("record"))
            .where(F.trim(F.col("record")) != ""))
