"""Text expressions: byte decoding, whitespace trimming and token splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value) -> Column:
    """Decode UTF-8 bytes; malformed sequences become U+FFFD instead of failing."""
    return F.make_valid_utf8(_col(value).cast("string"))


def strip_trailing_ws(line) -> Column:
    """Remove trailing spaces, tabs, CR and LF (the JSON-lines reader's view of a line)."""
    return F.regexp_replace(_col(line), r"[\s]+$", "")


def jvm_trim(text) -> Column:
    """Trim like the JVM's String.trim: every code point up to U+0020 on both ends."""
    return F.regexp_replace(_col(text), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def space_tokens(text) -> Column:
    """Split on each single space and drop trailing empty tokens.

    "a  b  " gives [a, "", b]; "" gives [""]; an all-space text gives [];
    NULL gives NULL. Leading spaces give leading empty tokens.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
            .when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def split_fields(line, sep: str) -> Column:
    """Split on each occurrence of a literal one-character separator, keeping
    empty fields (no trailing-field removal)."""
    pattern = "\\" + sep if sep in r"|.^$*+?()[]{}\\" else sep
    return F.split(_col(line), pattern, -1)


def split_fields_trailing_dropped(line, sep: str) -> Column:
    """Split like the JVM's String.split: empty fields at the end are dropped,
    so an empty or all-separator line gives [] (but "" gives [""])."""
    t = _col(line)
    pattern = "\\" + sep if sep in r"|.^$*+?()[]{}\\" else sep
    escaped = "\\" + sep if sep in r"|.^$*+?()[]{}\\" else sep
    stripped = F.regexp_replace(t, f"(?:{escaped})+$", "")
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
            .when(t == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))
