"""Catalog tables: a space-delimited text table that grows by appending files.

With Hive support the table is a Hive text table (id int, name string, age
int, fields terminated by a space) and files are appended with LOAD DATA.
Without it (the default catalogue) the table is a text data-source table over
a folder, appending a file adds it to the folder, and reading applies the
same rules as Hive's text format: one row per non-empty line, fields split on
single spaces, a missing field or a non-integer id or age is NULL, an empty
field stays an empty string, extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.text import split_fields

PERSON_COLUMNS = (("id", "int"), ("name", "string"), ("age", "int"))


def hive_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


def create_text_table(spark: SparkSession, table: str, location: str,
                      columns=PERSON_COLUMNS, sep: str = " ") -> None:
    """Create the table if it is absent."""
    if hive_enabled(spark):
        cols = ", ".join(f"{n} {t.upper()}" for n, t in columns)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) ROW FORMAT DELIMITED "
                  f"FIELDS TERMINATED BY '{sep}' STORED AS TEXTFILE LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (value STRING) USING text LOCATION '{location}'")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"no location for {table}")


def append_text(spark: SparkSession, table: str, lines: DataFrame, staging: str | None = None) -> None:
    """Append text lines (one string column) to the table as one more file set."""
    text = lines.selectExpr(f"{lines.columns[0]} AS value")
    if hive_enabled(spark) and staging:
        text.write.mode("overwrite").text(staging)
        spark.sql(f"LOAD DATA INPATH '{staging}' INTO TABLE {table}")
    else:
        text.write.mode("append").text(table_location(spark, table))
    spark.sql(f"REFRESH TABLE {table}")


def delimited_view(raw: DataFrame, columns=PERSON_COLUMNS, sep: str = " ") -> DataFrame:
    """Typed columns of delimited lines, by position, with the text-format rules."""
    f = split_fields(F.col("value"), sep)
    out = []
    for i, (name, kind) in enumerate(columns):
        field = F.get(f, i)
        if kind == "string":
            out.append(field.alias(name))
        else:
            out.append(F.when(field.rlike(r"^[+-]?[0-9]+$"), field.try_cast(kind)).alias(name))
    return raw.where(F.col("value") != "").select(*out)


def read_text_table(spark: SparkSession, table: str, columns=PERSON_COLUMNS) -> DataFrame:
    if hive_enabled(spark):
        return spark.table(table)
    return delimited_view(spark.table(table), columns)


def load_text_table(spark: SparkSession, table: str, location: str, lines: DataFrame) -> DataFrame:
    """Create the table if absent, append ``lines`` (a single string column), read it back."""
    create_text_table(spark, table, location)
    append_text(spark, table, lines, staging=location.rstrip("/") + "_load")
    return read_text_table(spark, table)
