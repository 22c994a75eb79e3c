"""affinis: behavioural-log analytics on Spark.

The core turns click and impression logs into per-user interest profiles
(time-decayed weights, Wilson-bounded lift scores, per-facet top-N). Around it
sit web-log analytics, IP-range geolocation, smart-TV log ETL, word counts,
bulk operations on wide-column cell tables, file/JDBC/Hive/Kafka I/O and
running, windowed and top-k streaming counts.

Layout:
  sources/    readers and writers (text, JSON lines, delimited text, JDBC,
              Hive, Kafka, quarantine folders)
  functions/  column expressions (Wilson bound, decay, tokens, IPv4, dates,
              profile keys)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs and the named queries over a table folder
  streaming/  Structured Streaming sources, counts and jobs
"""

from affinis.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
