"""WARC archives: writing, gzip normalisation with an offset index, and reading by offset.

Crawl archives often arrive as one long gzip stream, which can only be read from
its start. ``normalise`` inflates such a file once, as a stream, writes every
record as a gzip member of its own and puts an offset index beside the archive,
so that any record can be read alone and archives can be split between tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import shutil
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from affinis.llm.files import fresh_name, open_store
from affinis.session import work_dir
from affinis.sources.tables import table_path

#: Payloads under this many bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_RECORDS = ("page_id long, record_type string, target_uri string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``payload``, ``payload_digest`` and ``refers_to`` to pages (page_id, url, html).

    Of pages with equal payloads of ``least_bytes`` or more, the smallest
    page_id is stored and the others refer to it; null ids never are referred
    to. A null html is an empty payload.
    """
    payloads = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    payloads = payloads.withColumn("payload_digest", F.sha2("payload", 256))
    stored = (payloads.where(F.octet_length("payload") >= least_bytes)
              .groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").select("payload_digest", "first_id"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return payloads.join(stored, "payload_digest", "left").withColumn("refers_to", refers).drop("first_id")


def _write_record(out: BinaryIO, page_id: int | None, url: str | None, payload: bytes, digest: str,
                  refers_to: int | None) -> None:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'none' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (len(payload) if refers_to is None else 0),
    }
    out.write(b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None).encode() + b"\r\n")
    out.write(http)
    if refers_to is None:
        out.write(payload)
    out.write(b"\r\n\r\n")


def _read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The raw header block and its fields by lower-case name; empty at the end of the stream."""
    lines = []
    while (line := stream.readline()) not in (b"", b"\r\n"):
        lines.append(line)
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return b"".join(lines) + b"\r\n" * bool(lines), {k.strip().lower(): v.strip() for k, _, v in fields}


class _Part(io.RawIOBase):
    """The next ``size`` bytes of a stream."""

    def __init__(self, stream: BinaryIO, size: int):
        self.stream, self.left = stream, size

    def read(self, n: int = -1) -> bytes:
        data = self.stream.read(self.left if n < 0 else min(n, self.left))
        if not data and self.left and n:
            raise EOFError("the archive ends within a record")
        self.left -= len(data)
        return data


def normalise_stream(source: BinaryIO, out: BinaryIO) -> list[dict]:
    """Copy a gzipped archive record by record, each as its own gzip member; returns the index entries.

    Memory doesn't grow with the archive or its records.
    """
    index, offset = [], 0
    with io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20) as records:
        while True:
            head, fields = _read_head(records)
            if not head:
                return index
            with gzip.GzipFile(filename="", fileobj=out, mode="wb", compresslevel=5, mtime=0) as member:
                member.write(head)
                shutil.copyfileobj(_Part(records, int(fields["content-length"]) + 4), member, 1 << 20)
            index.append({"offset": offset, "length": out.tell() - offset, "id": fields.get("warc-record-id"),
                          "type": fields.get("warc-type"), "uri": fields.get("warc-target-uri")})
            offset = out.tell()


def _as_table(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Run the tasks that write files once, and keep their names (one short row per file)."""
    return spark.createDataFrame(files.toPandas(), "archive string")


def _apart(archives: DataFrame) -> DataFrame:
    """The archives' names, dealt out so that each gets a task of its own."""
    return archives.repartition(max(1, archives.count()))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages with ``refers_to`` as archives of one gzip stream each; returns their names (``archive``)."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name = fresh_name("pages", ".warc.gz")
        with store.open_output_stream(f"{path}/{name}", compression=None) as file, \
                gzip.GzipFile(filename="", fileobj=file, mode="wb", compresslevel=1, mtime=0) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    _write_record(out, *(column[row].as_py() for column in batch.columns))
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    rows = pages.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return _as_table(pages.sparkSession, rows.mapInArrow(write, "archive string"))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column ``archive``) with a gzip member per record, each with an index ``<name>.idx``.

    Returns the names of the new archives. The index has one JSON object per
    line: offset, length, id, type and uri.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, target = open_store(folder)
        store.create_dir(target, recursive=True)
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                name = fresh_name("records", ".warc.gz")
                source_store, source = open_store(archive)
                with source_store.open_input_stream(source, compression=None) as file, \
                        store.open_output_stream(f"{target}/{name}", compression=None) as out:
                    index = normalise_stream(file, out)
                with store.open_output_stream(f"{target}/{name}.idx") as out:
                    out.write("".join(json.dumps(entry) + "\n" for entry in index).encode())
                yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return _as_table(archives.sparkSession, _apart(archives).mapInArrow(rewrite, "archive string"))


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def read_record(member: bytes) -> tuple:
    """One record from its gzip member, as a row of ``read_archives``."""
    stream = io.BytesIO(gzip.decompress(member))
    _, fields = _read_head(stream)
    _, http = _read_head(stream)
    stored = fields["warc-type"] == "response"
    payload = stream.read()[:-4] if stored else None
    digest = hashlib.sha256(payload).hexdigest() if stored else fields["warc-payload-digest"].partition(":")[2]
    return (_page(fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"),
            _page(fields.get("warc-refers-to")), int(http["content-length"]), digest, payload)


def read_archives(archives: DataFrame, batch_bytes: int = 4_000_000) -> DataFrame:
    """All records of normalised archives, each read by its offset.

    Digests of stored payloads are computed anew; a revisit states those of the
    payload it refers to, and its own ``payload`` is null.
    """
    schema = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in _RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema)], names)

        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = open_store(archive)
                with store.open_input_stream(f"{path}.idx") as file:
                    index = [json.loads(line) for line in file.read().splitlines()]
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for entry in index:
                        rows.append(read_record(file.read_at(entry["length"], entry["offset"])))
                        held += len(rows[-1][-1] or b"") + 100
                        if held >= batch_bytes:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return _apart(archives).mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and list their records as read back from them."""
    pages = mark_revisits(spark.read.parquet(table_path(sf_dir, "pages")))
    folder = work_dir(spark, "warc")
    archives = normalise(write_archives(pages, f"{folder}/streams"), f"{folder}/records")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
