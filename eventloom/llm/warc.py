"""Web archives: pages written as WARC records by Spark, and a data source that reads archives in parallel."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from eventloom.llm.repeats import NO_ID

_END = "\r\n"
#: Column of the data source and the header it comes from.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to", "payload_length": "x-payload-length"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32: every 5 hexadecimal digits are 4 digits of it."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes ``page_id``, ``url`` and ``html`` as gzipped WARC files, one per partition, through Spark's own committer.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id is a
    response and the others revisit it, without payload. A null page is empty, a null id comes last.
    Of rows that repeat id and payload, one is the response.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("page"), "url", payload.alias("html"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    long = F.octet_length("html") >= least_bytes
    firsts = (rows.filter(long).groupBy("digest").agg(F.min(F.struct("page", "row")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    rows = rows.join(firsts, "digest", "left")
    revisit = F.col("first").isNotNull() & long & (F.col("row") != F.col("first.row"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_END * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page"), F.lit(">"))),
        F.when(F.col("url").isNull(), "").otherwise(header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first.page"), F.lit(">")))).otherwise(""),
        header("X-Payload-Length", F.octet_length("html")), F.lit(f"Content-Type: application/http; msgtype=response{_END}"),
        header("Content-Length", F.octet_length("block")), F.lit(_END), F.col("block"))
    # Two line ends close every record.
    (rows.withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", _END * 2).option("compression", "gzip").text(path))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it; Spark names local files with a single slash."""
    path = re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def records(stream: io.BufferedIOBase, wanted: dict[str, set[str]], payloads: bool) -> Iterator[list]:
    """Values of ``SCHEMA`` for each record that passes; the blocks of others are skipped unread."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError("not at the start of a WARC record")
            continue
        named = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            named[name.strip().lower()] = value.strip()
        length = int(named["content-length"])
        values = [named.get(h) for h in HEADERS.values()]
        if any(v not in wanted[c] for c, v in zip(HEADERS, values) if c in wanted):
            stream.seek(length, io.SEEK_CUR)
        elif payloads and named.get("warc-type") == "response":
            yield [*values, stream.read(length).partition(b"\r\n\r\n")[2]]
        else:
            stream.seek(length, io.SEEK_CUR)
            yield [*values, None]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality and membership tests of the header columns."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = _open(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [InputPartition((f.path, f.size)) for f in found if f.is_file and f.base_name[0] not in "._"]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, _ = _open(self.path)
        names = [*HEADERS, "payload"]
        types = [pa.string()] * len(HEADERS) + [pa.binary()]

        def batch(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        with store.open_input_file(partition.value[0]) as raw:
            packed = raw.read(2) == b"\x1f\x8b"
            raw.seek(0)
            stream, rows, held = gzip.GzipFile(fileobj=raw) if packed else io.BufferedReader(raw, 1 << 20), [], 0
            for values in records(stream, self.wanted, self.payloads):
                rows.append(values)
                held += len(values[-1] or b"") + 500
                if held > 8 << 20:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: one partition per file, plain or gzipped.

    With ``payloads=false`` no payload is decoded. Tests of header columns are pushed down where
    ``spark.sql.python.filterPushdown.enabled`` is set.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records under a folder, with the columns of ``SCHEMA``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def archived_pages(archives: DataFrame) -> DataFrame:
    """``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` of written pages.

    Size and digest of responses come from the payload itself, those of revisits from their headers.
    """
    def page(column: str) -> Column:
        number = F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).cast("long")
        return F.when(F.col(column).isNotNull() & (number < NO_ID), number)

    here = F.col("payload").isNotNull()
    return archives.select(
        page("record_id").alias("page_id"),
        F.when(here, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length").cast("long")).alias("payload_bytes"),
        F.when(here, base32_sha1(F.col("payload"))).otherwise(F.substring("payload_digest", 6, 32)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
