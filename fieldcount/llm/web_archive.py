"""Web archives (WARC 1.1) of pages, and their captures read back.

Each page is stored as a transaction of three records: the request, the response and
metadata.  The request and the metadata name the response in WARC-Concurrent-To.  A page
whose payload is archived already becomes a revisit record, without the payload, that
names the earlier response.  Reading joins the records of a transaction again and gives
one nested row per capture.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcount.llm.frames import shared_folder

LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
BATCH_BYTES = 8 << 20
CRLF = "\r\n"
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, block binary")


def _record_id(kind: str, *parts: Column) -> Column:
    """A stable UUID in URN form."""
    digest = F.md5(F.concat_ws("|", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _record(kind: Column | str, record_id: Column, date: str, media_type: str, block: Column,
            fields: dict[str, Column]) -> Column:
    """One record without its last line break, which the writer adds."""
    header = {"WARC-Type": kind if isinstance(kind, Column) else F.lit(kind), "WARC-Record-ID": record_id,
              "WARC-Date": F.lit(date), "Content-Type": F.lit(media_type), **fields,
              "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.when(value.isNull(), "").otherwise(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)))
             for name, value in header.items()]
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), *lines, F.lit(CRLF), block, F.lit(CRLF))


def write_archive(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> None:
    """Write a transaction per page as gzipped WARC files into a new ``folder``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id keeps
    the payload and the others revisit it.  A missing page counts as empty.  Pages without
    an id always keep theirs, and so do equal rows that share the smallest id.  Line breaks
    in addresses are percent-encoded.
    """
    html = F.coalesce(F.col(f"`{html_col}`"), F.lit(""))
    url = F.regexp_replace(F.regexp_replace(F.col(f"`{url_col}`"), "\r", "%0D"), "\n", "%0A")
    rows = pages.select(F.col(f"`{id_col}`").alias("page"), url.alias("url"), html.alias("html"),
                        F.sha2(html.cast("binary"), 256).alias("digest"))
    slim = rows.filter(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page", "digest")
    firsts = slim.groupBy("digest").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    revisits = slim.join(firsts.filter("last > first"), "digest").filter("page > first").select(
        "page", "digest", "first").distinct()
    # Equal rows are told apart by their number.
    copy = F.row_number().over(Window.partitionBy("page", "digest").orderBy("url"))
    rows = rows.join(revisits, ["page", "digest"], "left").withColumn("copy", copy)

    response_id = _record_id("response", F.col("page"), F.col("digest"), F.col("copy"))
    concurrent = {"WARC-Concurrent-To": response_id, "WARC-Target-URI": F.col("url")}
    revisited = F.col("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(CRLF * 2), F.when(revisited, "").otherwise(F.col("html")))
    records = F.array(
        _record("request", _record_id("request", response_id), date, "application/http; msgtype=request",
                F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")), concurrent),
        _record(F.when(revisited, "revisit").otherwise("response"), response_id, date,
                "application/http; msgtype=response", http, {
                    "WARC-Target-URI": F.col("url"), "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
                    "WARC-Profile": F.when(revisited, UNCHANGED),
                    "WARC-Refers-To": F.when(revisited, _record_id("response", F.col("first"), F.col("digest"), F.lit(1)))}),
        _record("metadata", _record_id("metadata", response_id), date, "application/warc-fields",
                F.concat(F.lit("page-id: "), F.coalesce(F.col("page").cast("string"), F.lit("")), F.lit(CRLF)), concurrent))
    rows.select(F.explode(records).alias("record")).write.option("lineSep", CRLF).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record.  Blocks are read by
    their stated length, so they may hold anything."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, archive.read(int(fields["content-length"]))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all gzipped archives in ``folder``."""
    names = [x.split()[0] for x in RECORD.split(", ")]
    kinds = [pa.string()] * (len(names) - 1) + [pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for content in batch["content"]:
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as archive:
                    for f, block in parse_records(archive):
                        rows.append((f.get("warc-record-id"), f.get("warc-type"), f.get("warc-concurrent-to"),
                                     f.get("warc-refers-to"), f.get("warc-target-uri"), f.get("warc-payload-digest"), block))
                        size += len(block)
                        if size >= BATCH_BYTES or len(rows) >= RECORDS_PER_FILE:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, ``target_uri``, ``response`` (type,
    refers_to, payload_digest, block), ``request`` and ``metadata`` (record_id, block).
    Records that belong to no response are left out; a part that is missing is NULL."""
    captures = records.filter(F.col("type").isin("response", "revisit")).select(
        "record_id", "target_uri", F.struct("type", "refers_to", "payload_digest", "block").alias("response"))
    for kind in ("request", "metadata"):
        part = records.filter(F.col("type") == kind).select(
            F.col("concurrent_to").alias("record_id"), F.struct("record_id", "block").alias(kind))
        captures = captures.join(part, "record_id", "left")
    return captures


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, read the archives back, and describe each capture."""
    archive = f"{shared_folder(spark)}/archives/{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    block = F.decode(F.col("response.block"), "UTF-8")
    # The body follows the first empty line; a revisit has only the original length.
    body = F.substring(F.col("response.block"), F.locate(CRLF * 2, block) + 4, F.lit(2**31 - 1))
    revisit = F.col("response.type") == "revisit"
    stated = F.regexp_extract(block, r"(?i)\r\nContent-Length: (\d+)", 1).cast("long")
    captures = assemble_captures(read_records(spark, archive)).select(
        "record_id", F.col("response.refers_to").alias("refers_to"), F.col("response.type").alias("record_type"),
        F.regexp_extract(F.decode("metadata.block", "UTF-8"), r"page-id: (-?\d+)", 1).try_cast("long").alias("page_id"),
        F.when(revisit, stated).otherwise(F.octet_length(body)).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("response.payload_digest", ":", -1)).otherwise(
            F.sha2(body, 256)).alias("payload_digest"))
    originals = captures.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("original").alias("refers_to"))
