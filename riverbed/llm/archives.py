"""Web archives (WARC 1.1) that store each payload once.

Headers are shuffled by payload digest; of records with one payload the one with
the largest id keeps it as a response, and the others become revisit records
that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import new_run_dir
from riverbed.sources.tables import read_table

CRLF = "\r\n"
BETWEEN_RECORDS = CRLF + CRLF
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, record_type string, refers_to long, target_uri string, payload_digest string, "
           "payload_bytes long, payload binary")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text in upper-case base32: five hex digits make four letters."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column | str) -> Column:
    """A header line; none where the value is null.  Line ends in values are percent-encoded."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(name + ": "), value, F.lit(CRLF)), F.lit(""))


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def resolve_revisits(headers: DataFrame, smallest: int) -> DataFrame:
    """page_id, digest, refers_to and its URL of the records that repeat another's payload.

    ``headers`` has page_id, url, digest and payload_bytes.
    """
    originals = (headers.where(f"page_id is not null and payload_bytes >= {smallest}").groupBy("digest")
                 .agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")).where("n > 1"))
    return (headers.join(originals, "digest").where("page_id < original.page_id").select(
        "page_id", "digest", F.col("original.page_id").alias("refers_to"), F.col("original.url").alias("refers_url"))
        .groupBy("page_id", "digest").agg(F.first("refers_to").alias("refers_to"),
                                          F.first("refers_url").alias("refers_url")))


def write_archives(pages: DataFrame, path: str, smallest: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) as gzipped archives under ``path``.

    A null html is an empty payload.  Payloads of fewer than ``smallest`` bytes
    are always stored.  Rows without an id, and rows that repeat the largest id
    of a payload, are responses.  No rows give an empty archive.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload).alias("digest"),
                         F.octet_length(payload).alias("payload_bytes"))
    revisits = resolve_revisits(pages.drop("html"), smallest)
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    _header("Content-Length", F.col("payload_bytes")), F.lit(CRLF))
    written = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    refers = F.when(revisit, F.concat(
        _header("WARC-Profile", PROFILE), _header("WARC-Refers-To", _record_uri(F.col("refers_to"))),
        _header("WARC-Refers-To-Target-URI", F.col("refers_url")))).otherwise("")
    block = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_uri(F.col("page_id"))), _header("WARC-Date", written),
        _header("WARC-Target-URI", F.col("url")), _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        refers, _header("Content-Type", "application/http; msgtype=response"), _header("Content-Length", block),
        F.lit(CRLF), "http", F.when(revisit, "").otherwise(F.col("html")))
    (pages.join(revisits, ["page_id", "digest"], "left").withColumn("http", http).select(record.alias("value"))
     .write.option("lineSep", BETWEEN_RECORDS).option("compression", "gzip").text(path))


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of an archive, as rows of RECORDS; a payload that does not fit its digest is an error."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split(CRLF)[1:])
        block = data[end + 4:end + 4 + int(fields["Content-Length"])]
        at = end + 4 + len(block) + len(BETWEEN_RECORDS)
        http, _, payload = block.partition(b"\r\n\r\n")
        n_bytes = int(http.decode().rpartition("Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        stored = fields["WARC-Type"] == "response"
        if stored and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (n_bytes, digest):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        ids = [fields.get(name, "<urn:x-page:>")[len("<urn:x-page:"):-1] for name in
               ("WARC-Record-ID", "WARC-Refers-To")]
        page_id, refers_to = (int(x) if x else None for x in ids)
        yield (page_id, fields["WARC-Type"], refers_to, fields.get("WARC-Target-URI"), digest, n_bytes,
               payload if stored else None)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``; revisits have no payload of their own."""
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                columns = [list(x) for x in zip(*parse_archive(gzip.decompress(content.as_py())))] or [[]] * 7
                if not payloads:
                    columns[-1] = [None] * len(columns[0])
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)], names)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(
        parse, RECORDS)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and report every record read back from the archives."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    write_archives(read_table(spark, sf_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
