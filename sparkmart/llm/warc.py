"""Web archives (WARC 1.1) with repeated payloads stored once.

Headers are grouped by payload digest. The page with the smallest id of a
payload is written as a `response` record; the others become `revisit`
records that name it and carry no payload. Spark's text writer stores one
record per row and ends each with the two line breaks that close a WARC
record, so archives go to any store that Spark can write.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm.tables import table
from sparkmart.session import new_run_dir

LEAST_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"


def _lines(*lines: Column | str) -> Column:
    return F.concat(*(F.concat(F.lit(x) if isinstance(x, str) else x, F.lit("\r\n")) for x in lines))


def records(pages: DataFrame, id_col: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """One WARC record per page, as text.

    Null payloads are empty. Payloads under LEAST_REVISIT_BYTES are always
    responses, and so are pages that share both id and payload with the first."""
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url).alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", F.sha2(F.col("body").cast("binary"), 256)).withColumn("bytes", F.octet_length("body"))
    originals = rows.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("order").alias("original"), F.count(F.lit(1)).alias("pages"))
    rows = rows.join(originals.where("pages > 1").drop("pages"), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("order").eqNullSafe(F.col("original"))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), F.col("bytes").cast("string")), "")
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    refers = F.when(revisit, _lines(F.concat(F.lit(f"WARC-Refers-To: <{_ID}"), F.col("original").cast("string"), F.lit(">")), f"WARC-Profile: {PROFILE}"))
    head = F.concat(
        _lines(
            "WARC/1.1",
            F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
            F.concat(F.lit(f"WARC-Record-ID: <{_ID}"), F.coalesce("id", F.lit("")), F.lit(">")),
            F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
            F.concat(F.lit("WARC-Target-URI: "), target),
            F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
            "Content-Type: application/http; msgtype=response",
            F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
        ),
        F.coalesce("refers", F.lit("")),
    )
    return rows.withColumn("block", block).withColumn("refers", refers).select(_lines(head).alias("head"), "block").select(F.concat("head", "block").alias("record"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records as gzip-compressed WARC files under `path`."""
    writer = records.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.text(path, compression="gzip", lineSep="\r\n\r\n")


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, HTTP headers, payload) of every record of an archive."""

    def headers() -> dict[str, str]:
        found = {}
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            found[name.lower()] = value.strip()
        return found

    while line := stream.readline():
        if line.startswith(b"WARC/"):
            record = headers()
            block = stream.read(int(record["content-length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            fields = dict(x.split(": ", 1) for x in http.decode("latin-1").split("\r\n")[1:])
            yield record, {k.lower(): v for k, v in fields.items()}, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under `path`: page_id, url, record_type,
    refers_to, payload_digest, payload_bytes (of the full payload, also where
    a revisit leaves it out) and the stored payload."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        def page(urn: str | None) -> int | None:
            return int(number) if urn and (number := urn.strip("<>").removeprefix(_ID)) else None

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record, http, payload in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    digest = record["warc-payload-digest"].removeprefix("sha256:")
                    stored = payload if record["warc-type"] == "response" else None
                    ids = page(record["warc-record-id"]), page(record.get("warc-refers-to"))
                    rows.append((ids[0], record["warc-target-uri"], record["warc-type"], ids[1], digest, int(http["content-length"]), stored))
                    size += len(payload)
                    if size > 8_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, schema)


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read them back and list the records. The
    digest and size of a stored payload are taken from the payload itself."""
    path = new_run_dir(spark, "archives")
    write_archives(records(table(spark, data_dir, "pages")), path)
    found = read_archives(spark, path)
    return found.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
