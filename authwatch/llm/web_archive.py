"""Writing web pages as WARC archives, and assembling captures from archives.

Every page becomes three records: the request, the response and a metadata
record, tied together by ``WARC-Concurrent-To``.  A page whose payload another
one already holds becomes a revisit record that refers to it.  Reading joins
the records of each transaction back into one nested row.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.workspace import fresh_dir

BREAK = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records per archive file, so that readers can hold a file in memory.
FILE_RECORDS = 6000
RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes bigint, fields map<string,string>, payload binary"
)


def record_id(key: str, kind: str) -> str:
    """The identifier of one of a page's records."""
    return f"<{uuid.UUID(bytes=hashlib.md5(f'{kind}/{key}'.encode()).digest()).urn}>"


def format_record(headers: dict[str, str | None], block: str) -> str:
    """A record without the two line breaks that end it."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block.encode())}"]
    return "\r\n".join(lines) + "\r\n\r\n" + block


def page_records(key: str, page_id: int | None, url: str | None, html: str, first_key: str, captured_at: str) -> list[str]:
    """The request, response or revisit, and metadata records of a page."""
    uri = re.sub("[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url is not None else None
    own, body = record_id(key, "response"), html.encode()
    digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    shared = {"WARC-Date": captured_at, "WARC-Target-URI": uri}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    response = {"WARC-Record-ID": own, **shared, "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response"}
    if first_key == key:
        main = format_record({"WARC-Type": "response", **response}, http + html)
    else:
        refers = {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_id(first_key, "response")}
        main = format_record({"WARC-Type": "revisit", **response, **refers}, http)
    _, _, host, path = (re.match("(https?://)?(([^/?#]*)([^#]*))", uri or "").groups() + ("",))[:4]
    request = {"WARC-Type": "request", "WARC-Record-ID": record_id(key, "request"), **shared, "WARC-Concurrent-To": own}
    metadata = {"WARC-Type": "metadata", "WARC-Record-ID": record_id(key, "metadata"), **shared, "WARC-Concurrent-To": own}
    ask = f"GET {path if path.startswith('/') else '/' + path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "" if page_id is None else f"page-id: {page_id}\r\n"
    return [
        format_record({**request, "Content-Type": "application/http; msgtype=request"}, ask),
        main,
        format_record({**metadata, "Content-Type": "application/warc-fields"}, fields),
    ]


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files into the new folder ``folder``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is stored and the others revisit it.  A null html is an
    empty payload; a null url or id is left out of the records.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    rows = rows.withColumn("key", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    order = F.struct(F.col("page_id").isNull(), "page_id", "key")
    firsts = rows.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(F.min(order).getField("key").alias("first_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few hundred pages at a time keep the output batches small.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500).to_pylist()
                found = [
                    page_records(r["key"], r["page_id"], r["url"], r["html"], r["first_key"] or r["key"], captured_at) for r in part
                ]
                yield pa.RecordBatch.from_arrays([pa.array([x for f in found for x in f], pa.string())], ["value"])

    records = rows.join(firsts, "digest", "left").select("key", "page_id", "url", "html", "first_key").mapInArrow(run, "value string")
    # The line separator is the pair of line breaks that ends every record.
    records.write.option("lineSep", BREAK.decode()).option("maxRecordsPerFile", FILE_RECORDS).text(folder, compression="gzip")


def _inflate(data: bytes) -> bytes:
    """The content of a gzip file of one or more members, or of a plain file."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) or data


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of an archive file.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: of a
    response they are measured, of a revisit taken from its headers.
    """
    data, at = _inflate(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        start = data.index(BREAK, at) + len(BREAK)
        head = _headers(data[at : start - len(BREAK)])
        at = start + int(head["content-length"])
        block, kind = data[start:at], head.get("warc-type")
        payload, size, digest, fields = block, len(block), head.get("warc-payload-digest", "").removeprefix("sha1:") or None, {}
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(BREAK)
            fields = _headers(http)
            size = len(payload)
        elif head.get("content-type") == "application/warc-fields":
            fields = _headers(block)
        if kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        elif kind == "revisit":
            payload, size = None, int(fields["content-length"]) if "content-length" in fields else None
        yield {
            "record_id": head.get("warc-record-id"),
            "record_type": kind,
            "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"),
            "target_uri": head.get("warc-target-uri"),
            "payload_digest": digest,
            "payload_bytes": size,
            "fields": list(fields.items()),
            "payload": payload,
        }


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; payloads are null unless asked for."""
    kinds = {"payload_bytes": pa.int64(), "fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                rows = [r if with_payload else r | {"payload": None} for r in parse_archive(data.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in rows[0]], list(rows[0]))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: the nested ``response``, ``request`` and ``metadata`` records.

    Requests and metadata find their response through the identifier they are
    concurrent to; where one is missing, its field is null, and of several the
    one with the smallest identifier counts.  Records stored twice count once.
    Records concurrent to no response are left out.
    """
    everything = F.struct(*(F.col(c) for c in records.columns))

    def partners(kind: str) -> DataFrame:
        own = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        return own.groupBy(F.col("concurrent_to").alias("capture")).agg(F.min_by(everything, "record_id").alias(kind))

    responses = records.where(F.col("record_type").isin("response", "revisit")).dropDuplicates(["record_id"])
    captures = responses.select(F.col("record_id").alias("capture"), everything.alias("response"))
    return captures.join(partners("request"), "capture", "left").join(partners("metadata"), "capture", "left").drop("capture")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives, read them back, and report each page's payload and record type.

    ``refers_to`` is the page whose response a revisit points at.  Repeated
    rows are stored once.
    """
    spark = pages.sparkSession
    folder = fresh_dir(spark, "archives")
    write_archives(pages, folder)
    captures = assemble_captures(read_archives(spark, folder, with_payload=False)).select(
        F.col("metadata.fields").getItem("page-id").cast("long").alias("page_id"),
        "response.record_id",
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        # A response stands for itself: missing keys would all meet in one task.
        F.coalesce("response.refers_to", "response.record_id").alias("refers_to_record"),
    )
    stored = captures.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"))
    return captures.join(stored, "refers_to_record", "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("refers_to")).alias("refers_to")
    )
