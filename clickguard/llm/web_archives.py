"""Conversion of legacy ARC web archives into WARC archives, and reading of both.

An ARC file opens with a version block.  Its version says which fields the header line of
each record has: address, IP, date, type and length in version 1, and five more before the
length in version 2.  Records are read by their declared length, so a payload may hold
anything.  WARC asks for more than ARC kept, and the converter supplies it: an identifier from
the file's name and the record's place, an ISO date, a record type, and digests.

Archives are read through Spark's own file reader and written through its text writer, with
the blank lines that end a WARC record as its line separator, so any store Spark reaches will do.
Each file is read whole by one task; archives are by custom cut at some hundred megabytes.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line, by version of the archive.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "mime", "length"],
    "2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"],
}
RECORD_END = "\r\n\r\n"
_ARC_SCHEMA = "record_id string, url string, ip string, date string, mime string, http_headers binary, payload binary, " \
              "payload_bytes long, payload_digest string, truncated boolean"
_WARC_SCHEMA = "record_id string, record_type string, url string, date string, payload_digest string, refers_to string, " \
               "http_headers string, payload binary"


def _content(raw: bytes) -> bytes:
    return gzip.decompress(raw) if raw[:2] == b"\x1f\x8b" else raw


def arc_records(name: str, data: bytes):
    """Header fields, body and completeness of each record of an ARC file, without its version block."""
    at, fields = 0, None
    while at < len(data):
        if data[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end if end >= 0 else len(data)].decode("utf-8", "replace").strip()
        values = line.rsplit(" ", (len(fields) if fields else 5) - 1)
        if not re.fullmatch(r"[0-9]+", values[-1]) or fields and len(values) != len(fields):
            raise ValueError(f"{name}: no record header at byte {at}: {line[:200]!r}")
        start, length = (end + 1 if end >= 0 else len(data)), int(values[-1])
        body = data[start:start + length]
        if line.startswith("filedesc://"):
            version = body.split(b" ", 1)[0].decode("ascii", "replace")
            if version not in ARC_FIELDS:
                raise ValueError(f"{name}: unknown archive version {version!r}")
            fields = ARC_FIELDS[version]
        elif fields is None:
            raise ValueError(f"{name}: no version block")
        else:
            yield at, dict(zip(fields, values)), body, len(body) == length
        at = start + length


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """The header block of an HTTP response, with its blank line, and the payload after it."""
    if not body.startswith(b"HTTP/"):
        return b"", body
    end = re.search(rb"\r?\n\r?\n", body)
    return (body[:end.end()], body[end.end():]) if end else (body, b"")


def _iso(date: str) -> str:
    """``20080430204825`` as ``2008-04-30T20:48:25Z``; missing parts are the first possible ones."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the ARC files under ``path``, plain or gzipped."""

    def parse(batches):
        for batch in batches:
            for name, raw in zip(batch["path"], batch["content"]):
                rows = []
                for at, head, body, whole in arc_records(name, _content(raw)):
                    http, payload = split_http(body)
                    rows.append((str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{at}")), head["url"], head["ip"], _iso(head["date"]),
                                 head["mime"], http, payload, len(payload), hashlib.sha1(payload).hexdigest(), not whole))
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in _ARC_SCHEMA.split(", ")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(parse, _ARC_SCHEMA)


def mark_revisits(records: DataFrame, order: Column, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: for all but one of several records with one payload, the id of that one.

    The one with the largest ``order`` keeps the payload.  Payloads under ``least_bytes`` are
    kept by every record, as a reference would save nothing.  The payloads themselves are
    only moved if the table of repeated digests is too large to be sent to all tasks.
    """
    facts = records.where(F.col("payload_bytes") >= least_bytes).select("payload_digest", "record_id", order.alias("order"))
    kept = facts.groupBy("payload_digest").agg(F.count("*").alias("copies"), F.max(F.struct("order", "record_id")).alias("last")) \
        .where("copies > 1").select("payload_digest", F.col("last.record_id").alias("kept_id"))
    return records.join(kept, "payload_digest", "left") \
        .withColumn("refers_to", F.when((F.col("payload_bytes") >= least_bytes) & (F.col("kept_id") != F.col("record_id")), F.col("kept_id"))) \
        .drop("kept_id")


def write_warc(records: DataFrame, path: str) -> None:
    """Write converted records (``read_arc`` with ``refers_to``) as gzipped WARC files into a new folder.

    HTTP responses become ``response`` records, or ``revisit`` ones without their payload if
    they refer to another; anything else becomes a ``resource``.
    """
    http = F.length("http_headers") > 0
    revisit = F.col("refers_to").isNotNull()
    block = F.concat("http_headers", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.sha1(block))),
        ("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "refers_to", F.lit(">"))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Truncated", F.when(F.col("truncated"), "unspecified")),
        ("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    head = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(RECORD_END))
    records.select(F.concat(head.cast("binary"), block).cast("string").alias("value")) \
        .write.option("lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def warc_records(name: str, data: bytes):
    """Header fields and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"{name}: no record header at byte {at}")
        head = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start = end + 4
        at = start + int(head["content-length"])
        yield head, data[start:at]
        at += 4


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files under ``path``, plain or gzipped."""

    def bare(value):
        return value and value.removeprefix("<urn:uuid:").removesuffix(">")

    def parse(batches):
        for batch in batches:
            for name, raw in zip(batch["path"], batch["content"]):
                rows = []
                for head, block in warc_records(name, _content(raw)):
                    http, payload = split_http(block)
                    rows.append((bare(head["warc-record-id"]), head["warc-type"], head.get("warc-target-uri"), head["warc-date"],
                                 head.get("warc-payload-digest", "").removeprefix("sha1:"), bare(head.get("warc-refers-to")),
                                 http.decode("utf-8", "replace"), payload if with_payload else None))
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in _WARC_SCHEMA.split(", ")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(parse, _WARC_SCHEMA)
