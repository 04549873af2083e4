"""Conversion of legacy ARC web archives to WARC, and reading of either.

An ARC file starts with a version block, whose header line says how the header lines of all further
records are laid out; each record is a header line, as many bytes as it declares, and a line feed. Every
record becomes a WARC record with an identifier derived from its place, its time, type and payload digest.
Of records with equal payloads one is kept as response, and the others become revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanes.config import new_version_path
from lanes.llm.common import written

# Fields of a record's header line in each version of the format.
FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
RECORD_END = "\r\n\r\n"
_BATCH = 4 << 20
_ARC = "archive string, position long, url string, ip string, date string, type string, http string, payload binary, payload_bytes long, digest string"
_WARC = "record_id string, record_type string, url string, date string, refers_to_id string, http string, payload_bytes long, digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _opened(content: bytes) -> io.BufferedReader:
    """The content as a stream, unpacked if it is compressed as a whole or record by record."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw, 1 << 20)


def _split_http(block: bytes) -> tuple[str, bytes]:
    """HTTP header lines and payload of a block; a block that is no HTTP response is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("utf-8", "replace"), payload


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of every record after the version block."""
    stream, fields, position = _opened(content), None, 0
    while line := stream.readline():
        start, position = position, position + len(line)
        if not line.strip():
            continue
        # Old archives hold URLs with blanks; all other fields have none.
        values = line.rstrip(b"\r\n").rsplit(b" ", len(fields or FIELDS[b"2"]) - 1)
        block = stream.read(int(values[-1]))
        position += len(block)
        if fields is None:
            if not line.startswith(b"filedesc:"):
                raise ValueError("an ARC file starts with a version block")
            fields = FIELDS[block.split(b" ", 1)[0]]
        else:
            yield start, dict(zip(fields, (v.decode("utf-8", "replace") for v in values), strict=True)), block


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with lower-case names, and block of every record."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= _BATCH:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the ARC files under `path`, one row each, with HTTP headers parted from the payload.

    Without `payloads` that column is null; size and digest are always those of the payload.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, content in zip(batch["path"], batch["content"], strict=True):
                    for position, f, block in arc_records(content.as_py()):
                        http, payload = _split_http(block)
                        yield name.as_py(), position, f["url"], f["ip"], f["date"], f["type"], http, payload if payloads else None, len(payload), payload_digest(payload)

        yield from _in_batches(rows(), _schema(_ARC), lambda r: len(r[7] or b"") + 200)

    return _files(spark, path).mapInArrow(parse, _ARC)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files under `path`, of every type. Size and digest are taken from the payload; those of a
    revisit are the ones that its header declares for the full payload, null where it declares none. Records about no
    page, such as the one on the archive itself, have no URL. Without `payloads` that column is null."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch["content"]:
                    for f, block in warc_records(content.as_py()):
                        http, payload = _split_http(block)
                        full = f["warc-type"] == "revisit"
                        size = int(f["payload-length"]) if "payload-length" in f else None
                        digest = f.get("warc-payload-digest", "").removeprefix("sha1:") or None
                        if not full:
                            size, digest = len(payload), payload_digest(payload)
                        yield f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f["warc-date"], f.get("warc-refers-to"), http, size, digest, payload if payloads else None

        yield from _in_batches(rows(), _schema(_WARC), lambda r: len(r[8] or b"") + 200)

    return _files(spark, path).mapInArrow(parse, _WARC)


def _record_id(archive: Column, position: Column) -> Column:
    """An identifier that depends only on where the record stood."""
    h = F.md5(F.concat_ws(":", archive, position))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def convert_arc(spark: SparkSession, path: str, original: Column | None = None, least_bytes: int = 0) -> str:
    """Converts the ARC files under `path` and returns the folder of the new, compressed WARC files.

    Among records with equal payloads of at least `least_bytes`, the one with the smallest `original` (an
    expression over the columns of `read_arc`, by default the capture date; nulls last) becomes the response, and
    ties go to the first in the archives. Empty payloads are payloads like others.
    """
    records = read_arc(spark, path)
    original = F.col("date") if original is None else original
    place = F.struct(original.isNull().alias("none"), original.alias("by"), "archive", "position")
    # Only payloads that repeat need a decision. Their table is written first, so that Spark knows its size
    # when it chooses between sending it to the payloads and shuffling those.
    repeated = read_arc(spark, path, payloads=False).where(F.col("payload_bytes") >= least_bytes).groupBy("digest", "payload_bytes")
    repeated = written(repeated.agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    joined = records.join(repeated, ["digest", "payload_bytes"], "left")
    again = F.col("kept").isNotNull() & ~((F.col("kept.archive") == F.col("archive")) & (F.col("kept.position") == F.col("position")))
    joined = joined.withColumn("again", again)

    http = F.when(F.col("http") != "", F.concat("http", F.lit("\r\n\r\n"))).otherwise("")
    payload = F.when(F.col("again"), F.lit("")).otherwise(F.col("payload").cast("string"))
    stamp = F.regexp_replace(F.rpad("date", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("archive"), F.col("position"))),
        F.concat(F.lit("WARC-Date: "), stamp),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("Payload-Length: "), "payload_bytes"),
        F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("kept.archive"), F.col("kept.position")))),
        F.when(F.col("again"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Type: "), F.when(F.col("http") != "", F.lit("application/http; msgtype=response")).otherwise(F.col("type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(payload)),
    ]
    # Every record ends with two empty lines, which the text writer adds.
    folder = new_version_path(spark, "warc")
    writer = joined.select(F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), http, payload)).write
    writer.option("lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "THREE").text(folder)
    return folder
