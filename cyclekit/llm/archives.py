"""Convert legacy ARC web archives to WARC, and read WARC files.

An ARC file opens with a version block whose last line names the fields of
the record headers; each record's header line declares how many bytes
follow.  The converter synthesises what WARC asks for beyond that: record
ids, ISO timestamps, record types and SHA-1 digests.  Of captures with the
same payload only the earliest is stored whole; the others become revisits
that refer to it.

Files are written and read by Spark, so they can live in any store it knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclekit.session import new_output_path

ARC_FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
_NUMBER = re.compile(rb"\d+$")
_CAPTURE = "archive string, offset long, url string, ip string, date string, content_type string, block binary"


def _open(content: bytes):
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, content) of each record of an ARC file, plain or gzipped.

    The field names come from the version block that begins the file, so both
    header versions are read; a URL may hold spaces.  Lines that are no record
    header are skipped, and a record cut off by the end of the file comes as
    far as it goes.
    """
    with _open(content) as file:
        names, at = ARC_FIELDS[1].split(), 0
        while line := file.readline():
            offset, at = at, at + len(line)
            fields = line.strip().rsplit(b" ", len(names) - 1)
            is_version = offset == 0 and line.startswith(b"filedesc://")
            if is_version:
                fields = line.split()
            elif len(fields) != len(names):
                continue
            if not _NUMBER.match(fields[-1]):
                continue
            body = file.read(int(fields[-1]))
            at += len(body)
            if is_version:
                lines = body.decode("utf-8", "replace").split("\n")
                version = lines[0].split(" ")[0]
                names = (lines[1] if len(lines) > 1 and lines[1].startswith("URL ")
                         else ARC_FIELDS[2 if version == "2" else 1]).split()
                continue
            yield offset, dict(zip(names, (f.decode("utf-8", "replace") for f in fields), strict=True)), body


def _captures(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            rows, size = [], 0
            for offset, f, body in arc_records(content.as_py() or b""):
                rows.append((path, offset, f["URL"], f["IP-address"], f["Archive-date"], f["Content-type"], body))
                size += len(body)
                if size > 8 << 20:
                    yield _batch(rows, schema)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)],
                                      schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def read_captures(arcs: DataFrame) -> DataFrame:
    """The captures in ARC files given as (path, content), the layout of Spark's ``binaryFile`` source."""
    def parse(batches):
        return _captures(batches, _schema(_CAPTURE))
    return arcs.select("path", "content").mapInArrow(parse, _CAPTURE)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload; without such a header all is payload."""
    if block.startswith(b"HTTP/") and (end := block.find(b"\r\n\r\n")) >= 0:
        return block[:end + 4], block[end + 4:]
    return b"", block


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, ids = [], [], []
        for archive, offset, block in zip(*(batch.column(c) for c in ("archive", "offset", "block")), strict=True):
            payload = _split_http(block.as_py())[1]
            digests.append(sha1_base32(payload))
            sizes.append(len(payload))
            ids.append(f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>")
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(digests, pa.string()), pa.array(sizes, pa.int64()), pa.array(ids, pa.string())],
            names=[*batch.schema.names, "digest", "payload_bytes", "record_id"])


def _warc_date(date: str) -> str:
    d = (date + "00000101000000"[len(date):])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _warc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            head, payload = _split_http(r["block"])
            kind = "revisit" if r["first_id"] else "response" if head else "resource"
            block = head if r["first_id"] else r["block"]
            fields = [
                ("WARC-Type", kind), ("WARC-Record-ID", r["record_id"]), ("WARC-Date", _warc_date(r["date"])),
                ("WARC-Target-URI", r["url"]), ("WARC-IP-Address", r["ip"]),
                ("WARC-Payload-Digest", f"sha1:{r['digest']}"), ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
                ("WARC-Payload-Length", str(r["payload_bytes"])),
            ]
            if r["first_id"]:
                fields += [("WARC-Refers-To", r["first_id"]),
                           ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
            fields += [("Content-Type", "application/http; msgtype=response" if head else r["content_type"]),
                       ("Content-Length", str(len(block)))]
            header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
            out.append(header.encode() + block)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])


def write_warc(captures: DataFrame, path: str, min_revisit_bytes: int = 0, records_per_file: int = 20_000,
               first_by: Column | None = None) -> None:
    """Write captures as gzipped WARC files under ``path``, one record each.

    Captures of equal payload with at least ``min_revisit_bytes`` bytes are
    stored once: the first (by ``first_by`` if given, then date, archive and
    offset) is whole, the others are revisits with the HTTP header alone.  ``WARC-Payload-Length``
    is an extension field holding the size of the full payload.
    """
    digested = captures.mapInArrow(_with_digests, f"{_CAPTURE}, digest string, payload_bytes long, record_id string")
    order = F.struct((F.lit(0) if first_by is None else first_by).alias("rank"), "date", "archive", "offset", "record_id")
    # one row per payload that occurs more than once
    firsts = (digested.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
              .select("digest", F.col("first.record_id").alias("kept_id")))
    first_id = F.when((F.col("kept_id") != F.col("record_id"))
                      & (F.col("payload_bytes") >= min_revisit_bytes), F.col("kept_id"))
    records = (digested.join(firsts, "digest", "left").withColumn("first_id", first_id).drop("kept_id")
               .mapInArrow(_warc_records, "record binary"))
    # the text writer puts out bytes as they are; a record ends with two empty lines
    (records.select(F.col("record").cast("string").alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
     .text(path))


_RECORD = ("record_id string, record_type string, url string, date string, payload_digest string, "
           "payload_bytes long, refers_to string, http_header string, payload binary")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of a WARC file, plain or gzipped."""
    with _open(content) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            fields = {}
            while (line := file.readline()) not in (b"\r\n", b"\n", b""):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip()] = value.strip()
            yield fields, file.read(int(fields.get("Content-Length", 0)))


def _read_warc(batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_payload: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for f, block in warc_records(content.as_py()):
                head, payload = _split_http(block)
                rows.append((f.get("WARC-Record-ID"), f.get("WARC-Type"), f.get("WARC-Target-URI"), f.get("WARC-Date"),
                             f.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
                             int(f.get("WARC-Payload-Length", len(payload))), f.get("WARC-Refers-To"),
                             head.decode("utf-8", "replace"), payload if with_payload else None))
                size += len(block)
                if size > 8 << 20:
                    yield _batch(rows, schema)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, schema)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files under ``path``; a revisit has an empty payload."""
    def parse(batches):
        return _read_warc(batches, _schema(_RECORD), with_payload)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def convert_archives(arcs: DataFrame, min_revisit_bytes: int = 0, first_by: Column | None = None) -> str:
    """Convert ARC files, given as (path, content), to WARC files; returns their folder.

    ``first_by``, over the columns of :func:`read_captures`, says which of equal payloads is stored whole.
    """
    path = new_output_path(arcs.sparkSession, "warc")
    write_warc(read_captures(arcs), path, min_revisit_bytes, first_by=first_by)
    return path
