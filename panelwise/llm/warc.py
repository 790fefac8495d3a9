"""Web archives of Zstandard-compressed WARC records, written and read with Spark.

An archive begins with a skippable frame that holds the compression dictionary;
every record follows as a frame of its own. Spark's text writer stores the frames:
its line separator is an empty skippable frame, which every Zstandard reader passes
over, so archives are committed like any other Spark output and may lie on any file
system. Pages with the same long payload are stored once; the others are revisits
that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.session import scratch_path

REVISIT_BYTES = 1000
SAMPLE_ROWS = 500
DICTIONARY_BYTES = 64 * 1024
_DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame: magic number 0x184D2A50 and length 0, all of it valid text.
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode()
_RECORD_ID = "urn:x-page:"


def build_record(page_id: int, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit without."""
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{_RECORD_ID}{refers_to}>")
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body += payload or b""
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The record's fields; raises ValueError if a header, length or digest is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise ValueError("not a WARC record")
    fields = {name.lower(): value for name, colon, value in (line.partition(": ") for line in lines[1:]) if colon}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing or len(fields) != len(lines) - 1:
        raise ValueError(f"bad or missing headers: {sorted(missing)}")
    if len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("the record's length is not the stated one")
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length: *([0-9]+)\r?$", http)
    size = int(stated[1]) if stated else len(payload)
    digest = base64.b32decode(fields.get("warc-payload-digest", "sha1:").removeprefix("sha1:")).hex()
    if fields["warc-type"] == "response" and (not gap or len(payload) != size or digest and hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError("the payload's length or digest is not the stated one")
    return {"type": fields["warc-type"], "id": fields["warc-record-id"], "refers_to": fields.get("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "size": size, "digest": digest, "payload": payload}


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The content of every data frame, decoded with the dictionary from the leading skippable frame."""
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if at + 8 <= len(view) else (0, 0)
        if magic >> 4 == 0x184D2A5:
            if magic == _DICTIONARY_FRAME and at == 0:
                held = bytes(view[8 : 8 + size])
                held = zstandard.ZstdDecompressor().decompress(held) if held[:4] == zstandard.FRAME_HEADER else held
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            if at > len(view):
                raise ValueError("the archive ends within a skippable frame")
            continue
        frame = (zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()).decompressobj()
        parts, step = [], 4096
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + step]))
            at, step = min(at + step, len(view)), step * 2
        at -= len(frame.unused_data)
        yield b"".join(parts)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary from sample records; their plain text where they are too few or too small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b"WARC/1.1"


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Writes one record per row (page_id, url, html) into archives under ``path``.

    Null html is an empty payload. Of equal payloads of at least 1000 bytes the page with the largest
    id is stored, the others refer to it. The dictionary is trained on at most 500 pages. Page ids must
    be unique whole numbers; other columns are ignored.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload").cast("bigint"))
    long_ = rows.filter(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    rows = rows.join(long_.filter("n > 1").select("digest", "first"), "digest", "left")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    rows = rows.select("page_id", "url", F.when(refers.isNull(), F.col("payload")).alias("payload"), "digest", "size", refers.alias("refers_to"))

    sample = pages.select("html").filter(F.length("html") > 0).limit(SAMPLE_ROWS).collect()
    dictionary = train_dictionary([build_record(0, None, r["html"].encode(), "00" * 20, 0, None, date) for r in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)
        stored = zstandard.ZstdCompressor().compress(dictionary)
        yield pa.RecordBatch.from_arrays([pa.array([struct.pack("<II", _DICTIONARY_FRAME, len(stored)) + stored])], ["frame"])
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                frames = [squeeze.compress(build_record(**row, date=date)) for row in batch.slice(part, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(frames, type=pa.binary())], ["frame"])

    frames = rows.mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", _SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Rows (record_id, record_type, refers_to, url, payload_bytes, payload_digest, payload), one per record.

    Works for any Zstandard WARC archive with or without a dictionary. An archive is held in memory
    while it is read, so one file should stay well under a task's share. A damaged record stops the
    job with its file and reason. A revisit has an empty payload and the size and digest of the full one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                found, size = [], 0
                for frame in read_frames(content.as_py()):
                    try:
                        found.append(parse_record(frame))
                    except ValueError as e:
                        raise ValueError(f"{name}: {e}") from e
                    size += len(frame)
                    if size > 4_000_000:
                        yield pack(found)
                        found, size = [], 0
                yield pack(found)

    names = {"record_id": "id", "record_type": "type", "refers_to": "refers_to", "url": "url", "payload_bytes": "size", "payload_digest": "digest", "payload": "payload"}
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def pack(found: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], type=t) for k, t in zip(names.values(), kinds, strict=True)], list(names))

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "record_id string, record_type string, refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages and lists the records as read back."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"(-?[0-9]+)>$", 1).cast("bigint")
    records = read_archives(spark, path)
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
