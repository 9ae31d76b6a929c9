"""Write pages to Zstandard WARC archives and read such archives back.

An archive begins with a skippable frame that holds the compression dictionary, and each
record is a frame of its own, so a reader can stop or resume between records. Payloads that
repeat are stored once: the record with the smallest id is the ``response``, the others are
``revisit`` records that name it.

Null payloads count as empty. Rows that repeat an id and its payload get equal records. A
null id is written as ``null`` and read back as such. Damaged records come back with the
reason in ``error`` and don't stop the job.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.sources.storage import storage_root

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
# A skippable frame without content. Spark's text writer puts it after each record, where
# readers of the format pass over it.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
DICTIONARY_PAGES = 200
DICTIONARY_BYTES = 64 << 10
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_length long, payload binary, error string"
)


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 100) -> DataFrame:
    """Return ``id, uri, payload, digest, first_id``; ``first_id`` is null for responses.

    Only ids and digests move to find repeats; payloads are joined to the repeats alone.
    """
    payload = F.coalesce(F.encode(F.col(payload_col), "UTF-8"), F.lit(b""))
    records = pages.select(F.col(id_col).alias("id"), F.col("url").alias("uri"), payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    keys = records.where(F.length("payload") >= least_bytes).select("id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = keys.join(firsts.drop("n"), "digest").where("id > first_id").distinct()
    return records.join(repeats, ["id", "digest"], "left")


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    payload, first = row["payload"], row["first_id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first is None else b"")
    uri = "".join((row["uri"] or "").split())
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'null' if row['id'] is None else row['id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha256:{row['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        headers.append(f"WARC-Refers-To: <urn:page:{first}>")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from sample payloads; empty when they are too few or too short."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(records: DataFrame, path: str) -> None:
    """Write one archive per partition of ``mark_revisits`` rows into the folder ``path``."""
    sample = records.select("payload").limit(DICTIONARY_PAGES).collect()
    dictionary = train_dictionary([bytes(r["payload"]) for r in sample])
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        lead = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            frames = lead + [writer.compress(_record(row, date)) for row in batch.to_pylist()]
            lead = []
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    # An archive must stay whole: only its first frame holds the dictionary.
    frames = records.select("id", "uri", "digest", "payload", "first_id").mapInArrow(pack, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path)


def read_frames(content: memoryview) -> Iterator[bytes]:
    """Decode the frames of an archive one at a time."""
    at, decoder = 0, zstandard.ZstdDecompressor()
    while at + 8 <= len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic == FRAME_MAGIC:
            frame, parts = decoder.decompressobj(), []
            while not frame.eof:
                piece = content[at : at + (64 << 10)]
                if not piece:
                    raise ValueError("the last frame is cut off")
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
            yield b"".join(parts)
        elif magic >> 4 == DICTIONARY_MAGIC >> 4:
            if magic == DICTIONARY_MAGIC and at == 0 and size:
                dictionary = bytes(content[8 : 8 + size])
                if dictionary[:4] == struct.pack("<I", FRAME_MAGIC):
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + size
        else:
            raise ValueError(f"no frame begins at byte {at}")
    if at != len(content):
        raise ValueError("bytes are left after the last frame")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> dict:
    """Split a record into its fields and payload; ``error`` tells what is wrong with it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:") or None,
    }
    missing = [name for name in REQUIRED if not fields.get(name)]
    if not head.startswith(b"WARC/1."):
        return row | {"error": "it doesn't begin with a WARC version"}
    if missing:
        return row | {"error": f"it lacks {', '.join(missing)}"}
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"error": "its length differs from Content-Length"}
    block = rest[:-4]
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length", str(len(payload)))
    row["payload_length"] = int(length) if length.isdigit() else len(payload)
    if row["record_type"] == "revisit":
        return row
    if row["payload_length"] != len(payload):
        return row | {"error": "its payload is cut off"}
    if row["payload_digest"] and hashlib.sha256(payload).hexdigest() != row["payload_digest"]:
        return row | {"error": "its payload differs from its digest"}
    return row | {"payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record of the archives in ``path``, as ``RECORD_SCHEMA`` says."""
    columns = pa.schema(
        [
            *((name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")),
            ("payload_length", pa.int64()),
            ("payload", pa.binary()),
            ("error", pa.string()),
        ]
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                try:
                    for data in read_frames(memoryview(content.as_buffer())):
                        rows.append(parse_record(data))
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, columns)
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as damage:
                    rows.append({"error": str(damage)})
                yield pa.RecordBatch.from_pylist(rows, columns)

    files = spark.read.format("binaryFile").load(path)
    return files.where("length > 0").select("content").mapInArrow(unpack, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", path: str | None = None) -> DataFrame:
    """Archive the pages, read the archives back and return what they hold, payloads aside."""
    spark = pages.sparkSession
    path = path or f"{storage_root(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(mark_revisits(pages, id_col, payload_col), path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, 'urn:page:([^>]*)', 1) AS BIGINT)")
    read = read_archives(spark, path)
    return read.select(
        number("record_id").alias(id_col),
        F.coalesce(F.length("payload").cast("long"), F.col("payload_length")).alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
        "error",
    )
