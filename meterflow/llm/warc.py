"""WARC archives compressed with Zstandard: one frame per record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary.  Archives
are written through Spark's own file committer, to any store that Spark can
reach, and a lost task leaves no partial archive behind.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
#: An empty skippable frame, in plain characters.  It ends each archive, as
#: Spark's text writer puts a line separator after every value.
CLOSING_FRAME = "P*M\x18\0\0\0\0"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A compression dictionary for payloads like ``samples``; empty if they are too few."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None,
           date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": "revisit" if refers_to else "response",
               "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{digest}"}
    if uri is not None:
        headers["WARC-Target-URI"] = _CONTROL.sub(lambda c: f"%{ord(c[0]):02X}", uri)
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    headers |= {"Content-Type": "application/http; msgtype=response",
                "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, dictionary: bytes = b"",
                   archive_bytes: int = 16 << 20, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``records`` as archives into the new folder ``path``.

    ``records`` has ``record_id`` (a URI), ``uri``, ``payload`` (binary; null
    counts as empty) and ``refers_to`` (the record_id of a response with the same
    payload, else null).  An archive closes once it has ``archive_bytes``.
    """
    opening = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        archive = bytearray(opening)
        close = lambda: pa.RecordBatch.from_arrays([pa.array([bytes(archive)], pa.binary())],
                                                   ["archive"])
        for batch in batches:
            for name, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                archive += compressor.compress(record(name, uri, payload or b"", refers_to, date))
                if len(archive) >= archive_bytes:
                    yield close()
                    archive = bytearray(opening)
        if len(archive) > len(opening):
            yield close()

    (records.select("record_id", "uri", "payload", "refers_to").mapInArrow(pack, "archive binary")
     .select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("lineSep", CLOSING_FRAME).text(path))


def frames(archive: bytes) -> Iterator[tuple[int, memoryview]]:
    """(magic number, frame) of each Zstandard frame; skippable ones without their headers."""
    data, at = memoryview(archive), 0
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError("archive is cut off")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            start, end = at + 8, at + 8 + size
        elif magic == FRAME_MAGIC:
            start, end, last = at, at + zstandard.frame_header_size(data[at:at + 18]), 0
            while not last:
                block = int.from_bytes(data[end:end + 3], "little")
                last, kind = block & 1, block >> 1 & 3
                end += 3 + (1 if kind == 1 else block >> 3)
                if end > len(data):
                    raise ValueError("archive is cut off")
            end += 4 * zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")
        if end > len(data):
            raise ValueError("archive is cut off")
        yield magic, data[start:end]
        at = end


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in text.split(b"\r\n")[1:] if line)
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace")
            for k, _, v in pairs}


def parse(data: bytes) -> dict:
    """The fields of one record; raises ValueError for wrong headers, lengths or digests."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    headers = _headers(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"no {', '.join(sorted(missing))}")
    if headers["content-length"] != str(len(rest) - 4) or not rest.endswith(b"\r\n\r\n"):
        raise ValueError("wrong record length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = int(_headers(http).get("content-length", len(payload)))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers["warc-type"] == "response":
        if length != len(payload):
            raise ValueError("wrong payload length")
        if digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError("wrong payload digest")
    refers_to = headers.get("warc-refers-to")
    return {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"],
            "uri": headers.get("warc-target-uri"), "payload_bytes": length,
            "payload_digest": digest or None, "refers_to": refers_to and refers_to.strip("<>"),
            "payload": payload if headers["warc-type"] == "response" else None, "error": None}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, one row each.

    A record that cannot be decompressed or fails a check has ``error`` and null
    in all other columns; the records after it are still read.  An archive that
    is cut off or holds other data gives such a row for its rest.
    """
    fields = [("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()),
              ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
              ("refers_to", pa.string()), ("payload", pa.binary()), ("error", pa.string())]

    def records(archive: bytes) -> Iterator[dict]:
        reader = zstandard.ZstdDecompressor()
        try:
            for i, (magic, frame) in enumerate(frames(archive)):
                if magic == FRAME_MAGIC:
                    try:
                        yield parse(reader.decompressobj().decompress(frame))
                    except (ValueError, zstandard.ZstdError) as error:
                        yield {"error": str(error)}
                elif magic == DICTIONARY_MAGIC and i == 0 and len(frame):
                    content = bytes(frame)
                    if content[:4] == struct.pack("<I", FRAME_MAGIC):
                        content = reader.decompressobj().decompress(content)
                    reader = zstandard.ZstdDecompressor(
                        dict_data=zstandard.ZstdCompressionDict(content))
        except (ValueError, zstandard.ZstdError) as error:
            yield {"error": str(error)}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for row in records(archive.as_py()):
                    rows.append(row)
                    if len(rows) == 1_000:
                        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return (spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        unpack, "record_id string, record_type string, uri string, payload_bytes long, "
                "payload_digest string, refers_to string, payload binary, error string"))
