"""Web archives: WARC 1.1 records in Zstandard files with a shared dictionary.

A file begins with a skippable frame that holds the dictionary.  Every record then has a frame of its own, so a reader
can start at any record.  Spark's text writer lays the files out, one frame for each row: its line separator is an
empty skippable frame, which every Zstandard reader passes over.  Files therefore reach any store that Spark
writes to, with Spark's handling of retried tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import sent_if_small

#: Magic number of the frame that holds the dictionary, and of a Zstandard frame.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528

#: An empty skippable frame, as text.
EMPTY_FRAME = "P*M\x18\0\0\0\0"

#: Smallest payload, in bytes, for which a repeat is stored as a reference.
REVISIT_BYTES = 100

DICTIONARY_SIZE = 16 << 10
SAMPLE_PAGES = 300
SAMPLE_CHARACTERS = 4_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NEEDED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")

RECORDS = ("file string, record_type string, record_id string, page_id long, url string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary, problem string")

#: Digests that records may declare, by the name in front of them.
DIGESTS = {"sha1": hashlib.sha1, "sha-1": hashlib.sha1, "sha256": hashlib.sha256, "sha-256": hashlib.sha256,
           "sha512": hashlib.sha512, "md5": hashlib.md5}


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    """The page_id in an id that :func:`write_archives` gave; other archives name their records otherwise."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def build_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 date: str) -> bytes:
    """One record: the whole HTTP response, or for a repeated payload its headers and a reference."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id),
               "WARC-Date": date, "Content-Type": "application/http;msgtype=response",
               "WARC-Payload-Digest": f"sha256:{digest}", "Content-Length": len(block)}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _headers(part: bytes) -> dict[str, str]:
    """Header lines by lower-case name; lines that begin with white space continue the one before."""
    lines = re.sub(r"\r\n[ \t]+", " ", part.decode(errors="replace")).split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _matches(payload: bytes, declared: str) -> bool:
    """Whether a digest like ``sha1:<base 32>`` or ``sha256:<hex>`` is that of the payload; unknown kinds are not checked."""
    kind, _, value = declared.partition(":")
    if kind.lower() not in DIGESTS:
        return True
    digest = DIGESTS[kind.lower()](payload).digest()
    return value.lower() in (digest.hex(), base64.b32encode(digest).decode().lower())


def parse_record(record: bytes) -> dict:
    """The fields of a record.  Raises ValueError when a header is missing or a length or digest is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        raise ValueError("no WARC version line")
    headers = _headers(head)
    if missing := [name for name in _NEEDED if name.lower() not in headers]:
        raise ValueError(f"header missing: {missing[0]}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {length}, the block has {len(rest) - 4} bytes")
    payload, http, whole = rest[:length], {}, headers["warc-type"] != "revisit"
    if payload.startswith(b"HTTP/"):
        start, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(start)
    declared = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    if whole and declared is not None and "transfer-encoding" not in http and declared != len(payload):
        raise ValueError(f"the payload has {len(payload)} bytes instead of {declared}")
    digest = headers.get("warc-payload-digest", "")
    if whole and not _matches(payload, digest):
        raise ValueError("the payload does not match its digest")
    own = re.fullmatch(r"sha-?256:([0-9a-f]{64})", digest.lower())
    return {"record_type": headers["warc-type"], "record_id": headers["warc-record-id"],
            "page_id": _page_id(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
            "refers_to": _page_id(headers.get("warc-refers-to")), "payload_bytes": len(payload) if whole else declared,
            "payload_digest": own[1] if own else hashlib.sha256(payload).hexdigest() if whole else None,
            "payload": payload if whole else None}


def _frames(content: memoryview) -> Iterator[memoryview]:
    """The Zstandard frames of a file, found by their block headers; skippable frames are passed over."""
    at = 0
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        if magic != FRAME_MAGIC:
            raise ValueError(f"no Zstandard frame at byte {at}")
        end = at + zstandard.frame_header_size(content[at:at + 18])
        last = False
        while not last:
            block = int.from_bytes(content[end:end + 3], "little")
            last = bool(block & 1)
            end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        end += 4 if content[at + 4] & 4 else 0  # the checksum
        if end > len(content):
            raise ValueError(f"the frame at byte {at} is cut off")
        yield content[at:end]
        at = end


def read_records(content: bytes) -> Iterator[dict]:
    """The records of one archive.  A bad record gives a row with its ``problem``; after a bad frame the file ends."""
    view, dictionary = memoryview(content), None
    if len(view) >= 8 and struct.unpack_from("<I", view)[0] == DICTIONARY_MAGIC:
        size = struct.unpack_from("<I", view, 4)[0]
        held = bytes(view[8:8 + size])
        if held.startswith(struct.pack("<I", FRAME_MAGIC)):  # the dictionary may be compressed itself
            held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
        dictionary = zstandard.ZstdCompressionDict(held)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    try:
        for frame in _frames(view):
            try:
                yield parse_record(reader.decompressobj().decompress(frame))
            except (ValueError, zstandard.ZstdError) as bad:
                yield {"problem": str(bad)}
    except (ValueError, struct.error, zstandard.ZstdError) as bad:
        yield {"problem": str(bad)}


def _dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary, trained on the starts of a fixed number of pages; empty when they are too few."""
    some = pages.where("html is not null").select(F.substring("html", 1, SAMPLE_CHARACTERS).alias("start"))
    samples = [r["start"].encode() for r in some.limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_SIZE, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in a new ``folder``.

    The payload is the html in UTF-8; null counts as empty.  Of rows with equal payloads of at least
    :data:`REVISIT_BYTES` bytes, the one with the smallest page_id is stored whole and the others refer to it.
    A row without a page_id is stored whole.  Other columns are not archived.  ``date`` is the capture time in the records.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    digests = pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"),
                           F.octet_length("html").alias("size"))
    repeats = (digests.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
               .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    keyed = pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256))
    rows = keyed.join(sent_if_small(repeats, F.lit(120)), "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first")))
    dictionary = _dictionary(pages)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=6, dict_data=held, write_checksum=True)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            for row in batch.to_pylist():
                payload = (row["html"] or "").encode()
                frames.append(writer.compress(build_record(
                    row["page_id"], row["url"], payload, row["digest"], row["refers_to"], date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
            frames = []

    framed = rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(pack, "frame binary")
    framed.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, one row each, also of archives that others wrote.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload, also of a record that only refers to it, as far
    as that record tells.  ``page_id`` and ``refers_to`` are null where records are not named after pages.
    ``problem`` tells what is wrong with a record that cannot be used; its other fields are then null.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        schema = pa.schema([(n, names[t]) for n, t in (f.split() for f in RECORDS.split(", "))])
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for record in read_records(content.as_buffer()):
                    rows.append({"file": path} | record)
                    if len(rows) == 1_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(unpack, RECORDS)
