"""Web archives come back as written; shards follow jump consistent hashing."""

import base64
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerline.llm import warc
from ledgerline.llm.sharding import assign_shards, jump_hash


def test_round_trip(spark, scratch_dir):
    page = "<p>" + "same page é " * 20
    rows = [(i, f"http://a.example/{i}?q=ä b\n", f"<html>{i} {'text ' * (i % 50)}</html>\r\n\r\n") for i in range(200)]
    rows += [(900, None, page), (300, "http://b", page), (700, "http://c", page), (901, "u", None), (902, "u", ""),
             (903, "u", "short"), (904, "u", "short"), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    warc.write_archives(pages.repartition(3), f"{scratch_dir}/a")
    found = warc.read_archives(spark, f"{scratch_dir}/a").collect()
    assert len(found) == len(rows) and not any(r["problem"] for r in found)
    by_id = {r["page_id"]: r for r in found}
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), by_id[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        expected = ("revisit", 300) if html == page and page_id not in (300, None) else ("response", None)
        assert (r["record_type"], r["refers_to"]) == expected
        assert r["payload"] == (None if expected[0] == "revisit" else payload)


def foreign_archive(compressed: bool) -> bytes:
    """A made-up archive as other tools write them: ids, digests and records of other kinds."""
    body = b"<p>" + b"some words of a page " * 20
    sha1 = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n"

    def record(kind, block, *more):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}-{len(more)}>", "warc-date: 2026-01-01T00:00:00Z",
                 *more, f"Content-Length: {len(block)}"]
        return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"

    records = [record("warcinfo", b"software: x\r\n"), record("response", http + body, f"WARC-Payload-Digest: sha1:{sha1}"),
               record("response", http + body), record("response", http + body, "WARC-Payload-Digest: sha1:AAAA", "X: y"),
               record("revisit", http, f"WARC-Payload-Digest: sha1:{sha1}")]
    dictionary = zstandard.train_dictionary(2000, [f"{i} WARC-Type: {'words ' * (i % 9)}{i * i}".encode() for i in range(900)])
    held = zstandard.ZstdCompressor().compress(dictionary.as_bytes()) if compressed else dictionary.as_bytes()
    writer = zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)
    frames = b"".join(writer.compress(r) for r in records)
    return warc.DICTIONARY_MAGIC.to_bytes(4, "little") + len(held).to_bytes(4, "little") + held + frames


@pytest.mark.parametrize("compressed", [False, True])
def test_archives_of_others(compressed):
    info, good, plain, wrong, revisit = warc.read_records(foreign_archive(compressed))
    assert (info["record_type"], info["payload"]) == ("warcinfo", b"software: x\r\n")
    assert good["payload"] == plain["payload"] and good["payload_digest"] == hashlib.sha256(good["payload"]).hexdigest()
    assert good["record_id"] == "<urn:uuid:response-1>" and good["page_id"] is None
    assert wrong == {"problem": "the payload does not match its digest"}
    assert (revisit["record_type"], revisit["payload"], revisit["payload_digest"]) == ("revisit", None, None)


def test_archives_are_plain_zstandard(spark, scratch_dir):
    """Another reader that knows the dictionary can read the whole file."""
    rows = [(i, "http://a", f"<html><body>{i} {'words in a page ' * 9}{i * i}</body></html>") for i in range(400)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1),
                        f"{scratch_dir}/b")
    [content] = [r["content"] for r in spark.read.format("binaryFile").load(f"{scratch_dir}/b").collect()]
    size = int.from_bytes(content[4:8], "little")
    assert int.from_bytes(content[:4], "little") == warc.DICTIONARY_MAGIC and size
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(content[8:8 + size])))
    whole = reader.stream_reader(bytes(content), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 400


@pytest.mark.parametrize("change,problem", [
    (lambda r: r.replace(b"WARC/1.1", b"WARX/1.1"), "version"), (lambda r: r.replace(b"WARC-Date", b"Date"), "WARC-Date"),
    (lambda r: r.replace(b"hello", b"hallo"), "digest"), (lambda r: r[:-5] + r[-4:], "Content-Length")])
def test_damaged_records(change, problem):
    """The damage is made up for the test."""
    good = warc.build_record(1, "u", b"hello", hashlib.sha256(b"hello").hexdigest(), None, "2026-01-01T00:00:00Z")
    frames = [zstandard.compress(good), zstandard.compress(change(good)), zstandard.compress(good)]
    found = list(warc.read_records(b"".join(frames)))
    assert [bool(r.get("problem")) for r in found] == [False, True, False] and problem in found[1]["problem"]
    assert list(warc.read_records(frames[0][:-9]))[0]["problem"]
    assert list(warc.read_records(b"")) == []


def test_growing_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63 - 1, 50_000)
    for n in range(1, 12):
        before, after = jump_hash(keys, n), jump_hash(keys, n + 1)
        moved = before != after
        assert (after[moved] == n).all() and abs(moved.mean() - 1 / (n + 1)) < 0.01
        assert set(before) == set(range(n))


def test_slots_are_gapless(spark):
    rows = [(i, "t") for i in range(3000)] + [(7, "t")] * 500 + [(None, None)] * 3
    frame = spark.createDataFrame(rows, "doc_id long, slot string")
    found = assign_shards(frame, 8).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(Counter((r["doc_id"], r["shard"]) for r in found).values()) == 501
    assert assign_shards(frame.limit(0), 8).count() == 0
