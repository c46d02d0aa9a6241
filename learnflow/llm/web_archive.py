"""WARC archives compressed record by record with Zstandard and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; each
record is one frame of its own, so any record can be read alone. An empty
skippable frame, which every Zstandard reader passes over, follows each group of records.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnflow.llm import blobs
from learnflow.operators.joins import attach
from learnflow.session import materialize, run_dir

DICTIONARY_MAGIC = 0x184D2A5D
PASSED_OVER = "P*M\x18\0\0\0\0"  # skippable frame 0x184D2A50 of length 0
#: The dictionary is trained on the first bytes of this many pages, picked by hash.
SAMPLE_PAGES = 400
SAMPLE_CHARACTERS = 8_192
DICTIONARY_BYTES = 32_768
#: A frame is decoded from pieces of this size, so what follows it is hardly copied.
FEED_BYTES = 16_384
#: Records are written in groups of at least this size, and an archive has up to so many groups: it can be read as one value.
GROUP_BYTES = 1 << 20
GROUPS_PER_FILE = 256
#: Equal payloads below this size are stored each time.
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head |= {"WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the body of one record. Wrong headers or lengths raise ValueError."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}
    if not gap or not version.startswith("WARC/") or len(fields) != len(lines):
        raise ValueError("not a WARC record")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: Content-Length is {length}, the body has {len(rest) - 4} bytes")
    return fields, rest[:length]


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an archive, in file order. Frames that hold no whole record raise ValueError."""
    at, decoder = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        magic, length = struct.unpack_from("<II", content, at)
        if magic >> 4 == DICTIONARY_MAGIC >> 4:
            if magic == DICTIONARY_MAGIC and at == 0:
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[8 : 8 + length]))
            at += 8 + length
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the archive ends inside a record")
            fed = content[at : at + FEED_BYTES]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield parse(b"".join(parts))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), one archive per partition.

    Of pages with the same payload of 100 bytes or more, the smallest page_id
    is a response and the others revisit it; rows that repeat that page_id
    are responses too. NULL html is an empty payload; a NULL url is left out,
    and the record id of a NULL page_id has no number.
    ``date`` is the time of capture that each record states. Extra columns
    are ignored; an empty table gives no records. A page must fit a task.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    narrow = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    same = narrow.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    same = materialize(same.where("n > 1"), run_dir(spark, "equal-payloads"))
    # About twice as many pages as needed are drawn where they are stored; only their beginnings travel.
    drawn = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    starts = narrow.where(drawn * pages.count() < 2 * SAMPLE_PAGES).select(drawn.alias("drawn"), F.substring("html", 1, SAMPLE_CHARACTERS).alias("start"))
    sample = starts.orderBy("drawn", "start").select("start").limit(SAMPLE_PAGES).collect()
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[0].encode() for r in sample if r[0]]).as_bytes()
    except zstandard.ZstdError:  # too few or too small pages to learn from
        trained = b"".join(r[0].encode() for r in sample)[:DICTIONARY_BYTES] or b"<html>\r\n"
    shared = spark.sparkContext.broadcast(trained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared.value))
        lead = struct.pack("<II", DICTIONARY_MAGIC, len(shared.value)) + shared.value
        held, size, groups = [lead], 0, 0
        for batch in batches:
            for row in zip(*batch.columns):
                page, url, payload, first = (v.as_py() for v in row)
                held.append(coder.compress(record(page, url, payload.encode(), first if first != page else None, date)))
                size += len(held[-1])
                if size >= GROUP_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], names=["record"])
                    groups += 1
                    # A new archive starts with the dictionary again.
                    held, size = [lead] if groups % GROUPS_PER_FILE == 0 else [], 0
        if size:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], names=["record"])

    whole = attach(narrow, same, ["digest"], "n").select("page_id", "url", "html", "first")
    blobs.write(whole.mapInArrow(run, "record binary"), path, PASSED_OVER, GROUPS_PER_FILE)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Per record: ``page_id``, ``url``, ``record_type``, ``refers_to``, and the full payload's ``payload_bytes`` and ``payload_digest``.

    The payload of every response is checked against its stated digest.
    """

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(1):
                rows = []
                for head, body in records(content.as_buffer().to_pybytes()):
                    http, _, payload = body.partition(b"\r\n\r\n")
                    digest = head["warc-payload-digest"].removeprefix("sha256:")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    if head["warc-type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"{head['warc-record-id']}: the payload differs from its stated length or digest")
                    rows.append((number(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], number(head.get("warc-refers-to")), size, digest))
                if rows:
                    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
                    yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], names=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"])

    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return blobs.read(spark, path).mapInArrow(run, schema)
