"""Web archives (WARC 1.1) compressed record by record with a dictionary of their own.

An archive starts with a skippable Zstandard frame that holds a dictionary trained
on the archive's own records; each record follows as a frame of its own, so one
record can be read without the others yet shares their common text. A page whose
payload another page has is written as a revisit record without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.text import NO_ID
from tickmart.session import new_work_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
ARCHIVE_BYTES = 32 << 20
LEVEL = 6
DATE = "1970-01-01T00:00:00Z"


def with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Each page's payload, size and digest, and ``response_id``: the page that keeps its payload.

    That is the page with the largest id among equal payloads of at least ``min_bytes``.
    A null id counts as the smallest.
    """
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("bigint"), F.lit(NO_ID)).alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).select("*", F.octet_length("payload").cast("bigint").alias("size"), F.sha1("payload").alias("digest"))
    copies = (
        rows.where(F.col("size") >= min_bytes).groupBy("digest", "size")
        .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(copies, ["digest", "size"], "left").withColumn("response_id", F.coalesce("response_id", "page_id"))
    return rows.withColumn("payload", F.when(F.col("response_id") == F.col("page_id"), F.col("payload")))


def _record_id(page_id: int, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def record_bytes(row: dict, date: str = DATE) -> bytes:
    """One WARC record: a response with its payload, or a revisit with its HTTP header alone."""
    revisit = row["payload"] is None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    block = http + (row["payload"] or b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(row['page_id'], row['digest'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {urllib.parse.quote(row['url'], safe=';/?:@&=+$,#%[]!*()~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        f"X-Page-ID: {row['page_id']}",
    ]
    if revisit:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {_record_id(row['response_id'], row['digest'])}",
            f"X-Refers-To-Page-ID: {row['response_id']}",
        ]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def archive_bytes(records: list[bytes]) -> bytes:
    """A dictionary in a skippable frame, then each record as a frame of its own."""
    step = max(1, sum(map(len, records)) // (100 * DICTIONARY_BYTES))
    samples = [r[:DICTIONARY_BYTES] for r in records[::step]]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8)
    except zstandard.ZstdError:  # too few records for statistics: their own text is the dictionary
        trained = zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    raw = trained.as_bytes()
    kind = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained)
    return b"".join([struct.pack("<II", DICTIONARY_MAGIC, len(raw)), raw, *map(kind.compress, records)])


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(data[8 + size :], read_across_frames=True)
    text = stream.readall()
    at = 0
    while at < len(text):
        end = text.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in text[at:end].decode().split("\r\n")[1:])
        length = int(headers["Content-Length"])
        yield headers, text[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 1000) -> DataFrame:
    """Archive every page under ``folder``; returns the ``path`` of each archive.

    A task names each file anew, and only files of tasks that succeeded are listed, so a
    lost executor or a repeated task leaves no record twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)

        def flush(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(archive_bytes(records))
            return pa.RecordBatch.from_arrays([pa.array([name])], ["path"])

        records, held = [], 0
        for b in batches:
            for row in b.to_pylist():
                records.append(record_bytes(row))
                held += len(records[-1])
                if held >= ARCHIVE_BYTES:
                    yield flush(records)
                    records, held = [], 0
        if records:
            yield flush(records)

    spark = pages.sparkSession
    listing = f"{folder}/listing"
    with_revisits(pages, min_bytes).mapInArrow(write, "path string").write.parquet(listing)
    return spark.read.schema("path string").parquet(listing).select(F.concat(F.lit(f"{folder}/"), "path").alias("path"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives at ``path``, digests and sizes of the full payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path in b["path"].to_pylist():
                fs, file = pyarrow.fs.FileSystem.from_uri(path)
                with fs.open_input_stream(file, compression=None) as f:
                    data = f.read()
                out = []
                for headers, block in read_archive(data):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex()
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    kind, refers = headers["WARC-Type"], headers.get("X-Refers-To-Page-ID")
                    if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                    out.append((int(headers["X-Page-ID"]), size, digest, kind, refers and int(refers)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                )

    spread = archives.repartition(max(1, min(archives.count(), 10_000)))
    found = spread.mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
    return found.withColumn("page_id", F.nullif("page_id", F.lit(NO_ID)))


def warc_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the pages of a crawl, read the archives back and list their records."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return read_archives(write_archives(pages, f"{new_work_dir(spark, 'warc')}/archives"))
