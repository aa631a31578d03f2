"""Web archives (WARC) whose records are compressed one by one with a shared Zstandard dictionary.

Each archive begins with a skippable frame that holds a dictionary built from the archive's own
records; every record after it is a frame of its own, so readers can start at any record. Pages
with equal payloads are stored once: the others become revisit records that name the first.

Spark's text writer stores the frames as they are. Between two records it writes an empty
skippable frame in place of a line end, which decompressors pass over.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.session import ship_package, store

DICTIONARY_MAGIC = 0x184D2A5D
RECORD_END = "P*M\x18\0\0\0\0"  # an empty skippable frame
# Bytes of records that one archive holds before compression, at most (about).
ARCHIVE_BYTES = 64 << 20
# The dictionary's size, and the bytes of records it is built from (spread over the first ones).
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 100 * DICTIONARY_BYTES
# About what the headers of one record take.
HEADER_BYTES = 500
# Shorter payloads are stored again rather than referred to.
LEAST_SHARED = 100
# Payloads whose records take more than one in so many bytes are common; there are fewer than this number.
COMMON_PAYLOADS = 200_000
_LEVEL = 3


def _record(kind: str, name: str, date: str, block: bytes, fields: dict[str, str | None]) -> bytes:
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": date} | fields | {"Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _page_record(page: str | None, url: str | None, payload: bytes | None, size: int, digest: str, first: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit with the response's headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    target = None if url is None else "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url)
    fields = {"WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if first is None:
        return _record("response", page or "", date, http + payload, fields)
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return _record("revisit", page or "", date, http, fields | {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": profile})


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from records spread evenly over the given ones; None if they are too few."""
    step = max(1, -(-sum(map(len, records)) // SAMPLE_BYTES))
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records[::step], k=1024, d=8)
    except zstandard.ZstdError:
        return None


def _compress(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    held: list[bytes] | None = []
    size, compressor = 0, None

    def start() -> Iterator[bytes]:
        nonlocal held, compressor
        dictionary = build_dictionary(held)
        if dictionary:
            yield struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
        compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary)
        yield compressor.compress(_record("warcinfo", "info", date, b"format: WARC File Format 1.1\r\n", {"Content-Type": "application/warc-fields"}))
        yield from map(compressor.compress, held)
        held = None

    frames = lambda values: pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["frame"])
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            record = _page_record(*row, date)
            if compressor:
                yield frames([compressor.compress(record)])
                continue
            held.append(record)
            size += len(record)
            if size >= 2 * SAMPLE_BYTES:
                yield from (frames([frame]) for frame in start())
    if held:
        yield from (frames([frame]) for frame in start())


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: datetime | None = None) -> None:
    """Write one WARC record per row into archives in the folder ``path``, which must be new.

    The payload is the HTML in UTF-8; null counts as empty. Of rows with equal payloads of at
    least ``LEAST_SHARED`` bytes the one with the smallest id is a response and the others are
    revisits that refer to it; rows that repeat this id are all responses. Shorter payloads
    are always responses. Rows without an id are written with an empty record name, rows without
    a URL without a target. Archives with too few records to build a dictionary from have
    none. An empty table makes no archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest"))
    total, count = pages.agg(F.sum(F.octet_length(html_col)), F.count("*")).first()
    total = (total or 0) + HEADER_BYTES * count
    archives = max(1, -(-total // ARCHIVE_BYTES))
    shared = rows.where(F.col("size") >= LEAST_SHARED)
    firsts = store(shared.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("rows"), F.max("size").alias("size")).where("rows > 1"), "shared-payloads")
    # A payload that many rows share is looked up before the rows are dealt to archives, so that
    # its rows spread over all of them. So do rows with short payloads, which are never referred
    # to. The others meet in the archive of their digest, which makes this the only shuffle of payloads.
    common = F.col("rows") * (F.col("size") + HEADER_BYTES) > total / COMMON_PAYLOADS
    dealt = rows.join(F.broadcast(firsts.where(common).select("digest", F.col("first").alias("common"))), "digest", "left")
    repeated = F.col("common").isNotNull() & ~F.col("id").eqNullSafe(F.col("common"))
    dealt = dealt.withColumn("payload", F.when(~repeated, F.col("payload"))).withColumn(
        "place", F.when(F.col("common").isNull() & (F.col("size") >= LEAST_SHARED), F.col("digest")).otherwise(F.xxhash64("id", "url").cast("string")))
    others = firsts.where(~common).select(F.col("digest").alias("place"), F.col("first").alias("other"))
    found = dealt.repartition(archives, "place").join(others.hint("shuffle_hash"), "place", "left").withColumn("first", F.coalesce("common", "other"))
    revisit = (F.col("size") >= LEAST_SHARED) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    text = lambda c: F.col(c).cast("string")
    records = found.select(text("id"), "url", F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload"), "size", "digest", F.when(revisit, text("first")).alias("first"))
    frames = records.mapInArrow(lambda batches: _compress(batches, stamp), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", 0).option("compression", "none").text(path)


def _records_of(content: bytes) -> Iterator[bytes]:
    """The records of one archive, after its dictionary frame."""
    dictionary, decompressor, at = None, None, 0
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(content[at + 8 : at + 8 + size])
            at += 8 + size
            continue
        decompressor = decompressor or zstandard.ZstdDecompressor(dict_data=dictionary)
        reader, parts = decompressor.decompressobj(), []
        while not reader.eof:
            if not (part := content[at : at + 16384]):
                raise ValueError("an archive breaks off within a record")
            parts.append(reader.decompress(part))
            at += len(part)
        at -= len(reader.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    names = ["page", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    types = [pa.string()] * 3 + [pa.binary(), pa.int64(), pa.string(), pa.string()]
    name_of = lambda value: value.removeprefix("<urn:page:").removesuffix(">") if value else None
    for batch in batches:
        for content in batch.column(0):
            out, size = [], 0
            for record in _records_of(content.as_py()):
                head, block = record[:-4].split(b"\r\n\r\n", 1)
                fields = _fields(head)
                kind = fields["WARC-Type"]
                if kind == "warcinfo":
                    continue
                http, payload = block.split(b"\r\n\r\n", 1)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
                out.append((name_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), kind, payload if kind == "response" else None, int(_fields(http)["Content-Length"]), digest, name_of(fields.get("WARC-Refers-To"))))
                size += len(payload)
                if size >= 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all page records of a folder of archives and check each payload against its digest.

    Returns ``page`` (the id as text, empty if it was null), ``url``, ``record_type``, ``payload``
    (null for revisits), ``payload_bytes``, ``payload_digest`` (SHA-256) and ``refers_to``.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(_read, "page string, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string")
