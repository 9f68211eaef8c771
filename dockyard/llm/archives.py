"""Web archives (WARC) compressed with Zstandard, one frame per record.

Writing: each task fills archives of bounded size. A dictionary trained on the first
records stands in a skippable frame at the front; every record is a frame of its own, so
it can be read alone. Pages whose payload another page holds too become revisit records.

Reading: the dictionary is loaded from the leading skippable frame, frames are decoded one
at a time, and each record's headers, lengths and digest are checked.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.shared import stored
from dockyard.session import work_folder
from dockyard.sources.tables import read_table

#: Compressed bytes after which a task starts another archive; a reader holds one archive at a time.
ARCHIVE_BYTES = 16 << 20
#: First records that the dictionary is trained on, their bytes at most, and the dictionary's size.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 2 << 20, 16 << 10
#: Frame type that the format reserves for the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Compressed bytes handed to the decoder at a time.
CHUNK = 1 << 16

RECORD = "record_id string, uri string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to string, problem string"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(first: str, fields: list[tuple[str, object]]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def write_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record; with ``refers_to`` a revisit that keeps the page's headers but not its payload."""
    block = _header("HTTP/1.1 200 OK", [("Content-Type", "text/html"), ("Content-Length", len(payload))])
    if refers_to is None:
        block += payload
    uri = None if uri is None else re.sub(r"\s", "%20", uri)
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
        ("WARC-Refers-To", None if refers_to is None else f"<{refers_to}>"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    return _header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_record(record: bytes) -> dict:
    """The parts of one record; ``problem`` says what is wrong with it, if anything is."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    kind, length = fields.get("warc-type"), fields.get("content-length", "")
    row = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "uri": fields.get("warc-target-uri"), "record_type": kind}
    if not head.startswith(b"WARC/1.") or not kind or not row["record_id"]:
        return row | {"problem": "headers"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return row | {"problem": "length"}
    block = rest[:-4]
    if kind not in ("response", "revisit"):
        return row | {"payload": block, "payload_bytes": len(block), "payload_digest": digest(block)}
    inner, _, payload = block.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    row |= {"payload_digest": stated, "payload_bytes": len(payload)}
    if kind == "revisit":
        size = _fields(inner).get("content-length", "")
        return row | {"payload_bytes": int(size) if size.isdecimal() else None, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    found = digest(payload)
    return row | {"payload": payload, "payload_digest": found, "problem": "digest" if stated not in (None, found) else None}


def read_archive(data: bytes) -> Iterator[dict]:
    """All records of one archive in turn.

    Frames stand alone: where some are damaged, one row names the problem and reading goes on
    at the next sound frame.
    """
    view, at, dictionary, damaged = memoryview(data), 0, None, False
    while 0 <= at < len(view):
        kind, size = int.from_bytes(view[at : at + 4], "little"), int.from_bytes(view[at + 4 : at + 8], "little")
        if kind & ~0xF == 0x184D2A50:
            if kind == DICTIONARY_FRAME and not at:
                held = bytes(view[8 : 8 + size])
                if held[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        start, frame, parts = at, zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        try:
            while not frame.eof and at < len(view):
                chunk = view[at : at + CHUNK]
                parts.append(frame.decompress(chunk))
                at += len(chunk) - len(frame.unused_data)
        except zstandard.ZstdError:
            parts = None
        if parts is None or not frame.eof:
            if not damaged:
                yield {"problem": "frame"}
            damaged, at = True, data.find(zstandard.FRAME_HEADER, start + 1)
            continue
        damaged = False
        yield read_record(b"".join(parts))


def _archive(records: Iterator[bytes], most: int) -> Iterator[bytes]:
    """The bytes of one archive, piece by piece, from as many records as it takes."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if len(first) == SAMPLE_RECORDS or size > SAMPLE_BYTES:
            break
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:CHUNK] for r in first])
    except zstandard.ZstdError:  # too little to learn from
        dictionary = None
    compressor, written = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True), 0
    if dictionary:
        held = dictionary.as_bytes()
        yield DICTIONARY_FRAME.to_bytes(4, "little") + len(held).to_bytes(4, "little") + held
    while first or written < most:
        record = first.pop(0) if first else next(records, None)
        if record is None:
            return
        frame = compressor.compress(record)
        written += len(frame)
        yield frame


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``record_id``, ``uri``, ``payload`` and ``refers_to`` as archives into ``folder``; returns their names.

    ``folder`` is a path or address that every executor can write to. Only archives of tasks
    that succeeded are named: files left by a lost executor are not part of the result.
    """
    place = re.sub(r"^file:/+", "/", folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(place)
        rows = (r for b in batches for r in zip(*(c for c in b.columns)))
        records = (write_record(*(v.as_py() for v in r)) for r in rows)
        store.create_dir(path, recursive=True)
        while (first := next(records, None)) is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                # Unlike a generator around them, a chain leaves the records open for the next archive.
                for piece in _archive(chain([first], records), archive_bytes):
                    out.write(piece)
            yield pa.RecordBatch.from_arrays([pa.array([name])], names=["name"])

    columns = [F.col("record_id"), F.col("uri"), F.col("payload"), F.col("refers_to")]
    return stored(pages.select(*columns).mapInArrow(write, "name string"), "archive-names")


def read_archives(spark: SparkSession, folder: str, names: DataFrame | None = None) -> DataFrame:
    """One row per record of the ``*.warc.zst`` files in ``folder``; of those in ``names`` only, if given.

    Spark reads the files, so they may be in any store it knows. A revisit has no payload
    but states its length and digest. ``problem`` is NULL for a sound record, or 'headers',
    'length', 'digest' or 'frame'.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    if names is not None:
        files = files.withColumn("name", F.element_at(F.split("path", "/"), -1)).join(names, "name", "left_semi")
    schema = pa.schema([(c, {"binary": pa.binary(), "long": pa.int64()}.get(t, pa.string())) for c, t in (f.split() for f in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in read_archive(content.as_py()):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if size > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("content").mapInArrow(read, RECORD)


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", least: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id with the same payload, NULL for that page itself.

    Payloads of fewer than ``least`` bytes never refer to another; NULL counts as empty. A
    column that is already called ``refers_to`` is replaced.
    """
    names = {c: f"_c{i}" for i, c in enumerate(pages.columns) if c != "refers_to"}
    inner = pages.select(*names).toDF(*names.values())
    payload = F.coalesce(names[payload_col], F.lit(""))
    keyed = inner.withColumn("digest", F.sha2(payload, 256))
    shared = keyed.where(F.octet_length(payload) >= least).groupBy("digest").agg(F.max(names[id_col]).alias("first"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.where("n > 1").drop("n"), "shared-payloads")
    refers = F.when(F.col("first") != F.col(names[id_col]), F.col("first"))
    return keyed.join(shared, "digest", "left").select(*names.values(), refers).toDF(*names, "refers_to")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives and list their records as read back from them."""
    prefix = "urn:page:"
    pages = with_revisits(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    refers = F.concat(F.lit(prefix), F.col("refers_to").cast("string"))
    rows = pages.select(
        F.concat(F.lit(prefix), F.col("page_id").cast("string")).alias("record_id"), F.col("url").alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"), refers.alias("refers_to"),
    )
    folder = work_folder(spark, "archives")
    records = read_archives(spark, folder, write_archives(rows, folder))
    number = [F.substring_index(c, ":", -1).cast("long") for c in ("record_id", "refers_to")]
    return records.select(number[0].alias("page_id"), "payload_bytes", "payload_digest", "record_type", number[1].alias("refers_to"), "problem")
