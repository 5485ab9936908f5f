"""WARC archives: one gzip member per record, written by tasks and read back by byte ranges."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import save
from eventlens.session import work_folder
from eventlens.sources import read_table

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one row of work covers.
RANGE_BYTES = 8 << 20
_BLOCK = 1 << 20

RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


def _open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder as Spark names it: a plain path, ``file:``, ``hdfs://``, ``s3a://`` and so on."""
    uri = uri if "://" in uri else f"file://{uri.removeprefix('file:')}"
    return pyarrow.fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@?=&%"))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP header, whose length is that of the full payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:record:{row['record_id']}>",
              "WARC-Date": date, "WARC-Target-URI": "".join((row["target_uri"] or "").splitlines()),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:record:{row['refers_to']}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest record_id with the same payload, where that is another record.

    Payloads below ``least_bytes`` never refer. The first holders are found on digests alone, with
    partial counts before the shuffle; a payload that fills a third of the pages is one row there.
    """
    digest = F.sha2(F.coalesce("payload", F.lit(b"")), 256)
    keyed = pages.withColumn("digest", digest)
    first = (keyed.where(F.coalesce(F.length("payload"), F.lit(0)) >= least_bytes).groupBy("digest")
             .agg(F.min("record_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return keyed.join(first, "digest", "left").select(
        *pages.columns, F.when(F.col("first") != F.col("record_id"), F.col("first")).alias("refers_to"))


def write_warc(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (record_id, target_uri, payload, refers_to) to ``folder``, one archive per task.

    Returns the written files as (path, bytes). An archive takes its final name only when it is
    complete, and a repeated task replaces the file of the attempt before.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_folder(folder)
        store.create_dir(base, recursive=True)
        task = TaskContext.get()
        name = f"{base}/part-{task.partitionId():05d}.warc.gz"
        part = f"{name}.{task.taskAttemptId()}.part"
        size = 0
        with store.open_output_stream(part, compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    size += out.write(_record(batch.slice(i, 1).to_pylist()[0], date))
        store.move(part, name)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name.rsplit('/', 1)[1]}"], "bytes": [size]})

    columns = records.select("record_id", "target_uri", "payload", "refers_to")
    return save(columns.mapInArrow(write, "path string, bytes long"), "warc-files")


def _members(store: pyarrow.fs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """Records whose gzip member starts in [start, end). The last one may reach beyond ``end``."""
    with store.open_input_file(path) as file:
        size = file.size()
        at = start
        while at < end:
            block = file.read_at(min(_BLOCK, end - at) + len(MAGIC) - 1, at)
            found = block.find(MAGIC)
            if found < 0:
                at += max(1, len(block) - len(MAGIC) + 1)
                continue
            at += found
            if at >= end:
                return
            record, length = _unpack(file, at, size)
            if record is None:
                at += 1
                continue
            yield record
            at += length


def _unpack(file, at: int, size: int) -> tuple[bytes | None, int]:
    """The record of the member at ``at`` and the member's length; None if these bytes only look
    like the start of one: a true one unpacks to a WARC header."""
    unpacker, parts, begun, read = zlib.decompressobj(31), [], False, 0
    step = 1 << 16
    while not unpacker.eof and at + read < size:
        block = file.read_at(step, at + read)
        try:
            parts.append(unpacker.decompress(block))
        except zlib.error:
            if begun:
                raise
            return None, 0
        read += len(block)
        if not begun and len(head := b"".join(parts)) >= 5:
            if not head.startswith(b"WARC/"):
                return None, 0
            begun, step = True, _BLOCK
    if not unpacker.eof:
        if begun:
            raise ValueError(f"the archive ends inside the record at byte {at}")
        return None, 0
    return (b"".join(parts), read - len(unpacker.unused_data)) if begun else (None, 0)


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[:int(fields["Content-Length"])]
    bare = lambda name: fields[name].removeprefix("<urn:record:").removesuffix(">") if name in fields else None
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    stated = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
    return {"record_id": bare("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"), "refers_to": bare("WARC-Refers-To"),
            "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
            "payload_bytes": stated if revisit else len(payload), "payload": None if revisit else payload}


def read_warc(files: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """Records of gzip-compressed archives, from their (path, bytes).

    Archives are split into byte ranges that tasks scan on their own for the start of gzip members.
    A record belongs to the range in which it starts. Digest and length of a response are those of
    the payload read; a revisit has none and repeats what its headers say. Archives must have one
    member per record; empty archives give no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string())
                            for n, t in (x.split() for x in RECORD_SCHEMA.split(", "))])
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open_folder(row["path"])
                rows, held = [], 0
                for record in _members(store, path, row["start"], min(row["start"] + range_bytes, row["bytes"])):
                    rows.append(_parse(record))
                    held += len(record)
                    if not payloads:
                        rows[-1]["payload"] = None
                    if held > _BLOCK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = files.select("path", "bytes", F.explode(starts).alias("start"))
    # Without a number Spark would merge these few small rows into one task, which then reads all archives.
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) to archives in ``folder``; pages with equal html become revisits."""
    records = mark_revisits(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")))
    return write_warc(records, folder)


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table, then list the records read back from the archives."""
    files = archive_pages(read_table(spark, folder, "pages"), f"{work_folder(spark)}/archives-{uuid.uuid4().hex}")
    return read_warc(files, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri")
