"""Removal of passages that an earlier document holds, byte by byte, by sorting suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.storage import save
from eventlens.llm.words import STEP, mix, text_bytes, text_chunks
from eventlens.sources import read_table

#: Repeated strings count from this length on, in bytes.
LENGTH = 50
#: Bytes of an anchor. Of all anchors in a string of ``LENGTH`` bytes, the one with the smallest hash
#: stands for it, so equal strings have the same anchor at the same place.
ANCHOR = 20
_BEFORE = LENGTH - ANCHOR


def _slide(x: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    out, size = x, 1
    while 2 * size <= width:
        out, size = pick(out[:-size], out[size:]), 2 * size
    return pick(out[:len(out) - width + size], out[width - size:]) if width > size else out


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all strings of ``LENGTH`` bytes within single texts."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    tables = []
    for x in (int(STEP), pow(int(STEP), -1, 2**64)):
        powers = np.full(len(data) + 1, x, np.uint64)
        powers[0] = 1
        tables.append(np.cumprod(powers))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * tables[0][:-1])])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * tables[1][:len(data) - ANCHOR + 1]) | np.uint64(1)
    least = _slide(hashes, _BEFORE + 1, np.minimum)
    text_end = starts[np.searchsorted(starts, np.arange(len(least)), "right")]
    least[np.arange(len(least)) + LENGTH > text_end] = 0
    edge = np.zeros(_BEFORE, np.uint64)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), _BEFORE + 1, np.maximum) == hashes)
    return at, hashes[at].view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        data, starts = text_bytes(batch.column("text"))
        at, hashes = anchors(data, starts)
        row = np.searchsorted(starts, at, "right") - 1
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids[row]), pa.array((at - starts[row]).astype(np.int32))],
                                         ["anchor", "id", "at"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each shared anchor; ``low`` and ``high`` bound what lies within the text."""
    for batch in text_chunks(batches, "text"):
        for row in batch.to_pylist():
            text = row["text"].encode()
            at = np.array([x["at"] for x in row["shared"]], np.int64)
            padded = np.frombuffer(bytes(_BEFORE) + text + bytes(LENGTH), np.uint8)
            around = np.lib.stride_tricks.sliding_window_view(padded, _BEFORE + LENGTH)[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x["anchor"] for x in row["shared"]], pa.int64()), pa.array(np.full(len(at), row["id"])),
                 pa.array(at.astype(np.int32)), pa.array(np.minimum(len(text) - at, LENGTH).astype(np.int32)),
                 pa.array([x.tobytes() for x in around], pa.binary())], ["anchor", "id", "at", "after", "around"])


def sort_suffixes(first: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Number equal rows of (first, strings) alike, by sorting from shallow to deep.

    All suffixes are sorted by their first eight bytes. Only groups that are still equal are sorted
    on, by the next eight bytes, and so forth to the full length.
    """
    width = -strings.shape[1] % 8
    keys = np.ascontiguousarray(np.pad(strings, ((0, 0), (0, width)))).view(np.uint64)
    group, rows = np.unique(first, return_inverse=True)[1].astype(np.int64), np.arange(len(first))
    for depth in range(keys.shape[1]):
        order = rows[np.lexsort((keys[rows, depth], group[rows]))]
        new = np.ones(len(order), bool)
        new[1:] = (group[order[1:]] != group[order[:-1]]) | (keys[order[1:], depth] != keys[order[:-1], depth])
        group[order] = np.cumsum(new) - 1 + (group.max(initial=0) + 1 if len(rows) < len(first) else 0)
        alone = new & np.append(new[1:], True)
        rows = order[~alone]
        if not len(rows):
            break
    return np.unique(group, return_inverse=True)[1]


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each row's document must give up around an anchor; rows come sorted by anchor."""
    held: list = []
    for batch in _and_end(batches):
        parts = held + ([] if batch is None else [batch])
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        anchor = table.column("anchor").to_numpy()
        cut = len(anchor) if batch is None else int(np.searchsorted(anchor, anchor[-1], "left"))
        ready = table.slice(0, cut)
        held = table.slice(cut).to_batches()
        if len(ready):
            yield _spans(ready)


def _and_end(batches):
    yield from (b for b in batches if b.num_rows)
    yield None


def _spans(rows: pa.Table) -> pa.RecordBatch:
    anchor, ids, at, after = (rows.column(c).to_numpy() for c in ("anchor", "id", "at", "after"))
    around = np.frombuffer(b"".join(rows.column("around").to_pylist()), np.uint8).reshape(len(ids), _BEFORE + LENGTH)
    low, high = np.full(len(ids), LENGTH), np.full(len(ids), -1)
    for start in range(_BEFORE + 1):
        inside = np.flatnonzero((at + start >= _BEFORE) & (start + LENGTH <= _BEFORE + after))
        if not len(inside):
            continue
        group = sort_suffixes(anchor[inside], around[inside, start:start + LENGTH])
        least = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids[inside])
        again = inside[ids[inside] > least[group]]
        low[again], high[again] = np.minimum(low[again], start), start
    found = high >= 0
    # Strings around one anchor overlap, so together they are one span.
    begin = (at - _BEFORE + low)[found]
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(begin.astype(np.int32)),
                                       pa.array((at - _BEFORE + high + LENGTH)[found].astype(np.int32))], ["id", "begin", "end"])


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        out = []
        for row in batch.to_pylist():
            text = np.frombuffer((row["text"] or "").encode(), np.uint8)
            edges = np.zeros(len(text) + 1, np.int64)
            if row["spans"]:
                np.add.at(edges, [s["begin"] for s in row["spans"]], 1)
                np.add.at(edges, [s["end"] for s in row["spans"]], -1)
            gone = np.full(len(text), True) if row["copy"] and len(text) >= LENGTH else np.cumsum(edges)[:-1] > 0
            kept = text[~gone].tobytes()
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((row["id"], len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts in a document with a
    smaller id. One row per document: id, n_bytes, n_removed, n_spans, kept_sha256 and kept (bytes).

    Strings are judged on the texts as they were and never reach over two documents. NULL counts as
    empty. Copies of whole texts need no sorting. For the rest, anchors that only one document has
    are dropped first; the strings around shared anchors are sorted by the task that owns the anchor.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keys = texts.select("id", F.sha2("text", 256).alias("key"))
    first = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = save(keys.join(first, "key").where("id != first").select("id"), "text-copies")
    single = texts.join(copies, "id", "left_anti")
    group = Window.partitionBy("anchor")
    shared = (single.mapInArrow(_anchor_rows, "anchor long, id long, at int")
              .withColumns({"low": F.min("id").over(group), "high": F.max("id").over(group)}).where("low < high"))
    places = save(shared.groupBy("id").agg(F.collect_list(F.struct("anchor", "at")).alias("shared")), "shared-anchors")
    around = texts.join(places, "id").mapInArrow(_context_rows, "anchor long, id long, at int, after int, around binary")
    spans = (around.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_span_rows, "id long, begin int, end int"))
    per_text = save(spans.groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "passage-spans")
    marked = (texts.join(per_text, "id", "left").join(copies.withColumn("copy", F.lit(True)), "id", "left")
              .select("id", "text", "spans", "copy"))
    return marked.mapInArrow(_cut_rows, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
                             ).withColumnRenamed("id", id_col)


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table, without the bytes kept."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept")
