"""Line deduplication: lines within a small edit distance of each other, found by their segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.groups import link_candidates
from eventlens.llm.storage import KeyFilter, passing_tables, save
from eventlens.sources import read_table

#: Lines are copies of each other up to this edit distance.
EDITS = 2
#: Shorter lines are copies only if they are equal, since two edits can change what they say.
LEAST_CHARS = 40
#: Places of one line are dealt to so many tasks when its repeats are removed.
SHARES = 16


def segment_keys(line: Column, size: Column) -> tuple[Column, Column]:
    """Keys of a line: those of its own ``EDITS`` + 1 segments, and those that it looks up. Any two
    lines within ``EDITS`` share one that belongs to a segment of at least one of them.

    A line is cut into ``EDITS`` + 1 segments of almost equal length. Two edits leave one segment
    whole, so a line also looks up its substrings that can be a segment of an equally long or a
    shorter line: for each length and segment, only the few places that the edits left over allow.
    A key is a hash of that length, the segment's number and its text.
    """
    parts = EDITS + 1
    own, probes = [], []
    for less in range(EDITS + 1):
        other = size - less
        width, longer = F.floor(other / parts), other % parts
        for i in range(parts):
            start = width * i + F.greatest(F.lit(0), longer - parts + i) + 1
            length = width + F.when(longer >= parts - i, 1).otherwise(0)
            for shift in range(max(-i, less - (EDITS - i)), min(i, less + EDITS - i) + 1):
                text = F.substring(line, (start + shift).cast("int"), length.cast("int"))
                (probes if less or shift else own).append(F.xxhash64(other, F.lit(i), text))
    return F.array(*own), F.array(*probes)


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each (item, content) which of 64 classes of characters occur an odd number of times.

    An edit changes at most two of these bits, so lines within ``EDITS`` differ in few of them, while
    lines that differ in a word mostly differ in more.
    """
    for batch in batches:
        lines = batch.column("content").to_pylist()
        codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0, *(len(line) for line in lines)])[:-1]
        odd = np.bitwise_xor.reduceat(np.left_shift(np.int64(1), (codes & 63).astype(np.int64)), starts) if lines else []
        yield batch.append_column("letters", pa.array(odd, pa.int64()))


def _codes(lines: list[str], width: int, fill: int) -> np.ndarray:
    out = np.full((len(lines), width), fill, np.int32)
    for row, line in zip(out, lines):
        row[:len(line)] = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.int32)
    return out


def edit_distances(a: list[str], b: list[str], edits: int = EDITS) -> np.ndarray:
    """Edit distance of each a[i] and b[i] where it is at most ``edits``; a larger number elsewhere.

    The table of distances has a row per character of a and a column per character of b, and only
    cells within ``edits`` of its diagonal matter. Bit r of a column stands for row
    column - edits + r; ``up`` and ``down`` say where the distance rises or falls from the row above.
    All pairs advance by one column at a time. A cell equals its upper left neighbour or is one
    more, which is added up along the diagonal of the last cell.
    """
    size_a, size_b = np.array([len(x) for x in a], np.int64), np.array([len(x) for x in b], np.int64)
    distance = np.abs(size_a - size_b)
    rows = np.flatnonzero(distance <= edits)
    width = int(max(size_a[rows].max(initial=0), size_b[rows].max(initial=0)))
    pattern = np.pad(_codes([a[i] for i in rows], width, -1), ((0, 0), (edits, edits)), constant_values=-1)
    text = _codes([b[i] for i in rows], width, -2)
    band = (1 << 2 * edits + 1) - 1
    down = np.full(len(rows), (1 << edits + 1) - 1, np.int64)
    up = band & ~down
    last = edits + size_a[rows] - size_b[rows]
    for column in range(width):
        equal = sum((pattern[:, column + r] == text[:, column]).astype(np.int64) << r for r in range(2 * edits + 1))
        up, down = up >> 1 | 1 << 2 * edits, down >> 1
        same = ((equal & up) + up ^ up | equal | down) & band
        right_up, right_down = down | band & ~(same | up), same & up
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = (right_down | ~(same | right_up)) & band, same & right_up & band
        distance[rows] += (column < size_b[rows]) & (same >> last & 1 == 0)
    return distance


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs of lines within ``EDITS``; lines of similar length are compared together."""
    for batch in batches:
        a, b = batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()
        order = sorted(range(len(a)), key=lambda i: len(a[i]))
        kept = np.zeros(len(a), bool)
        while order:
            rows = [order.pop()]
            while order and len(rows) * len(a[rows[0]]) < 1_000_000:
                rows.append(order.pop())
            kept[rows] = edit_distances([a[i] for i in rows], [b[i] for i in rows]) <= EDITS
        yield batch.select(["a", "b"]).filter(pa.array(kept))


def _after_first(places: DataFrame) -> DataFrame:
    """The places (id, at) of each group but its first; ``group`` is a 64-bit key.

    Only groups of more than one place are joined. Their places are spread over ``SHARES`` tasks,
    so that a very common line does not fall to one of them."""
    first = save(places.groupBy("group").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"), "first-places")
    share = F.pmod(F.xxhash64("id", "at"), F.lit(SHARES)).cast("int")
    repeated = places.where(KeyFilter(first, "group").may_contain(F.col("group"))).withColumn("share", share)
    shared = first.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return repeated.join(shared, ["group", "share"]).where(F.struct("id", "at") != F.col("first")).select("id", "at")


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Lines of (id, text) that are copies of an earlier one, as (id, drop: their numbers from 0).

    Lines within ``EDITS`` of each other, directly or over others, form a group. Its line in the
    document with the smallest id stays, there the first one. Lines are told apart by 64-bit hashes.
    Lines under ``least_chars`` form a group only with equal lines. Blank lines always stay: they
    part paragraphs.
    """
    with passing_tables(docs.sparkSession):
        return save(_repeated(docs, least_chars), "repeated-lines", keep=True)


def _repeated(docs: DataFrame, least_chars: int) -> DataFrame:
    """The rows of ``repeated_lines``, read from saved tables.

    The keys that a line looks up are three times as many as its own, and few belong to a segment of any line.
    So own keys are saved first, and of the others only those that may be among them.
    """
    split = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line")).withColumn("size", F.length("line"))
    own, probes = segment_keys(F.col("line"), F.col("size"))
    is_long = F.col("size") >= least_chars
    every = save(split.where(F.col("line").rlike(r"\S") | is_long)
                 .select("id", "at", F.xxhash64("line").alias("item"), F.when(is_long, own).alias("keys")), "line-keys")
    lines = split.where(is_long).select("line", "size", F.xxhash64("line").alias("item"))

    def texts(items: DataFrame) -> DataFrame:
        wanted = KeyFilter(items, "item")
        return (lines.where(wanted.may_contain(F.col("item"))).join(items, "item", "left_semi")
                .groupBy("item").agg(F.min("line").alias("content")))

    def keys(contents: DataFrame) -> DataFrame:
        size = F.length("content")
        return (contents.mapInArrow(_letters, "item long, content string, letters long")
                .select("item", F.posexplode(F.concat(*segment_keys(F.col("content"), size))).alias("number", "key"), size.alias("size"),
                        (size - EDITS).alias("least"), (size + EDITS).alias("most"), "letters"))

    filed = every.select("item", F.explode("keys").alias("bucket"))
    found = save(lines.select("item", F.explode(probes).alias("bucket"))
                 .where(KeyFilter(filed, "bucket").may_contain(F.col("bucket"))), "found-keys")
    near = link_candidates(filed.union(found), texts, lambda pairs: pairs.mapInArrow(_compare, "a long, b long"), keys,
                           f"least(number_a, number_b) <= {EDITS} and bit_count(letters_a ^ letters_b) <= {2 * EDITS}")
    linked = KeyFilter(near, "item").may_contain(F.col("item"))
    places = every.select("id", "at", "item").where(linked).join(near, "item", "left").select(
        "id", "at", F.coalesce("root", "item").alias("group"))
    again = _after_first(places.union(every.where(~linked).select("id", "at", F.col("item").alias("group"))))
    return again.groupBy("id").agg(F.collect_set("at").alias("drop"))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """Remove repeated lines from the texts; adds ``n_dropped``, the number of lines removed.

    Lines of ``least_chars`` characters or more also go if they are within ``EDITS`` of an earlier
    line; shorter ones only if they are equal to one.

    Documents without repeated lines, among them those with NULL or empty texts, stay as they are.
    A document whose lines all go keeps an empty text. Ids are whole numbers without repeats.
    """
    drop = repeated_lines(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), least_chars)
    drop = drop.select(F.col("id").alias(id_col), F.col("drop").alias("_drop"))
    touched = KeyFilter(drop.select(F.xxhash64(id_col).alias("key")), "key").may_contain(F.xxhash64(id_col))
    docs = docs.drop("n_dropped")
    kept = F.filter(F.split(text_col, "\n"), lambda _, at: ~F.array_contains(F.coalesce("_drop", F.array().cast("array<int>")), at))
    changed = (docs.where(touched).join(drop, id_col, "left")
               .withColumn("n_dropped", F.coalesce(F.size("_drop"), F.lit(0)))
               .withColumn(text_col, F.when(F.col("n_dropped") > 0, F.concat_ws("\n", kept)).otherwise(F.col(text_col))))
    columns = [*docs.columns, "n_dropped"]
    return changed.select(*columns).union(docs.where(~touched).withColumn("n_dropped", F.lit(0)).select(*columns))


def line_deduplication_job(spark: SparkSession, folder: str) -> DataFrame:
    """Line deduplication over the whole ``documents`` table: doc_id, n_dropped and the text left."""
    return deduplicate_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_dropped", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without their repeated lines; those with no text left go."""
    left = deduplicate_lines(docs)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    columns = [F.length("text").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return left.where(~emptied).select(*columns)
