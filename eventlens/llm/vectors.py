"""Near-duplicate vectors: an epsilon grid order join on principal dimensions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.groups import components
from eventlens.llm.storage import save
from eventlens.sources import read_table

#: Vectors of one label are linked from this cosine on.
SIMILARITY = 0.93
#: The grid uses so many leading principal dimensions, found on a sample of at most so many vectors.
#: Both only decide which distant vectors are skipped early.
GRID_DIMENSIONS, SAMPLE = 8, 4096
#: An interval of the sorted sequence holds so many numbers; vectors are multiplied in blocks of so many rows.
INTERVAL_NUMBERS, BLOCK = 1 << 19, 512
#: Intervals are taken together by so many, level by level.
FAN = 8

_SORTED = "label string, size int, cells array<int>, id long, copies long, vector array<double>"
_INTERVALS = ("label string, size int, number long, low array<double>, high array<double>, ids array<long>, "
              "copies array<long>, vectors binary")
_LINKS = "id long, links long, root long"


def _unit(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors of one length as rows of length one; first scaled by their largest number, so no square overflows."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: np.ndarray, count: int) -> np.ndarray:
    """The directions, one per column, along which unit vectors spread most."""
    centred = vectors - vectors.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred)
    return axes[:, ::-1][:, :count]


def _axes(classes: DataFrame) -> dict[int, np.ndarray]:
    """Axes per vector length, from the sampled vectors with the smallest hashes."""
    sample = classes.orderBy("k1", "k2").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    sizes = sample.value_lengths().to_numpy() if len(sample) else np.zeros(0, int)
    return {int(n): principal_axes(_unit(sample.filter(pa.array(sizes == n)), int(n)), GRID_DIMENSIONS)
            for n in np.unique(sizes)}


def _place(axes: dict[int, np.ndarray], units: np.ndarray) -> np.ndarray:
    """Coordinates on the leading axes. Vectors of a length outside the sample keep their first coordinates."""
    found = axes.get(units.shape[1])
    return units[:, :GRID_DIMENSIONS] if found is None else units @ found


def _cells(axes: dict[int, np.ndarray], width: float) -> Callable:
    """Add the grid cell of every vector, and bring the vector to length one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                units = _unit(rows.column("vector"), int(size))
                cells = np.floor(_place(axes, units) / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("label"), pa.array([int(size)] * len(rows), pa.int32()), pa.array(list(cells), pa.list_(pa.int32())),
                     rows.column("id"), rows.column("copies"), pa.array(list(units), pa.list_(pa.float64()))],
                    ["label", "size", "cells", "id", "copies", "vector"])
    return run


def _cut(axes: dict[int, np.ndarray], numbers: int) -> Callable:
    """Cut the sorted sequence of a task into intervals of one label, with the box around each of them."""
    def interval(number: int, label: str, size: int, rows: list) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        units = np.concatenate([r.column("vector").flatten().to_numpy() for r in rows]).reshape(len(table), size)
        places = _place(axes, units)
        return pa.RecordBatch.from_arrays(
            [pa.array([label], pa.string()), pa.array([size], pa.int32()), pa.array([number], pa.int64()),
             pa.array([places.min(axis=0)], pa.list_(pa.float64())), pa.array([places.max(axis=0)], pa.list_(pa.float64())),
             pa.array([table["id"].to_numpy()], pa.list_(pa.int64())), pa.array([table["copies"].to_numpy()], pa.list_(pa.int64())),
             pa.array([units.tobytes()], pa.binary())],
            ["label", "size", "number", "low", "high", "ids", "copies", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks hold consecutive ranges, so these numbers follow the sequence.
        number = TaskContext.get().partitionId() << 32
        of, rows, held = None, [], 0
        for batch in batches:
            at = 0
            while at < len(batch):
                now = batch.column("label")[at].as_py(), batch.column("size")[at].as_py()
                most = max(1, numbers // now[1])
                if rows and (now != of or held >= most):
                    yield interval(number, *of, rows)
                    number, rows, held = number + 1, [], 0
                of = now
                ahead = batch.slice(at, most - held)
                other = (np.asarray(ahead.column("label")) != now[0]) | (np.asarray(ahead.column("size")) != now[1])
                n = int(np.argmax(other)) if other.any() else len(ahead)
                rows.append(ahead.slice(0, n))
                held, at = held + n, at + n
        if rows:
            yield interval(number, *of, rows)
    return run


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked rows; ``parent`` names the first row of each row's group."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _compare(axes: dict[int, np.ndarray], similarity: float, block: int) -> Callable:
    """Links between two intervals (or within one): per vector their number and the group it belongs to."""
    reach = math.sqrt(2 - 2 * similarity) + 1e-9

    def run(pair: pa.Table) -> pa.Table:
        same = pair["number"][0].as_py() == pair["number_b"][0].as_py()
        size = pair["size"][0].as_py()
        sides = [(pair["ids" + s][0].values.to_numpy(), pair["copies" + s][0].values.to_numpy(),
                  np.frombuffer(pair["vectors" + s][0].as_py()).reshape(-1, size)) for s in (["", "_b"][:2 - same])]
        ids, copies, units = (np.concatenate(x) for x in zip(*sides))
        places = _place(axes, units)
        links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def join(a: slice, b: slice) -> None:
            """Join two intervals of rows: skip them if the boxes are too far apart, else halve the longer one."""
            pa_, pb = places[a], places[b]
            gap = np.maximum(0, np.maximum(pa_.min(0) - pb.max(0), pb.min(0) - pa_.max(0)))
            if (gap * gap).sum() > reach * reach:
                return
            n, m = a.stop - a.start, b.stop - b.start
            if max(n, m) > block:
                if a == b:
                    half = a.start + n // 2
                    low, high = slice(a.start, half), slice(half, a.stop)
                    join(low, low), join(low, high), join(high, high)
                elif n >= m:
                    half = a.start + n // 2
                    join(slice(a.start, half), b), join(slice(half, a.stop), b)
                else:
                    half = b.start + m // 2
                    join(a, slice(b.start, half)), join(a, slice(half, b.stop))
                return
            linked = units[a] @ units[b].T >= similarity
            if a == b:
                np.fill_diagonal(linked, False)
            if linked.any():
                links[a] += linked @ copies[b]
                if a != b:
                    links[b] += copies[a] @ linked
                i, j = np.nonzero(linked)
                _merge(parent, i + a.start, j + b.start)

        n = len(sides[0][0])
        join(slice(0, n), slice(0, n) if same else slice(n, len(ids)))
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "root": ids[parent[found]]})
    return run


def close_intervals(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs (number, number_b) of intervals of one label whose boxes are at most ``reach`` apart.

    The sequence is first taken as a whole and joined with itself. Each pair of intervals that may hold
    close vectors is cut into ``FAN`` parts per side and level; distant pairs are skipped with all that is in them.
    """
    of = ["label", "size"]
    boxes = boxes.withColumn("at", F.row_number().over(Window.partitionBy(*of).orderBy("number")) - 1)
    boxes = save(boxes.select(*of, "number", "at", "low", "high"), "boxes")
    longest = boxes.agg(F.max("at")).first()[0] or 0
    levels = 0
    while FAN ** levels <= longest:
        levels += 1
    pairs = boxes.select(*of, F.lit(0).alias("a"), F.lit(0).alias("b")).distinct()
    bound = lambda name, pick: F.array(*[pick(F.get(name, i)) for i in range(GRID_DIMENSIONS)]).alias(name)
    for level in range(levels - 1, -1, -1):
        parts = boxes.groupBy(*of, F.floor(F.col("at") / FAN ** level).cast("int").alias("part")).agg(
            bound("low", F.min), bound("high", F.max))
        each = F.explode(F.sequence(F.lit(0), F.lit(FAN - 1)))
        finer = (pairs.withColumn("i", each).withColumn("j", each)
                 .select(*of, (F.col("a") * FAN + F.col("i")).alias("a"), (F.col("b") * FAN + F.col("j")).alias("b")).where("a <= b"))
        ones = parts.select(*of, F.col("part").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
        others = parts.select(*of, F.col("part").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
        gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                          lambda x, y: F.coalesce(F.greatest(x, y, F.lit(0.0)), F.lit(0.0)))
        distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
        pairs = save(finer.join(ones, [*of, "a"]).join(others, [*of, "b"]).where(distance <= reach * reach).select(*of, "a", "b"),
                     "interval-pairs")
    ends = boxes.select(*of, "at", "number")
    return (pairs.join(ends.withColumnRenamed("at", "a"), [*of, "a"])
            .join(ends.select(*of, F.col("at").alias("b"), F.col("number").alias("number_b")), [*of, "b"]).select(*of, "number", "number_b"))


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", interval_numbers: int = INTERVAL_NUMBERS, block: int = BLOCK) -> DataFrame:
    """One row per vector: id, n_links (others of its label with a cosine of ``similarity`` or more),
    component_id (smallest id that it reaches over links) and kept (it is that one).

    Unit vectors at this cosine are at most ``reach`` apart, also on the leading principal dimensions. Sorted by
    their grid cells there, close vectors stand in few intervals; only pairs of intervals within reach are joined.
    Equal vectors of one label are one vector with a number of copies.

    Vectors that are NULL, empty, zero, without label or with a NULL, infinite or NaN component link with nothing,
    nor do vectors of different lengths. Rows that share an id are taken as one item: they have one component and
    the sum of their links. Ids are whole numbers. A table without rows gives none. Other columns do not matter.
    """
    reach = math.sqrt(2 - 2 * similarity) + 1e-9
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    same = ["label", "k1", "k2"]
    keyed = rows.select("id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.col("vector")).alias("vector"))
    keyed = keyed.select("*", F.xxhash64(F.lit(1), "vector").alias("k1"), F.xxhash64(F.lit(2), "vector").alias("k2"))
    classes = save(keyed.where("label is not null").groupBy(*same, "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                   "vectors")
    axes = _axes(classes)
    ordered = (classes.select("label", "id", "copies", "vector").mapInArrow(_cells(axes, reach), _SORTED)
               .repartitionByRange("label", "size", "cells", "id").sortWithinPartitions("label", "size", "cells", "id"))
    intervals = save(ordered.mapInArrow(_cut(axes, interval_numbers), _INTERVALS), "intervals")
    pairs = save(close_intervals(intervals, reach), "interval-pairs")
    held = intervals.select("label", "size", "number", "ids", "copies", "vectors")
    other = held.select("label", "size", *[F.col(c).alias(f"{c}_b") for c in ("number", "ids", "copies", "vectors")])
    of = ["label", "size", "number", "number_b"]
    joined = pairs.join(held, ["label", "size", "number"]).join(other, ["label", "size", "number_b"])
    links = save(joined.repartition(max(1, pairs.count()), *of).groupBy(*of)
                 .applyInArrow(_compare(axes, similarity, block), _LINKS), "vector-links")
    near = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (classes.select(*same, "id", "copies").join(near, "id", "left").join(roots.withColumnRenamed("item", "id"), "id", "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root")))
    component = F.coalesce("root", "id")
    return keyed.join(found, same, "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates over the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
