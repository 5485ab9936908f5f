"""What each filter removes, and what the others would have removed anyway, in every order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources import read_table

#: The filters: too few words, too few different words, too many capitals, markup characters, copies.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DIFFERENT, MOST_CAPITALS, MARKUP = 100, 80, 10, b"#$%&*|"

_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(0x80, 0xC0))
_WEIGHTS = ["docs", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def _text_failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failures of the filters A to D as bits, and a digest that tells texts apart."""
    for batch in batches:
        fails, digests = [], []
        for text in batch.column("text").to_pylist():
            words = text.split()
            chars = len(text.translate(None, _CONTINUED))
            capitals = len(text) - len(text.translate(None, _CAPITALS))
            fails.append((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DIFFERENT * len(words)) << 1
                         | (100 * capitals > MOST_CAPITALS * chars) << 2
                         | (len(text.translate(None, MARKUP)) < len(text)) << 3)
            digests.append(hashlib.sha256(text).digest())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(fails, pa.int32()),
                                          pa.array(digests, pa.binary())], ["doc_id", "part", "fails", "digest"])


class Diagram:
    """A decision diagram over the filters that a document fails, weighted with counts.

    A node of level k asks for the filter ``order[k]`` and has one child for documents that pass and one
    for those that fail. Nodes with equal children are one node. Leaves and nodes know the counts of all
    documents below them, so the path on which everything passes shows what each filter keeps.
    """

    def __init__(self, weights: np.ndarray):
        """``weights[mask]`` has the counts of documents that fail just the filters in ``mask``."""
        self.order = list(range(len(weights).bit_length() - 1))
        self.known: dict = {}
        self.children: list = []
        self.weight: list = []
        nodes = [self._node(None, tuple(int(x) for x in w)) for w in weights]
        for _ in self.order:
            half = len(nodes) // 2
            nodes = [self._node(passed, failed) for passed, failed in zip(nodes[:half], nodes[half:])]
        # The last filter was joined first, so the root asks for filter 0.
        self.root = nodes[0]

    def _node(self, passed, failed) -> int:
        """The node with these children; a leaf has no passing child and its counts instead."""
        key = (passed, failed)
        if key not in self.known:
            self.known[key] = len(self.children)
            self.children.append(key)
            self.weight.append(failed if passed is None else
                               tuple(a + b for a, b in zip(self.weight[passed], self.weight[failed])))
        return self.known[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; only nodes down to there change."""
        done: dict = {}

        def rebuilt(node: int, depth: int) -> int:
            if node not in done:
                passed, failed = self.children[node]
                if depth < level:
                    done[node] = self._node(rebuilt(passed, depth + 1), rebuilt(failed, depth + 1))
                else:
                    (pp, pf), (fp, ff) = self.children[passed], self.children[failed]
                    done[node] = self._node(self._node(pp, fp), self._node(pf, ff))
            return done[node]

        self.root = rebuilt(self.root, 0)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def all_pass(self) -> Iterator[tuple[int, tuple, tuple]]:
        """(filter, counts kept, counts removed) along the path on which every filter passes."""
        node = self.root
        for asked in self.order:
            node, failed = self.children[node]
            yield asked, self.weight[node], self.weight[failed]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places of adjacent swaps that lead through all orders of ``n`` things, each met once."""
    if n < 2:
        return
    inner = adjacent_swaps(n - 1)
    down = True
    while True:
        yield from (range(n - 2, -1, -1) if down else range(n - 1))
        try:
            at = next(inner)
        except StopIteration:
            return
        yield at + 1 if down else at
        down = not down


def _steps(part: pa.Table) -> pa.Table:
    """All orders of the filters over the documents of one part, from one diagram."""
    n = len(FILTERS)
    weights = np.zeros((1 << n, len(_WEIGHTS)), np.int64)
    np.add.at(weights, part["fails"].to_numpy(), np.stack([part[w].to_numpy() for w in _WEIGHTS], axis=1))
    diagram = Diagram(weights)
    paths = [(tuple(diagram.order), list(diagram.all_pass()))]
    for level in adjacent_swaps(n):
        diagram.swap(level)
        paths.append((tuple(diagram.order), list(diagram.all_pass())))
    removed = {(order, asked): gone[0] for order, path in paths for asked, _, gone in path}
    fails = {f: max(r for (_, asked), r in removed.items() if asked == f) for f in range(n)}
    alone = {f: min(r for (_, asked), r in removed.items() if asked == f) for f in range(n)}
    shapley = {f: sum(r for (_, asked), r in removed.items() if asked == f) for f in range(n)}
    name = part["part"][0].as_py()
    rows = [(name, "".join(FILTERS[f] for f in order), step, kept[0], gone[0], fails[f] - gone[0], alone[f], gone[1], gone[2], shapley[f])
            for order, path in paths for step, (f, kept, gone) in enumerate(path, 1)]
    names = [c.split()[0] for c in STEPS.split(", ")]
    return pa.table([pa.array(column, pa.int32() if c == "step" else None) for c, column in zip(names, zip(*rows))], names=names)


def filter_interactions(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """One row per part, order of the five filters and step: what is kept, what the filter removes, how many
    that fail it were gone before (redundant), how many fail nothing else (unique_fails), how many good and
    toxic documents go, and what the filter removes in all orders together (shapley).

    Filters: A under 100 words; B under 80 % different words; C over 10 % capitals A-Z; D any of ``#$%&*|``;
    E the same text as a document with a smaller id, in any part. ``labels`` has (doc_id, quality, toxic).

    NULL counts as an empty text and as the part ''. Of repeated ids, each row counts, and none is a copy of
    another with its id; several labels of one document count as one with the largest values. A document
    without id is never a copy. A table without rows gives none. Other columns do not matter.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    checked = texts.mapInArrow(_text_failures, "doc_id long, part string, fails int, digest binary")
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.max("quality") == 1).alias("is_good"), (F.max("toxic") == 1).alias("is_toxic"))
    known = checked.join(judged, "doc_id", "left").select(
        "doc_id", "part", "fails", "digest", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("is_good", "is_toxic")])
    # Copies are counted per text before they meet; the first document of a text is the one that no other precedes.
    kinds = ["part", "fails", "is_good", "is_toxic"]
    rows = known.groupBy("doc_id", "digest", *kinds).agg(F.count("*").alias("n"))
    texts_of_kind = rows.groupBy("digest", *kinds).agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_without_id"))
    first = F.min("first").over(Window.partitionBy("digest"))
    single = F.when(F.col("first") == first, F.col("n_first")).otherwise(0) + F.col("n_without_id")
    split = texts_of_kind.withColumn("single", single).select(*kinds, F.explode(F.array(
        F.struct(F.col("fails").alias("mask"), F.col("single").alias("docs")),
        F.struct(F.col("fails").bitwiseOR(16).alias("mask"), (F.col("n") - F.col("single")).alias("docs")))).alias("of"))
    counted = split.groupBy("part", F.col("of.mask").alias("fails")).agg(
        F.sum("of.docs").alias("docs"), F.sum(F.when(F.col("is_good"), F.col("of.docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("is_toxic"), F.col("of.docs")).otherwise(0)).alias("toxic"))
    return counted.groupBy("part").applyInArrow(_steps, STEPS)


def filter_interactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """All filter orders over the whole ``documents`` table, per language."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
