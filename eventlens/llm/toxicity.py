"""Toxicity scores from a weighted lexicon, matched in folded text."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import save
from eventlens.llm.words import text_chunks
from eventlens.sources import read_table

#: Documents that teach the lexicon, at most. It is learned from a sample; scores cover all texts.
TRAINING_DOCUMENTS = 8_000
#: Lexicon terms and exception phrases kept, at most: the size of the model.
LEXICON_SIZE = 3_000
#: A term must occur in so many toxic examples, and in this share of them, to enter the lexicon;
#: words that only a few copies of one text repeat stay out.
LEAST_SUPPORT = (3, 0.02)
#: A document is rejected from this score on.
REJECT_FROM = 0.3

#: Look-alike letters, digits and signs, and the Latin letters that they stand for.
LOOK_ALIKES = ("аеорсухіјѕԁһӏкмтвн" "αειορτυνκ" "0134578@$!|",
               "aeopcyxijsdhlkmtbh" "aeioptuvk" "oieastbasil")
_FOLD = str.maketrans(*LOOK_ALIKES)
_BREAKS = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Lower case, look-alikes as Latin letters, everything between words as one space."""
    return f" {_BREAKS.sub(' ', (text or '').lower().translate(_FOLD)).strip()} "


def _terms(folded: str) -> set[str]:
    """Candidates for the lexicon: whole words and their first 4 to 7 letters; a leading space
    marks the start of a word, a trailing one its end."""
    terms = set()
    for word in set(folded.split()):
        if len(word) <= 40:
            terms.add(f" {word} ")
        terms.update(f" {word[:n]}" for n in range(4, min(7, len(word)) + 1))
    return terms


@dataclass
class ToxicityModel:
    """Weights of lexicon terms, phrases in which a term is harmless, and a logistic curve."""

    weights: dict[str, float]
    exceptions: list[str]
    slope: float = 1.0
    offset: float = 0.0

    def matcher(self):
        """Aho-Corasick automaton over terms and exception phrases."""
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        if len(found):
            found.make_automaton()
        return found

    def feature(self, matcher, folded: str) -> float:
        """Weight of the matches outside exception phrases, divided by the square root of the number of
        words, on a log scale. Where several terms begin at one word, the heaviest counts."""
        best: dict[int, float] = {}
        harmless = []
        for end, (size, weight) in matcher.iter(folded) if len(matcher) else ():
            start = end - size + 1
            if weight:
                best[start] = max(best.get(start, 0.0), weight)
            else:
                harmless.append((start, end))
        total = sum(w for at, w in best.items() if not any(a <= at < b for a, b in harmless))
        return math.log1p(10 * total / math.sqrt(folded.count(" ") + 20))

    def score(self, feature: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * feature + self.offset)))


def learn(examples: DataFrame) -> ToxicityModel:
    """Learn from (id, text, toxic), of which ``TRAINING_DOCUMENTS`` rows are used at most.

    A term enters the lexicon if it is significantly more frequent in toxic documents; its weight is
    the log of the ratio. A two-word phrase with a lexicon term becomes an exception if it occurs
    in harmless documents only. With no toxic examples the lexicon is empty and scores are low.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                terms = sorted(_terms(fold(text)))
                yield pa.RecordBatch.from_pydict({"term": terms, "toxic": pa.array([toxic] * len(terms), pa.int32())})

    counts = {bool(r.toxic): r.n for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = counts.get(True, 0), counts.get(False, 0)
    if not toxic:
        return ToxicityModel({}, [], slope=0.0, offset=-10.0)
    shares = [(F.col(c) + 0.5) / (n + 1.0) for c, n in (("bad", toxic), ("good", clean))]
    pooled = (F.col("bad") + F.col("good") + 1.0) / (toxic + clean + 2.0)
    z = (shares[0] - shares[1]) / F.sqrt(pooled * (1 - pooled) * (1 / (toxic + 1) + 1 / (clean + 1)))
    lexicon = (examples.select("text", "toxic").mapInArrow(spread, "term string, toxic int")
               .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
               .where(F.col("bad") >= max(LEAST_SUPPORT[0], LEAST_SUPPORT[1] * toxic)).withColumns({"z": z, "weight": F.log(shares[0] / shares[1])})
               .where("z > 4 and weight > 3").orderBy(F.desc("z"), "term").limit(LEXICON_SIZE))
    model = ToxicityModel({r.term: r.weight for r in lexicon.collect()}, [])

    def context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in text_chunks(batches, "text"):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                folded, phrases = fold(text), set()
                for end, (size, _) in matcher.iter(folded) if len(matcher) else ():
                    start = end - size + 1
                    stop = folded.find(" ", start + 1)
                    phrases.add(folded[folded.rfind(" ", 0, max(start, 1)):stop + 1])
                    phrases.add(folded[start:folded.find(" ", stop + 1) + 1])
                phrases = sorted(p for p in phrases if p.count(" ") == 3)
                yield pa.RecordBatch.from_pydict({"phrase": pa.array(phrases, pa.string()),
                                                  "toxic": pa.array([toxic] * len(phrases), pa.int32())})

    harmless = (examples.select("text", "toxic").mapInArrow(context, "phrase string, toxic int")
                .groupBy("phrase").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
                .where("bad = 0 and n >= 3").orderBy(F.desc("n"), "phrase").limit(LEXICON_SIZE))
    model.exceptions = [r.phrase for r in harmless.collect()]
    rows = examples.select("text", "toxic").mapInArrow(_features(model, ["toxic"]), "toxic int, feature double").collect()
    model.slope, model.offset = _logistic(np.array([r.feature for r in rows]), np.array([r.toxic for r in rows]))
    return model


def _features(model: ToxicityModel, keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in text_chunks(batches, "text"):
            found = [model.feature(matcher, fold(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(found, pa.float64())],
                                             [*keep, "feature"])
    return run


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small penalty on both."""
    rows = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-rows @ w))
        w -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.05 * np.eye(2), rows.T @ (p - y) + 0.05 * w)
    return float(w[0]), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row; scores of NULL and empty texts are those of a text without matches."""
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _features(model, ["id"]), f"id {docs.schema[id_col].dataType.simpleString()}, feature double")
    curve = 1 / (1 + F.exp(-(F.col("feature") * model.slope + model.offset)))
    return found.select(F.col("id").alias(id_col), curve.alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from, so that it can be tested on them."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learn_from_tables(spark: SparkSession, folder: str) -> ToxicityModel:
    """The model learned from the ``labels`` table and the texts of ``documents``."""
    chosen = (read_table(spark, folder, "labels").where("toxic is not null").where(~held_out(F.col("doc_id")))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    return learn(save(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-examples"))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the whole ``documents`` table: doc_id, held_out, score, predicted (1: rejected)."""
    scored = score_toxicity(read_table(spark, folder, "documents"), learn_from_tables(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a score below ``REJECT_FROM``, unchanged and with all their columns."""
    model = learn_from_tables(spark, folder)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = model.matcher()
        for batch in text_chunks(batches, "text"):
            found = np.array([model.feature(matcher, fold(t)) for t in batch.column("text").to_pylist()])
            yield batch.filter(pa.array(model.score(found) < REJECT_FROM))

    return docs.mapInArrow(keep, docs.schema)
