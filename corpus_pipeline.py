"""The corpus pipeline: from raw documents to token ids, stage by stage.

Toxic documents go; then lines that repeat an earlier line; then all but one of each group of
near-duplicates; then documents that hold benchmark passages. What is left becomes token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import decontamination, lines, minhash, pieces, toxicity
from eventlens.llm.storage import save
from eventlens.sources import read_table

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("line deduplication", lines.drop_repeated_lines),
    ("near duplicates", minhash.drop_near_duplicates),
    ("decontamination", decontamination.drop_contaminated),
    ("token ids", pieces.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; each reads what the one before wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
