"""Licence scanning with a positional index of each template's rarest words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.words import LETTERS_AND_DIGITS, hash_words, text_chunks
from eventlens.sources import read_table


@dataclass(frozen=True)
class Template:
    """A licence text: its label, its words, and the key phrase that must stand in it unchanged.
    Without a key phrase, all of its words must. A key phrase that ``names`` the licence is enough."""

    label: str
    words: str
    key: str = ""
    names: bool = False


#: Short names whose every occurrence counts, with the label each stands for.
NAMES = [
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
]

#: Licence notices, found also where some words differ, and the label of each licence.
NOTICES = [
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3",
             "gnu general public license version 3", names=True),
    Template("gpl-2.0", "this program is licensed under the gnu general public license version 2",
             "gnu general public license version 2", names=True),
    *[Template(f"gpl-{n}.0", f"under the terms of the {key}", key, names=True) for n in (2, 3) for key in (
        f"gnu general public license v{n}",
        f"gnu general public license as published by the free software foundation version {n}",
        f"gnu general public license as published by the free software foundation either version {n}")],
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license", names=True),
    Template("lgpl", "under the terms of the gnu library general public license", "gnu library general public license", names=True),
    Template("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license", names=True),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0", names=True),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0", names=True),
    Template("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international license",
             "creative commons attribution noncommercial 4 0", names=True),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0", names=True),
    Template("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license",
             "creative commons attribution sharealike 4 0", names=True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license v 2 0", names=True),
    Template("mpl-2.0", "under the terms of the mozilla public license version 2 0", "mozilla public license version 2 0", names=True),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify and or distribute"),
    Template("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted",
             "permission to use copy modify and distribute this software for any purpose"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
]

#: Further rare words of a key phrase, one of which must agree with the place of the rarest, and the
#: share of a notice's words that must match if its key phrase does not name the licence.
ANCHORS, LEAST_MATCH = 2, 0.7


def _hashes(text: str) -> np.ndarray:
    return hash_words(pa.array([text]), LETTERS_AND_DIGITS).hashes


def document_frequencies(docs: DataFrame, text_col: str) -> dict[str, int]:
    """In how many documents each licence word occurs; the table's size is that of the templates."""
    words = sorted({w for t in NAMES + NOTICES for w in t.words.split()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.concatenate([_hashes(w) for w in words])
        order = np.argsort(known)
        total = np.zeros(len(words), np.int64)
        for batch in text_chunks(batches, "text"):
            found = hash_words(batch.column("text"), LETTERS_AND_DIGITS)
            at = np.searchsorted(known[order], found.hashes).clip(max=len(known) - 1)
            hit = np.flatnonzero(known[order][at] == found.hashes)
            doc = np.searchsorted(found.first, hit, "right")
            total += np.bincount(order[np.unique(doc * len(words) + at[hit]) % len(words)], minlength=len(words))
        yield pa.RecordBatch.from_pydict({"word": words, "n": total})

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return {w: n for w, n in counted.groupBy("word").agg(F.sum("n")).collect()}


class LicenceIndex:
    """Postings of the templates' rarest words: word hash to template and position in it."""

    def __init__(self, frequencies: dict[str, int]):
        self.templates = []
        for template in NAMES + NOTICES:
            words = template.words.split()
            key = (template.key or template.words).split()
            start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
            # The key phrase stands unchanged, so its rarest words are always there to be looked up.
            rarest = sorted(range(start, start + len(key)), key=lambda i: (frequencies.get(words[i], 0), i))
            anchors = rarest[:1 + ANCHORS] if template.key else rarest[:1]
            self.templates.append((template, _hashes(template.words), start, len(key), anchors))

    def places(self, hashes: np.ndarray, doc: np.ndarray) -> Iterator[tuple[Template, np.ndarray, np.ndarray]]:
        """For each template, where its key phrase starts and which share of its words match there."""
        rare = np.unique([words[a] for _, words, _, _, anchors in self.templates for a in anchors])
        at = np.searchsorted(rare, hashes).clip(max=len(rare) - 1)
        hits = np.flatnonzero(rare[at] == hashes)
        postings = {int(w): hits[hashes[hits] == w] for w in np.unique(hashes[hits])}
        none = np.zeros(0, np.int64)
        for template, words, start, size, anchors in self.templates:
            first, *others = [postings.get(int(words[a]), none) - a for a in anchors]
            votes = sum((np.isin(first, places).astype(int) for places in others), np.zeros(len(first), int))
            origin = first[votes >= min(1, len(others))]
            key = origin + start
            inside = (key >= 0) & (key + size <= len(hashes))
            origin, key = origin[inside], key[inside]
            same = doc[key] == doc[key + size - 1]
            for k in range(size):
                same &= hashes[key + k] == words[start + k]
            origin, key = origin[same], key[same]
            share = np.zeros(len(origin))
            for k in range(len(words)):
                place = (origin + k).clip(0, len(hashes) - 1)
                share += (hashes[place] == words[k]) & (doc[place] == doc[key]) & (place == origin + k)
            share /= len(words)
            enough = (share >= LEAST_MATCH) | template.names
            yield template, key[enough], share[enough]


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its number of words, the places of the short licence names (number,
    first and last, counted in words from 0), their labels, all labels, and the best match (0 to 1).

    Words are runs of ASCII letters, digits and characters outside ASCII, in any case. Rarity is
    measured over all documents. NULL and empty texts have no words and no labels.
    """
    index = LicenceIndex(document_frequencies(docs, text_col))
    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_words long, n_base long, "
              "first_word long, last_word long, base_labels string, labels string, score double")
    names = schema.replace("`", "").split(", ")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = hash_words(batch.column("text"), LETTERS_AND_DIGITS)
            n = batch.num_rows
            doc = np.repeat(np.arange(n), np.diff(words.first))
            count, score = np.zeros(n, np.int64), np.zeros(n)
            low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
            for template, key, share in index.places(words.hashes, doc):
                owner = doc[key]
                np.maximum.at(score, owner, share)
                for i in np.unique(owner):
                    labels[i].add(template.label)
                if not template.key:
                    place = key - words.first[owner]
                    np.add.at(count, owner, 1)
                    np.minimum.at(low, owner, place)
                    np.maximum.at(high, owner, place)
                    for i in np.unique(owner):
                        base[i].add(template.label)
            listed = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
            none = count == 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.first)), pa.array(count), pa.array(low, mask=none),
                 pa.array(high, mask=none), listed(base), listed(labels), pa.array(score)],
                [name.split(" ")[0] for name in names])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)


def licence_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of the whole ``documents`` table."""
    return scan_licences(read_table(spark, folder, "documents"))
