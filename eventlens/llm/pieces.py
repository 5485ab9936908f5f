"""SentencePiece encoding and decoding in numpy, many words at a time."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.llm.words import CHUNK_BYTES, STEP, mix, text_chunks
from eventlens.sources import read_table

SPACE = 0x2581
#: Stands for the character U+2581 of a text, which must not be taken for a space.
_LITERAL_SPACE_MARK = 0x110000
#: Slots of the tables that rule out most substrings, and remember which pieces may be neighbours.
_SLOTS = 1 << 21
_UNKNOWN = -1


@dataclass
class Vocabulary:
    """Pieces of a model: ids, text and order. In a merge (BPE) model, ``rank`` is the order in which
    pieces are merged and ``parts`` the two pieces that each one is merged from (-1: single characters).
    In a unigram model, ``scores`` are log probabilities."""

    pieces: list[str]
    ids: np.ndarray
    scores: np.ndarray
    merges: bool
    byte_ids: np.ndarray
    unknown_id: int
    rank: np.ndarray = field(default=None)
    parts: np.ndarray = field(default=None)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError(f"{path} normalises texts before it splits them, which is not supported")
        kinds = model.SentencePiece
        normal = [(i, p) for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        found = cls([p.piece for _, p in normal], np.array([i for i, _ in normal], np.int32),
                    np.array([p.score for _, p in normal]), model.trainer_spec.model_type == model.trainer_spec.BPE,
                    np.array([i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE], np.int32),
                    model.trainer_spec.unk_id)
        if found.merges:
            found._order_merges()
        return found

    def _order_merges(self) -> None:
        """Replay for each piece, from the first merged to the last, which two pieces it comes from."""
        at = {p: i for i, p in enumerate(self.pieces)}
        size = np.array([len(p) for p in self.pieces])
        order = np.lexsort((-self.scores, size > 1))
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.parts = np.full((len(order), 2), -1, np.int32)
        merged: dict[tuple[int, int], int] = {}

        def spine(piece: int, side: int) -> list[tuple[int, float]]:
            """The piece, its part at the border, that one's part, ...; each with the rank that hid it."""
            out, hidden = [], float("inf")
            while piece >= 0:
                out.append((piece, hidden))
                hidden, piece = self.rank[piece], self.parts[piece, side]
            return out

        def stable(left: int, right: int) -> bool:
            return not any((rank := merged.get((a, b))) is not None and rank < hidden_a and rank <= hidden_b
                           for a, hidden_a in spine(left, 1) for b, hidden_b in spine(right, 0))

        for i in order:
            piece = self.pieces[i]
            for cut in range(1, len(piece)):
                a, b = at.get(piece[:cut], -1), at.get(piece[cut:], -1)
                if min(a, b) >= 0 and max(self.rank[a], self.rank[b]) < self.rank[i] and stable(a, b):
                    self.parts[i] = a, b
                    merged[a, b] = self.rank[i]
                    break


class Encoder:
    """Finds the best pieces of a text by dynamic programming over its characters.

    Texts are cut where no piece spans two neighbouring characters, mostly between words. Equal
    words are solved once per chunk, and words of equal length advance together, one character at a
    time: hashes of the substrings that end there are looked up among the sorted hashes of all
    pieces, and the best way to reach the place is stored. In a unigram model that is the way with
    the highest sum of scores. In a merge model, pieces may only be neighbours if no earlier merge
    would have joined characters across their border, and exactly one way remains: the result of
    the merges.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.v = v = vocabulary
        self.length = np.array([len(p) for p in v.pieces], np.int64)
        usable = np.ones(len(v.pieces), bool) if not v.merges else (self.length == 1) | (v.parts[:, 0] >= 0)
        codes = np.concatenate([np.frombuffer(p.encode("utf-32-le"), np.uint32) for p in v.pieces])
        ends = np.cumsum(self.length)
        sums, inverse = self._sums(codes)
        hashes = mix((sums[ends] - sums[ends - self.length]) * inverse[ends - self.length])
        self.order = np.flatnonzero(usable)[np.argsort(hashes[usable])]
        self.keys = hashes[self.order]
        self.seen = np.zeros(_SLOTS, bool)
        self.seen[self.keys & np.uint64(_SLOTS - 1)] = True
        inside = np.ones(len(codes), bool)
        inside[ends - 1] = False
        first = np.flatnonzero(inside)
        self.joined = np.zeros(_SLOTS, bool)
        self.joined[self._pair_slot(codes[first], codes[first + 1])] = True
        self.longest = int(self.length.max())
        if v.merges:
            whole = np.flatnonzero(v.parts[:, 0] >= 0)
            pair = v.parts[whole, 0].astype(np.int64) << 32 | v.parts[whole, 1]
            by = np.argsort(pair)
            self.merge_keys, self.merge_ranks = pair[by], v.rank[whole][by]
            self.known_pairs, self.known_stable = np.full(_SLOTS, -1, np.int64), np.zeros(_SLOTS, bool)

    @staticmethod
    def _pair_slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.int64) * 0x9E3779B1 + b.astype(np.int64) * 0x85EBCA6B >> 7) & (_SLOTS - 1)

    @staticmethod
    def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of a polynomial hash, and the factors that make equal substrings equal."""
        tables = []
        for x in (int(STEP), pow(int(STEP), -1, 2**64)):
            powers = np.full(len(codes) + 1, x, np.uint64)
            powers[0] = 1
            tables.append(np.cumprod(powers))
        sums = np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * tables[0][:-1])
        return np.concatenate([np.zeros(1, np.uint64), sums]), tables[1]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each hash, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self.seen[hashes & np.uint64(_SLOTS - 1)])
        at = np.searchsorted(self.keys, hashes[maybe]).clip(max=len(self.keys) - 1)
        hit = self.keys[at] == hashes[maybe]
        out[maybe[hit]] = self.order[at[hit]]
        return out

    def _stable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the pieces as neighbours; answers are remembered by pair."""
        pair = left << 32 | right
        slot = (pair * 0x9E3779B97F4A7C1 >> 24) & (_SLOTS - 1)
        new = np.unique(pair[self.known_pairs[slot] != pair])
        answers = self._replay(new >> 32, new & 0xFFFFFFFF)
        known = self.known_pairs[slot] == pair
        out = self.known_stable[slot]
        out[~known] = answers[np.searchsorted(new, pair[~known])]
        slot = (new * 0x9E3779B97F4A7C1 >> 24) & (_SLOTS - 1)
        _, last = np.unique(slot[::-1], return_index=True)
        last = len(slot) - 1 - last
        self.known_pairs[slot[last]], self.known_stable[slot[last]] = new[last], answers[last]
        return out

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """False where a merge across the border comes before the merges that hide its two parts."""
        rank, parts, never = self.v.rank, self.v.parts, np.iinfo(np.int64).max
        out = np.ones(len(left), bool)
        row, a, hidden_a = np.arange(len(left)), left, np.full(len(left), never)
        while len(row):
            inner, b, hidden_b = np.arange(len(row)), right[row], np.full(len(row), never)
            while len(inner):
                pair = a[inner] << 32 | b
                at = np.searchsorted(self.merge_keys, pair).clip(max=len(self.merge_keys) - 1)
                merge = np.where(self.merge_keys[at] == pair, self.merge_ranks[at], never)
                out[row[inner[(merge < hidden_a[inner]) & (merge <= hidden_b) & (merge != never)]]] = False
                hidden_b, b = rank[b], parts[b, 0].astype(np.int64)
                inner, b, hidden_b = inner[b >= 0], b[b >= 0], hidden_b[b >= 0]
            hidden_a, a = rank[a], parts[a, 1].astype(np.int64)
            row, a, hidden_a = row[a >= 0], a[a >= 0], hidden_a[a >= 0]
        return out

    def _solve(self, start: np.ndarray, size: int, sums: np.ndarray, inverse: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of ``size`` characters: (pieces end to end, number of pieces of each word)."""
        best = np.full((size + 1, len(start)), -np.inf)
        piece = np.full((size + 1, len(start)), _UNKNOWN, np.int64)
        best[0] = 0
        floor = self.v.scores.min() - 10
        for end in range(1, size + 1):
            words = np.arange(len(start))
            for length in range(min(end, self.longest), 0, -1):
                first = start[words] + end - length
                found = self._find(mix((sums[first + length] - sums[first]) * inverse[first]))
                fits = np.flatnonzero(found >= 0)
                at, found = words[fits], found[fits]
                if self.v.merges and end > length:
                    before = piece[end - length, at]
                    ok = before == _UNKNOWN
                    ok[~ok] = self._stable(before[~ok], found[~ok])
                    at, found = at[ok], found[ok]
                score = best[end - length, at] + (0 if self.v.merges else self.v.scores[found])
                better = score > best[end, at]
                best[end, at[better]], piece[end, at[better]] = score[better], found[better]
                if self.v.merges:
                    words = words[best[end, words] == -np.inf]
                    if not len(words):
                        break
            lost = np.flatnonzero(best[end] == -np.inf)
            best[end, lost] = best[end - 1, lost] + (0 if self.v.merges else floor)
        place, steps, row = np.full(len(start), size), [], np.arange(len(start))
        count = np.zeros(len(start), np.int64)
        while len(row):
            last = piece[place[row], row]
            code = np.where(last == _UNKNOWN, -(start[row] + place[row]), last)
            steps.append((row, count[row], code))
            count[row] += 1
            place[row] -= np.where(last == _UNKNOWN, 1, self.length[last])
            row = row[place[row] > 0]
        out, ends = np.empty(count.sum(), np.int64), np.cumsum(count)
        for row, back, code in steps:
            out[ends[row] - 1 - back] = code
        return out, count

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of every text; none for NULL and empty texts."""
        marked = [f" {t}" if t else "" for t in texts]
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        codes[codes == SPACE] = _LITERAL_SPACE_MARK
        codes[codes == 0x20] = SPACE
        text_ends = np.cumsum([len(t) for t in marked])
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = ~self.joined[self._pair_slot(codes[:-1], codes[1:])]
        cut[text_ends] = True
        bounds = np.flatnonzero(cut)
        start, size = bounds[:-1], np.diff(bounds)
        sums, inverse = self._sums(codes)
        word = mix((sums[bounds[1:]] - sums[start]) * inverse[start])
        _, one, which = np.unique(word, return_index=True, return_inverse=True)
        parts, counts = [np.zeros(0, np.int64)], np.zeros(len(one), np.int64)
        begin, done = np.zeros(len(one), np.int64), 0
        by_size = np.argsort(size[one], kind="stable")
        edges = np.flatnonzero(np.diff(size[one][by_size], prepend=0, append=0))
        for a, b in zip(edges[:-1], edges[1:]):
            rows = by_size[a:b]
            found, count = self._solve(start[one[rows]], int(size[one[rows[0]]]), sums, inverse)
            parts.append(found)
            counts[rows], begin[rows] = count, done + np.cumsum(count) - count
            done += len(found)
        pieces = np.concatenate(parts)
        count = counts[which]
        ends = np.cumsum(count)
        flat = pieces[np.repeat(begin[which] - ends + count, count) + np.arange(count.sum())] if len(count) else pieces
        words_before = np.searchsorted(bounds[1:], text_ends, "right")
        text_tokens = np.concatenate([[0], np.concatenate([[0], ends])[words_before]]).astype(np.int64)
        ids, grown = self._spell(flat, codes)
        return pa.ListArray.from_arrays(pa.array(grown[text_tokens], pa.int32()), pa.array(ids, pa.int32()))

    def _spell(self, flat: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces; characters without one become their UTF-8 bytes. Also where each token went."""
        unknown = np.flatnonzero(flat < 0)
        letters = codes[-flat[unknown] - 1].astype(np.int64)
        letters[letters == _LITERAL_SPACE_MARK] = SPACE
        if not len(self.v.byte_ids):
            ids = self.v.ids[flat.clip(0)]
            ids[unknown] = self.v.unknown_id
            return ids, np.arange(len(flat) + 1)
        width = np.ones(len(flat), np.int64)
        width[unknown] = 1 + (letters >= 0x80) + (letters >= 0x800) + (letters >= 0x10000)
        place = np.concatenate([[0], np.cumsum(width)])
        ids = np.empty(place[-1], np.int32)
        plain = np.flatnonzero(flat >= 0)
        ids[place[plain]] = self.v.ids[flat[plain]]
        for n, lead in ((1, 0), (2, 0xC0), (3, 0xE0), (4, 0xF0)):
            rows = np.flatnonzero(width[unknown] == n)
            for k in range(n):
                bits = letters[rows] >> 6 * (n - 1 - k)
                byte = lead | bits if k == 0 else 0x80 | bits & 0x3F
                ids[place[unknown[rows]] + k] = self.v.byte_ids[byte]
        return ids, place

    def decode(self, tokens: pa.ListArray) -> list[str]:
        """Texts of token ids. Ids without text, such as control tokens, are left out."""
        size = int(max(self.v.ids.max(), self.v.byte_ids.max(initial=0))) + 1
        spelled = [b""] * size
        for i, p in zip(self.v.ids, self.v.pieces):
            spelled[i] = p.replace(chr(SPACE), " ").encode()
        for b, i in enumerate(self.v.byte_ids):
            spelled[i] = bytes([b])
        out = []
        for ids in tokens.to_pylist():
            text = b"".join([spelled[i] for i in ids or () if 0 <= i < size]).decode("utf-8", "replace")
            out.append(text.removeprefix(" "))
        return out


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", check: bool = False) -> DataFrame:
    """Replace ``text_col`` by ``tokens`` (array of ids) and ``n_tokens``; other columns stay.

    With ``check``, the ids are decoded again and ``restored`` says whether that gives the text, NULL
    counting as empty. Names that clash with the new columns are replaced.
    """
    added = ["tokens", "n_tokens"] + ["restored"] * check
    keep = [c for c in docs.columns if c not in (text_col, *added)]
    schema = T.StructType([*docs.select(*keep).schema, T.StructField("tokens", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.IntegerType()), *[T.StructField("restored", T.BooleanType())] * check])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in text_chunks(batches, text_col, 3 * CHUNK_BYTES):
            texts = batch.column(text_col).to_pylist()
            tokens = encoder.encode(texts)
            columns = [*[batch.column(c) for c in keep], tokens, tokens.value_lengths()]
            if check:
                columns.append(pa.array([a == (b or "") for a, b in zip(encoder.decode(tokens), texts)]))
            yield pa.RecordBatch.from_arrays(columns, [*keep, *added])

    return docs.select(*keep, text_col).mapInArrow(run, schema)


def model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document: doc_id, tokens, n_tokens."""
    return encode_texts(docs.select("doc_id", "text"), Vocabulary.load(model_path()))


def token_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the whole ``documents`` table, decoded again to prove that no text is lost."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, Vocabulary.load(model_path()), check=True)
