"""Words of a whole Arrow text column at once, as positions and 64-bit hashes in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; keeps the numpy arrays of a task at some tens of megabytes.
CHUNK_BYTES = 2_000_000

#: Odd 64-bit multipliers of the hashes.
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


_SEPARATOR = 255


def _fold(separator) -> np.ndarray:
    """Byte table: A-Z in lower case, separators as a byte that UTF-8 never uses, others unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(256) if separator(b)]] = _SEPARATOR
    return table


#: Words are what stands between blanks, tabs and line ends.
BETWEEN_SPACES = _fold(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters, digits and all characters outside ASCII.
LETTERS_AND_DIGITS = _fold(lambda b: b < 0x30 or 0x3A <= b <= 0x40 or 0x5B <= b <= 0x60 or 0x7B <= b <= 0x7F)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * STEP
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (one more for the end).
    NULL counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def text_chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(sizes)]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


@dataclass
class Words:
    """All words of some texts: their hashes, and the first word of each text (one more: the end)."""

    hashes: np.ndarray
    first: np.ndarray


def hash_words(texts: pa.Array, table: np.ndarray) -> Words:
    """Split and hash every whole text; equal words have equal hashes in every task."""
    data, starts = text_bytes(texts)
    folded = table[data]
    inside = folded != _SEPARATOR
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    begin = inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]]))
    end = inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))
    s, e = np.flatnonzero(begin), np.flatnonzero(end) + 1
    return Words(_hash_slices(folded, s, e), np.searchsorted(s, starts))


def _hash_slices(data: np.ndarray, s: np.ndarray, e: np.ndarray, block: int = 1 << 19) -> np.ndarray:
    """Polynomial hash of data[s:e] for sorted slices that do not overlap, block by block."""
    out = np.empty(len(s), np.uint64)
    at = 0
    while at < len(s):
        to = max(at + 1, int(np.searchsorted(e, s[at] + block, "right")))
        base = s[at]
        powers = _powers(int(e[to - 1] - base))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[data[base:e[to - 1]]] * powers[0])])
        a, b = s[at:to] - base, e[at:to] - base
        out[at:to] = (sums[b] - sums[a]) * powers[1][a]
        at = to
    return mix(out)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """STEP ** i and its inverse, modulo 2 ** 64, for i below n."""
    tables = []
    for x in (int(STEP), pow(int(STEP), -1, 2**64)):
        powers = np.full(n, x, np.uint64)
        powers[0] = 1
        tables.append(np.cumprod(powers))
    return tables[0], tables[1]


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hashes of every run of ``size`` words; of the whole text if it is shorter, none if empty."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, np.uint64(size))
    for k in range(size):
        out = mix(out + words[k:len(words) - size + 1 + k])
    return out
