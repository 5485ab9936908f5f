"""Slow, plain versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


class Groups:
    """Union-find whose roots are the smallest members."""

    def __init__(self, items):
        self.up = {i: i for i in items}

    def root(self, x):
        while self.up[x] != x:
            x = self.up[x]
        return x

    def join(self, a, b):
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def near_duplicates(docs):
    sets, groups = {i: shingle_set(t) for i, t in docs.items()}, Groups(docs)
    holders: dict = {}
    for i, s in sets.items():
        for common in [Counter(j for x in s for j in holders.get(x, ()))]:
            for j, n in common.items():
                if 100 * n >= 75 * (len(s) + len(sets[j]) - n):
                    groups.join(i, j)
        for x in s:
            holders.setdefault(x, []).append(i)
    return {i: (len(sets[i]), groups.root(i)) for i in docs}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def without_repeated_lines(docs, least, edits):
    places = [(i, k, line) for i, t in docs.items() for k, line in enumerate((t or "").split("\n"))
              if len(line) >= least or line.strip(" \t\r\f\v")]
    groups = Groups({line for *_, line in places})
    lines = sorted({line for *_, line in places if len(line) >= least})
    for a in lines:
        for b in lines:
            if a < b and abs(len(a) - len(b)) <= edits and edit_distance(a, b) <= edits:
                groups.join(a, b)
    first: dict = {}
    for i, k, line in places:
        first.setdefault(groups.root(line), (i, k))
    drop = {(i, k) for i, k, line in places if first[groups.root(line)] != (i, k)}
    return {i: t if not t else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in drop) for i, t in docs.items()}


def passages(docs):
    texts, first = {i: (t or "").encode() for i, t in docs.items()}, {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 49):
            first.setdefault(texts[i][k:k + 50], i)
    out = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(text, gone) if not g)
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out[i] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out
