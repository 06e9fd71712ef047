"""Prediction by partial matching: how likely each byte of a text is after the six symbols before it.

A context gives each symbol that followed it in training a share by how often it
did, and keeps an escape share, in proportion to how many different symbols
followed, for all others.  Those are looked up in the next shorter context, from
which the symbols of the longer one are excluded: had it been one of them, there
would have been no escape.  Symbols that no context knows are equally likely.
So the shares of all 257 symbols, every byte value and the end of the text, sum
to one in every context.

A gram is a symbol with its context, as a number: the symbol before it in the
highest bits, then older ones, and the symbol itself in the lowest.  All grams
that share the end of their context are neighbours when sorted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH, BITS, END = 6, 9, 256
#: Contexts of up to so many symbols are few enough, 257 squared at most, for every task to know them all.
SHORT = 2
SYMBOL = np.uint64((1 << BITS) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte and of the end of each text, and the place of each text's first one.

    Every text starts in the context of six ends, so neighbours in a batch do
    not influence each other.
    """
    gap = b"\0" * DEPTH
    symbols = np.frombuffer(gap + gap.join(texts) + gap, dtype=np.uint8).astype(np.uint64)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes + DEPTH)
    symbols[:DEPTH] = END
    for k in range(DEPTH):
        symbols[ends + k] = END
    grams = symbols[DEPTH:].copy()
    for k in range(1, DEPTH + 1):
        grams |= symbols[DEPTH - k:len(symbols) - k] << np.uint64(BITS * (DEPTH + 1 - k))
    keep = np.ones(len(grams), dtype=bool)
    for k in range(1, DEPTH):
        keep[ends + k - DEPTH] = False
    return grams[keep], np.cumsum(sizes + 1) - sizes - 1


def add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(n[order], first) if len(first) else n


def context(grams: np.ndarray, depth: int) -> np.ndarray:
    """The last ``depth`` symbols before each gram's own."""
    return grams >> np.uint64(BITS * (DEPTH + 1 - depth))


def shorter(grams: np.ndarray, depth: int) -> np.ndarray:
    """Each gram's symbol with only ``depth`` symbols of context."""
    return context(grams, depth) << np.uint64(BITS) | grams & SYMBOL


def bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """An even split of contexts or words."""
    mixed = (keys ^ (keys >> np.uint64(31))) * _MIX
    return ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _find(keys: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values of sorted keys; 0 for keys that are not there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Level(NamedTuple):
    """What was counted with contexts of one depth: grams, and of each context all counts, its distinct symbols, and how often these followed the next shorter context."""

    grams: np.ndarray
    n: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


def level(grams: np.ndarray, n: np.ndarray, below: Level | None) -> Level:
    """``grams`` of one depth may repeat; ``below`` is the next shorter level."""
    grams, n = add_up(grams, n)
    of = grams >> np.uint64(BITS)
    first = np.flatnonzero(np.append(True, of[1:] != of[:-1])[:len(of)])
    if below is None or not len(grams):
        known = np.zeros(len(grams), dtype=np.int64)
    else:
        # Contexts have their oldest symbol in the lowest bits.
        known = _find(below.grams, of >> np.uint64(BITS) << np.uint64(BITS) | grams & SYMBOL, below.n)
    sums = [np.add.reduceat(x, first) if len(first) else x for x in (n, np.ones(len(n), dtype=np.int64), known)]
    return Level(grams, n, of[first], *sums)


def short_levels(grams: np.ndarray, n: np.ndarray) -> list[Level]:
    """Levels 0 to ``SHORT`` from all grams with ``SHORT`` symbols of context."""
    levels: list[Level] = []
    for depth in range(SHORT + 1):
        of = grams >> np.uint64(BITS * (SHORT + 1 - depth))
        levels.append(level(of << np.uint64(BITS) | grams & SYMBOL, n, levels[-1] if levels else None))
    return levels


def log_probabilities(grams: np.ndarray, n: np.ndarray, short: list[Level]) -> np.ndarray:
    """log10 probability of the symbol of each distinct gram.

    ``n`` holds the grams' training counts, 0 for those to be scored only.
    Contexts longer than ``SHORT`` must be here with all their grams.
    """
    levels, seen = list(short), n > 0
    for depth in range(SHORT + 1, DEPTH + 1):
        levels.append(level(shorter(grams[seen], depth), n[seen], levels[-1]))
    out, left = np.zeros(len(grams)), np.arange(len(grams))
    excluded, kinds = np.zeros(len(grams), dtype=np.int64), np.zeros(len(grams), dtype=np.int64)
    for depth in range(DEPTH, -1, -1):
        at, asked = levels[depth], grams[left]
        of = context(asked, depth)
        own = _find(at.grams, shorter(asked, depth), at.n)
        total, known = _find(at.contexts, of, at.total), _find(at.contexts, of, at.kinds)
        rest, new = total - excluded, known - kinds
        # Where all 257 symbols are known, nothing is left to escape to.
        full = known == END + 1
        share = np.where(own > 0, np.where(full, own, own - 0.5), new / 2) / np.maximum(rest, 1)
        out[left] += np.log10(np.where(rest > 0, share, 1))
        more = own == 0
        left, excluded, kinds = left[more], _find(at.contexts, of, at.excluded)[more], known[more]
    out[left] -= np.log10(END + 1 - kinds)
    return out


class Places:
    """Finds the places of keys in an array of distinct keys that holds them all."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.bits = keys, max(4, int(2 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, dtype=np.int32)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]
            lost = self.slots[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & (len(self.slots) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (((keys ^ (keys >> np.uint64(31))) * _MIX) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        at = self.slots[slot]
        wrong = np.flatnonzero(self.keys[at] != keys)
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) & (len(self.slots) - 1)
            at[wrong] = self.slots[slot[wrong]]
            wrong = wrong[self.keys[at[wrong]] != keys[wrong]]
        return at
