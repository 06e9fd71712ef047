"""Invertible Bloom lookup sketches, for many pairs of sets at once.

A sketch is a table of cells with a count, a sum of keys and a sum of check
values.  Subtracting two sketches cancels what both sets hold.  A cell left
with a single key gives that key away; taking it out of its other cells frees
more, until the whole difference is known or the sketch was too small.
"""

from __future__ import annotations

import numpy as np

PLACES = 3
_MULT = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_CHECK = np.uint64(0xD6E8FEB86659FD93)


def _check(keys: np.ndarray) -> np.ndarray:
    x = keys ^ (keys >> np.uint64(32))
    x = x * _CHECK
    return x ^ (x >> np.uint64(29))


def _cells(keys: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Cell of each key in each of the three parts of a sketch with ``width`` cells per part."""
    mixed = ((keys ^ (keys >> np.uint64(33)))[None, :] * _MULT[:, None]) >> np.uint64(34)
    return (mixed % width.astype(np.uint64)).astype(np.int64) + np.arange(PLACES)[:, None] * width


def sketch(keys: np.ndarray, owner: np.ndarray, sign: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count, key sum and check sum of all cells; set ``i`` has ``3 * width[i]`` cells, one set after the other."""
    first = np.cumsum(PLACES * width) - PLACES * width
    at = (_cells(keys, width[owner]) + first[owner]).ravel()
    total = int((PLACES * width).sum())
    count, sums, checks = np.zeros(total, np.int64), np.zeros(total, np.uint64), np.zeros(total, np.uint64)
    signed = sign.astype(np.uint64)  # -1 wraps around, as the sums do
    np.add.at(count, at, np.tile(sign, PLACES))
    np.add.at(sums, at, np.tile(keys * signed, PLACES))
    np.add.at(checks, at, np.tile(_check(keys) * signed, PLACES))
    return count, sums, checks


def narrowed(cells: tuple[np.ndarray, ...], width: np.ndarray, narrow: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same sets in sketches of ``narrow`` cells per part, each a divisor of its ``width``."""
    if np.array_equal(width, narrow):
        return cells
    first, to = (np.cumsum(PLACES * w) - PLACES * w for w in (width, narrow))
    owner = np.repeat(np.arange(len(width)), PLACES * width)
    part, at = np.divmod(np.arange(len(owner)) - first[owner], width[owner])
    at = to[owner] + part * narrow[owner] + at % narrow[owner]
    folded = tuple(np.zeros(int((PLACES * narrow).sum()), c.dtype) for c in cells)
    for out, values in zip(folded, cells):
        np.add.at(out, at, values)
    return folded


def peel(count: np.ndarray, sums: np.ndarray, checks: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recovered ``(keys, owner, sign)`` and, for each set, whether its whole difference was recovered."""
    first = np.cumsum(PLACES * width) - PLACES * width
    look = np.flatnonzero(np.abs(count) == 1)
    keys, owners, signs = [], [], []
    while len(look):
        sign = count[look]
        key = sums[look] * sign.astype(np.uint64)
        pure = (np.abs(sign) == 1) & (checks[look] * sign.astype(np.uint64) == _check(key))
        look, key, sign = look[pure], key[pure], sign[pure]
        owner = np.searchsorted(first, look, side="right") - 1
        _, once = np.unique(key + owner.astype(np.uint64) * _CHECK, return_index=True)
        key, sign, owner = key[once], sign[once], owner[once]
        if not len(key):
            break
        keys.append(key)
        owners.append(owner)
        signs.append(sign)
        at = (_cells(key, width[owner]) + first[owner]).ravel()
        signed = sign.astype(np.uint64)
        np.subtract.at(count, at, np.tile(sign, PLACES))
        np.subtract.at(sums, at, np.tile(key * signed, PLACES))
        np.subtract.at(checks, at, np.tile(_check(key) * signed, PLACES))
        look = np.unique(at)
    left = np.add.reduceat((count != 0) | (sums != 0), first) if len(first) else np.zeros(0, np.int64)
    joined = [np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, np.uint64), (owners, np.int64), (signs, np.int64))]
    return *joined, left == 0


def differences(a: list[np.ndarray], b: list[np.ndarray], width: int | np.ndarray = 16, growth: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """How many keys only ``a[i]`` and only ``b[i]`` hold.

    Pairs start with sketches of ``width`` cells per part.  Pairs whose difference does not come
    out whole are sketched again ``growth`` times larger.
    """
    only_a, only_b = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    todo, width = np.arange(len(a)), np.full(len(a), width, dtype=np.int64)
    while len(todo):
        sizes = [len(a[i]) for i in todo], [len(b[i]) for i in todo]
        keys = np.concatenate([a[i] for i in todo] + [b[i] for i in todo])
        owner = np.concatenate([np.repeat(np.arange(len(todo)), n) for n in sizes])
        sign = np.repeat(np.array([1, -1]), [sum(sizes[0]), sum(sizes[1])])
        _, owners, signs, whole = peel(*sketch(keys, owner, sign, width), width)
        n = len(todo)
        up, down = np.bincount(owners[signs > 0], minlength=n), np.bincount(owners[signs < 0], minlength=n)
        only_a[todo[whole]], only_b[todo[whole]] = up[whole], down[whole]
        todo, width = todo[~whole], width[~whole] * growth
    return only_a, only_b
