"""Character tagger: a bidirectional LSTM with CRF transitions, in numpy.

Characters enter as one of 16 classes.  All arrays keep windows in the last
axis, so every step of the recurrence is a few vector operations over
hundreds of windows.  The gates use x / (1 + |x|) in place of tanh: the same
shape at a tenth of the cost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TAGS = ("", "email", "ip", "card", "phone")
HIDDEN = 8
_CLASSES = [b"", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b"@", b".", b"-", b"+", b"()", b" ", b"\t\n\r", b"_%",
            b",;:!?", b"/\\=&", b"'\"", bytes(range(0x80, 0x100))]
CLASS = np.zeros(256, dtype=np.uint8)
for _i, _chars in enumerate(_CLASSES):
    CLASS[list(_chars)] = _i
CLASSES = len(_CLASSES)  # class 0 is padding and everything not listed
_EYE = np.eye(CLASSES, dtype=np.float32)


def one_hot(classes: np.ndarray) -> np.ndarray:
    """(steps, windows) class numbers to (steps, classes, windows)."""
    return (classes[:, None, :] == np.arange(CLASSES, dtype=np.uint8)[None, :, None]).astype(np.float32)


@dataclass
class Tagger:
    """``ahead`` and ``back``: gate weights over (state, class); ``emit``: tag scores from both states; ``move``: tag transitions."""

    ahead: np.ndarray
    back: np.ndarray
    emit: np.ndarray
    bias: np.ndarray
    move: np.ndarray

    @staticmethod
    def fresh(seed: int = 5) -> "Tagger":
        rng = np.random.default_rng(seed)
        gate = lambda: rng.normal(0, 0.25, (4 * HIDDEN, HIDDEN + CLASSES)).astype(np.float32)
        tags = len(TAGS)
        return Tagger(gate(), gate(), rng.normal(0, 0.3, (tags, 2 * HIDDEN)).astype(np.float32),
                      np.zeros((tags, 1), np.float32), np.zeros((tags, tags), np.float32))

    def _run(self, weights: np.ndarray, classes: np.ndarray, emit: np.ndarray, scores: np.ndarray, order: range) -> None:
        """Adds one direction's share to the tag scores of every step."""
        n = classes.shape[1]
        size = np.empty((4 * HIDDEN, n), np.float32)
        state, cell = np.zeros((HIDDEN + CLASSES, n), np.float32), np.zeros((HIDDEN, n), np.float32)
        gates, kinds = np.empty((4 * HIDDEN, n), np.float32), np.arange(CLASSES, dtype=np.uint8)[:, None]
        for t in order:
            np.equal(classes[t], kinds, out=state[HIDDEN:], casting="unsafe")
            np.matmul(weights, state, out=gates)
            np.abs(gates, out=size)
            size += 1
            gates /= size
            gates[:3 * HIDDEN] *= 0.5
            gates[:3 * HIDDEN] += 0.5
            cell *= gates[HIDDEN:2 * HIDDEN]
            gates[:HIDDEN] *= gates[3 * HIDDEN:]
            cell += gates[:HIDDEN]
            np.abs(cell, out=size[:HIDDEN])
            size[:HIDDEN] += 1
            np.divide(cell, size[:HIDDEN], out=state[:HIDDEN])
            state[:HIDDEN] *= gates[2 * HIDDEN:3 * HIDDEN]
            scores[t] += emit @ state[:HIDDEN]

    def decode(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tag paths of (steps, windows) classes: the windows whose path has any span, and their tags."""
        steps, n = classes.shape
        scores = np.broadcast_to(self.bias, (steps, len(TAGS), n)).copy()
        self._run(self.ahead, classes, self.emit[:, :HIDDEN], scores, range(steps))
        self._run(self.back, classes, self.emit[:, HIDDEN:], scores, range(steps - 1, -1, -1))
        plain = scores[0, 0].copy()
        for t in range(1, steps):
            plain += scores[t, 0] + self.move[0, 0]
            before = scores[t - 1]
            best = before[0] + self.move[0][:, None]
            for i in range(1, len(TAGS)):
                np.maximum(best, before[i] + self.move[i][:, None], out=best)
            scores[t] += best
        hit = np.flatnonzero(scores[-1].max(axis=0) > plain + 1e-2)
        tags = np.zeros((steps, len(hit)), dtype=np.uint8)
        if len(hit):
            left = scores[:, :, hit]
            tags[-1] = left[-1].argmax(axis=0)
            for t in range(steps - 2, -1, -1):
                tags[t] = (left[t] + self.move[:, tags[t + 1]]).argmax(axis=0)
        return hit, tags


def _squash(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def _slope(y: np.ndarray) -> np.ndarray:
    """Derivative of the squashing function where its value is ``y``."""
    return np.square(1 - np.abs(y))


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, list]:
    n, h = inputs.shape[2], HIDDEN
    state, cell = np.zeros((h, n), np.float32), np.zeros((h, n), np.float32)
    out, kept = np.empty((len(inputs), h, n), np.float32), []
    for t, x in enumerate(inputs):
        u = np.concatenate([state, x])
        a = _squash(weights @ u)
        i, f, o, g = 0.5 * a[:h] + 0.5, 0.5 * a[h:2 * h] + 0.5, 0.5 * a[2 * h:3 * h] + 0.5, a[3 * h:]
        past, cell = cell, f * cell + i * g
        tc = _squash(cell)
        state = out[t] = o * tc
        kept.append((u, a, i, f, o, g, past, tc))
    return out, kept


def _backward(weights: np.ndarray, kept: list, grad_out: np.ndarray) -> np.ndarray:
    total = np.zeros_like(weights)
    dh = dc = 0.0
    for t in range(len(kept) - 1, -1, -1):
        u, a, i, f, o, g, past, tc = kept[t]
        dh = dh + grad_out[t]
        dc = dc + dh * o * _slope(tc)
        da = np.concatenate([0.5 * dc * g, 0.5 * dc * past, 0.5 * dh * tc, dc * i]) * _slope(a)
        total += da @ u.T
        dh, dc = (weights.T @ da)[:HIDDEN], dc * f
    return total


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _crf_gradient(scores: np.ndarray, move: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log likelihood by tag scores and transitions (forward-backward)."""
    steps, k, n = scores.shape
    fwd, bwd = scores.copy(), np.zeros_like(scores)
    for t in range(1, steps):
        fwd[t] += _log_sum(fwd[t - 1][:, None] + move[:, :, None], 0)
    for t in range(steps - 2, -1, -1):
        bwd[t] = _log_sum(move[:, :, None] + (scores[t + 1] + bwd[t + 1])[None], 1)
    total = _log_sum(fwd[-1], 0)
    truth = (tags[:, None, :] == np.arange(k)[None, :, None]).astype(np.float32)
    by_score = np.exp(fwd + bwd - total) - truth
    pair = np.exp(fwd[:-1, :, None] + move[None, :, :, None] + (scores[1:] + bwd[1:])[:, None] - total)
    by_move = pair.sum(axis=(0, 3)) - np.einsum("tin,tjn->ij", truth[:-1], truth[1:])
    return by_score / n, by_move / n


def fit(classes: np.ndarray, tags: np.ndarray, steps: int = 240, batch: int = 48, seed: int = 3) -> Tagger:
    """Fit on (steps, windows) classes and tags by Adam over random batches of windows."""
    model, rng = Tagger.fresh(), np.random.default_rng(seed)
    names = ("ahead", "back", "emit", "bias", "move")
    m = {k: 0.0 for k in names}
    v = {k: 0.0 for k in names}
    for step in range(1, steps + 1):
        pick = rng.integers(0, classes.shape[1], batch)
        x, y = one_hot(classes[:, pick]), tags[:, pick]
        ahead, kept_a = _forward(model.ahead, x)
        back, kept_b = _forward(model.back, x[::-1])
        both = np.concatenate([ahead, back[::-1]], axis=1)
        by_score, by_move = _crf_gradient(model.emit @ both + model.bias, model.move, y)
        by_both = model.emit.T @ by_score
        grads = {"ahead": _backward(model.ahead, kept_a, by_both[:, :HIDDEN]),
                 "back": _backward(model.back, kept_b, by_both[::-1, HIDDEN:]),
                 "emit": np.einsum("tkn,thn->kh", by_score, both), "bias": by_score.sum(axis=(0, 2))[:, None], "move": by_move}
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        for k, g in grads.items():
            g = g * min(1.0, 5.0 / (norm + 1e-9))
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
            rate = 0.03 * (1 - 0.9 * step / steps)
            setattr(model, k, (getattr(model, k) - rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32))
    return model
