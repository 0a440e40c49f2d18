"""A small gated recurrent network in numpy that predicts the next unit of a sequence.

The output is factored: units are dealt to classes by frequency, and the probability of a
unit is that of its class times that of the unit within the class, each from a softmax of
the hidden state. Both have the size of the square root of the number of units.
"""

from __future__ import annotations

import numpy as np

HIDDEN, CLASSES, MEMBERS = 16, 32, 32
UNITS = CLASSES * MEMBERS
STREAMS, WINDOW = 512, 16  # sequences trained side by side, and steps that gradients go back
RATE = 0.04

_SHAPES = {
    "inputs": (UNITS, 3 * HIDDEN), "recurrent": (HIDDEN, 3 * HIDDEN),
    "classes": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
    "members": (CLASSES, HIDDEN, MEMBERS), "member_bias": (CLASSES, MEMBERS),
}


def initial(counts: np.ndarray) -> np.ndarray:
    """Weights whose first predictions are the units' frequencies, as one flat vector."""
    rng = np.random.default_rng(7)
    share = (counts + 0.5).reshape(CLASSES, MEMBERS) / (counts.sum() + 0.5 * UNITS)
    parts = {k: rng.normal(0, 0.1, s) for k, s in _SHAPES.items()}
    parts["class_bias"] = np.log(share.sum(axis=1))
    parts["member_bias"] = np.log(share / share.sum(axis=1, keepdims=True))
    return np.concatenate([parts[k].reshape(-1) for k in _SHAPES]).astype(np.float32)


def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        n = int(np.prod(shape))
        out[name] = flat[at:at + n].reshape(shape)
        at += n
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _step(w: dict, unit: np.ndarray, h: np.ndarray) -> tuple:
    x, u = w["inputs"][unit], h @ w["recurrent"]
    gates = _sigmoid(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
    reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
    new = np.tanh(x[:, 2 * HIDDEN:] + reset * u[:, 2 * HIDDEN:])
    return new + keep * (h - new), reset, keep, new, u[:, 2 * HIDDEN:]


def _softmax(weights: np.ndarray, bias: np.ndarray, states: np.ndarray, targets: np.ndarray) -> tuple:
    """(exponentials, their sums, log-probability of the targets); one column per state, so sums run over whole rows."""
    x = weights.T @ states.T
    x += bias[:, None]
    np.minimum(x, 60, out=x)
    chosen = x[targets, np.arange(len(targets))]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    return x, total, chosen - np.log(total)


def _by_class(targets: np.ndarray):
    classes = (targets // MEMBERS).astype(np.uint8)
    order = np.argsort(classes, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(classes, minlength=CLASSES))])
    return [(c, order[a:b]) for c, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]


def _log_probabilities(w: dict, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    out = _softmax(w["classes"], w["class_bias"], states, targets // MEMBERS)[2]
    for c, rows in _by_class(targets):
        out[rows] += _softmax(w["members"][c], w["member_bias"][c], states[rows], targets[rows] % MEMBERS)[2]
    return out


class Trainer:
    """Trains on streams of units with gradients that go back ``WINDOW`` steps (Adam)."""

    def __init__(self, flat: np.ndarray):
        self.flat = flat.copy()
        self.w = _views(self.flat)
        self.mean, self.square, self.steps = np.zeros_like(flat), np.zeros_like(flat), 0

    def train(self, units: np.ndarray, end: int) -> None:
        """One pass over a run of whole documents, each closed by ``end``; the state starts anew after it.

        Few documents are cut into few streams, so that each is long enough to learn from what came before.
        """
        width = min(STREAMS, max(1, len(units) // (8 * WINDOW)))
        length = -(-len(units) // width)
        padded = np.full(length * width, -1, dtype=np.int64)
        padded[:len(units)] = units
        streams = padded.reshape(width, length).T
        before = np.vstack([np.full((1, width), end), streams[:-1]])
        h = np.zeros((width, HIDDEN), dtype=np.float32)
        for at in range(0, length, WINDOW):
            h = self._window(np.maximum(before[at:at + WINDOW], 0), streams[at:at + WINDOW], h, end)

    def _window(self, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray, end: int) -> np.ndarray:
        w, shape = self.w, (*inputs.shape, HIDDEN)
        prior, reset, keep, new, inner, after = (np.empty(shape, dtype=np.float32) for _ in range(6))
        alive = (inputs != end)[:, :, None].astype(np.float32)
        for t, unit in enumerate(inputs):
            np.multiply(h, alive[t], out=prior[t])
            after[t], reset[t], keep[t], new[t], inner[t] = _step(w, unit, prior[t])
            h = after[t]
        states, flat_targets = after.reshape(-1, HIDDEN), targets.reshape(-1)
        real = np.flatnonzero(flat_targets >= 0)
        grads = np.zeros_like(self.flat)
        g = _views(grads)
        own = np.zeros_like(states)
        own[real] = self._output_gradients(g, states[real], flat_targets[real])
        own = own.reshape(shape)
        by_new = (1 - keep) * (1 - new * new)
        by_keep = (prior - new) * keep * (1 - keep)
        by_reset = inner * reset * (1 - reset)
        to_inputs = np.empty((*inputs.shape, 3 * HIDDEN), dtype=np.float32)  # gradients of the gates' inputs
        to_inner = np.empty_like(to_inputs)                                  # and of what the state adds to them
        carried, back = np.zeros_like(h), np.ascontiguousarray(w["recurrent"].T)
        for t in range(len(inputs) - 1, -1, -1):
            d = own[t] + carried
            x, u = to_inputs[t], to_inner[t]
            d_new = d * by_new[t]
            x[:, 2 * HIDDEN:] = d_new
            np.multiply(d_new, by_reset[t], out=x[:, :HIDDEN])
            np.multiply(d, by_keep[t], out=x[:, HIDDEN:2 * HIDDEN])
            u[:, :2 * HIDDEN] = x[:, :2 * HIDDEN]
            np.multiply(d_new, reset[t], out=u[:, 2 * HIDDEN:])
            carried = (d * keep[t] + u @ back) * alive[t]
        g["recurrent"][:] = prior.reshape(-1, HIDDEN).T @ to_inner.reshape(-1, 3 * HIDDEN)
        used = inputs.reshape(-1)
        order = np.argsort(used.astype(np.uint16), kind="stable")
        which, first = np.unique(used[order], return_index=True)
        g["inputs"][which] = np.add.reduceat(to_inputs.reshape(-1, 3 * HIDDEN)[order], first, axis=0)
        grads *= np.float32(len(inputs) / max(1, len(real)))
        self._update(grads)
        return h

    def _output_gradients(self, g: dict, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Fills in the gradients of the output weights and returns those of the states."""
        def layer(weights, bias, to_weights, to_bias, states, targets):
            p, total, _ = _softmax(weights, bias, states, targets)
            p /= total
            p[targets, np.arange(len(targets))] -= 1
            to_weights[:], to_bias[:] = (p @ states).T, p.sum(axis=1)
            return (weights @ p).T

        w = self.w
        out = np.ascontiguousarray(layer(w["classes"], w["class_bias"], g["classes"], g["class_bias"], states, targets // MEMBERS))
        for c, rows in _by_class(targets):
            out[rows] += layer(w["members"][c], w["member_bias"][c], g["members"][c], g["member_bias"][c],
                               states[rows], targets[rows] % MEMBERS)
        return out

    def _update(self, grads: np.ndarray) -> None:
        self.steps += 1
        np.clip(grads, -1, 1, out=grads)
        self.mean += 0.1 * (grads - self.mean)
        self.square += 0.01 * (grads * grads - self.square)
        rate = RATE * np.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
        self.flat -= (rate * self.mean / (np.sqrt(self.square) + 1e-8)).astype(np.float32)


def log_likelihoods(flat: np.ndarray, units: np.ndarray, rows: np.ndarray, end: int, window: int = 32) -> np.ndarray:
    """Natural log-probability of each whole document ``units[rows[i]:rows[i + 1]]``.

    Documents advance side by side, longest first, and leave when they end; the hidden state
    is carried from window to window to the end of each document.
    """
    w, lengths = _views(flat), np.diff(rows)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = rows[:-1][order], lengths[order]
    total = np.zeros(len(order))
    h = np.zeros((len(order), HIDDEN), dtype=np.float32)
    last = np.full(len(order), end)
    for at in range(0, int(lengths[0]) if len(lengths) else 0, window):
        states, targets, owners = [], [], []
        for t in range(at, at + window):
            n = int(np.searchsorted(-lengths, -t, side="left"))  # documents longer than t
            if not n:
                break
            h = _step(w, last[:n], h[:n])[0]
            last = units[starts[:n] + t]
            states.append(h)
            targets.append(last)
            owners.append(np.arange(n))
        total += np.bincount(np.concatenate(owners), _log_probabilities(w, np.concatenate(states), np.concatenate(targets)),
                             minlength=len(total))
    out = np.zeros(len(order))
    out[order] = total
    return out
