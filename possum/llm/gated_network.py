"""A small gated recurrent network over symbols, in numpy.

Texts run side by side in lanes, one after the other in each lane. The state is
carried from window to window and starts anew with every text. The output is
factored: first the class of the next symbol, then the symbol within its class.
Some classes have a single member, for which the class is all there is to say.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
MEMBERS = 32
LANES = 512
# Symbols after which the gradients are cut; the state goes on.
WINDOW = 32
RATE = 0.1

Weights = dict[str, np.ndarray]


def new_weights(classes: int, singles: int, seed: int = 5) -> Weights:
    """``classes`` classes with ``MEMBERS`` symbols each, then ``singles`` classes with one."""
    rng = np.random.default_rng(seed)
    symbols, total = classes * MEMBERS + singles, classes + singles
    shapes = {"inputs": (symbols + 1, 3 * HIDDEN), "carried": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN + 1, total),
              "members": (classes, HIDDEN + 1, MEMBERS)}
    return {name: (rng.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in shapes.items()}


def lanes(first: np.ndarray, most: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """Where each symbol is in each lane (steps x lanes, -1 for none), longest lane first, and the lanes' lengths.

    Symbols ``first[i]`` to ``first[i + 1]`` are text i.
    """
    length = np.diff(first)
    ends = [(0, k) for k in range(min(most, max(len(length), 1)))]
    own: list[list[int]] = [[] for _ in ends]
    for i in np.argsort(-length, kind="stable").tolist():
        end, k = heapq.heappop(ends)
        own[k].append(i)
        heapq.heappush(ends, (end + int(length[i]), k))
    total = np.zeros(len(own), dtype=np.int64)
    for end, k in ends:
        total[k] = end
    order = np.argsort(-total, kind="stable")
    at = np.full((int(total.max()), len(own)), -1, dtype=np.int64)
    for column, k in enumerate(order):
        if own[k]:
            at[:total[k], column] = np.concatenate([np.arange(first[i], first[i + 1]) for i in own[k]])
    return at, total[order]


def windows(symbols: np.ndarray, first: np.ndarray, most: int = LANES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(places, symbols before, whether the text goes on) of each window, steps x lanes that still have symbols.

    A place of -1 has no symbol. Before a text stands the last symbol number, which is no text's own.
    """
    at, total = lanes(first, most)
    going = np.ones(len(symbols), dtype=bool)
    going[first[:-1][np.diff(first) > 0]] = False
    before = np.concatenate(([-1], symbols[:-1]))
    before[~going] = -1
    for start in range(0, len(at), WINDOW):
        places = at[start:start + WINDOW, :np.count_nonzero(total > start)]
        yield places, before[places], going[places]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run(weights: Weights, before: np.ndarray, going: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """States (steps x lanes) after each symbol and, for training, what went into them."""
    given = weights["inputs"][before]
    steps, width = before.shape
    states, old = np.empty((steps, width, HIDDEN), np.float32), np.empty((steps, width, HIDDEN), np.float32)
    gates, fresh, inner = np.empty((steps, width, 2 * HIDDEN), np.float32), np.empty_like(states), np.empty_like(states)
    for t in range(steps):
        np.multiply(state, going[t][:, None], out=old[t])
        carried = old[t] @ weights["carried"]
        gates[t] = _sigmoid(given[t, :, :2 * HIDDEN] + carried[:, :2 * HIDDEN])
        inner[t] = carried[:, 2 * HIDDEN:]
        fresh[t] = np.tanh(given[t, :, 2 * HIDDEN:] + gates[t, :, HIDDEN:] * inner[t])
        state = fresh[t] + gates[t, :, :HIDDEN] * (old[t] - fresh[t])
        states[t] = state
    return states, old, gates, fresh, inner


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def predict(weights: Weights, states: np.ndarray, symbols: np.ndarray, gradients: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each symbol after its state; with ``gradients``, also how the states should change."""
    classes = len(weights["members"])
    known = np.concatenate((states, np.ones((len(states), 1), np.float32)), axis=1)
    group = np.where(symbols < classes * MEMBERS, symbols // MEMBERS, symbols - classes * (MEMBERS - 1))
    chance, row = _softmax(known @ weights["classes"]), np.arange(len(symbols))
    out = np.log(chance[row, group] + 1e-30)
    change = None
    if gradients is not None:
        chance[row, group] -= 1
        gradients["classes"] = known.T @ chance
        gradients["members"] = np.zeros_like(weights["members"])
        change = chance @ weights["classes"].T
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(classes + 1))
    for k in range(classes):
        own = order[ends[k]:ends[k + 1]]
        if len(own):
            chance, member = _softmax(known[own] @ weights["members"][k]), symbols[own] % MEMBERS
            row = np.arange(len(own))
            out[own] += np.log(chance[row, member] + 1e-30)
            if gradients is not None:
                chance[row, member] -= 1
                gradients["members"][k] = known[own].T @ chance
                change[own] += chance @ weights["members"][k].T
    return out, None if change is None else change[:, :HIDDEN]


def score(weights: Weights, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log probability of each symbol given those before it in its text."""
    out, state = np.zeros(len(symbols)), np.zeros((LANES, HIDDEN), np.float32)
    for places, before, going in windows(symbols, first):
        states = run(weights, before, going, state[:places.shape[1]])[0]
        state, there = states[-1], places >= 0
        out[places[there]] = predict(weights, states[there], symbols[places[there]])[0]
    return out


def _backward(weights: Weights, change: np.ndarray, kept: tuple[np.ndarray, ...], going: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of what each step was given and of ``carried``, from those of the states of a window."""
    _, old, gates, fresh, inner = kept
    given = np.empty((*change.shape[:2], 3 * HIDDEN), np.float32)
    into = np.empty_like(given)
    later = np.zeros(change.shape[1:], np.float32)
    for t in range(len(change) - 1, -1, -1):
        total = change[t] + later
        keep, reset = gates[t, :, :HIDDEN], gates[t, :, HIDDEN:]
        new = total * (1 - keep) * (1 - fresh[t] ** 2)
        given[t, :, :HIDDEN] = total * (old[t] - fresh[t]) * keep * (1 - keep)
        given[t, :, HIDDEN:2 * HIDDEN] = new * inner[t] * reset * (1 - reset)
        given[t, :, 2 * HIDDEN:] = new
        into[t] = given[t]
        into[t, :, 2 * HIDDEN:] *= reset
        later = (total * keep + into[t] @ weights["carried"].T) * going[t][:, None]
    return given, old.reshape(-1, HIDDEN).T @ into.reshape(-1, 3 * HIDDEN)


class Trainer:
    """Weights that follow the gradients, each with a rate that falls with what it has seen."""

    def __init__(self, weights: Weights, seen: float = 1.0):
        self.weights = {name: w.copy() for name, w in weights.items()}
        self.squares = {name: np.full_like(w, seen) for name, w in weights.items()}

    def learn(self, symbols: np.ndarray, first: np.ndarray, most: int = LANES) -> None:
        """One pass over some texts; fewer lanes take longer and learn more from few texts."""
        state = np.zeros((most, HIDDEN), np.float32)
        for places, before, going in windows(symbols, first, most):
            kept = run(self.weights, before, going, state[:places.shape[1]])
            state, there = kept[0][-1], places >= 0
            gradients: Weights = {}
            change = np.zeros_like(kept[0])
            change[there] = predict(self.weights, kept[0][there], symbols[places[there]], gradients)[1]
            given, gradients["carried"] = _backward(self.weights, change, kept, going)
            scale = 1 / max(np.sqrt(there.sum()), 1)
            for name, gradient in gradients.items():
                self._step(name, slice(None), gradient * scale)
            order = np.argsort(before, axis=None, kind="stable")
            values, heads = np.unique(before.ravel()[order], return_index=True)
            self._step("inputs", values, np.add.reduceat(given.reshape(-1, 3 * HIDDEN)[order], heads, axis=0) * scale)

    def _step(self, name: str, at, gradient: np.ndarray) -> None:
        self.squares[name][at] += gradient * gradient
        self.weights[name][at] -= RATE * gradient / np.sqrt(self.squares[name][at])
