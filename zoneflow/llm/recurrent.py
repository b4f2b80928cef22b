"""A gated recurrent network over word classes, trained and run with numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 32
#: Documents that are scored at once; their scores fit into a processor's cache.
TOGETHER = 512
#: Up to this size, sums of exponentials stay well within 32-bit floats.
BOUND = 80


def _sigmoid(x: np.ndarray) -> None:
    """In place, as new memory would take longer than the sums."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    np.reciprocal(x, out=x)


@dataclass
class Gru:
    """Parameters: input rows for each class, recurrent weights, and the softmax over classes."""

    inputs: np.ndarray      # classes x 3 units: update gate, reset gate, candidate; the last class ends a text
    recurrent: np.ndarray   # units x 3 units
    output: np.ndarray      # units x classes
    bias: np.ndarray

    @classmethod
    def new(cls, classes: int, units: int, seed: int = 3) -> "Gru":
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, shape[0] ** -0.5 if len(shape) > 1 else 0, shape).astype(np.float32)
        return cls(draw(classes, 3 * units), draw(units, 3 * units), draw(units, classes), np.zeros(classes, np.float32))

    @property
    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def with_parameters(self, flat: np.ndarray) -> "Gru":
        """A network of the same shape with these parameters."""
        cuts = np.cumsum([p.size for p in self.parts])[:-1]
        return Gru(*(x.reshape(p.shape).astype(np.float32) for x, p in zip(np.split(flat, cuts), self.parts)))

    @property
    def units(self) -> int:
        return len(self.recurrent)

    def step(self, state: np.ndarray, gates: np.ndarray, new: np.ndarray) -> np.ndarray:
        """The state after one more class.

        ``gates`` and ``new`` hold the input rows of that class. They are overwritten with the values that the way back needs.
        """
        u = self.units
        gates += state @ self.recurrent[:, :2 * u]
        _sigmoid(gates)
        new += (gates[:, u:] * state) @ self.recurrent[:, 2 * u:]
        np.tanh(new, out=new)
        return state + gates[:, :u] * (new - state)

    def scores(self, state: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Scores of all classes, written to ``out``. Their exponentials are in proportion to the chances.

        A state lies between -1 and 1, which bounds the scores. Only beyond BOUND must the largest one be taken off.
        """
        np.matmul(state, self.output, out=out)
        out += self.bias
        if (np.abs(self.output).sum(0) + np.abs(self.bias)).max() > BOUND:
            out -= out.max(1, keepdims=True)
        return out

    def log_likelihood(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each whole class sequence ``classes[first[d]:first[d + 1]]``.

        TOGETHER documents of like length advance at once, longest first, and each keeps its state to its end. A text begins as if after the
        end of another.
        """
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        total = np.zeros(len(order))
        to_gates, to_new = np.split(self.inputs, [2 * self.units], axis=1)
        to_gates, to_new, ones = to_gates.copy(), to_new.copy(), np.ones(len(self.bias), np.float32)
        room, row = np.empty((TOGETHER, len(self.bias)), np.float32), np.arange(TOGETHER)
        for at in range(0, len(order), TOGETHER):
            docs = order[at:at + TOGETHER]
            start, length, found = first[docs], sizes[docs], np.zeros(len(docs))
            state, last = np.zeros((len(docs), self.units), np.float32), np.full(len(docs), len(self.bias) - 1)
            for t, n in enumerate(np.searchsorted(-length, -np.arange(length[0]), side="left")):
                state = self.step(state[:n], to_gates.take(last[:n], 0), to_new.take(last[:n], 0))
                last = classes[start[:n] + t]
                scores = self.scores(state, room[:n])
                found[:n] += scores[row[:n], last]
                found[:n] -= np.log(np.exp(scores, out=scores) @ ones)
            total[docs] = found
        return total


def train(classes: np.ndarray, n_classes: int, units: int = 24, streams: int = 128, epochs: int = 4, rate: float = 0.01,
          start: Gru | None = None) -> Gru:
    """Truncated backpropagation: the text is cut into parallel streams, read in windows that hand on their state.

    With ``start``, training goes on from a copy of that network.
    """
    net = start.with_parameters(np.concatenate([p.ravel() for p in start.parts])) if start else Gru.new(n_classes, units)
    length = len(classes) // streams
    if length < 2:
        return net
    text = classes[:streams * length].reshape(streams, length).T.astype(np.min_scalar_type(n_classes), order="C")  # small numbers are sorted faster
    parts = net.parts
    mean, square, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    u, ones = net.units, np.ones(n_classes, np.float32)
    room = [np.empty((WINDOW + 1, streams, size), np.float32) for size in (u, 2 * u, u, 3 * u, n_classes)]  # used again for each window
    for epoch in range(epochs):
        state = np.zeros((streams, u), np.float32)
        for at in range(0, length - 1, WINDOW):
            wanted = text[at + 1:at + 1 + WINDOW]
            steps, last = len(wanted), text[at:at + len(wanted)]
            states, (gates, new, inward, chance) = room[0][:steps + 1], (r[:steps] for r in room[1:])
            net.inputs[:, :2 * u].take(last, 0, out=gates, mode="clip")
            net.inputs[:, 2 * u:].take(last, 0, out=new, mode="clip")
            states[0] = state
            for t in range(steps):
                states[t + 1] = state = net.step(state, gates[t], new[t])
            before, hidden = states[:-1], states[1:].reshape(-1, u)

            chance = net.scores(hidden, chance.reshape(-1, n_classes))
            np.exp(chance, out=chance)
            chance *= (1 / (wanted.size * (chance @ ones)))[:, None]
            chance[np.arange(wanted.size), wanted.ravel()] -= 1 / wanted.size
            back = (chance @ net.output.T).reshape(steps, streams, u)

            # What doesn't depend on later steps is worked out for the whole window at once.
            update, reset = gates[..., :u].copy(), gates[..., u:].copy()
            stays, kept = 1 - update, reset * before
            to_new, to_update, to_reset = update * (1 - new * new), (new - before) * update * stays, kept * (1 - reset)
            gates_back, new_back = net.recurrent[:, :2 * u].T.copy(), net.recurrent[:, 2 * u:].T.copy()
            later = np.zeros_like(state)
            for t in reversed(range(steps)):
                down, into = back[t] + later, inward[t]
                d_new = down * to_new[t]
                d_kept = d_new @ new_back
                into[:, 2 * u:] = d_new
                np.multiply(down, to_update[t], out=into[:, :u])
                np.multiply(d_kept, to_reset[t], out=into[:, u:2 * u])
                later = down * stays[t] + d_kept * reset[t] + into[:, :2 * u] @ gates_back
            inward = inward.reshape(-1, 3 * u)
            slope = [np.zeros_like(net.inputs),
                     np.concatenate([before.reshape(-1, u).T @ inward[:, :2 * u], kept.reshape(-1, u).T @ inward[:, 2 * u:]], 1),
                     hidden.T @ chance, np.ones(wanted.size, np.float32) @ chance]
            order = np.argsort(last.ravel(), kind="stable")
            found, first = np.unique(last.ravel()[order], return_index=True)
            slope[0][found] = np.add.reduceat(inward.take(order, 0), first, axis=0)
            step += 1
            pace = rate * (1 - (epoch * length + at) / (epochs * length)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            norm = max(1.0, float(np.sqrt(sum((s * s).sum() for s in slope))))
            for p, s, m, v in zip(parts, slope, mean, square):
                s = s / norm
                m += 0.1 * (s - m)
                v += 0.001 * (s * s - v)
                p -= (pace * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return net


def neighbour_cells(stream: np.ndarray, n_words: int, size: int) -> np.ndarray:
    """For each two adjacent words the cells of a table with ``n_words`` rows: what stands before a word, then what after.

    ``stream`` is running text; neighbours from ``size`` on are left out.
    """
    cells = []
    for side, (word, other) in enumerate(((stream[1:], stream[:-1]), (stream[:-1], stream[1:]))):
        use = (word < n_words) & (other < size)
        cells.append(word[use] * (2 * size) + side * size + other[use])
    return np.concatenate(cells)


def word_classes(table: np.ndarray, n_classes: int, rounds: int = 8) -> np.ndarray:
    """Group words by the words beside them: k-means on the direction of their neighbour counts.

    ``table`` has a row of counts for each word, most frequent first.
    """
    table = np.sqrt(table, dtype=np.float32)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)
    centres = table[:n_classes].copy()
    group = np.zeros(len(table), np.int64)
    for _ in range(rounds if len(table) else 0):
        group = (table @ centres.T).argmax(1)
        for k in np.unique(group):
            centre = table[group == k].sum(0)
            centres[k] = centre / max(float(np.linalg.norm(centre)), 1e-6)
    return group
