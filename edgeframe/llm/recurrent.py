"""A small gated recurrent language model in numpy, with a class-factored output.

The probability of a word is that of its class times that of the word within its
class.  The most frequent words have a vector each and share classes of equal
size; all others are told apart by class only, from their first letters, and their
share within the class is left to the caller, who knows their counts.  A step
therefore costs the number of classes plus the size of one class, whatever the
vocabulary.
"""

from __future__ import annotations

import zlib

import numpy as np

FREQUENT = 1024
CLASS_WORDS = 32
FREQUENT_CLASSES = FREQUENT // CLASS_WORDS
RARE_CLASSES = 64
CLASSES = FREQUENT_CLASSES + RARE_CLASSES
HIDDEN = 24
#: Most streams that are read side by side when learning on.
STREAMS = 512
#: States whose outputs are computed at a time.
ROWS = 2048
#: No chance counts less, so that its logarithm is finite.
LEAST = 1e-30
#: The end of a document; no word is empty.
END = b""


def rare_class(word: bytes) -> int:
    """The class of a word that is not among the frequent ones."""
    return zlib.crc32(word[:3]) % RARE_CLASSES


def _chances(states: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Softmax of the outputs of a few thousand states, in one array that fits a processor's cache.

    States lie between -1 and 1, so only outputs of huge weights meet the limit that keeps sums finite.
    """
    out = states @ weights
    out += bias
    np.minimum(out, 80, out=out)
    np.exp(out, out=out)
    out /= (out @ np.ones(out.shape[1], out.dtype))[:, None]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class _Adam:
    """Running means of gradients and of their squares, which set the size of each parameter's steps."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.n = 0

    def step(self, parameters: dict[str, np.ndarray], g: dict[str, np.ndarray], streams: int, rate: float) -> None:
        self.n += 1
        size = np.sqrt(sum(float((v**2).sum()) for v in g.values())) / streams
        for k, v in g.items():
            v /= streams * max(1.0, size)
            self.mean[k] += 0.1 * (v - self.mean[k])
            self.square[k] += 0.001 * (v**2 - self.square[k])
            pace = rate / (1 - 0.9**self.n)
            parameters[k] -= pace * self.mean[k] / (np.sqrt(self.square[k] / (1 - 0.999**self.n)) + 1e-8)


class RecurrentModel:
    """Token numbers: frequent words from 0 on in order of frequency, then one number for each class of rare words."""

    def __init__(self, n_frequent: int, seed: int = 5):
        rng = np.random.default_rng(seed)

        def normal(*shape):
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.p = {
            "enter": normal(FREQUENT + RARE_CLASSES, 3 * HIDDEN),
            "carry": normal(HIDDEN, 3 * HIDDEN),
            "carry_bias": np.zeros(3 * HIDDEN, np.float32),
            "classes": normal(HIDDEN, CLASSES),
            "class_bias": np.zeros(CLASSES, np.float32),
            "words": normal(FREQUENT_CLASSES, HIDDEN, CLASS_WORDS),
            "word_bias": np.zeros((FREQUENT_CLASSES, CLASS_WORDS), np.float32),
        }
        # Places without a word, and classes without any.
        self.p["word_bias"].reshape(-1)[n_frequent:] = -1e9
        self._empty = slice(-(-n_frequent // CLASS_WORDS), FREQUENT_CLASSES)
        self.p["class_bias"][self._empty] = -1e9

    @staticmethod
    def class_of(tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < FREQUENT, tokens // CLASS_WORDS, tokens - FREQUENT + FREQUENT_CLASSES)

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after each row's token, with what its gradient needs."""
        entered, carried = self.p["enter"][tokens], state @ self.p["carry"] + self.p["carry_bias"]
        gates = _sigmoid(entered[:, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(entered[:, 2 * HIDDEN :] + reset * carried[:, 2 * HIDDEN :])
        return new + keep * (state - new), keep, reset, new, carried[:, 2 * HIDDEN :]

    def log_likelihood(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each token after its state; of a rare word, that of its class."""
        own = self.class_of(tokens)
        chances = np.empty(len(tokens), np.result_type(states, self.p["classes"]))
        for at in range(0, len(tokens), ROWS):
            part = _chances(states[at : at + ROWS], self.p["classes"], self.p["class_bias"])
            chances[at : at + ROWS] = part[np.arange(len(part)), own[at : at + ROWS]]
        result = np.log(np.maximum(chances, LEAST))
        for k, at in _by_class(tokens, own):
            part = _chances(states[at], self.p["words"][k], self.p["word_bias"][k])
            result[at] += np.log(np.maximum(part[np.arange(len(at)), tokens[at] % CLASS_WORDS], LEAST))
        return result

    def _gradient(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients over one window (steps x streams), and the state after it.

        Only what passes from step to step is computed step by step, all else for the whole window.
        """
        p, g = self.p, {}
        steps, streams = inputs.shape
        kind = np.result_type(state, p["carry"])
        states = np.empty((steps + 1, streams, HIDDEN), kind)
        gates = np.empty((steps, streams, 2 * HIDDEN), kind)
        new, inner = np.empty((2, steps, streams, HIDDEN), kind)
        states[0] = state
        for t, tokens in enumerate(inputs):
            states[t + 1], gates[t, :, :HIDDEN], gates[t, :, HIDDEN:], new[t], inner[t] = self.step(tokens, states[t])
        flat, goal = states[1:].reshape(-1, HIDDEN), targets.reshape(-1)
        own = self.class_of(goal)
        g |= {k: np.zeros_like(p[k]) for k in ("classes", "class_bias", "words", "word_bias", "enter")}
        back = np.empty_like(flat)
        for at in range(0, len(flat), ROWS):
            part = slice(at, at + ROWS)
            error = _chances(flat[part], p["classes"], p["class_bias"])
            error[np.arange(len(error)), own[part]] -= 1
            g["classes"] += flat[part].T @ error
            g["class_bias"] += error.sum(0)
            np.matmul(error, p["classes"].T, out=back[part])
        for k, at in _by_class(goal, own):
            held = flat[at]
            error = _chances(held, p["words"][k], p["word_bias"][k])
            error[np.arange(len(at)), goal[at] % CLASS_WORDS] -= 1
            g["words"][k], g["word_bias"][k] = held.T @ error, error.sum(0)
            back[at] += error @ p["words"][k].T

        # What each part of a step's input gets of the error that reaches the state after it.
        keep, reset = gates[:, :, :HIDDEN], gates[:, :, HIDDEN:]
        to_new = (1 - keep) * (1 - new * new)
        parts = np.empty((steps, streams, 3, HIDDEN), kind)
        np.multiply((states[:-1] - new) * keep, 1 - keep, out=parts[:, :, 0])
        np.multiply(to_new, reset, out=parts[:, :, 2])
        np.multiply(parts[:, :, 2] * inner, 1 - reset, out=parts[:, :, 1])
        back = back.reshape(steps, streams, HIDDEN)
        for t in range(steps - 1, -1, -1):
            parts[t] *= back[t][:, None]
            if t:
                back[t - 1] += back[t] * keep[t] + parts[t].reshape(streams, -1) @ p["carry"].T
        carried = parts.reshape(-1, 3 * HIDDEN)
        g["carry"], g["carry_bias"] = states[:-1].reshape(-1, HIDDEN).T @ carried, carried.sum(0)
        parts[:, :, 2] = back * to_new
        tokens = inputs.reshape(-1)
        for k, column in enumerate(np.ascontiguousarray(carried.T)):
            g["enter"][:, k] = np.bincount(tokens, column, len(g["enter"]))
        return g, states[-1]

    def fit(self, tokens: np.ndarray, end: int, epochs: int = 3, streams: int = 64, window: int = 16, rate: float = 0.01) -> "RecurrentModel":
        """Truncated backpropagation through time with Adam; ``tokens`` are documents that each close with ``end``.

        The text is read as parallel streams.  The state passes from window to
        window, gradients do not, and it starts anew after each document.
        """
        steps = (len(tokens) - 1) // streams
        if steps < 1:
            return self
        counts = np.bincount(self.class_of(tokens), minlength=CLASSES) + 1
        self.p["class_bias"][:] = np.log(counts / counts.sum())
        self.p["class_bias"][self._empty] = -1e9
        adam, total = _Adam(self.p), epochs * -(-steps // window)
        for _ in range(epochs):
            self._read(tokens, end, streams, window, adam, lambda n: rate * (1 - 0.9 * n / total))
        return self

    def refine(self, tokens: np.ndarray, end: int, adam: _Adam, rate: float, window: int = 16) -> None:
        """Learn on from more documents, each read once; ``adam`` goes from call to call."""
        streams = min(STREAMS, max(1, len(tokens) // 256))  # many at a time cost less, but each needs some length
        self._read(tokens, end, streams, window, adam, lambda n: rate)

    def _read(self, tokens: np.ndarray, end: int, streams: int, window: int, adam: _Adam, rate) -> None:
        steps = len(tokens) // streams
        text = np.concatenate([[end], tokens[: steps * streams]])
        inputs = text[:-1].reshape(streams, steps).T
        targets = text[1:].reshape(streams, steps).T
        state = np.zeros((streams, HIDDEN), np.float32)
        for t in range(0, steps, window):
            state = np.where((inputs[t] == end)[:, None], 0, state).astype(np.float32)
            g, state = self._gradient(inputs[t : t + window], targets[t : t + window], state)
            adam.step(self.p, g, streams, rate(adam.n + 1))

    def optimizer(self) -> _Adam:
        return _Adam(self.p)

    def weights(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([v.reshape(-1) for v in self.p.values()])

    def set_weights(self, row: np.ndarray) -> None:
        ends = np.cumsum([v.size for v in self.p.values()])[:-1]
        self.p = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.p.items(), np.split(row, ends))}

    def score(self, documents: list[np.ndarray], end: int, most: int = 100_000) -> np.ndarray:
        """Log-likelihood of each document, every one starting after an ``end``.

        All documents take a step together, longest first.  States are carried
        from window to window, so a document of any length is scored whole.
        """
        lengths = np.array([len(d) for d in documents], np.int64)
        order = np.argsort(-lengths, kind="stable")
        result = np.zeros(len(documents))
        if not lengths.any():
            return result
        text = np.concatenate(documents)
        starts = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        state, last = np.zeros((len(documents), HIDDEN), np.float32), np.full(len(documents), end)
        states, goals, owners, held = [], [], [], 0
        for t, n in enumerate(running):
            state = self.step(last[:n], state[:n])[0]
            last = text[starts[:n] + t]
            states.append(state)
            goals.append(last)
            owners.append(order[:n])
            held += n
            if held >= most or t + 1 == len(running):
                found = self.log_likelihood(np.concatenate(states), np.concatenate(goals))
                result += np.bincount(np.concatenate(owners), found, len(documents))
                states, goals, owners, held = [], [], [], 0
        return result


def _by_class(tokens: np.ndarray, own: np.ndarray):
    """Where the frequent words of each class stand."""
    frequent = np.flatnonzero(tokens < FREQUENT)
    frequent = frequent[np.argsort(own[frequent], kind="stable")]
    bounds = np.searchsorted(own[frequent], np.arange(FREQUENT_CLASSES + 1))
    return [(k, frequent[a:b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
