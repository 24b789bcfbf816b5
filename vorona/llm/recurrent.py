"""A small bidirectional LSTM for labelling the members of sequences, in NumPy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

#: Members of a sequence that are read at once when it is labelled.
PIECE = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int, random: np.random.Generator) -> Weights:
    weights = {"out": random.normal(0, 0.1, 2 * hidden), "bias": np.zeros(1)}
    for way in ("forward", "backward"):
        weights[f"{way}_x"] = random.normal(0, inputs ** -0.5, (inputs, 4 * hidden))
        weights[f"{way}_h"] = random.normal(0, hidden ** -0.5, (hidden, 4 * hidden))
        weights[f"{way}_b"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)  # remember at first
    return weights


def _run(x: np.ndarray, there: np.ndarray, weights: Weights, way: str, start: tuple | None = None, learn: bool = True) -> tuple[np.ndarray, list, tuple]:
    """Hidden states (time, batch, hidden) of one direction, what its gradient needs (to ``learn``), and the last state.

    ``start`` is the last state of the piece before, in a sequence read piece by piece.
    """
    drive, recur = x @ weights[f"{way}_x"] + weights[f"{way}_b"], weights[f"{way}_h"]
    n = recur.shape[0]
    h, c = start or (np.zeros((x.shape[1], n)), np.zeros((x.shape[1], n)))
    states, steps = np.zeros((*x.shape[:2], n)), []
    for t in range(len(x)) if way == "forward" else range(len(x) - 1, -1, -1):
        gates = drive[t] + h @ recur
        i, f, o = (_sigmoid(gates[:, k * n:(k + 1) * n]) for k in range(3))
        g = np.tanh(gates[:, 3 * n:])
        before = h, c
        mask = there[t][:, None]
        c = np.where(mask, f * c + i * g, 0)  # padding holds nothing
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        if learn:
            steps.append((t, before, i, f, o, g, squashed))
    return states, steps, (h, c)


def label_scores(lengths: list[int], vectors: Callable[[int, int, int], np.ndarray], weights: Weights) -> list[np.ndarray]:
    """Probability of label 1 for each member of some sequences.

    ``vectors(k, start, end)`` gives the inputs of members start to end of sequence k.
    Sequences are read side by side in pieces of ``PIECE`` members, once in each
    direction, and their states carried from piece to piece: however long they are, the
    memory is that of a piece, and every member is judged in the light of all others.
    """
    n = weights["forward_h"].shape[0]
    logits = [np.full(length, weights["bias"][0]) for length in lengths]
    pieces = range(0, max(lengths, default=0), PIECE)
    for k, (way, order) in enumerate((("forward", pieces), ("backward", reversed(pieces)))):
        h, c = np.zeros((2, len(lengths), n))
        for at in order:
            alive = [j for j, length in enumerate(lengths) if length > at]
            x, there = padded([vectors(j, at, min(at + PIECE, lengths[j])) for j in alive])
            states, _, (h[alive], c[alive]) = _run(x, there, weights, way, (h[alive], c[alive]), learn=False)
            found = states @ weights["out"][k * n:(k + 1) * n]
            for column, j in enumerate(alive):
                logits[j][at:at + PIECE] += found[:len(logits[j]) - at, column]
    return [_sigmoid(row) for row in logits]


def _gradients(x: np.ndarray, there: np.ndarray, labels: np.ndarray, weights: Weights) -> Weights:
    """Gradients of the mean cross-entropy, back through time."""
    runs = {way: _run(x, there, weights, way) for way in ("forward", "backward")}
    both = np.concatenate([states for states, *_ in runs.values()], axis=2)
    error = np.where(there, _sigmoid(both @ weights["out"] + weights["bias"]) - labels, 0) / there.sum()
    found = {"out": np.tensordot(error, both, 2), "bias": np.array([error.sum()])}
    n = both.shape[2] // 2
    for k, (way, (_, steps, _)) in enumerate(runs.items()):
        recur, drive = weights[f"{way}_h"], np.zeros((*x.shape[:2], 4 * n))
        found[f"{way}_h"] = np.zeros_like(recur)
        dh, dc = np.zeros((x.shape[1], n)), np.zeros((x.shape[1], n))
        for t, (h, c), i, f, o, g, squashed in reversed(steps):
            dh = dh + error[t][:, None] * weights["out"][k * n:(k + 1) * n]
            dc = np.where(there[t][:, None], dc + dh * o * (1 - squashed ** 2), 0)
            gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            found[f"{way}_h"] += h.T @ gates
            drive[t], dh, dc = gates, gates @ recur.T, dc * f
        found[f"{way}_x"] = np.tensordot(x, drive, ((0, 1), (0, 1)))
        found[f"{way}_b"] = drive.sum((0, 1))
    return found


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences side by side as (time, batch, inputs), and which places hold a member."""
    x = np.zeros((max(map(len, sequences)), len(sequences), sequences[0].shape[1]))
    there = np.zeros(x.shape[:2], bool)
    for k, sequence in enumerate(sequences):
        x[:len(sequence), k], there[:len(sequence), k] = sequence, True
    return x, there


def fit_labeller(sequences: list[np.ndarray], labels: list[np.ndarray], hidden: int = 16, epochs: int = 12,
                 batch: int = 32, rate: float = 0.01, seed: int = 42) -> Weights:
    """Fit weights to labelled sequences with Adam."""
    random = np.random.default_rng(seed)
    weights = new_weights(sequences[0].shape[1], hidden, random)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(sequences))
        for at in range(0, len(order), batch):
            chosen, step = order[at:at + batch], step + 1
            x, there = padded([sequences[k] for k in chosen])
            y, _ = padded([labels[k][:, None].astype(float) for k in chosen])
            for k, slope in _gradients(x, there, y[:, :, 0], weights).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                weights[k] = weights[k] - rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return weights
