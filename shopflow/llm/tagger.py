"""Character tagger: a bidirectional LSTM with a CRF on top, trained and run in numpy.

Texts are windows of equal length, as rows of character numbers. Tags are
"outside" and, per kind of span, "begins here" and "goes on".
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 130
HIDDEN = 16


def character_numbers(text: str) -> np.ndarray:
    """ASCII as it is, other letters 128, any other character 129."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(points < 128, points, np.where(points < 0x2000, 128, 129)).astype(np.uint8)


def new_weights(tags: int, seed: int = 3) -> dict[str, np.ndarray]:
    r = np.random.default_rng(seed)
    weights = {"out": r.normal(0, 0.1, (2 * HIDDEN, tags)), "out_bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
    for way in ("right", "left"):
        weights |= {f"{way}_in": r.normal(0, 0.3, (CHARACTERS, 4 * HIDDEN)), f"{way}_again": r.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)),
                    f"{way}_bias": np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)}
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(weights: dict, way: str, chars: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states (step, row, unit) reading to the right; ``keep`` stores what the gradient needs."""
    h = c = np.zeros((chars.shape[0], HIDDEN), np.float32)
    table, again = weights[f"{way}_in"] + weights[f"{way}_bias"], weights[f"{way}_again"]
    states, steps = np.empty((chars.shape[1], chars.shape[0], HIDDEN), np.float32), []
    for t in range(chars.shape[1]):
        gates = table[chars[:, t]] + h @ again
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        before, c_before = h, c
        c = f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        if keep:
            steps.append((i, f, o, g, before, c_before, squashed))
    return states, steps


def _lstm_gradient(weights: dict, way: str, chars: np.ndarray, steps: list, from_above: np.ndarray) -> dict[str, np.ndarray]:
    again = weights[f"{way}_again"]
    d_in, d_again = np.zeros_like(weights[f"{way}_in"]), np.zeros_like(again)
    dh = dc = np.zeros((chars.shape[0], HIDDEN), np.float32)
    for t in range(chars.shape[1] - 1, -1, -1):
        i, f, o, g, before, c_before, squashed = steps[t]
        dh = dh + from_above[t]
        dc = dc + dh * o * (1 - squashed * squashed)
        gates = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        np.add.at(d_in, chars[:, t], gates)
        d_again += before.T @ gates
        dh, dc = gates @ again.T, dc * f
    return {f"{way}_in": d_in, f"{way}_again": d_again, f"{way}_bias": d_in.sum(axis=0)}


def emissions(weights: dict, chars: np.ndarray) -> np.ndarray:
    """Score per step, row and tag."""
    right, _ = _lstm(weights, "right", chars, False)
    left, _ = _lstm(weights, "left", chars[:, ::-1], False)
    return np.concatenate([right, left[::-1]], axis=2) @ weights["out"] + weights["out_bias"]


def _sum_log(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def crf(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Log sum over all tag paths per row, probability of each tag, and both running sums."""
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, len(scores)):
        ahead[t] += _sum_log(ahead[t - 1][:, :, None] + moves, 1)
        u = len(scores) - t - 1
        behind[u] = _sum_log(moves + (scores[u + 1] + behind[u + 1])[:, None, :], 2)
    total = _sum_log(ahead[-1], 1)
    return total, np.exp(ahead + behind - total[:, None]), ahead, behind


def loss_gradient(weights: dict, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log likelihood of the tags, and its gradient."""
    right, right_steps = _lstm(weights, "right", chars, True)
    left, left_steps = _lstm(weights, "left", chars[:, ::-1], True)
    states = np.concatenate([right, left[::-1]], axis=2)
    scores, moves = states @ weights["out"] + weights["out_bias"], weights["moves"]
    total, share, ahead, behind = crf(scores, moves)
    n, path = len(chars), tags.T
    told = np.take_along_axis(scores, path[:, :, None], 2).sum() + moves[path[:-1], path[1:]].sum()
    d_scores = share.copy()
    np.put_along_axis(d_scores, path[:, :, None], np.take_along_axis(share, path[:, :, None], 2) - 1, 2)
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    np.subtract.at(pairs, (path[:-1], path[1:]), 1)
    d_scores, pairs = d_scores / n, pairs / n
    d_states = d_scores @ weights["out"].T
    gradient = {"out": np.einsum("tbh,tbk->hk", states, d_scores), "out_bias": d_scores.sum(axis=(0, 1)), "moves": pairs}
    gradient |= _lstm_gradient(weights, "right", chars, right_steps, d_states[:, :, :HIDDEN])
    gradient |= _lstm_gradient(weights, "left", chars[:, ::-1], left_steps, d_states[::-1, :, HIDDEN:])
    return float(total.sum() - told) / n, gradient


def train(chars: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 400, rows: int = 64, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Fit all weights with Adam on random batches of labelled windows."""
    weights, r = new_weights(n_tags), np.random.default_rng(5)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(chars) else 1):
        pick = r.integers(0, len(chars), rows)
        _, gradient = loss_gradient(weights, chars[pick], tags[pick])
        scale = min(1.0, 5.0 / (1e-9 + np.sqrt(sum(float((g * g).sum()) for g in gradient.values()))))
        now = rate * (1 - step / (steps + 1))
        for k, g in gradient.items():
            g = g * scale
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            weights[k] = (weights[k] - now * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return weights


def decode(weights: dict, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best tag path per row, and the probability of each of its tags."""
    scores, moves = emissions(weights, chars), weights["moves"]
    best, back = scores[0], []
    for t in range(1, len(scores)):
        step = best[:, :, None] + moves
        back.append(step.argmax(axis=1))
        best = step.max(axis=1) + scores[t]
    path = [best.argmax(axis=1)]
    for came in reversed(back):
        path.append(np.take_along_axis(came, path[-1][:, None], 1)[:, 0])
    path = np.array(path[::-1])
    share = crf(scores, moves)[1]
    return path.T, np.take_along_axis(share, path[:, :, None], 2)[:, :, 0].T
