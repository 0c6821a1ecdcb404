"""A character tagger: a bidirectional LSTM with a linear-chain CRF on top, in numpy.

Takes windows of equal length as arrays (time, window) of small integers.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(n_symbols: int, n_tags: int, hidden: int, seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    size = {"embed": (n_symbols, hidden), "out": (2 * hidden, n_tags), "out_bias": (n_tags,),
            "moves": (n_tags, n_tags)}
    for side in ("ahead", "back"):
        size |= {side: (2 * hidden, 4 * hidden), f"{side}_bias": (4 * hidden,)}
    weights = {name: rng.normal(0, 0.3, s) if len(s) > 1 else np.zeros(s) for name, s in size.items()}
    for side in ("ahead", "back"):
        weights[f"{side}_bias"][hidden:2 * hidden] = 1  # remember by default
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(x: np.ndarray, w: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, list]:
    hidden = len(bias) // 4
    h = c = np.zeros((x.shape[1], hidden))
    out, steps = np.empty((len(x), x.shape[1], hidden)), []
    for t in range(len(x)):
        joined = np.concatenate([x[t], h], 1)
        gates = joined @ w + bias
        i, f, o = np.split(_sigmoid(gates[:, :3 * hidden]), 3, 1)
        g = np.tanh(gates[:, 3 * hidden:])
        before, c = c, f * c + i * g
        h = o * np.tanh(c)
        out[t] = h
        steps.append((joined, i, f, o, g, before, c))
    return out, steps


def _lstm_gradients(grad: np.ndarray, steps: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of the input, the weights and the bias."""
    hidden = w.shape[1] // 4
    dw, dbias, dx = np.zeros_like(w), np.zeros(4 * hidden), np.empty_like(grad)
    dh = dc = 0
    for t in reversed(range(len(steps))):
        joined, i, f, o, g, before, c = steps[t]
        dh = dh + grad[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed ** 2)
        dgates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                 dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], 1)
        dw += joined.T @ dgates
        dbias += dgates.sum(0)
        djoined = dgates @ w.T
        dx[t], dh = djoined[:, :hidden], djoined[:, hidden:]
        dc = dc * f
    return dx, dw, dbias


def _scores(weights: Weights, symbols: np.ndarray) -> tuple[np.ndarray, tuple]:
    x = weights["embed"][symbols]
    ahead, ahead_steps = _lstm(x, weights["ahead"], weights["ahead_bias"])
    back, back_steps = _lstm(x[::-1], weights["back"], weights["back_bias"])
    both = np.concatenate([ahead, back[::-1]], 2)
    return both @ weights["out"] + weights["out_bias"], (both, ahead_steps, back_steps)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def gradients(weights: Weights, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
    """Mean negative log-likelihood per window of the true tags, and its gradients."""
    scores, (both, ahead_steps, back_steps) = _scores(weights, symbols)
    moves, (n_steps, n, k) = weights["moves"], scores.shape
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[0] = scores[0]
    for t in range(1, n_steps):
        forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + moves, 1)
    for t in reversed(range(n_steps - 1)):
        backward[t] = _log_sum(moves + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
    total = _log_sum(forward[-1], 1)
    dscores = np.exp(forward + backward - total[:, None])
    pairs = np.exp(forward[:-1, :, :, None] + moves + (scores + backward)[1:, :, None, :]
                   - total[:, None, None])
    true = np.eye(k)[tags]
    loss = total.sum() - (scores * true).sum() - moves[tags[:-1], tags[1:]].sum()
    out = {"moves": pairs.sum((0, 1)) - np.einsum("tni,tnj->ij", true[:-1], true[1:])}
    dscores = dscores - true
    out["out"] = both.reshape(-1, both.shape[2]).T @ dscores.reshape(-1, k)
    out["out_bias"] = dscores.sum((0, 1))
    dboth = dscores @ weights["out"].T
    hidden = both.shape[2] // 2
    dahead, out["ahead"], out["ahead_bias"] = _lstm_gradients(dboth[:, :, :hidden], ahead_steps,
                                                              weights["ahead"])
    dback, out["back"], out["back_bias"] = _lstm_gradients(dboth[::-1, :, hidden:], back_steps,
                                                           weights["back"])
    out["embed"] = np.zeros_like(weights["embed"])
    np.add.at(out["embed"], symbols, dahead + dback[::-1])
    return loss / n, {name: g / n for name, g in out.items()}


def train(symbols: np.ndarray, tags: np.ndarray, n_symbols: int, n_tags: int, hidden: int = 16,
          steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Weights:
    """Weights fitted with Adam to windows (time, window) and their tags."""
    rng, weights = np.random.default_rng(seed), new_weights(n_symbols, n_tags, hidden, seed)
    mean, square = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1 if symbols.shape[1] else 1):
        chosen = rng.integers(0, symbols.shape[1], batch)
        _, grads = gradients(weights, symbols[:, chosen], tags[:, chosen])
        norm = max(1.0, np.sqrt(sum((g ** 2).sum() for g in grads.values())) / 5)
        slower = rate * min(1.0, 2 * (1 - (step - 1) / steps))
        for name, g in grads.items():
            mean[name] += 0.1 * (g / norm - mean[name])
            square[name] += 0.01 * ((g / norm) ** 2 - square[name])
            weights[name] -= slower * (mean[name] / (1 - 0.9 ** step)) / (
                np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    return weights


def decode(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """The most probable tag sequence of each window."""
    scores, _ = _scores(weights, symbols)
    best, came = scores[0], np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        options = best[:, :, None] + weights["moves"]
        came[t] = options.argmax(1)
        best = options.max(1) + scores[t]
    tags = np.empty(symbols.shape, np.int8)
    tags[-1] = best.argmax(1)
    for t in reversed(range(1, len(scores))):
        tags[t - 1] = came[t, np.arange(symbols.shape[1]), tags[t]]
    return tags
