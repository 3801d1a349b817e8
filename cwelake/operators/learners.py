"""Small classifiers on one matrix, fitted inside Spark tasks.

Each learner takes features, class numbers and row weights and returns named
arrays; ``probabilities`` scores a matrix with them.  Rows are a bounded
sample, so one task can hold them; candidates, folds, classes and shares of a
forest are fitted side by side in tasks of one job (``models.fit_models``).
"""

from __future__ import annotations

import numpy as np

BINS = 32


def bin_edges(x: np.ndarray) -> np.ndarray:
    """Up to BINS - 1 cut points per feature, at quantiles of its distinct values."""
    edges = np.full((x.shape[1], BINS - 1), np.inf)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        middles = (values[1:] + values[:-1]) / 2
        if len(middles) > BINS - 1:
            middles = np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1]))
            middles = middles[middles < values[-1]]
        edges[f, :len(middles)] = middles
    return edges


def grow_tree(codes, targets, weights, rng, depth, min_leaf=1, min_split=2, features=None):
    """One tree that separates ``targets`` (rows x outputs), level by level over histograms.

    ``features`` drawn at random are tried at each node (all by default); rows of weight 0 don't
    count.  Returns (feature, bin, left child, value, gain) per node, feature -1
    in leaves and the right child next to the left, and the leaf of every row.
    """
    n, width = codes.shape
    q = min(features or width, width)
    at, rows = np.zeros(n, np.int64), np.arange(n)
    counted = (weights > 0).astype(float)
    feature, cut, left, value, gain = [], [], [], [], []
    leaf, first, m = np.zeros(n, np.int64), 0, 1
    for level in range(depth + 1):
        w, c = (np.bincount(at, v[rows], m) for v in (weights, counted))
        s = np.stack([np.bincount(at, weights[rows] * t, m) for t in targets[rows].T], 1)
        value.append(s / np.maximum(w, 1e-12)[:, None])
        tried = rng.integers(0, width, (m, q)) if q < width else np.broadcast_to(np.arange(width), (m, q))
        best_gain, best = np.zeros(m), np.zeros(m, np.int64)
        if level < depth:
            cell = ((at[:, None] * q + np.arange(q)) * BINS + codes[rows[:, None], tried[at]]).ravel()

            def left_of(v):
                return np.bincount(cell, np.repeat(v, q), m * q * BINS).reshape(m, q, BINS).cumsum(2)

            wl, cl = left_of(weights[rows]), left_of(counted[rows])
            wr = w[:, None, None] - wl
            score = np.zeros_like(wl)
            for k in range(targets.shape[1]):
                sl = left_of(weights[rows] * targets[rows, k])
                score += sl ** 2 / np.maximum(wl, 1e-12) + (s[:, k, None, None] - sl) ** 2 / np.maximum(wr, 1e-12)
            score[(cl < min_leaf) | (c[:, None, None] - cl < min_leaf)] = -np.inf
            score = score.reshape(m, -1)
            best = score.argmax(1)
            best_gain = score[np.arange(m), best] - (s ** 2).sum(1) / np.maximum(w, 1e-12)
        split = (best_gain > 1e-9) & (c >= min_split)
        chosen, bins = tried[np.arange(m), best // BINS], best % BINS
        children = first + m + 2 * (np.cumsum(split) - 1)
        feature.append(np.where(split, chosen, -1))
        cut.append(bins)
        left.append(np.where(split, children, -1))
        gain.append(np.where(split, best_gain, 0))
        leaf[rows[~split[at]]] = first + at[~split[at]]
        rows, at = rows[split[at]], at[split[at]]
        if not len(rows):
            break
        at = children[at] - first - m + (codes[rows, chosen[at]] > bins[at])
        first, m = first + m, 2 * int(split.sum())
    return [np.concatenate(a) for a in (feature, cut, left, value, gain)], leaf


def _joined(trees: list, edges: np.ndarray) -> dict[str, np.ndarray]:
    """Trees as one table of nodes with real thresholds."""
    roots = np.cumsum([0, *[len(t[0]) for t in trees[:-1]]])
    feature, cut, left, value, gain = (np.concatenate(a) for a in zip(*trees))
    shift = np.repeat(roots, [len(t[0]) for t in trees])
    used = feature >= 0
    threshold = np.where(used, edges[feature, np.minimum(cut, BINS - 2)], 0)
    importance = np.bincount(feature[used], gain[used], len(edges))
    return {"roots": roots.astype(np.int32), "feature": feature.astype(np.int32), "threshold": threshold,
            "left": np.where(used, left + shift, -1).astype(np.int32), "value": value, "importance": importance}


def _codes(x, edges):
    return np.stack([np.searchsorted(e, v, "left").astype(np.uint8) for e, v in zip(edges, x.T)], 1)


def fit_forest(x, y, weights, classes, seed, trees=500, **tree):
    """Bootstrapped trees with a random choice of features at each node; values are class shares."""
    edges, rng, targets = bin_edges(x), np.random.default_rng(seed), np.eye(classes)[y]
    codes, grown = _codes(x, edges), []
    tree = {"features": max(1, int(x.shape[1] ** .5))} | tree
    for _ in range(trees):
        drawn = np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)) if trees > 1 else 1
        grown.append(grow_tree(codes, targets, weights * drawn, rng, **tree)[0])
    return _joined(grown, edges)


def fit_boosting(x, y, weights, classes, seed, rounds=300, rate=.05, sample=.8, only=None, **tree):
    """Boosted trees on the logistic loss, one series per class (``only`` fits the series of one class)."""
    edges, model = bin_edges(x), {}
    codes = _codes(x, edges)
    for k in ([1] if classes == 2 else range(classes)) if only is None else [only]:
        rng, is_k, grown = np.random.default_rng(seed + k), (y == k).astype(float), []
        share = np.clip((weights * is_k).sum() / weights.sum(), 1e-6, 1 - 1e-6)
        start = np.log(share / (1 - share))
        margin = np.full(len(y), start)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            rest, drawn = is_k - p, weights * (rng.random(len(y)) < sample)
            nodes, leaf = grow_tree(codes, rest[:, None], drawn, rng, **tree)
            size = len(nodes[0])
            step = np.bincount(leaf, drawn * rest, size) / np.maximum(np.bincount(leaf, drawn * p * (1 - p), size), 1e-3)
            nodes[3] = rate * np.clip(step, -10, 10)[:, None]
            margin += nodes[3][leaf, 0]
            grown.append(nodes)
        model |= {f"{k}.{name}": part for name, part in _joined(grown, edges).items()} | {f"{k}.start": np.array(start)}
    return model


def fourier(x, w, b):
    return np.sqrt(2 / w.shape[1]) * np.cos(x @ w + b)


def fit_kernel(x, y, weights, classes, seed, components=300, ridge=1.0):
    """Logistic regression on random Fourier features, which stand for an RBF kernel (Rahimi and Recht, 2007)."""
    rng, gamma = np.random.default_rng(seed), 1 / (x.shape[1] * max(x.var(), 1e-9))
    w, b = rng.normal(0, np.sqrt(2 * gamma), (x.shape[1], components)), rng.uniform(0, 2 * np.pi, components)
    z, planes = np.column_stack([fourier(x, w, b), np.ones(len(x))]), []
    for k in [1] if classes == 2 else range(classes):
        theta = np.zeros(components + 1)
        for _ in range(12):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(z @ theta, -30, 30)))
            slope = z.T @ (weights * (p - (y == k))) + ridge * theta
            theta -= np.linalg.solve((z * (weights * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(theta)), slope)
        planes.append(theta)
    return {"w": w, "b": b, "planes": np.array(planes)}


def fit_perceptron(x, y, weights, classes, seed, layers=(512, 256, 128, 64), epochs=100, batch=128, rate=1e-3):
    """Rectified layers and softmax, trained by Adam."""
    rng, sizes = np.random.default_rng(seed), [x.shape[1], *layers, classes]
    theta = [a for i, o in zip(sizes, sizes[1:]) for a in (rng.normal(0, (2 / i) ** .5, (i, o)), np.zeros(o))]
    mean, square, target, step = [0.0] * len(theta), [0.0] * len(theta), np.eye(classes)[y], 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for rows in np.split(order, range(batch, len(y), batch)):
            outs = [x[rows]]
            for i in range(0, len(theta), 2):
                outs.append(outs[-1] @ theta[i] + theta[i + 1])
                if i < len(theta) - 2:
                    np.maximum(outs[-1], 0, out=outs[-1])
            back = (_softmax(outs[-1]) - target[rows]) * weights[rows, None] / len(rows)
            step += 1
            for i in range(len(theta) - 2, -1, -2):
                slopes = outs[i // 2].T @ back + 1e-4 * theta[i] / len(y), back.sum(0)
                back = (back @ theta[i].T) * (outs[i // 2] > 0)
                for j, slope in zip((i, i + 1), slopes):
                    mean[j] = .9 * mean[j] + .1 * slope
                    square[j] = .999 * square[j] + .001 * slope ** 2
                    theta[j] -= rate * (mean[j] / (1 - .9 ** step)) / (np.sqrt(square[j] / (1 - .999 ** step)) + 1e-8)
    return {f"{i:02d}": a for i, a in enumerate(theta)}


def _softmax(z):
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def tree_values(model: dict, x: np.ndarray, prefix: str = "") -> np.ndarray:
    """Values of every row's leaves, summed over all trees."""
    feature, left, threshold = (model[prefix + part] for part in ("feature", "left", "threshold"))
    total = np.zeros((len(x), model[prefix + "value"].shape[1]))
    for a in range(0, len(x), 512):  # a block of rows walks down all trees at once
        rows = np.arange(a, min(a + 512, len(x)))[:, None]
        at = np.broadcast_to(model[prefix + "roots"], (len(rows), len(model[prefix + "roots"]))).copy()
        inner = left[at] >= 0
        while inner.any():
            down = left[at] + (x[rows, feature[at]] > threshold[at])
            at = np.where(inner, down, at)
            inner = left[at] >= 0
        total[a:a + 512] = model[prefix + "value"][at].sum(1)
    return total


def _normalised(p: np.ndarray) -> np.ndarray:
    """Two columns from the second class's probability alone, else shares of one-against-rest probabilities."""
    return np.column_stack([1 - p, p]) if p.shape[1] == 1 else p / np.maximum(p.sum(1, keepdims=True), 1e-12)


def merged(kind: str, parts: list[dict]) -> dict[str, np.ndarray]:
    """One model from shares of a forest or from series of boosted trees fitted apart."""
    if kind != "forest":
        return {name: array for part in parts for name, array in part.items()}
    starts = np.cumsum([0, *[len(p["left"]) for p in parts[:-1]]]).astype(np.int32)
    moved = [p | {"roots": p["roots"] + a, "left": np.where(p["left"] >= 0, p["left"] + a, -1)}
             for p, a in zip(parts, starts)]
    return {name: np.concatenate([p[name] for p in moved]) for name in parts[0] if name != "importance"} | {
        "importance": sum(p["importance"] for p in parts)}


def weighted_f1(y: np.ndarray, predicted: np.ndarray) -> float:
    """Mean F1 of the classes, weighted by how many rows each has."""
    total = 0.0
    for k in np.unique(y):
        hit = ((y == k) & (predicted == k)).sum()
        total += 2 * hit / ((y == k).sum() + (predicted == k).sum()) * (y == k).mean()
    return float(total)


def probabilities(kind: str, model: dict, x: np.ndarray) -> np.ndarray:
    """Class probabilities of each row by a model of ``kind``."""
    if kind == "forest":
        return tree_values(model, x) / len(model["roots"])
    if kind == "boosting":
        series = sorted({int(name.split(".")[0]) for name in model})
        margins = [model[f"{k}.start"] + tree_values(model, x, f"{k}.")[:, 0] for k in series]
        return _normalised(1 / (1 + np.exp(-np.column_stack(margins))))
    if kind == "kernel":
        z = np.column_stack([fourier(x, model["w"], model["b"]), np.ones(len(x))])
        return _normalised(1 / (1 + np.exp(-np.clip(z @ model["planes"].T, -30, 30))))
    theta = [model[name] for name in sorted(model)]
    for i in range(0, len(theta), 2):
        x = x @ theta[i] + theta[i + 1]
        if i < len(theta) - 2:
            x = np.maximum(x, 0)
    return _softmax(x)


FITS = {"forest": fit_forest, "boosting": fit_boosting, "kernel": fit_kernel, "perceptron": fit_perceptron}
