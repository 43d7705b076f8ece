"""Feed-forward network arithmetic on NumPy arrays.

This is the per-batch kernel that Spark tasks run on Arrow batches: a dense
network with ReLU or leaky-ReLU hidden layers and one sigmoid output. The
driver only ever holds the parameters (about a thousand doubles); rows stay in
the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ACTIVATIONS = ("relu", "leaky_relu")
AT_ONCE = 512  # rows whose layers fit into a processor's cache, and whose products are too small for BLAS to start threads


@dataclass
class Network:
    """Weights ``weights[k]`` of shape (fan_in, fan_out) and biases of shape (fan_out,)."""

    weights: list
    biases: list
    activation: str = "leaky_relu"
    slope: float = 0.01
    meta: dict = field(default_factory=dict)

    @property
    def widths(self) -> list[int]:
        return [int(self.weights[0].shape[0])] + [int(w.shape[1]) for w in self.weights]

    @property
    def n_parameters(self) -> int:
        return int(sum(w.size + b.size for w, b in zip(self.weights, self.biases)))

    def copy(self) -> "Network":
        return Network(
            [w.copy() for w in self.weights],
            [b.copy() for b in self.biases],
            self.activation,
            self.slope,
            dict(self.meta),
        )

    # -- flat parameter views -------------------------------------------------
    def tensors(self) -> list[tuple[str, np.ndarray]]:
        """Named tensors in storage order: w1..wL then b1..bL, each row-major."""
        out = [(f"w{k + 1}", w) for k, w in enumerate(self.weights)]
        out += [(f"b{k + 1}", b.reshape(1, -1)) for k, b in enumerate(self.biases)]
        return out

    def flat(self) -> np.ndarray:
        return np.concatenate([t.ravel() for _, t in self.tensors()])

    def with_flat(self, values: np.ndarray) -> "Network":
        out = self.copy()
        pos = 0
        for k, w in enumerate(out.weights):
            out.weights[k] = values[pos : pos + w.size].reshape(w.shape).copy()
            pos += w.size
        for k, b in enumerate(out.biases):
            out.biases[k] = values[pos : pos + b.size].copy()
            pos += b.size
        return out

    def parameter_rows(self) -> list[tuple[str, int, float]]:
        return [(name, i, float(v)) for name, t in self.tensors() for i, v in enumerate(t.ravel())]


def he_initialised(widths: list[int], seed: int, activation: str = "leaky_relu", slope: float = 0.01) -> Network:
    """He start: weights N(0, 1) * sqrt(2 / fan_in), output layer included; zero biases."""
    rng = np.random.default_rng(seed)
    weights = [rng.standard_normal((a, b)) * np.sqrt(2.0 / a) for a, b in zip(widths[:-1], widths[1:])]
    biases = [np.zeros(b) for b in widths[1:]]
    return Network(weights, biases, activation, slope)


def _act(z: np.ndarray, activation: str, slope: float) -> np.ndarray:
    """The activation of ``z``, whose array may be used for the result."""
    if activation == "relu":
        return np.maximum(z, 0.0, out=z)
    return np.maximum(z, slope * z, out=z) if 0 <= slope <= 1 else np.where(z > 0, z, slope * z)


def _act_grad(z: np.ndarray, activation: str, slope: float) -> np.ndarray:
    if activation != "relu" and not 0 <= slope <= 1:
        return np.where(z > 0, 1.0, slope)
    one = np.greater(z, 0, out=np.empty_like(z), casting="unsafe")
    return one if activation == "relu" else np.maximum(one, slope, out=one)


def sigmoid(z: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def forward(net: Network, x: np.ndarray, slope: float | None = None) -> np.ndarray:
    """Probability of class 1 for each row of ``x`` (n, d), in double precision; the layers have that of ``x`` and the network."""
    s = net.slope if slope is None else slope
    if len(x) > AT_ONCE:
        return np.concatenate([forward(net, x[i : i + AT_ONCE], s) for i in range(0, len(x), AT_ONCE)])
    # BLAS rounds the rows of an incomplete block of 8 differently; equal rows shall get equal results in any batch.
    a = np.concatenate([x, np.zeros((-len(x) % 8, x.shape[1]), x.dtype)])
    last = len(net.weights) - 1
    for k, (w, b) in enumerate(zip(net.weights, net.biases)):
        z = a @ w
        z += b
        a = sigmoid(z.astype("float64", copy=False)) if k == last else _act(z, net.activation, s)
    return a[: len(x), 0]


def _backprop(net: Network, x: np.ndarray, y: np.ndarray, slope: float):
    acts = [x]
    zs = []
    a = x
    last = len(net.weights) - 1
    for k, (w, b) in enumerate(zip(net.weights, net.biases)):
        z = a @ w + b
        zs.append(z)
        a = sigmoid(z) if k == last else _act(z.copy(), net.activation, slope)
        acts.append(a)
    delta = acts[-1] - y.reshape(-1, 1)
    dws = [None] * len(net.weights)
    dbs = [None] * len(net.weights)
    for k in range(last, -1, -1):
        dws[k] = acts[k].T @ delta
        dbs[k] = delta.sum(axis=0)
        if k > 0:
            delta = (delta @ net.weights[k].T) * _act_grad(zs[k - 1], net.activation, slope)
    return dws, dbs


def gradient_sums(net: Network, x: np.ndarray, y: np.ndarray, slope: float | None = None) -> np.ndarray:
    """Sum over rows of the cross-entropy gradient (not yet divided by m).

    Output error is p - y; hidden errors are (delta W^T) * act'(z). Returned as
    one flat vector in ``Network.flat`` order, so partial sums from many tasks
    add up to the full-table gradient.
    """
    s = net.slope if slope is None else slope
    total = np.zeros(net.n_parameters)
    for i in range(0, len(x), AT_ONCE):
        dws, dbs = _backprop(net, x[i : i + AT_ONCE], y[i : i + AT_ONCE], s)
        total += np.concatenate([d.ravel() for d in dws] + [d.ravel() for d in dbs])
    return total


def sgd_epoch(net: Network, x: np.ndarray, y: np.ndarray, order: np.ndarray, batch_size: int, rate: float, slope: float | None = None, lanes: int = 1) -> Network:
    """One pass of mini-batch descent over rows in ``order``; the short last batch is kept.

    Each batch's update uses the batch's mean gradient at the current weights. With
    several ``lanes`` the rows are dealt out to as many networks that start alike and
    descend side by side, in the same array operations; the result is their mean,
    weighted by rows. The arithmetic has the precision of ``x``.

    A layer's bias is the last row of its matrix, for an input that is always 1, and
    all matrices of a lane lie in one array, so an update is one subtraction.
    """
    s = net.slope if slope is None else slope
    sizes = [(len(w) + 1, w.shape[1]) for w in net.weights]
    ends = np.cumsum([0] + [a * b for a, b in sizes])
    values, steps = (np.empty((lanes, ends[-1]), x.dtype) for _ in range(2))
    layers, changes = ([v[:, i:j].reshape(lanes, *z) for i, j, z in zip(ends, ends[1:], sizes)] for v in (values, steps))
    for layer, w, b in zip(layers, net.weights, net.biases):
        layer[:, :-1], layer[:, -1] = w, b
    back = [layer[:, :-1].transpose(0, 2, 1) for layer in layers]
    last = len(layers) - 1
    longest = -(-len(order) // lanes)
    counts = np.array([len(order[lane::lanes]) for lane in range(lanes)])
    places = np.resize(order, longest * lanes).reshape(longest, lanes).T  # what fills up the shorter lanes has no weight below
    rows, labels = np.column_stack([x, np.ones(len(x), x.dtype)])[places], y.astype(x.dtype)[places][:, :, None]
    acts = [np.ones((lanes, min(batch_size, longest), a), x.dtype) for a, _ in sizes]
    gains = [None] * last
    share = x.dtype.type(rate / batch_size)
    with np.errstate(over="ignore"):
        for start in range(0, longest, batch_size):
            acts[0], truth = rows[:, start : start + batch_size], labels[:, start : start + batch_size]
            m = truth.shape[1]
            if start + m == longest:
                acts, left = [a[:, :m] for a in acts], counts[:, None] - start
                share = np.where(np.arange(m) < left, rate / np.maximum(left, 1), 0).astype(x.dtype)[:, :, None]
            for k in range(last):
                z = np.matmul(acts[k], layers[k])
                gains[k] = _act_grad(z, net.activation, s)
                np.multiply(z, gains[k], out=acts[k + 1][:, :, :-1])
            delta = (1.0 / (1.0 + np.exp(-np.matmul(acts[last], layers[last]))) - truth) * share
            for k in range(last, -1, -1):
                np.matmul(acts[k].transpose(0, 2, 1), delta, out=changes[k])
                if k > 0:
                    delta = np.matmul(delta, back[k])
                    delta *= gains[k - 1]
            values -= steps
    mean = counts @ values.astype("float64") / len(order)
    out = net.copy()
    for k, (i, j, z) in enumerate(zip(ends, ends[1:], sizes)):
        layer = mean[i:j].reshape(z)
        out.weights[k], out.biases[k] = layer[:-1].copy(), layer[-1].copy()
    return out


def cross_entropy(y: np.ndarray, p: np.ndarray, eps: float = 1e-15) -> np.ndarray:
    q = np.clip(p, eps, 1 - eps)
    return -(y * np.log(q) + (1 - y) * np.log(1 - q))
