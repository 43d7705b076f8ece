"""The network kernel: forward pass, gradients, updates and schedules."""

from __future__ import annotations

import math

import numpy as np
import pytest

from churnkit.functions.network import Network, cross_entropy, forward, gradient_sums, he_initialised, sgd_epoch


def _net(activation="leaky_relu", seed=3):
    return he_initialised([5, 4, 3, 1], seed, activation, 0.01)


def _mean_loss(net, x, y):
    return float(cross_entropy(y, forward(net, x)).mean())


@pytest.mark.parametrize("activation", ["relu", "leaky_relu"])
def test_gradient_matches_finite_differences(activation):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 5))
    y = (rng.random(40) > 0.5).astype(float)
    net = _net(activation)
    g = gradient_sums(net, x, y) / len(y)
    flat = net.flat()
    eps = 1e-6
    for i in range(0, flat.size, 7):
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        num = (_mean_loss(net.with_flat(up), x, y) - _mean_loss(net.with_flat(down), x, y)) / (2 * eps)
        assert g[i] == pytest.approx(num, rel=1e-4, abs=1e-7)


def test_all_zero_weights_give_one_half_and_class_zero():
    net = _net().with_flat(np.zeros(_net().n_parameters))
    p = forward(net, np.ones((3, 5)))
    assert np.allclose(p, 0.5)
    assert not (p > 0.5).any()
    assert _mean_loss(net, np.ones((2, 5)), np.array([0.0, 1.0])) == pytest.approx(math.log(2))


def test_equal_rows_get_equal_results_in_any_batch():
    x, net = np.random.default_rng(0).random((1500, 12)), he_initialised([12, 32, 16, 8, 1], 1)
    whole = forward(net, x)
    assert all(np.array_equal(forward(net, x[700 : 700 + n]), whole[700 : 700 + n]) for n in range(1, 700, 6))


def test_clipped_loss_of_a_certain_mistake():
    assert float(cross_entropy(np.array([1.0]), np.array([0.0]))[0]) == pytest.approx(34.538776, abs=1e-6)


def test_derivative_at_zero():
    from churnkit.functions.network import _act_grad

    z = np.array([0.0])
    assert _act_grad(z, "relu", 0.01)[0] == 0.0
    assert _act_grad(z, "leaky_relu", 0.01)[0] == 0.01


def test_one_batch_sgd_equals_a_full_batch_step():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20, 5))
    y = (rng.random(20) > 0.5).astype(float)
    net = _net()
    step = net.with_flat(net.flat() - 0.1 * gradient_sums(net, x, y) / 20)
    sgd = sgd_epoch(net, x, y, np.arange(20), 20, 0.1)
    assert np.allclose(sgd.flat(), step.flat())


def test_short_last_batch_is_kept():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(5, 5))
    y = np.array([0.0, 1.0, 0.0, 1.0, 1.0])
    net = _net()
    manual = net.with_flat(net.flat() - 0.1 * gradient_sums(net, x[:4], y[:4]) / 4)
    manual = manual.with_flat(manual.flat() - 0.1 * gradient_sums(manual, x[4:], y[4:]) / 1)
    assert np.allclose(sgd_epoch(net, x, y, np.arange(5), 4, 0.1).flat(), manual.flat())


def test_parameter_rows_are_row_major():
    net = Network([np.array([[1.0, 2.0], [3.0, 4.0]])], [np.array([5.0, 6.0])])
    assert net.parameter_rows() == [("w1", 0, 1.0), ("w1", 1, 2.0), ("w1", 2, 3.0), ("w1", 3, 4.0), ("b1", 0, 5.0), ("b1", 1, 6.0)]
