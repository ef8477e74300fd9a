"""Tests for the peak memory usage of a neural network pass over one block."""

import tracemalloc

import numpy as np
import pytest

from holdshort.models.network import NetworkArchitecture, NetworkSetting


@pytest.mark.parametrize("activation", ["tanh", "relu"])
def test_log_loss_keeps_at_most_one_copy_of_hidden_activations(activation):
    network = NetworkArchitecture(NetworkSetting((50,), activation), n_inputs=8)
    x = np.random.default_rng(0).normal(size=(4000, 8))
    args = network.initial_weights(), x, (x[:, 0] > 0).astype(float)
    tracemalloc.start()
    block_result = network.log_loss(*args)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * len(x) * 50 * x.itemsize
    batches = zip(np.split(x, 40), np.split(args[2], 40))
    np.testing.assert_allclose(
        block_result, sum(network.log_loss(args[0], *batch) for batch in batches)
    )
