"""Tests that the binning, routing and tallying fast paths match reference implementations."""

import numpy as np
import pytest

from holdshort.models.tree_bins import Bins
from holdshort.models.tree_nodes import NODE_DTYPE, SPLIT, route, route_top_levels
from holdshort.models.tree_tallies import DenseTallyAccumulator, Tally


@pytest.mark.parametrize(
    "cuts", [[], [1.0], [0, 5e-324], [-1e308, 1e308], np.arange(-20, 20) / 10]
)
def test_bin_encoding_matches_searchsorted(cuts):
    cuts = np.array(cuts, float)
    adjacent_values = [np.nextafter(cuts, direction) for direction in (-np.inf, np.inf)]
    x = np.concatenate(
        [cuts, *adjacent_values, [-1.7e308, 1.7e308], np.linspace(-3, 3, 5000)]
    )
    assert (
        Bins([cuts], [0]).encode(x[:, None]).ravel() == np.searchsorted(cuts, x)
    ).all()
    assert Bins([cuts], [0]).encode(x[:0, None]).shape == (0, 1)


def test_bin_encoding_rarely_falls_back_to_binary_search(monkeypatch):
    sizes, searchsorted = [], np.searchsorted
    monkeypatch.setattr(
        np, "searchsorted", lambda c, x: sizes.append(len(x)) or searchsorted(c, x)
    )
    Bins([np.linspace(0, 1, 255)], [0]).encode(
        np.random.default_rng(0).random((30_000, 1))
    )
    assert sum(sizes) < 1000


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_columnar_routing_matches_row_wise_routing(precision):
    rng = np.random.default_rng(0)
    nodes = np.zeros(511, NODE_DTYPE)
    n_splits = 255
    nodes["depth"], nodes["left"] = np.log2(np.arange(1, 512)), np.arange(511)
    nodes["threshold"], splits = np.inf, nodes[:n_splits]
    splits["state"], splits["left"] = SPLIT, 2 * np.arange(n_splits) + 1
    splits["feature"] = rng.integers(0, 9, n_splits)
    splits["is_level"] = splits["feature"] == 0
    splits["threshold"] = rng.integers(0, 5, n_splits) / np.where(
        splits["is_level"], 1, 10
    )
    x = (rng.integers(0, 6, (5000, 9)) / [1, *[10] * 8]).astype(precision)
    start = route_top_levels(nodes, x.T)
    assert (nodes["depth"][start] == 5).all() and (
        route(nodes, x, start) == route(nodes, x)
    ).all()


def test_dense_tally_matches_sort_based_tally():
    rng = np.random.default_rng(0)
    accumulator = DenseTallyAccumulator(100_000)
    keys = 97 * rng.integers(0, 1000, 3000)
    weights = rng.integers(1, 4, 3000).astype(float)
    for block in zip(np.split(keys, 10), np.split(weights, 10)):
        accumulator.add(*block)
    assert all(map(np.array_equal, accumulator.total(), Tally.of(keys, weights)))


@pytest.mark.parametrize("spacing", [2**20, 2**55])
def test_sparse_tally_uses_plain_sort_when_keys_have_spare_bits(spacing, monkeypatch):
    keys = spacing * np.random.default_rng(0).integers(0, 200, 1000)
    unique_keys, counts = np.unique(keys, return_counts=True)
    if spacing == 2**20:
        monkeypatch.setattr(np, "unique", None)
    tally = Tally.of(keys, np.ones(len(keys)))
    assert (tally.keys == unique_keys).all() and (tally.weights == counts).all()
