"""Layer lists by hand, and versions of networks with their norm statistics."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.convnets import run_layers
from tessera.sources.networks import load_network, network_versions, save_network

LAYERS = [{"kind": "conv", "name": "c", "stride": 2, "padding": 1}, {"kind": "norm", "name": "n", "activation": "relu"},
          {"kind": "maxpool", "size": 2, "stride": 1, "padding": 1}, {"kind": "avgpool_global", "output": "means"}, {"kind": "dense", "name": "d"}]


def parameters(seed):
    draw = np.random.default_rng(seed)
    return {("c", "weight"): draw.normal(size=(4, 3, 3, 3)), ("n", "mean"): draw.normal(size=4), ("n", "variance"): draw.random(4) + 0.1,
            ("n", "weight"): draw.normal(size=4), ("n", "bias"): draw.normal(size=4), ("d", "weight"): draw.normal(size=(2, 4)), ("d", "bias"): draw.normal(size=2)}


def test_other_samples_never_change_the_scores():
    x = np.random.default_rng(1).normal(size=(33, 3, 9, 9))
    together = run_layers(LAYERS, parameters(2), x, outputs := {})
    assert outputs["means"].shape == (33, 4)
    for k in range(len(x)):
        np.testing.assert_array_equal(run_layers(LAYERS, parameters(2), x[k:k + 1])[0], together[k])


def test_saved_versions_stay_and_the_last_is_current(spark, tmp_path):
    path = str(tmp_path / "store")
    first = save_network(spark, path, "net", "monday", LAYERS, parameters(1))
    save_network(spark, path, "other", "monday", LAYERS, parameters(2))
    save_network(spark, path, "net", "tuesday", LAYERS, parameters(3))
    assert network_versions(spark, path).count() == 3
    for found, seed in ((load_network(spark, path, "net"), 3), (load_network(spark, path, "net", first), 1)):
        assert found[0] == LAYERS and found[1].keys() == parameters(seed).keys()
        assert all((found[1][key] == value).all() for key, value in parameters(seed).items())
    with pytest.raises(ValueError):
        load_network(spark, path, "none")
