"""Batch scoring of convolutional networks from a layer list.

A layer is one of

* ``{"kind": "conv", "name": n, "stride": s, "padding": p, "activation": a}``
* ``{"kind": "norm", "name": n, "eps": e}`` - per channel, by the stored ``mean`` and
  ``variance``, then the stored ``weight`` and ``bias`` if there are any
* ``{"kind": "maxpool", "size": k, "stride": s, "padding": p}`` / ``{"kind": "avgpool_global"}``
* ``{"kind": "flatten"}`` / ``{"kind": "dense", "name": n, "activation": a}``
* ``{"kind": "lrn", "size": n, "alpha": .., "beta": .., "k": ..}``
* ``{"kind": "concat", "branches": [[...], [...]]}`` - branches run on the same
  input and are joined along channels (Inception-style, Szegedy et al. 2015)
* ``{"kind": "residual", "body": [...], "shortcut": [...], "activation": a}`` -
  ``act(shortcut(x) + body(x))``, where an absent shortcut is ``x`` (He et al. 2016)

``"output": column`` on a layer of the outer list also returns what that layer gives.

Parameters are keyed by ``(name, param)``.  A model is small and doesn't grow with the
data, so it is broadcast, and each task scores its Arrow batches with NumPy.  Every
image is multiplied on its own: other images never change its scores, not even by
rounding.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tessera.functions import kernels as K
from tessera.operators.media import map_image_groups, normalized_features


def _norm(h: np.ndarray, layer: dict, params: dict) -> np.ndarray:
    def stored(param):
        value = params.get((layer["name"], param))
        return value if value is None else value.reshape(-1, *[1] * (h.ndim - 2))

    h = (h - stored("mean")) / np.sqrt(stored("variance") + layer.get("eps", 1e-5))
    if stored("weight") is not None:
        h = h * stored("weight")
    return h if stored("bias") is None else h + stored("bias")


def run_layers(layers: list[dict], params: dict, h: np.ndarray, outputs: dict | None = None) -> np.ndarray:
    """What the last layer gives for a stack ``h [N, C, H, W]``; named outputs are put into ``outputs``."""
    for layer in layers:
        kind = layer["kind"]
        if kind == "conv":
            h = K.conv2d(h, params[(layer["name"], "weight")], params.get((layer["name"], "bias")), layer.get("stride", 1), layer.get("padding", 0))
        elif kind == "norm":
            h = _norm(h, layer, params)
        elif kind == "maxpool":
            size = layer.get("size", 2)
            h = K.pool_max(h, size, layer.get("stride", size), layer.get("padding", 0))
        elif kind == "avgpool_global":
            h = h.mean(axis=(2, 3))
        elif kind == "flatten":
            h = h.reshape(h.shape[0], -1)
        elif kind == "dense":
            h = np.matmul(h.reshape(h.shape[0], 1, -1), params[(layer["name"], "weight")].T)[:, 0] + params[(layer["name"], "bias")]
        elif kind == "lrn":
            h = K.local_response_norm(h, layer["size"], layer["alpha"], layer["beta"], layer["k"])
        elif kind == "concat":
            h = np.concatenate([run_layers(b, params, h) for b in layer["branches"]], axis=1)
        elif kind == "residual":
            h = run_layers(layer.get("shortcut", []), params, h) + run_layers(layer["body"], params, h)
        else:
            raise ValueError(f"unsupported layer kind {kind}")
        h = K.ACTIVATE[layer.get("activation")](h)
        if outputs is not None and "output" in layer:
            outputs[layer["output"]] = h
    return h


def load_params(weights: DataFrame) -> dict:
    """``(name, param) -> array`` from rows ``name, param, shape, data``."""
    return {(r["name"], r["param"]): np.asarray(r["data"], dtype=np.float64).reshape(list(r["shape"]))
            for r in weights.collect()}


def score_network(images: DataFrame, layers: list[dict], params: dict, collection: str) -> DataFrame:
    """Named outputs, class scores and predicted class of every image row, normalised with the collection's constants."""
    model = images.sparkSession.sparkContext.broadcast((layers, params))
    named = [layer["output"] for layer in layers if "output" in layer]

    def fn(x, rows):
        outputs = {}
        scores = run_layers(*model.value, normalized_features(x, collection).reshape(x.shape), outputs)
        return {**{name: list(outputs[name].reshape(len(x), -1)) for name in named},
                "scores": list(scores), "predicted": scores.argmax(axis=1).astype(np.int32)}

    schema = ", ".join(["image_id bigint", *(f"{name} array<double>" for name in named), "scores array<double>", "predicted int"])
    return map_image_groups(images, ["image_id"], schema, fn)


def score_convnet(spark: SparkSession, images: DataFrame, layer_list: str, weights: DataFrame,
                  collection: str = "digits") -> DataFrame:
    """Scores by a layer list as JSON and a weights table ``name, param, shape, data``."""
    return score_network(images, json.loads(layer_list), load_params(weights), collection)
