"""NumPy kernels run inside Spark tasks on Arrow batches.

Each works on a stack of same-shaped samples at once (vectorised over the
batch), never on the whole table: Spark partitions the rows and calls these
per batch from ``mapInPandas``.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def decode_pixels(data: bytes, height: int, width: int, n_channels: int,
                  dtype=np.float64) -> np.ndarray:
    """Raw H x W x C unsigned bytes to a C x H x W array of byte / 255, alpha dropped."""
    arr = np.frombuffer(data, dtype=np.uint8).reshape(height, width, n_channels)
    c = 3 if n_channels == 4 else n_channels
    return arr[:, :, :c].transpose(2, 0, 1).astype(dtype) / dtype(255.0)


def conv2d(x: np.ndarray, w: np.ndarray, b: np.ndarray | None, stride: int = 1, padding: int = 0) -> np.ndarray:
    """Cross-correlation with zero padding: x [N, C, H, W], w [O, C, kh, kw] gives
    [N, O, (H + 2 padding - kh) // stride + 1, ...].

    Samples are multiplied one by one, so none changes another's rounding."""
    o, c, kh, kw = w.shape
    if padding:
        x = np.pad(x, ((0, 0), (0, 0), (padding, padding), (padding, padding)))
    win = sliding_window_view(x, (kh, kw), axis=(2, 3))[:, :, ::stride, ::stride]
    n, _, ho, wo = win.shape[:4]
    patches = win.transpose(0, 1, 4, 5, 2, 3).reshape(n, c * kh * kw, ho * wo)
    out = np.matmul(w.reshape(o, -1), patches).reshape(n, o, ho, wo)
    if b is not None:
        out = out + b[None, :, None, None]
    return out


def pool_max(x: np.ndarray, size: int, stride: int, padding: int = 0) -> np.ndarray:
    """Max pooling of [N, C, H, W] by overlapping windows; padding never wins."""
    x = np.pad(x, ((0, 0), (0, 0), (padding, padding), (padding, padding)), constant_values=-np.inf)
    return sliding_window_view(x, (size, size), axis=(2, 3))[:, :, ::stride, ::stride].max(axis=(4, 5))


def maxpool2d(x: np.ndarray, kh: int, kw: int) -> np.ndarray:
    """Non-overlapping max pooling; partial windows at the edges are dropped."""
    n, c, h, w = x.shape
    ho, wo = h // kh, w // kw
    x = x[:, :, :ho * kh, :wo * kw].reshape(n, c, ho, kh, wo, kw)
    return x.max(axis=(3, 5))


def local_response_norm(a: np.ndarray, size: int, alpha: float, beta: float, k: float) -> np.ndarray:
    """Across-channel LRN: a / (k + alpha / size * sum of squares over the
    neighbouring channels that exist)^beta, for a [N, C, H, W]."""
    sq = a * a
    c = a.shape[1]
    half_lo = (size - 1) // 2
    half_hi = size - 1 - half_lo
    padded = np.pad(sq, ((0, 0), (half_lo, half_hi), (0, 0), (0, 0)))
    csum = np.cumsum(np.concatenate([np.zeros_like(padded[:, :1]), padded], axis=1), axis=1)
    window = csum[:, size:size + c] - csum[:, 0:c]
    return a / np.power(k + alpha / size * window, beta)


def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Bilinear resize of C x H x W by half-pixel-centre sampling, clamped at the
    edges; done as two separable interpolation matrices."""
    def weights(n_in, n_out):
        pos = (np.arange(n_out) + 0.5) * n_in / n_out - 0.5
        pos = np.clip(pos, 0, n_in - 1)
        lo = np.floor(pos).astype(int)
        hi = np.minimum(lo + 1, n_in - 1)
        frac = pos - lo
        m = np.zeros((n_out, n_in))
        m[np.arange(n_out), lo] += 1 - frac
        m[np.arange(n_out), hi] += frac
        return m
    wy = weights(img.shape[1], out_h)
    wx = weights(img.shape[2], out_w)
    return np.einsum("yh,chw,xw->cyx", wy, img.astype(np.float64), wx, optimize=True)


def spectrogram_frames(x: np.ndarray, rate: int, frame: int = 256, hop: int = 224,
                       taper: int = 32) -> np.ndarray:
    """One-sided power spectral density per frame (Welch-style segments, Tukey
    window with flat centre and cosine ends of ``taper`` samples, mean removed)."""
    n = len(x)
    if n < frame:
        return np.zeros((0, frame // 2 + 1))
    idx = np.arange(frame)
    w = np.ones(frame)
    lo = idx < taper
    hi = idx > frame - taper
    w[lo] = 0.5 * (1 - np.cos(np.pi * idx[lo] / taper))
    w[hi] = 0.5 * (1 - np.cos(np.pi * (frame - idx[hi]) / taper))
    count = (n - frame) // hop + 1
    segs = sliding_window_view(x.astype(np.float64), frame)[::hop][:count]
    segs = segs - segs.mean(axis=1, keepdims=True)
    spec = np.fft.rfft(segs * w, axis=1)
    psd = (np.abs(spec) ** 2) / (rate * np.sum(w * w))
    psd[:, 1:frame // 2] *= 2
    return psd


def log_sum_exp(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    return (m + np.log(np.exp(z - m).sum(axis=1, keepdims=True)))[:, 0]


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


ACTIVATE = {
    None: lambda v: v,
    "relu": lambda v: np.maximum(v, 0.0),
    "tanh": np.tanh,
    "sigmoid": lambda v: 1.0 / (1.0 + np.exp(-v)),
}


def forward(layers: list[dict], x: np.ndarray) -> np.ndarray:
    """Run a layer list (dense, conv, maxpool, flatten, batchnorm by its stored
    statistics, layernorm, with an activation each) over a batch ``x`` in double precision and return the final outputs."""
    h = x.astype(np.float64)
    for layer in layers:
        kind = layer["kind"]
        if kind == "dense":
            if h.ndim > 2:
                h = h.reshape(h.shape[0], -1)
            h = h @ layer["weight"].T + layer["bias"]
        elif kind == "conv":
            h = conv2d(h, layer["weight"], layer.get("bias"))
        elif kind == "maxpool":
            kh, kw = layer["config"]
            h = maxpool2d(h, int(kh), int(kw))
        elif kind == "flatten":
            h = h.reshape(h.shape[0], -1)
        elif kind == "batchnorm":
            mean, variance = (layer[name].reshape(-1, *[1] * (h.ndim - 2)) for name in ("running_mean", "running_var"))
            h = (h - mean) / np.sqrt(variance + 1e-5)
        elif kind == "layernorm":
            axes = tuple(range(1, h.ndim))
            h = (h - h.mean(axis=axes, keepdims=True)) / np.sqrt(h.var(axis=axes, keepdims=True) + 1e-5)
        else:
            raise ValueError(f"unsupported layer kind {kind}")
        h = ACTIVATE[layer.get("activation")](h)
    return h
