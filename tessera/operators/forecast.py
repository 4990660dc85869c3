"""Per-series next-day price forecaster.

The network is a one-step recurrent cell of four units with sigmoid activations and a
dense output. With one time step and a zero initial state, the forget gate and recurrent
weights have no effect, leaving 29 parameters ``p``::

    c_j = s(wi_j x + bi_j) * s(wc_j x + bc_j)
    h_j = s(wo_j x + bo_j) * s(c_j)
    y   = sum_j wd_j h_j + bd

stored in the order wi, bi, wc, bc, wo, bo, wd (four each), bd.

Training runs groups of series with NumPy, each step for the whole group at once, since a
series is a few thousand daily points at most; Spark spreads the groups over executors.
Scoring is a join to the model table followed by native column arithmetic, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.timeseries import inverse_scale, min_max_scale
from tessera.session import ship_by_value

ship_by_value(__name__)

UNITS = 4
N_PARAMS = 7 * UNITS + 1
GROUP_SERIES = 200
MODEL_SCHEMA = "series string, lo double, hi double, n_pairs bigint, params array<double>"


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def init_params(rng: np.random.Generator) -> np.ndarray:
    """Glorot-uniform kernels and zero biases, as the original Keras layers start."""
    gate_limit = np.sqrt(6.0 / (1 + 4 * UNITS))
    kernel = rng.uniform(-gate_limit, gate_limit, size=4 * UNITS)  # gates i, f, c, o
    dense_limit = np.sqrt(6.0 / (UNITS + 1))
    wd = rng.uniform(-dense_limit, dense_limit, size=UNITS)
    p = np.zeros(N_PARAMS)
    p[0:4] = kernel[0:4]
    p[8:12] = kernel[8:12]
    p[16:20] = kernel[12:16]
    p[24:28] = wd
    return p


def forward(p: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Network output for a vector of scaled inputs."""
    x = x[:, None]
    i = _sigmoid(p[0:4] * x + p[4:8])
    g = _sigmoid(p[8:12] * x + p[12:16])
    o = _sigmoid(p[16:20] * x + p[20:24])
    h = o * _sigmoid(i * g)
    return h @ p[24:28] + p[28]


def loss_and_grad(p: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean squared error over a batch and its gradient with respect to ``p``."""
    xb = x[:, None]
    i = _sigmoid(p[0:4] * xb + p[4:8])
    g = _sigmoid(p[8:12] * xb + p[12:16])
    o = _sigmoid(p[16:20] * xb + p[20:24])
    c = i * g
    sc = _sigmoid(c)
    h = o * sc
    out = h @ p[24:28] + p[28]
    err = out - y
    dy = 2.0 * err / len(y)
    grad = np.empty(N_PARAMS)
    grad[24:28] = h.T @ dy
    grad[28] = dy.sum()
    dh = dy[:, None] * p[24:28]
    dzo = dh * sc * o * (1 - o)
    dc = dh * o * sc * (1 - sc)
    dzi = dc * g * i * (1 - i)
    dzg = dc * i * g * (1 - g)
    for k, dz in ((0, dzi), (8, dzg), (16, dzo)):
        grad[k:k + 4] = (dz * xb).sum(axis=0)
        grad[k + 4:k + 8] = dz.sum(axis=0)
    return float(np.mean(err ** 2)), grad


def _pack(p: np.ndarray) -> np.ndarray:
    """Stored order (wi, bi, wc, bc, wo, bo, wd, bd) to the training layout
    (gate weights wi|wc|wo, gate biases bi|bc|bo, wd, bd)."""
    return np.concatenate([p[0:4], p[8:12], p[16:20], p[4:8], p[12:16], p[20:24], p[24:29]])


def _unpack(q: np.ndarray) -> np.ndarray:
    return np.concatenate([q[0:4], q[12:16], q[4:8], q[16:20], q[8:12], q[20:24], q[24:29]])


def _packed_grad(q: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the batch mean squared error in the training layout."""
    xb = x[:, None]
    a = 1.0 / (1.0 + np.exp(-(xb * q[0:12] + q[12:24])))
    i, g, o = a[:, 0:4], a[:, 4:8], a[:, 8:12]
    sc = 1.0 / (1.0 + np.exp(-(i * g)))
    h = o * sc
    wd = q[24:28]
    dy = (2.0 / len(y)) * (h @ wd + q[28] - y)
    dh = dy[:, None] * wd
    dc = dh * o * sc * (1 - sc)
    dz = np.concatenate([dc * g, dc * i, dh * sc], axis=1) * a * (1 - a)
    return np.concatenate([(dz * xb).sum(axis=0), dz.sum(axis=0), h.T @ dy, [dy.sum()]])


def fit_series(x: np.ndarray, y: np.ndarray, seed: int, epochs: int = 100, batch_size: int = 5,
               lr: float = 0.001, beta1: float = 0.9, beta2: float = 0.999,
               eps: float = 1e-7) -> np.ndarray:
    """Adam on the mean squared error with a seeded shuffle every epoch; returns the
    parameters in stored order."""
    rng = np.random.default_rng(seed)
    q = _pack(init_params(rng))
    m = np.zeros(N_PARAMS)
    v = np.zeros(N_PARAMS)
    t = 0
    n = len(x)
    for _ in range(epochs):
        order = rng.permutation(n)
        xs, ys = x[order], y[order]
        for start in range(0, n, batch_size):
            grad = _packed_grad(q, xs[start:start + batch_size], ys[start:start + batch_size])
            t += 1
            m = beta1 * m + (1 - beta1) * grad
            v = beta2 * v + (1 - beta2) * grad * grad
            q = q - (lr * np.sqrt(1 - beta2 ** t) / (1 - beta1 ** t)) * m / (np.sqrt(v) + eps)
    return _unpack(q)


def fit_many(xs: Sequence[np.ndarray], ys: Sequence[np.ndarray], seeds: Sequence[int], epochs: int = 100,
             batch_size: int = 5, lr: float = 0.001, beta1: float = 0.9, beta2: float = 0.999,
             eps: float = 1e-7) -> np.ndarray:
    """:func:`fit_series` for many series, each optimiser step taken for all of them at once.

    Series are rows of padded arrays, the longest first, so the series that still have a batch are
    the upper rows. Each keeps its own shuffle, step count and parameters.
    """
    order = np.argsort([-len(x) for x in xs], kind="stable")
    sizes = np.array([len(xs[i]) for i in order])
    rngs = [np.random.default_rng(seeds[i]) for i in order]
    q = np.array([_pack(init_params(rng)) for rng in rngs])
    m, v, t = np.zeros_like(q), np.zeros_like(q), np.zeros((len(q), 1))
    width = -(-sizes[0] // batch_size) * batch_size
    x, y = np.zeros((len(q), width)), np.zeros((len(q), width))
    real = np.arange(width) < sizes[:, None]
    for _ in range(epochs):
        for row, (i, rng) in enumerate(zip(order, rngs)):
            shuffled = rng.permutation(sizes[row])
            x[row, :sizes[row]], y[row, :sizes[row]] = xs[i][shuffled], ys[i][shuffled]
        for start in range(0, width, batch_size):
            n, part = int((sizes > start).sum()), slice(start, start + batch_size)
            grad = _grads(q[:n], x[:n, part, None], y[:n, part], real[:n, part])
            t[:n] += 1
            m[:n] = beta1 * m[:n] + (1 - beta1) * grad
            v[:n] = beta2 * v[:n] + (1 - beta2) * grad * grad
            q[:n] -= (lr * np.sqrt(1 - beta2 ** t[:n]) / (1 - beta1 ** t[:n])) * m[:n] / (np.sqrt(v[:n]) + eps)
    found = np.empty_like(q)
    found[order] = [_unpack(row) for row in q]
    return found


def _grads(q: np.ndarray, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> np.ndarray:
    """:func:`_packed_grad` for a batch of each series; values that are not ``real`` are padding."""
    a = 1.0 / (1.0 + np.exp(-(x * q[:, None, 0:12] + q[:, None, 12:24])))
    i, g, o = a[..., 0:4], a[..., 4:8], a[..., 8:12]
    sc = 1.0 / (1.0 + np.exp(-(i * g)))
    h, wd = o * sc, q[:, None, 24:28]
    dy = 2.0 / real.sum(axis=1, keepdims=True) * ((h * wd).sum(axis=2) + q[:, 28:29] - y) * real
    dh = dy[..., None] * wd
    dc = dh * o * sc * (1 - sc)
    dz = np.concatenate([dc * g, dc * i, dh * sc], axis=2) * a * (1 - a)
    return np.concatenate([(dz * x).sum(axis=1), dz.sum(axis=1), (h * dy[..., None]).sum(axis=1), dy.sum(axis=1, keepdims=True)], axis=1)


def series_seed(series: str, seed: int) -> int:
    """A per-series seed that does not depend on which task trains the series."""
    return (zlib.crc32(series.encode("utf-8")) ^ seed) & 0x7FFFFFFF


def fit_forecasters(pairs: DataFrame, by: str = "series", epochs: int = 100, batch_size: int = 5,
                    seed: int = 42) -> DataFrame:
    """One model row per series with pairs: ``series, lo, hi, n_pairs, params``.

    ``pairs`` holds ``series, day, x, y, lo, hi``. Each series is sorted by day before the
    seeded shuffle, so a model does not depend on row order. Series are dealt into groups by
    their hash, about ``GROUP_SERIES`` in each once every core has one, and a group is trained
    together.
    """

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        groups = [(name, rows.sort_values("day")) for name, rows in pdf.groupby("series")]
        params = fit_many([g["x"].to_numpy(float) for _, g in groups], [g["y"].to_numpy(float) for _, g in groups],
                          [series_seed(name, seed) for name, _ in groups], epochs, batch_size)
        return pd.DataFrame({
            "series": [name for name, _ in groups], "lo": [float(g["lo"].iloc[0]) for _, g in groups],
            "hi": [float(g["hi"].iloc[0]) for _, g in groups], "n_pairs": [len(g) for _, g in groups], "params": params.tolist(),
        })

    cols = pairs.select(F.col(by).alias("series"), "day", "x", "y", "lo", "hi")
    n_series = cols.select("series").distinct().count()
    n_groups = max(min(n_series, cols.sparkSession.sparkContext.defaultParallelism), -(-n_series // GROUP_SERIES), 1)
    # Pairs are tiny next to the training work, so AQE would pack all groups into one task; a
    # given number of partitions stays as it is.
    dealt = cols.withColumn("part", F.pmod(F.xxhash64("series"), F.lit(n_groups))).repartition(n_groups, "part")
    return dealt.groupBy("part").applyInPandas(train, MODEL_SCHEMA)


def network(params: Column, x: Column) -> Column:
    """The network as a native column expression over a 29-element parameter array."""
    def s(z):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def p(k):
        return params[k]

    y = p(28)
    for j in range(UNITS):
        c = s(p(j) * x + p(4 + j)) * s(p(8 + j) * x + p(12 + j))
        h = s(p(16 + j) * x + p(20 + j)) * s(c)
        y = y + p(24 + j) * h
    return y


def forecast(df: DataFrame, models: DataFrame, value: str, by: str = "series") -> DataFrame:
    """Attach ``prediction``: the value scaled with its series' bounds, passed through the
    series' network and unscaled. Rows of series without a model are dropped; a NULL or
    NaN value gives a NULL prediction."""
    m = models.select(F.col("series").alias(by), "lo", "hi", "params")
    joined = df.join(m, by, "inner")
    v = F.col(value)
    lo, hi = F.col("lo"), F.col("hi")
    pred = inverse_scale(network(F.col("params"), min_max_scale(v, lo, hi)), lo, hi)
    return joined.withColumn(
        "prediction", F.when(v.isNull() | F.isnan(v), None).otherwise(pred)
    ).drop("lo", "hi", "params")


def save_models(models: DataFrame, path: str) -> None:
    """Store the model table (parameters with scaler bounds) as Parquet."""
    models.write.mode("overwrite").parquet(path)


def load_models(spark, path: str) -> DataFrame:
    """Read a stored model table back."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


__all__: Sequence[str] = [
    "fit_forecasters", "forecast", "network", "forward", "loss_and_grad", "fit_series", "fit_many",
    "save_models", "load_models",
]
