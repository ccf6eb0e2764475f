"""8-bit scoring: activation ranges, scale and zero point, integer layers.

Activation ranges come from a forward pass over representative rows on the
executors: each Arrow batch yields one (tensor, min, max) row per tensor, and
a Spark aggregate merges them. Scoring then runs every layer with int8
inputs and weights and int32 accumulators, requantizing between layers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyglow.operators.networks import Network, _double_column, _matrix, activate, run_layers
from skyglow.session import ship_package

INT8_MIN, INT8_MAX = -128, 127


def quantize_column(x: Column | str, scale: float, zero_point: int, rounding: str = "truncate") -> Column:
    """q = x / scale + zero_point, rounded, clamped to [-128, 127]; null stays null.

    ``truncate`` rounds toward zero, ``nearest`` half away from zero.
    """
    x = F.col(x) if isinstance(x, str) else x
    v = x / F.lit(float(scale)) + F.lit(float(zero_point))
    r = F.round(v, 0) if rounding == "nearest" else F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v))
    clamped = F.when(r > INT8_MAX, F.lit(INT8_MAX)).when(r < INT8_MIN, F.lit(INT8_MIN)).otherwise(r)
    return F.when(x.isNotNull() & ~F.isnan(x), clamped.cast("tinyint"))


def quantize_array(col: str, scale: float, zero_point: int, rounding: str = "truncate") -> Column:
    """Element-wise ``quantize_column`` over an array column."""
    return F.transform(col, lambda e: quantize_column(e.cast("double"), scale, zero_point, rounding))


def dequantize_array(col: str, scale: float, zero_point: int) -> Column:
    """x = scale * (q - zero_point), widened to int before subtracting."""
    return F.transform(col, lambda q: F.lit(float(scale)) * (q.cast("int") - F.lit(int(zero_point))))


def calibrate_ranges(df: DataFrame, net: Network, features_col: str = "features") -> DataFrame:
    """Min and max of the input (tensor -1) and each layer's output, encoder then head.

    Rows with a missing feature are skipped. Returns (tensor, lo, hi, scale,
    zero_point) with the range widened to include 0.
    """
    layers = net.layers("encoder", "head" if net.kind == "classifier" else "decoder")
    width = net.input_width
    schema = T.StructType([T.StructField("tensor", T.IntegerType()),
                           T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, valid = _matrix(batch.column(features_col), width)
            x = x[valid]
            if not len(x):
                continue
            taps = [x]
            h = x
            for d in layers:
                h = activate(h @ d.kernel + d.bias, d.activation)
                taps.append(h)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, len(layers), dtype=np.int32)),
                 pa.array([float(t.min()) for t in taps]), pa.array([float(t.max()) for t in taps])],
                names=["tensor", "lo", "hi"])

    ship_package(df.sparkSession)
    raw = df.select(features_col).mapInArrow(ranges, schema)
    merged = raw.groupBy("tensor").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    lo = F.least(F.col("lo"), F.lit(0.0))
    hi = F.greatest(F.col("hi"), F.lit(0.0))
    scale = F.when(hi != lo, (hi - lo) / 255.0).otherwise(F.lit(1.0))
    return merged.select("tensor", lo.alias("lo"), hi.alias("hi"), scale.alias("scale"),
                         F.round(F.lit(-128.0) - lo / scale, 0).cast("int").alias("zero_point"))


def _q(x: np.ndarray, scale: float, zp: int, rounding: str) -> np.ndarray:
    v = x / scale + zp
    r = np.trunc(v) if rounding == "truncate" else np.sign(v) * np.floor(np.abs(v) + 0.5)
    return np.clip(r, INT8_MIN, INT8_MAX).astype(np.int32)


def quantized_layers(net: Network, params: dict[int, tuple[float, int]]) -> list:
    """Per layer: int8 weights, weight scale, bias, activation, input and output ranges.

    Weights are symmetric per layer, ``scale = max|W| / 127``.
    """
    out = []
    for i, d in enumerate(net.layers("encoder", "head")):
        w_scale = float(np.abs(d.kernel).max()) / 127.0 or 1.0
        wq = np.clip(np.round(d.kernel / w_scale), -127, 127).astype(np.int64)
        out.append((wq, w_scale, d.bias, d.activation, params[i - 1], params[i]))
    return out


def int8_forward(x: np.ndarray, qlayers: list, input_range: tuple[float, int],
                 rounding: str = "nearest") -> np.ndarray:
    """Dequantized logit of each row: int8 activations, int32 sums, requantized layers."""
    s_in, z_in = input_range
    q = _q(x, s_in, z_in, rounding)
    for i, (wq, w_scale, b, act, (si, zi), (so, zo)) in enumerate(qlayers):
        acc_scale = si * w_scale
        bq = np.round(b / acc_scale).astype(np.int64)
        acc = (q - zi).astype(np.int64) @ wq + bq
        real = acc.astype(np.float64) * acc_scale
        if i == len(qlayers) - 1:
            return real[:, 0]
        q = _q(activate(real, act), so, zo, "nearest")
    raise ValueError("a network needs at least one layer")


def int8_logits(df: DataFrame, net: Network, ranges: Sequence[tuple[int, float, int]],
                features_col: str = "features", rounding: str = "nearest",
                keep: Sequence[str] | None = None, with_float: bool = False) -> DataFrame:
    """Score with 8-bit weights and activations; the output is a dequantized logit.

    ``ranges`` is (tensor, scale, zero_point) for the input (-1) and every
    layer; biases and sums are int32. Each layer's real output is requantized
    to its tensor's 8-bit range; the last layer's pre-activation value (the
    logit) is dequantized. Rows with a missing feature score null.
    """
    keep = [c for c in df.columns if c != features_col] if keep is None else list(keep)
    params = {t: (s, z) for t, s, z in ranges}
    qlayers = quantized_layers(net, params)
    width = net.input_width
    extra = [T.StructField("logit_float", T.DoubleType())] if with_float else []
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField("logit_int8", T.DoubleType())] + extra)
    layers = net.layers("encoder", "head")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, valid = _matrix(batch.column(features_col), width)
            x = np.where(valid[:, None], x, 0.0)
            logit = int8_forward(x, qlayers, params[-1], rounding)
            cols = [batch.column(c) for c in keep] + [_double_column(logit, valid)]
            if with_float:
                cols.append(_double_column(run_layers(x, layers, skip_last_activation=True)[:, 0], valid))
            yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in schema.fields])

    ship_package(df.sparkSession)
    return df.mapInArrow(score, schema)
