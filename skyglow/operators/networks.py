"""Dense networks stored as layer tables, scored on executors with NumPy.

A network is a list of blocks (encoder, decoder, head) of dense layers, each
``activation(x . W + b)`` with ``W`` given as one inner list per input unit.
The weights of one model are small (at most a few hundred thousand numbers,
checked on load); they travel to the executors inside the task closure and
every Arrow batch is scored with a handful of matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from skyglow.session import ship_package

# Slope of the negative part of leaky_relu in the stored models.
LEAKY_SLOPE = 0.2
# Upper bound on the weights of one model that may be shipped to executors.
MAX_PARAMETERS = 20_000_000
BLOCK_ORDER = ("encoder", "decoder", "head")


def activate(x: np.ndarray, name: str) -> np.ndarray:
    """relu, leaky_relu (slope 0.2), linear or sigmoid, element-wise."""
    if name == "relu":
        return np.maximum(x, 0.0)
    if name == "leaky_relu":
        return np.where(x >= 0, x, LEAKY_SLOPE * x)
    if name == "linear":
        return x
    if name == "sigmoid":
        return 1.0 / (1.0 + np.exp(-x))
    raise ValueError(f"unknown activation: {name}")


@dataclass
class Dense:
    kernel: np.ndarray
    bias: np.ndarray
    activation: str

    @property
    def shape(self) -> tuple[int, int]:
        return self.kernel.shape


@dataclass
class Network:
    """Blocks of dense layers of one stored model."""

    model_id: str
    blocks: dict[str, list[Dense]] = field(default_factory=dict)

    @property
    def kind(self) -> str:
        if "decoder" in self.blocks:
            return "autoencoder"
        if "head" in self.blocks:
            return "classifier"
        return "encoder"

    @property
    def input_width(self) -> int:
        return self.blocks["encoder"][0].shape[0]

    @property
    def latent_width(self) -> int:
        return self.blocks["encoder"][-1].shape[1]

    def layers(self, *blocks: str) -> list[Dense]:
        return [d for b in blocks for d in self.blocks.get(b, [])]

    def parameters(self) -> int:
        return sum(d.kernel.size + d.bias.size for b in self.blocks.values() for d in b)


def run_layers(x: np.ndarray, layers: Sequence[Dense], skip_last_activation: bool = False,
               taps: list | None = None) -> np.ndarray:
    """Forward pass in float64; ``taps`` collects every layer's output."""
    for i, d in enumerate(layers):
        x = x @ d.kernel + d.bias
        if not (skip_last_activation and i == len(layers) - 1):
            x = activate(x, d.activation)
        if taps is not None:
            taps.append(x)
    return x


def network_from_rows(model_id: str, rows: Sequence) -> Network:
    """Build a network from its layer rows (model_id, block, layer, activation, kernel, bias)."""
    net = Network(model_id)
    seen = set()
    for r in sorted(rows, key=lambda r: (BLOCK_ORDER.index(r["block"]), r["layer"])):
        if (r["block"], r["layer"]) in seen:
            continue
        seen.add((r["block"], r["layer"]))
        kernel = np.asarray(r["kernel"], dtype=np.float64)
        bias = np.asarray(r["bias"], dtype=np.float64)
        if kernel.ndim != 2 or kernel.shape[1] != bias.shape[0]:
            raise ValueError(f"{model_id} {r['block']} {r['layer']}: kernel and bias disagree")
        net.blocks.setdefault(r["block"], []).append(Dense(kernel, bias, r["activation"]))
    if "encoder" not in net.blocks:
        raise ValueError(f"{model_id} has no encoder")
    chain = net.layers("encoder", "decoder" if "decoder" in net.blocks else "head")
    for a, b in zip(chain, chain[1:]):
        if a.shape[1] != b.shape[0]:
            raise ValueError(f"{model_id}: layer widths do not chain")
    if net.parameters() > MAX_PARAMETERS:
        raise ValueError(f"{model_id} is too large to ship to executors")
    return net


def load_network(layers: DataFrame, model_id: str) -> Network:
    """One model's layers from the layer table (filtered, then collected: one model is small)."""
    rows = layers.filter(F.col("model_id") == model_id).collect()
    if not rows:
        raise ValueError(f"no layers for model {model_id}")
    return network_from_rows(model_id, rows)


def model_kinds(layers: DataFrame) -> DataFrame:
    """One row per model: model_id and kind (autoencoder or classifier)."""
    return (layers.groupBy("model_id").agg(
        F.max((F.col("block") == "decoder").cast("int")).alias("_dec"),
        F.max((F.col("block") == "head").cast("int")).alias("_head"))
        .select("model_id", F.when(F.col("_dec") == 1, F.lit("autoencoder"))
                .when(F.col("_head") == 1, F.lit("classifier")).otherwise(F.lit("encoder"))
                .alias("kind")))


def model_scaler(scalers: DataFrame, model_id: str) -> dict[str, tuple[float, float]]:
    """A model's stored {feature: (mean, std)}; one model has a few rows."""
    rows = (scalers.filter(F.col("model_id") == model_id)
            .dropDuplicates(["model_id", "feature"]).collect())
    return {r["feature"]: (r["mean"], r["std"]) for r in rows}


# --- scoring on executors -----------------------------------------------------------

def _matrix(col: pa.ChunkedArray | pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow list column as an (n, width) float64 matrix and a valid-row mask.

    A row is valid when its list is present, has ``width`` elements and all
    of them are finite (null, NaN and infinity make a row unscorable).
    """
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    x = np.full((n, width), np.nan)
    if n == 0:
        return x, np.zeros(0, dtype=bool)
    lengths = col.value_lengths().to_numpy(zero_copy_only=False)
    lengths = np.nan_to_num(lengths.astype(np.float64), nan=-1).astype(np.int64)
    ok = lengths == width
    offsets = col.offsets.to_numpy()
    values = col.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = offsets[:-1]
    idx = np.nonzero(ok)[0]
    if len(idx):
        gather = starts[idx][:, None] + np.arange(width)[None, :]
        x[idx] = values[gather]
    valid = ok & np.isfinite(x).all(axis=1)
    return x, valid


def _list_column(mat: np.ndarray, valid: np.ndarray) -> pa.Array:
    """An (n, k) matrix as a list<double> Arrow column, null where not valid."""
    n, k = mat.shape if mat.ndim == 2 else (len(mat), 0)
    flat = pa.array(np.ascontiguousarray(mat, dtype=np.float64).reshape(-1))
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32) if n else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, flat, mask=pa.array(~valid))


def _double_column(v: np.ndarray, valid: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(v, dtype=np.float64), mask=~valid)


OUTPUT_TYPES = {
    "latent": T.ArrayType(T.DoubleType()),
    "reconstruction": T.ArrayType(T.DoubleType()),
    "score": T.DoubleType(),
    "mse": T.DoubleType(),
}


def score_network(df: DataFrame, net: Network, outputs: Sequence[str],
                  features_col: str = "features", logits: bool = False,
                  keep: Sequence[str] | None = None) -> DataFrame:
    """Score a feature-array column with a network, batch by batch on executors.

    Outputs: ``latent`` (encoder output), ``reconstruction`` (decoder of the
    latent), ``score`` (head output; for an autoencoder the reconstruction
    MSE) and ``mse``. Rows with a missing feature get null outputs. ``keep``
    lists input columns carried through (default: all but the features).
    """
    keep = [c for c in df.columns if c != features_col] if keep is None else list(keep)
    width = net.input_width
    schema = T.StructType([df.schema[c] for c in keep]
                          + [T.StructField(o, OUTPUT_TYPES[o]) for o in outputs])
    kind = net.kind
    encoder = net.layers("encoder")
    decoder = net.layers("decoder")
    head = net.layers("head")
    wanted = list(outputs)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, valid = _matrix(batch.column(features_col), width)
            xs = np.where(valid[:, None], x, 0.0)
            z = run_layers(xs, encoder)
            cols = {c: batch.column(c) for c in keep}
            recon = mse = None
            if kind == "autoencoder" and ({"reconstruction", "mse", "score"} & set(wanted)):
                recon = run_layers(z, decoder)
                mse = ((recon - xs) ** 2).mean(axis=1)
            for o in wanted:
                if o == "latent":
                    cols[o] = _list_column(z, valid)
                elif o == "reconstruction":
                    cols[o] = (_list_column(recon, valid) if recon is not None
                               else pa.nulls(len(xs), pa.list_(pa.float64())))
                elif o == "mse":
                    cols[o] = (_double_column(mse, valid) if mse is not None
                               else pa.nulls(len(xs), pa.float64()))
                elif o == "score":
                    if kind == "classifier":
                        s = run_layers(z, head, skip_last_activation=logits)[:, 0]
                    else:
                        s = mse
                    cols[o] = _double_column(s, valid)
            yield pa.RecordBatch.from_arrays([cols[f.name] for f in schema.fields],
                                             names=[f.name for f in schema.fields])

    ship_package(df.sparkSession)
    return df.mapInArrow(score_batches, schema)


# --- statistics of activations ------------------------------------------------------

# Partial moments that one task merges.
MERGE_FAN_IN = 64
Moments = tuple[int, np.ndarray, np.ndarray]


def merge_moments(a: Moments, b: Moments) -> Moments:
    """Count, mean and scatter matrix of two sets of vectors taken together."""
    n = a[0] + b[0]
    apart = b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def latent_moments(latent: DataFrame, width: int, col: str = "latent") -> tuple[int, list, list]:
    """Pool size, mean vector and sample covariance of a latent-array column, for any width.

    Each task sums up its rows, other tasks merge these moments in groups, and
    the driver receives one row for each group.
    """
    schema = "part long, n long, mean array<double>, scatter array<double>"

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            x, valid = _matrix(batch.column(col), width)
            x = x[valid]
            if len(x):
                centred = x - x.mean(axis=0)
                new = len(x), x.mean(axis=0), centred.T @ centred
                found = merge_moments(found, new) if found else new
        if found:
            n, mean, scatter = found
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (part, n, mean, scatter.ravel())],
                                             names=["part", "n", "mean", "scatter"])

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        n, mean, scatter = reduce(merge_moments, [(int(r.n), np.asarray(r.mean_), np.asarray(r.scatter).reshape(width, width))
                                                  for r in rows.rename(columns={"mean": "mean_"}).itertuples()])
        return pd.DataFrame({"part": [int(rows["part"].iloc[0])], "n": [n], "mean": [mean], "scatter": [scatter.ravel()]})

    ship_package(latent.sparkSession)
    parts = latent.select(col).mapInArrow(moments, schema)
    rows = parts.groupBy(F.floor(F.col("part") / MERGE_FAN_IN)).applyInPandas(merged, schema).toPandas()
    if rows["n"].sum() < 2:
        return int(rows["n"].sum()), None, None
    last = merged(rows).iloc[0]
    n = int(last["n"])
    return n, last["mean"].tolist(), (last["scatter"].reshape(width, width) / (n - 1)).tolist()


def mahalanobis_column(col: str, mean: Sequence[float], precision: np.ndarray):
    """sqrt((z - mu)' P (z - mu)) as a column expression over a latent array."""
    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    apart = F.zip_with(F.col(col), F.array(*[F.lit(float(m)) for m in mean]), lambda z, m: z - m)
    rows = F.array(*[F.array(*[F.lit(float(p)) for p in row]) for row in precision])
    square = total(F.zip_with(apart, rows, lambda d, row: d * total(F.zip_with(row, apart, lambda p, e: p * e))))
    return F.when(F.col(col).isNotNull(), F.sqrt(F.greatest(square, F.lit(0.0))))


def invert_covariance(cov: Sequence[Sequence[float]]) -> np.ndarray:
    """Inverse of a covariance matrix; a singular one raises ValueError."""
    s = np.asarray(cov, dtype=np.float64)
    if np.linalg.matrix_rank(s) < s.shape[0] or not np.isfinite(s).all():
        raise ValueError("the latent covariance matrix is singular")
    return np.linalg.inv(s)


def layer_cost_counts(layers: DataFrame) -> DataFrame:
    """Per model: layers, multiplications, additions, their sum and parameters."""
    dense = (layers.dropDuplicates(["model_id", "block", "layer"])
             .select("model_id", F.size("kernel").cast("long").alias("i"),
                     F.size("bias").cast("long").alias("o")))
    return dense.groupBy("model_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_layers"),
        F.sum(F.col("i") * F.col("o")).alias("multiplications"),
        F.sum((F.col("i") - 1) * F.col("o")).alias("additions"),
        F.sum(F.col("i") * F.col("o") + (F.col("i") - 1) * F.col("o")).alias("macs"),
        F.sum(F.col("i") * F.col("o") + F.col("o")).alias("parameters"))


def read_layers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Reference SQL (DuckDB): multiplications, additions, MACs and parameters per model.
MODEL_COST_COUNTS_SQL = (
    "WITH d AS (SELECT DISTINCT ON (model_id, block, layer) model_id, len(kernel) AS i, len(bias) AS o "
    "FROM model_layers) SELECT model_id, CAST(count(*) AS INTEGER) AS n_layers, "
    "CAST(sum(i * o) AS BIGINT) AS multiplications, CAST(sum((i - 1) * o) AS BIGINT) AS additions, "
    "CAST(sum(i * o + (i - 1) * o) AS BIGINT) AS macs, CAST(sum(i * o + o) AS BIGINT) AS parameters "
    "FROM d GROUP BY model_id")
