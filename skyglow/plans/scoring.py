"""Scoring runs: prepared splits through stored networks, and the comparison
of every stored classifier in full precision and 8-bit form."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyglow.operators import evaluation, networks, quantization
from skyglow.operators.scaling import fit_scaler, scaler_to_dict, zscore_array
from skyglow.schema import DEFAULT_FEATURES
from skyglow.session import ship_package, stored
from skyglow.sources import experiments as experiment_source

# Upper bound on the weights of the models scored in one pass; more models take more passes.
MAX_TOTAL_PARAMETERS = 50_000_000


def rescaled_rows(assigned: DataFrame, stats: dict, features: Sequence[str] = DEFAULT_FEATURES) -> DataFrame:
    """Split-assigned feature rows z-scored with a stored scaler, as one double array.

    A feature without statistics, or with zero std, becomes null, so the row
    is not scored.
    """
    return assigned.select("entry_id", "split", "label", "created_at",
                           zscore_array(stats, features, "double").alias("features"))


def score_prepared(spark: SparkSession, prepared_rows: DataFrame, features_table: DataFrame,
                   layers: DataFrame, scalers: DataFrame, model_id: str,
                   assigned: DataFrame | None = None) -> DataFrame:
    """Every prepared row scored by one stored network with its own scaler.

    Columns: entry_id, split, label, features, latent, score, reconstruction,
    mse. For a classifier score is the head's sigmoid output and the
    reconstruction columns are null; for an autoencoder score is the MSE.
    """
    net = networks.load_network(layers, model_id)
    stats = networks.model_scaler(scalers, model_id)
    if assigned is None:
        keys = prepared_rows.select("entry_id", "label", "split")
        assigned = features_table.join(keys, [features_table.entry_id == keys.entry_id,
                                              features_table.label.eqNullSafe(keys.label)])
        assigned = assigned.select(features_table["*"], keys.split)
    rows = rescaled_rows(assigned, stats)
    outputs = ["latent", "score", "reconstruction", "mse"]
    return networks.score_network(rows.drop("created_at"), net, outputs,
                                  keep=["entry_id", "split", "label", "features"])


def residuals(scored: DataFrame) -> DataFrame:
    """reconstruction[i] - features[i] per row and 0-based position.

    Every input position gives a row; it is null where either side is null,
    including rows the network could not score.
    """
    positions = F.sequence(F.lit(0), F.size("features") - 1)
    diff = F.transform(positions, lambda i: F.col("reconstruction")[i] - F.col("features")[i])
    return scored.select("entry_id", "split", "label",
                         F.posexplode(diff).alias("position", "residual")).withColumn(
        "position", F.col("position").cast("int"))


def model_groups(sizes: Sequence[tuple[str, int]], limit: int = MAX_TOTAL_PARAMETERS) -> list[list[str]]:
    """Model ids in groups whose weights, by (id, parameters), stay below a limit; a larger model is alone."""
    groups, total = [], limit
    for model_id, parameters in sizes:
        total += parameters
        if total > limit:
            groups.append([])
            total = parameters
        groups[-1].append(model_id)
    return groups


def calibrate_many(rows: DataFrame, nets: Sequence[networks.Network], stats: dict) -> DataFrame:
    """Activation ranges of every model over the same rows, in one pass.

    ``rows`` has a raw ``features`` array; each model z-scores it with its own
    scaler. Returns (model_id, tensor, lo, hi, scale, zero_point).
    """
    plans = []
    for n in nets:
        m, s = _mean_std(stats[n.model_id])
        plans.append((n.model_id, m, s, n.layers("encoder", "head")))
    schema = T.StructType([T.StructField("model_id", T.StringType()), T.StructField("tensor", T.IntegerType()),
                           T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])
    width = len(DEFAULT_FEATURES)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, _ = networks._matrix(batch.column("features"), width)
            ids, tensors, los, his = [], [], [], []
            for model_id, m, s, layers in plans:
                x = (raw - m) / s
                x = x[np.isfinite(x).all(axis=1)]
                if not len(x):
                    continue
                taps = [x]
                h = x
                for d in layers:
                    h = networks.activate(h @ d.kernel + d.bias, d.activation)
                    taps.append(h)
                for t, a in enumerate(taps):
                    ids.append(model_id)
                    tensors.append(t - 1)
                    los.append(float(a.min()))
                    his.append(float(a.max()))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(tensors, pa.int32()),
                                              pa.array(los, pa.float64()), pa.array(his, pa.float64())],
                                             names=["model_id", "tensor", "lo", "hi"])

    ship_package(rows.sparkSession)
    merged = (rows.select("features").mapInArrow(ranges, schema)
              .groupBy("model_id", "tensor").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    lo = F.least(F.col("lo"), F.lit(0.0))
    hi = F.greatest(F.col("hi"), F.lit(0.0))
    scale = F.when(hi != lo, (hi - lo) / 255.0).otherwise(F.lit(1.0))
    return merged.select("model_id", "tensor", lo.alias("lo"), hi.alias("hi"), scale.alias("scale"),
                         F.round(F.lit(-128.0) - lo / scale, 0).cast("int").alias("zero_point"))


def _mean_std(stat: dict) -> tuple[np.ndarray, np.ndarray]:
    """Mean and std vectors in the default feature order; missing or zero std is NaN."""
    m = np.array([stat.get(c, (np.nan, np.nan))[0] for c in DEFAULT_FEATURES], dtype=np.float64)
    s = np.array([stat.get(c, (np.nan, np.nan))[1] for c in DEFAULT_FEATURES], dtype=np.float64)
    s = np.where(s == 0, np.nan, s)
    return np.nan_to_num(m, nan=np.nan), s


def score_many(rows: DataFrame, nets: Sequence[networks.Network], stats: dict,
               ranges: dict[str, dict[int, tuple[float, int]]]) -> DataFrame:
    """Score rows with every model, float and 8-bit, in one pass over the rows.

    Output is long: (entry_id, split, label, model_id, variant, score), the
    score a probability (the 8-bit logit is dequantized and passed through
    the sigmoid).
    """
    plans = []
    for n in nets:
        m, s = _mean_std(stats[n.model_id])
        q = quantization.quantized_layers(n, ranges[n.model_id]) if n.model_id in ranges else None
        plans.append((n.model_id, m, s, n.layers("encoder"), n.layers("head"), q, ranges.get(n.model_id)))
    keep = ["entry_id", "split", "label"]
    schema = T.StructType([rows.schema[c] for c in keep]
                          + [T.StructField("model_id", T.StringType()), T.StructField("variant", T.StringType()),
                             T.StructField("score", T.DoubleType())])
    width = len(DEFAULT_FEATURES)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, _ = networks._matrix(batch.column("features"), width)
            n = len(raw)
            base = {c: batch.column(c) for c in keep}
            for model_id, m, s, enc, head, q, rng in plans:
                x = (raw - m) / s
                valid = np.isfinite(x).all(axis=1)
                xs = np.where(valid[:, None], x, 0.0)
                outs = [("float", networks.run_layers(networks.run_layers(xs, enc), head)[:, 0])]
                if q is not None:
                    logit = quantization.int8_forward(xs, q, rng[-1])
                    outs.append(("int8", 1.0 / (1.0 + np.exp(-logit))))
                for variant, v in outs:
                    cols = [base[c] for c in keep] + [pa.array([model_id] * n, pa.string()),
                                                      pa.array([variant] * n, pa.string()),
                                                      networks._double_column(v, valid)]
                    yield pa.RecordBatch.from_arrays(cols, names=[f.name for f in schema.fields])

    ship_package(rows.sparkSession)
    return rows.select(*keep, "features").mapInArrow(score, schema)


def _scored_group(ids: Sequence[str], raw: DataFrame, layers: DataFrame, stats: dict) -> DataFrame:
    """Validation and test rows scored by some models, float and 8-bit, with ranges from the training rows."""
    by_model: dict[str, list] = {}
    for r in layers.filter(F.col("model_id").isin(list(ids))).collect():
        by_model.setdefault(r["model_id"], []).append(r)
    nets = [networks.network_from_rows(i, by_model[i]) for i in ids]
    ranges: dict[str, dict[int, tuple[float, int]]] = {}
    for r in calibrate_many(raw.filter(F.col("split") == "train"), nets, stats).collect():
        ranges.setdefault(r["model_id"], {})[r["tensor"]] = (r["scale"], r["zero_point"])
    complete = {n.model_id: ranges[n.model_id] for n in nets
                if len(ranges.get(n.model_id, ())) == len(n.layers("encoder", "head")) + 1}
    return score_many(raw.filter(F.col("split").isin("val", "test")), nets, stats, complete)


def compare_models(spark: SparkSession, assigned: DataFrame, layers: DataFrame, scalers: DataFrame,
                   experiment_files: DataFrame, limit: float = 1e-4) -> DataFrame:
    """Holdout metrics of every stored classifier, float and 8-bit, beside its costs.

    One pass calibrates a group of models on the training rows, one pass scores
    the validation and test rows with each model and variant, and the holdout
    evaluation runs with keys (model_id, variant). ``assigned`` is the feature
    table with each row's split. A feature that a model's scaler lacks is
    scaled by its training rows. A model that cannot be scored, because a
    stored std is zero or null, has null metrics and the ``reason``. Costs come
    from the layer shapes and the model's metadata from its experiment file.
    """
    kinds = networks.model_kinds(layers).filter(F.col("kind") == "classifier").select("model_id")
    layers = layers.join(kinds, "model_id", "left_semi")
    costs = networks.layer_cost_counts(layers)
    sizes = [(r["model_id"], r["parameters"]) for r in costs.orderBy("model_id").collect()]
    fitted = scaler_to_dict(fit_scaler(assigned.filter(F.col("split") == "train"), DEFAULT_FEATURES))
    stats = {i: dict(fitted) for i, _ in sizes}
    for r in scalers.join(kinds, "model_id", "left_semi").dropDuplicates(["model_id", "feature"]).collect():
        stats[r["model_id"]][r["feature"]] = (r["mean"], r["std"])
    variants = []
    for i, _ in sizes:
        bad = [c for c in DEFAULT_FEATURES if stats[i][c][0] is None or not stats[i][c][1]]
        reason = f"no usable scale for {', '.join(bad)}" if bad else None
        variants += [(i, variant, reason) for variant in ("float", "int8")]
    usable = {i for i, _, reason in variants if reason is None}
    wanted = spark.createDataFrame(variants, "model_id string, variant string, reason string")
    raw = assigned.select("entry_id", "split", "label",
                          F.array(*[F.col(c).cast("double") for c in DEFAULT_FEATURES]).alias("features"))
    results = []
    for ids in model_groups([s for s in sizes if s[0] in usable]):
        # The scores feed several aggregates; keep one copy instead of rescoring for each.
        scored = stored(_scored_group(ids, raw, layers, stats), "model-scores")
        results.append(evaluation.evaluate_holdout(scored, ["model_id", "variant"], limit=limit))
    meta, _ = experiment_source.scan_experiments(experiment_files, ["model_name", "model_type", "activation"])
    meta = meta.select(F.col("model_name").alias("model_id"), "model_type", "activation").dropDuplicates(["model_id"])
    metrics = ["cut", "roc_auc", "tpr_at_fpr", "precision", "recall", "f1", "tn_rate", "fp_rate", "fn_rate", "tp_rate"]
    if results:
        wanted = wanted.join(reduce(DataFrame.unionByName, results), ["model_id", "variant"], "left")
    else:
        wanted = wanted.withColumns({c: F.lit(None).cast("double") for c in metrics})
    return (wanted.join(costs, "model_id", "left").join(meta, "model_id", "left")
            .select("model_id", "variant", "model_type", "activation", *metrics,
                    "multiplications", "additions", "macs", "parameters", "reason"))
