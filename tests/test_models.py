"""Stored models: networks and trees score the same after loading, and every classifier is compared.

The training rows are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyglow import jobs
from skyglow.operators import networks
from skyglow.plans import scoring


@pytest.fixture(scope="module")
def rows(spark):
    """Prepared rows whose label depends on the first feature."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 8))
    split = ["train", "train", "val", "test"]
    return spark.createDataFrame(
        [(i, split[i % 4], x[i].tolist(), int(x[i, 0] > 0), 1) for i in range(400)],
        "entry_id long, split string, features array<double>, label int, day_night int").persist()


def test_model_groups_hold_the_limit():
    sizes = [("a", 4), ("b", 5), ("c", 20), ("d", 1)]
    assert scoring.model_groups(sizes, 10) == [["a", "b"], ["c"], ["d"]]


def test_every_stored_classifier_is_compared(spark, sf0001):
    layers = spark.read.parquet(f"{sf0001}/model_layers.parquet")
    ids = {r["model_id"] for r in layers.filter("block = 'head'").select("model_id").distinct().collect()}
    found = jobs.compare_models(spark, sf0001).collect()
    assert sorted((r["model_id"], r["variant"]) for r in found) == sorted((i, v) for i in ids for v in ("float", "int8"))
    assert all((r["reason"] is None) == (r["precision"] is not None) for r in found)


def test_latent_vectors_decode_to_the_reconstruction(spark, sf0001):
    pairs = jobs.decode(spark, sf0001).alias("d").join(jobs.reconstruct(spark, sf0001).alias("r"), "entry_id")
    gap = F.aggregate(F.zip_with("d.reconstruction", "r.reconstruction", lambda a, b: F.abs(a - b)),
                      F.lit(0.0), lambda a, b: a + b)
    worst = pairs.agg(F.max(gap), F.count("*")).first()
    assert worst[0] < 1e-3 and worst[1] > 0


def test_moments_and_distances_of_wide_latent_vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(700, 64)) @ rng.normal(size=(64, 64)) + 1e4
    table = spark.createDataFrame([(k, v) for k, v in enumerate(x.tolist())] + [(700, None)], "k long, latent array<double>").repartition(7)
    n, mean, cov = networks.latent_moments(table, 64)
    assert n == 700 and np.allclose(mean, x.mean(axis=0)) and np.allclose(cov, np.cov(x.T))
    precision = networks.invert_covariance(cov)
    found = {r["k"]: r["d"] for r in table.select("k", networks.mahalanobis_column("latent", mean, precision).alias("d")).collect()}
    apart = x - x.mean(axis=0)
    want = np.sqrt(np.einsum("ij,jk,ik->i", apart, precision, apart))
    assert found.pop(700) is None and np.allclose([found[k] for k in range(700)], want)
    assert networks.latent_moments(table.where("k = 700"), 64) == (0, None, None)
