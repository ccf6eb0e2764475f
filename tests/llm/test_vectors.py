"""Vector operators against brute-force versions on small tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyglow.llm import hard_negatives, vector_dedup, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, key string, links string, score string, component string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, loose and tight groups of near-copies, repeated rows, and rows that nothing can be done with."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(400, 24))
    tight = rng.normal(size=24) + 0.05 * rng.normal(size=(150, 24))
    loose = rng.normal(size=24) + 0.2 * rng.normal(size=(60, 24))
    pairs = base[:40] + 0.15 * rng.normal(size=(40, 24))
    found = np.concatenate([base, tight, loose, pairs, base[:5], 3 * base[5:9]]).astype(np.float32).tolist()
    odd = [None, [0.0] * 24, [None] + [1.0] * 23, [NAN] * 24, [INF] + [0.0] * 23, [], [1.0, 2.0], [2.0, 4.0]]
    labels = [int(k) for k in rng.integers(0, 3, len(found))]
    labels[450:452] = [None, None]
    rows = [(k, v, label, "a", "b", "c", "d") for k, (v, label) in enumerate(zip(found + odd, labels + [1] * len(odd)))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def usable(table, zero=False):
    rows = [r for r in table.collect() if r["label"] is not None and r["embedding"] is not None
            and all(x is not None and np.isfinite(x) for x in r["embedding"]) and (zero or any(r["embedding"]))]
    found = np.zeros((len(rows), 24))
    for at, r in enumerate(rows):
        found[at, :len(r["embedding"])] = r["embedding"]
    return np.array([r["vec_id"] for r in rows]), np.array([r["label"] for r in rows]), found


def test_links_and_groups(vectors):
    ids, labels, x = usable(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    group = ids.copy()
    for _ in ids:
        group = np.minimum(group, np.where(linked, group, ids.max()).min(axis=1))
    want = {int(k): (0, int(k)) for k in range(vectors.count())} | {
        int(i): (int(n), int(g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.linked_vectors(vectors).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][0] <= want[k][0] for k in want)  # no link below the limit
    assert sum(n for n, _ in found.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert sum(found[k] == want[k] for k in want) >= 0.97 * len(want)


def test_links_across_blocks(vectors, monkeypatch):
    whole = {r["vec_id"]: tuple(r) for r in vector_dedup.linked_vectors(vectors).collect()}
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 7)
    assert {r["vec_id"]: tuple(r) for r in vector_dedup.linked_vectors(vectors).collect()} == whole


def test_links_of_an_empty_table(vectors):
    assert vector_dedup.linked_vectors(vectors.where("false")).count() == 0


@pytest.mark.parametrize("largest", [1, 150, 40_000_000, 1 << 40])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(largest % 97)
    a, b = rng.integers(-largest, largest + 1, (5, 24)), rng.integers(-largest, largest + 1, (11, 24))
    want = np.clip(a.astype(object) @ b.T.astype(object), -hard_negatives.LARGEST, hard_negatives.LARGEST)
    assert (hard_negatives.packed_scores(a.astype(float), b.astype(float)) == want).all()


def brute_negatives(table):
    ids, labels, x = usable(table, zero=True)
    x, out = np.floor(256 * x).astype(np.int64), set()
    for a in np.flatnonzero(ids % 20 == 0):
        score = x @ x[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out |= {(int(ids[a]), int(ids[p]), k, int(ids[i]), int(score[p]), int(score[i])) for k, i in enumerate(fits, 1)}
    return out


def test_hard_negatives(vectors, monkeypatch):
    want = brute_negatives(vectors)
    assert len(want) > 100
    assert {tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()} == want
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 15)
    assert {tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()} == want
    assert hard_negatives.hard_negatives(vectors.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_leading_vectors_of_close_and_repeated_values():
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.normal(size=(30, 30)))
    values = np.r_[9, 9, 9, 5, 5 - 1e-9, np.linspace(3, 0, 25)]
    found, axes = whitening.leading_vectors(turn * values @ turn.T, 20)
    assert np.allclose(found, values[:20], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(20), atol=1e-10)
    assert np.allclose(turn * values @ turn.T @ axes, axes * found, atol=1e-10)


@pytest.mark.parametrize("offset", [0, 10 ** 9])
def test_whitened_components(vectors, offset):
    ids, _, x = usable(vectors.withColumn("label", F.lit(1)), zero=True)
    x = np.floor(64 * x).astype(np.int64)
    table = vectors.sparkSession.createDataFrame([(int(i), (v + offset).tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<long>")
    found = (whitening.whitened(table, components=10) if offset else whitening.whitened(vectors, scale=64, components=10)).toPandas()
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:10], axes[:, ::-1][:, :10]
    want = centred @ axes / np.sqrt(values)
    got = found.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    first = found[found.component == 1].set_index("vec_id").loc[ids]
    assert (first.deviation == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)).all() and (first.n == len(x)).all()
    assert np.allclose(found.groupby("component").explained.first(), values / centred.var(axis=0).sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(4)], "vec_id long, embedding array<double>")
    assert whitening.whitened(table).count() == 0
    assert whitening.whitened(table.where("false")).count() == 0
