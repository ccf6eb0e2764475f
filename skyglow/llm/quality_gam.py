"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted in turn on one statistic at a time, later on pairs
of statistics. Each tree only adds to a table over the bins of its statistics,
so a document's score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from skyglow.llm.common import held_out, labelled_sample, packed, read_table, start, text_function, utf8

STATISTICS = ("log_words", "word_bytes", "distinct_share", "repeat_share", "upper_share", "digit_share", "symbols_per_word",
              "marks_per_word", "points_per_word", "lines_per_word", "other_letter_share")


def statistics(text: bytes | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text; all are 0 for a text without words."""
    words = (text or b"").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters = count[65:91].sum() + count[97:123].sum() + count[128:].sum() + 1
    return (float(np.log(n)), sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
            count[65:91].sum() / letters, count[48:58].sum() / letters, count[list(b"#*$%&|<>")].sum() / n,
            count[list(b"!?")].sum() / n, count[list(b".,;:")].sum() / n, count[10] / n, count[128:].sum() / letters)


@dataclass
class AdditiveModel:
    """Bin edges of each statistic, and score tables over the bins of one or two of them."""
    edges: list[np.ndarray]
    bias: float = 0.0
    single: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        at = self.bins(x)
        total = np.full(len(x), self.bias)
        for k, table in enumerate(self.single):
            total += table[at[:, k]]
        for (i, j), table in self.pairs.items():
            total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def _leaf(g, h):
    return g / (h + 2.0)


def _gain(g, h):
    return g * g / (h + 2.0)


def _step(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """A tree of up to ``leaves`` leaves over ordered bins, grown by the best split first, as a value for each bin."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        best = (1e-6, None)
        for a, b in parts:
            cg, ch = np.cumsum(g[a:b]), np.cumsum(h[a:b])
            if b - a > 1:
                gains = _gain(cg[:-1], ch[:-1]) + _gain(cg[-1] - cg[:-1], ch[-1] - ch[:-1]) - _gain(cg[-1], ch[-1])
                k = int(gains.argmax())
                best = max(best, (gains[k], (a, a + k + 1, b)), key=lambda x: x[0])
        if best[1] is None:
            break
        a, cut, b = best[1]
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    out = np.zeros(len(g))
    for a, b in parts:
        out[a:b] = _leaf(g[a:b].sum(), h[a:b].sum())
    return out


def _pair_step(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split in two of one statistic, each side split again on the other; its gain and table."""
    best, out = 0.0, np.zeros(g.shape)
    total = _gain(g.sum(), h.sum())
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    for cut in range(g.shape[0] - 1):
        sides = []
        for sg, sh in ((cg[cut], ch[cut]), (cg[-1] - cg[cut], ch[-1] - ch[cut])):
            gains = _gain(sg[:-1], sh[:-1]) + _gain(sg[-1] - sg[:-1], sh[-1] - sh[:-1])
            k = int(gains.argmax())
            sides.append((gains[k], k, _leaf(sg[k], sh[k]), _leaf(sg[-1] - sg[k], sh[-1] - sh[k])))
        if (gain := sides[0][0] + sides[1][0] - total) > best:
            best, out = gain, np.zeros(g.shape)
            for rows, (_, k, low, high) in zip((slice(0, cut + 1), slice(cut + 1, None)), sides):
                out[rows, :k + 1], out[rows, k + 1:] = low, high
    return best, out


def fit(x: np.ndarray, y: np.ndarray, n_bins: int = 32, rounds: int = 150, pair_rounds: int = 50, n_pairs: int = 6,
        rate: float = 0.1) -> AdditiveModel:
    """Fit the model to statistics ``x`` and labels ``y`` (0 or 1). Without rows every score is 0.5."""
    if not len(x):
        return AdditiveModel([np.zeros(0)] * len(STATISTICS))
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, n_bins + 1)[1:-1])) for k in range(x.shape[1])]
    mean = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    at, total = model.bins(x), np.full(len(x), model.bias)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.single):
            g, h = slopes()
            add = rate * _step(np.bincount(at[:, k], g, len(table)), np.bincount(at[:, k], h, len(table)), 3)
            table += add
            total += add[at[:, k]]

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        (i, j), (g, h) = pair, slopes()
        shape = (len(model.single[i]), len(model.single[j]))
        cell = at[:, i] * shape[1] + at[:, j]
        return _pair_step(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, h)))

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda pair: tree(pair)[0], reverse=True)[:n_pairs]
    model.pairs = {(i, j): np.zeros((len(model.single[i]), len(model.single[j]))) for i, j in ranked}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            add = rate * tree((i, j))[1]
            table += add
            total += add[at[:, i], at[:, j]]
    return model


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit to the statistics of up to ``max_rows`` labelled documents outside the held-out fold."""
    start(docs.sparkSession)
    values = text_function(lambda: statistics, ArrayType(DoubleType()))
    sample = labelled_sample(docs, labels.where(~held_out("doc_id")), "quality", max_rows)
    rows = sample.select(values(F.col("text")).alias("x"), "label").collect()
    return fit(np.array([r["x"] for r in rows]).reshape(-1, len(STATISTICS)), np.array([r["label"] for r in rows], float))


def scored(docs: DataFrame, model: AdditiveModel, text: str = "text") -> DataFrame:
    """Packed documents with ``score``, the probability of good quality; a null text is scored like an empty one."""
    start(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            x = np.array([statistics(t) for t in utf8(column)]).reshape(-1, len(STATISTICS))
            yield pa.array(shared.value.score(x), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return packed(docs, text).select("row", F.arrow_udf(score, DoubleType())(F.col(text)).alias("score"))


def quality_scores(spark: SparkSession, base: str, cut: float = 0.3) -> DataFrame:
    """Each document's quality score and class, and whether it was held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, base, "labels"))
    return scored(docs, model).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= cut).cast("int").alias("predicted"))
