"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The inputs of a word are learned from labelled documents: how strongly the word
itself, and the letter sequences at its beginning and end, go with toxic ones.
The network reads overlapping windows that together cover the whole text, and
a document scores as its worst window. Training uses NumPy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from skyglow.llm.common import held_out, labelled_sample, packed, read_table, start, stored, text_function, utf8

#: Words in a window, and words between the beginnings of two windows.
WINDOW, STRIDE = 24, 12
#: Lengths, in bytes, of the letter sequences at both ends of a word.
ENDS = range(4, 11)
N_INPUTS, HIDDEN = 5, 8
#: Distinct words that a task remembers at one time, and windows that are scored together.
MAX_WORDS, BLOCK = 150_000, 8192
#: ASCII characters that are neither letters nor digits separate words.
SEPARATE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").decode("utf-8", "replace").lower().encode().translate(SEPARATE).split()


def parts_of(word: bytes) -> list[bytes]:
    """The word as a whole (``=``) and the letter sequences at its beginning (``<``) and end (``>``)."""
    sizes = [k for k in ENDS if k <= len(word)]
    return [b"=" + word, *[b"<" + word[:k] for k in sizes], *[b">" + word[-k:] for k in sizes]]


def evidence(sample: DataFrame, min_docs: int = 4, max_parts: int = 200_000) -> dict[bytes, float]:
    """How strongly each word part goes with toxic documents: the signed root of the likelihood ratio, scaled.

    ``sample`` has ``text`` and ``label``. At most ``max_parts`` parts are
    returned, the strongest first.
    """
    parts = text_function(lambda: lambda text: list({p for w in set(words_of(text)) for p in parts_of(w)}), ArrayType(BinaryType()))
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    if not 0 < totals["toxic"] < totals["n"]:
        return {}
    share = totals["toxic"] / totals["n"]
    n, k = F.col("n"), F.col("k")
    side = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ratio = 2 * (side(k, n * share) + side(n - k, n * (1 - share)))
    strength = F.sqrt(F.greatest(ratio, F.lit(0.0))) * F.signum(k - n * share) / 5
    rows = (sample.select("label", F.explode(parts(F.col("text"))).alias("part")).groupBy("part")
            .agg(F.count("*").alias("n"), F.sum("label").alias("k")).where(n >= min_docs)
            .select("part", strength.alias("strength")).where("abs(strength) > 0.4")
            .orderBy(F.abs("strength").desc(), "part").limit(max_parts).collect())
    return {bytes(r["part"]): r["strength"] for r in rows}


def word_inputs(word: bytes, known: dict[bytes, float]) -> tuple[float, ...]:
    """The network's inputs for a word: evidence of the word, of its beginnings and ends, and its length."""
    whole, *ends = (known.get(p, 0.0) for p in parts_of(word))
    half = len(ends) // 2
    return (max(-3.0, min(whole, 3.0)), min(max(ends[:half], default=0.0), 3.0), min(max(ends[half:], default=0.0), 3.0),
            max(-3.0, min(ends, default=0.0)), min(len(word), 20) / 20)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Two gated recurrent layers, forward and backward, attention over their states, and one output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shape = {"bias_out": (1,), "out": (2 * HIDDEN,), "look": (2 * HIDDEN, HIDDEN), "pick": (HIDDEN,)}
        for d in "fb":
            shape |= {f"in_{d}": (N_INPUTS, 3 * HIDDEN), f"bias_{d}": (3 * HIDDEN,), f"gate_{d}": (HIDDEN, 2 * HIDDEN),
                      f"new_{d}": (HIDDEN, HIDDEN)}
        self.w = {k: np.zeros(s, np.float32) if "bias" in k else
                  (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shape.items()}

    def _read(self, x: np.ndarray, mask: np.ndarray, d: str, keep: list | None) -> np.ndarray:
        """States of one direction; ``x`` holds the inputs' share of the gates, time first."""
        gate, new = self.w[f"gate_{d}"], self.w[f"new_{d}"]
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((len(x), *h.shape), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            zr = _sigmoid(x[t, :, :2 * HIDDEN] + h @ gate)
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            c = np.tanh(x[t, :, 2 * HIDDEN:] + (r * h) @ new)
            z = z * mask[t][:, None]
            if keep is not None:
                keep.append((t, h, z, r, c))
            h = h + z * (c - h)
            out[t] = h
        return out

    def gates(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The inputs' share of the gates of both directions."""
        return tuple(inputs @ self.w[f"in_{d}"] + self.w[f"bias_{d}"] for d in "fb")

    def forward(self, xf: np.ndarray, xb: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window."""
        steps = ([], []) if keep is not None else (None, None)
        h = np.concatenate([self._read(xf, mask, "f", steps[0]), self._read(xb, mask, "b", steps[1])], axis=2)
        look = np.tanh(h @ self.w["look"])
        rank = np.where(mask > 0, look @ self.w["pick"], -1e9)
        share = np.exp(rank - rank.max(axis=0))
        share /= share.sum(axis=0)
        pooled = (share[:, :, None] * h).sum(axis=0)
        if keep is not None:
            keep |= {"steps": steps, "h": h, "look": look, "share": share, "pooled": pooled}
        return pooled @ self.w["out"] + self.w["bias_out"]

    def slopes(self, inputs: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss for windows ``inputs`` (time first)."""
        k, w = {}, self.w
        d_logit = (_sigmoid(self.forward(*self.gates(inputs), mask, k)) - y).astype(np.float32) / len(y)
        g = {"out": k["pooled"].T @ d_logit, "bias_out": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * w["out"]
        d_share = (k["h"] * d_pooled).sum(axis=2)
        d_rank = k["share"] * (d_share - (k["share"] * d_share).sum(axis=0))
        d_look = d_rank[:, :, None] * w["pick"] * (1 - k["look"] ** 2)
        g["pick"] = np.einsum("tb,tbh->h", d_rank, k["look"])
        g["look"] = np.einsum("tbi,tbj->ij", k["h"], d_look)
        d_h = k["share"][:, :, None] * d_pooled + d_look @ w["look"].T
        for n, d in enumerate("fb"):
            own, later = d_h[:, :, n * HIDDEN:(n + 1) * HIDDEN], 0.0
            d_x = np.zeros((*mask.shape, 3 * HIDDEN), np.float32)
            g[f"gate_{d}"], g[f"new_{d}"] = np.zeros_like(w[f"gate_{d}"]), np.zeros_like(w[f"new_{d}"])
            for t, h, z, r, c in reversed(k["steps"][n]):
                now = own[t] + later
                open_z = np.where(mask[t][:, None] > 0, z * (1 - z), 0)
                d_c = now * z * (1 - c * c)
                d_rh = d_c @ w[f"new_{d}"].T
                d_zr = np.concatenate([now * (c - h) * open_z, d_rh * h * r * (1 - r)], axis=1)
                d_x[t] = np.concatenate([d_zr, d_c], axis=1)
                g[f"gate_{d}"] += h.T @ d_zr
                g[f"new_{d}"] += (r * h).T @ d_c
                later = now * (1 - z) + d_rh * r + d_zr @ w[f"gate_{d}"].T
            g[f"in_{d}"] = np.einsum("tbi,tbj->ij", inputs, d_x)
            g[f"bias_{d}"] = d_x.sum(axis=(0, 1))
        return g

    def train(self, inputs: np.ndarray, mask: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 128,
              rate: float = 0.01, seed: int = 7) -> None:
        """Adam over shuffled batches of windows; ``inputs`` is time first."""
        rng, n = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(y)), -(-len(y) // batch)):
                n += 1
                for k, g in self.slopes(inputs[:, rows], mask[:, rows], y[rows]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.w[k] -= rate * first[k] / (1 - 0.9 ** n) / (np.sqrt(second[k] / (1 - 0.999 ** n)) + 1e-8)


def windows(n: int) -> np.ndarray:
    """First words of the overlapping windows that cover ``n`` words; an empty text has one empty window."""
    return np.arange(0, max(1, n - WINDOW + STRIDE), STRIDE)


@dataclass
class ToxicityModel:
    """Evidence of word parts, the network, and the scale from the worst window's logit to the document's."""
    known: dict[bytes, float]
    network: Network
    slope: float = 1.0
    bias: float = 0.0

    def scorer(self):
        """A function from a list of texts to their scores; it remembers the gate inputs of words."""
        places: dict[bytes, int] = {}
        tables = [np.zeros((1024, 3 * HIDDEN), np.float32) for _ in "fb"]

        def numbers(words: list[bytes]) -> list[int]:
            new = [w for w in dict.fromkeys(words) if w not in places]
            if new:
                at = np.array([word_inputs(w, self.known) for w in new], np.float32)
                for k, gates in enumerate(self.network.gates(at)):
                    while len(tables[k]) < len(places) + len(new) + 1:
                        tables[k] = np.concatenate([tables[k], np.zeros_like(tables[k])])
                    tables[k][len(places) + 1:len(places) + 1 + len(new)] = gates
                places.update(zip(new, range(len(places) + 1, len(places) + 1 + len(new))))
            return list(map(places.__getitem__, words))

        def score(texts: list[bytes | None]) -> np.ndarray:
            if len(places) > MAX_WORDS:
                places.clear()
            at, begins, ends, n = [], [], [], 0
            for text in texts:
                at.append(np.array(numbers(words_of(text)), np.int32))
                begins.append(windows(len(at[-1])) + n)
                n += len(at[-1])
                ends.append(np.full(len(begins[-1]), n))
            flat = np.concatenate([*at, np.zeros(WINDOW, np.int32)])
            first = np.cumsum([0, *map(len, begins)])[:-1]
            begin, end = np.concatenate(begins), np.concatenate(ends)
            logits = np.empty(len(begin), np.float32)
            for k in range(0, len(begin), BLOCK):
                words = begin[k:k + BLOCK] + np.arange(WINDOW)[:, None]
                inside = words < end[k:k + BLOCK]
                numbers_in = np.where(inside, flat[np.minimum(words, len(flat) - 1)], 0)
                logits[k:k + BLOCK] = self.network.forward(tables[0][numbers_in], tables[1][numbers_in],
                                                           inside.astype(np.float32))
            worst = np.maximum.reduceat(logits, first).astype(float)
            return 1 / (1 + np.exp(-(self.slope * worst + self.bias)))
        return score


def _training_windows(texts: list[bytes], labels: list[int], known: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text the three windows with the most evidence, and one other, as inputs, mask and labels.

    The other window of a toxic text is left out: whether it is toxic is not known.
    """
    inputs, y, cache = [], [], {}
    for k, (text, label) in enumerate(zip(texts, labels)):
        words = words_of(text)
        x = np.array([cache.get(w) or cache.setdefault(w, word_inputs(w, known)) for w in words], np.float32).reshape(-1, N_INPUTS)
        begins = windows(len(words))
        weight = np.array([x[b:b + WINDOW, :3].sum() for b in begins])
        chosen = list(np.argsort(-weight, kind="stable")[:3])
        if label:
            chosen = [c for c in chosen if weight[c] > 0.5 * weight.max()]
        else:
            chosen.append(k % len(begins))
        inputs += [x[begins[c]:begins[c] + WINDOW] for c in chosen]
        y += [label] * len(chosen)
    out, mask = np.zeros((WINDOW, len(y), N_INPUTS), np.float32), np.zeros((WINDOW, len(y)), np.float32)
    for k, x in enumerate(inputs):
        out[:len(x), k], mask[:len(x), k] = x, 1
    return out, mask, np.array(y, np.float32)


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 20_000) -> ToxicityModel:
    """Learn from up to ``max_rows`` labelled documents of up to ``max_bytes`` outside the held-out fold.

    Copies that begin alike count once. Half of the documents give the evidence
    of word parts and half train the network, which so learns how far to trust
    evidence from other documents. Without both labels every score is the same.
    """
    start(docs.sparkSession)
    sample = labelled_sample(docs, labels.where(~held_out("doc_id")), "toxic", max_rows)
    sample = sample.where(F.octet_length("text") <= max_bytes).dropDuplicates(["text"])
    sample = stored(sample.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(2))), "toxicity-sample")
    known = evidence(sample.where("part = 0"))
    model = ToxicityModel(known, Network())
    rows = sample.where("part = 1").orderBy("doc_id").select("text", "label").collect()
    texts, y = [r["text"].encode() for r in rows], [r["label"] for r in rows]
    if not known or len(set(y)) < 2:
        return model
    model.network.train(*_training_windows(texts, y, known))
    _fit_scale(model, texts, np.array(y, float))
    return model


def _fit_scale(model: ToxicityModel, texts: list[bytes], y: np.ndarray, steps: int = 25) -> None:
    """Logistic regression of the labels on the worst window's logit, by Newton steps with a small penalty."""
    p = np.clip(model.scorer()(texts), 1e-6, 1 - 1e-6)
    x = np.stack([np.log(p / (1 - p)), np.ones(len(y))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), np.clip(slope, -1e3, 1e3))
        w = np.clip(w, [0.05, -20], [5, 20])
    model.slope, model.bias = map(float, w)


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Packed documents with ``score``, the probability of being toxic; a null text is scored like an empty one."""
    start(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = shared.value.scorer()
        for column in batches:
            texts = utf8(column)
            yield pa.array(np.concatenate([apply(texts[k:k + 200]) for k in range(0, len(texts), 200)] or [[]]), pa.float64())

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return packed(docs, text).select("row", F.arrow_udf(score, DoubleType())(F.col(text)).alias("score"))


def toxicity_scores(spark: SparkSession, base: str, cut: float = 0.5) -> DataFrame:
    """Each document's toxicity score and class, and whether it was held out from learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, base, "labels"))
    return scored(docs, model).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= cut).cast("int").alias("predicted"))
