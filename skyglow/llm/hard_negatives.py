"""Hard negatives for contrastive training, by exact integer scores.

Vectors become fixed-point integers, so that scores are exact and ties are
real ties. Scores come from packed products: the shifted components of several
candidates sit in separate fields of one wide number, so that one
multiplication serves them all, and the scores are unpacked afterwards. A
double holds 53 exact bits, which keeps these products in fast matrix code.

Anchors are taken in blocks of a fixed size. Each block is sent to all tasks,
and every task keeps only its best rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyglow.llm.common import stored
from skyglow.llm.vectors import finite, matrix, width_of
from skyglow.session import ship_package

#: Fixed-point units in 1.0, positives of an anchor, and negatives of a positive.
SCALE, POSITIVES, NEGATIVES = 256, 5, 3
#: A negative scores between these percentages of the positive's score.
BAND = (50, 95)
#: Anchors sent to the tasks at once, and candidates compared at once.
ANCHOR_BLOCK, CANDIDATE_CHUNK = 16_384, 1024
#: Anchors compared with one chunk of candidates at once.
ANCHOR_CHUNK = 1024
#: Bits of whole numbers that a double holds exactly.
EXACT_BITS = 53
LARGEST = (1 << 63) - 1


def fixed_point(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` as doubles; as Python integers where doubles would not hold the products."""
    return np.floor(scale * vectors)


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows, as 64-bit integers (limited to their range).

    Both sides are shifted to be non-negative. A field is as wide as the
    largest possible sum, so fields never run over, and what the shifts add is
    taken off again after unpacking. Numbers too wide for a double are
    multiplied as Python integers.
    """
    width = anchors.shape[1]
    up_a, up_c = (int(np.abs(x).max(initial=0)) for x in (anchors, candidates))
    bits = (width * 4 * up_a * up_c).bit_length() or 1
    fields = EXACT_BITS // bits
    kind = np.int64 if fields else object
    if not fields:  # entries far beyond those of unit vectors
        anchors, candidates = (np.array([[int(v) for v in row] for row in x], object).reshape(x.shape) for x in (anchors, candidates))
        exact = anchors @ candidates.T
        return np.clip(exact, -LARGEST, LARGEST).astype(np.int64)
    groups = -(-len(candidates) // fields)
    shifted = np.zeros((groups * fields, width))
    shifted[:len(candidates)] = candidates + up_c
    wide = sum(shifted[f * groups:(f + 1) * groups] * float(1 << f * bits) for f in range(fields))
    products = ((anchors + up_a) @ wide.T).astype(kind)
    mask = (1 << bits) - 1
    unpacked = np.concatenate([products >> f * bits & mask for f in range(fields)], axis=1)[:, :len(candidates)]
    added = up_c * anchors.sum(axis=1)[:, None] + up_a * candidates.sum(axis=1) + width * up_a * up_c
    return unpacked - added.astype(kind)


def best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best rows of each group: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    sorted_group = group[order]
    start = np.flatnonzero(np.r_[True, sorted_group[1:] != sorted_group[:-1]]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.r_[start, len(order)]))
    return order[rank < count]


class _Best:
    """The best ``count`` rows of each group seen so far, and the score that a further row must reach."""

    def __init__(self, groups: int, count: int):
        self.count, self.least = count, np.full(groups, -LARGEST - 1)
        self.group, self.score, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group, score, ids) -> None:
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.ids, ids)))
        keep = best(group, score, ids, self.count)
        self.group, self.score, self.ids = group[keep], score[keep], ids[keep]
        full = np.bincount(self.group, minlength=len(self.least)) == self.count
        lowest = np.full(len(self.least), LARGEST)
        np.minimum.at(lowest, self.group, self.score)
        self.least = np.where(full, lowest, self.least)


def _search(anchors: dict, scale: int, count: int, groups: int, wanted: Callable) -> Callable:
    """Over batches of candidates, the best rows of each group; ``wanted`` yields masks of (anchor, candidate) with groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = _Best(groups, count)
        for batch in batches:
            vectors = fixed_point(matrix(batch.column("vector"), anchors["vectors"].shape[1])[0], scale)
            ids, labels = batch.column("id").to_numpy(), np.array(batch.column("label").to_pylist(), object)
            for c in range(0, len(ids), CANDIDATE_CHUNK):
                at = slice(c, c + CANDIDATE_CHUNK)
                for a in range(0, len(anchors["ids"]), ANCHOR_CHUNK):
                    rows = slice(a, a + ANCHOR_CHUNK)
                    score = packed_scores(anchors["vectors"][rows], vectors[at])
                    same = anchors["labels"][rows][:, None] == labels[at]
                    other = anchors["ids"][rows][:, None] != ids[at]
                    for group, good in wanted(rows, score, same, other, top.least):
                        i, j = np.nonzero(good)
                        if len(i):
                            top.add(group[i], score[i, j], ids[at][j])
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (top.group, top.ids, top.score)],
                                         names=["place", "id", "score"])
    return run


def _merged(found: DataFrame, count: int) -> DataFrame:
    """The best rows of each place over all tasks, ranked from 1."""
    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _positives(anchors: dict, scale: int, count: int) -> Callable:
    def wanted(rows, score, same, other, least):
        groups = np.arange(rows.start, min(rows.stop, len(anchors["ids"])))
        yield groups, same & other & (score >= least[groups][:, None])
    return _search(anchors, scale, count, len(anchors["ids"]), wanted)


def _negatives(anchors: dict, positives: np.ndarray, low: np.ndarray, high: np.ndarray, scale: int, count: int) -> Callable:
    """``positives`` holds for each anchor the places of its positives, -1 where it has fewer."""
    def wanted(rows, score, same, other, least):
        for k in range(positives.shape[1]):
            groups = positives[rows, k]
            floor = np.where(groups < 0, LARGEST, np.maximum(low[groups], least[groups]))
            yield groups, ~same & (groups >= 0)[:, None] & (score >= floor[:, None]) & (score <= high[groups][:, None])
    return _search(anchors, scale, count, len(low), wanted)


def hard_negatives(rows: DataFrame, is_anchor, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label",
                   scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which the column ``is_anchor`` holds. Their
    positives are the best ``positives`` other rows of the same label. For
    each, the best ``negatives`` rows of other labels count that score between
    the two percentages of ``band`` of the positive's score. A score is the
    inner product of ``floor(scale * x)``; ties go to the smaller id.

    Rows without id or label, and vectors that are null or hold null or
    non-finite entries, take no part. A shorter vector counts as padded with
    zeros. Ids must be whole numbers; rows with the anchor's own id are never its positives.
    Scores beyond 64 bits count as the largest number of that size.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = (rows.where(F.col(f"`{vec_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & finite(f"`{vector}`"))
              .select(F.col(f"`{vec_id}`").cast("long").alias("id"), F.col(f"`{label}`").cast("string").alias("label"),
                      F.col(f"`{vector}`").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    width, asking = width_of(usable, "vector"), usable.where("asks").drop("asks")
    blocks = max(1, -(-asking.count() * 5 // (4 * ANCHOR_BLOCK)))  # a quarter of room for uneven blocks
    results = [_block(asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b) if blocks > 1 else asking,
                      usable.drop("asks"), width, scale, positives, negatives, band) for b in range(blocks)]
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _block(asking: DataFrame, candidates: DataFrame, width: int, scale: int, positives: int, negatives: int,
           band: tuple[int, int]) -> DataFrame:
    """The hard negatives of one block of anchors, from two passes over all candidates."""
    spark, schema = asking.sparkSession, "place long, id long, score long"
    table = asking.toArrow().sort_by("id")
    anchors = {"ids": table["id"].to_numpy(), "labels": np.array(table["label"].to_pylist(), object),
               "vectors": fixed_point(matrix(table["vector"].combine_chunks(), width)[0], scale)}
    first = _merged(candidates.mapInArrow(_positives(anchors, scale, positives), schema), positives).toArrow().sort_by(
        [("place", "ascending"), ("rank", "ascending")])
    place, rank, score = (first[c].to_numpy() for c in ("place", "rank", "score"))
    of = np.full((len(anchors["ids"]), positives), -1)
    of[place, rank - 1] = np.arange(len(place))
    low = np.array([-(-band[0] * s // 100) for s in score.tolist()] + [0], np.int64)
    high = np.array([band[1] * s // 100 for s in score.tolist()] + [0], np.int64)
    found = _merged(candidates.mapInArrow(_negatives(anchors, of, low, high, scale, negatives), schema), negatives)
    pairs = spark.createDataFrame(pa.table({
        "pair": pa.array(range(len(place)), pa.int64()), "anchor_id": pa.array(anchors["ids"][place], pa.int64()),
        "positive_id": first["id"], "positive_score": first["score"]}))
    return stored(found.join(F.broadcast(pairs), F.col("place") == F.col("pair")).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")), "hard-negatives")
