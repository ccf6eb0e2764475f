"""Near-duplicate vectors, found with an inverted multi-index.

Vectors are cut into two halves, and each half has a codebook of its own; a
pair of codes is a cell of the product grid. A vector visits the cells nearest
to it, in order of their summed distance, until the wanted recall is reached,
and meets the vectors there. Every meeting is decided by the exact cosine.

Large groups of near-copies would meet each other in one cell. They are found
beforehand as tight balls: if all members lie within half the allowed angle of
a centre, all of them are linked, and nothing has to be compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.common import read_table, stored
from skyglow.llm.graph import components
from skyglow.llm.vectors import matrix, sampled, units, width_of
from skyglow.session import ship_package

MIN_COSINE = 0.93
#: Chance that a link whose cosine is exactly the limit is found; closer links are found more surely.
RECALL = 0.97
#: Codebooks and ball centres are fitted on about so many vectors.
SAMPLE_ROWS = 20_000
#: Vectors a grid cell should hold on average, and the most codes of one half.
CELL_ROWS, MAX_CODES = 512, 1024
#: Members in the sample from which a tight ball is set apart.
BALL_ROWS = 8
#: Vectors of one grid row that one task holds; more are split into blocks.
BLOCK_ROWS = 16_384
#: Visiting vectors compared at once.
CHUNK = 512
#: Allowance for rounding in angles near a limit.
SLACK = 1e-9


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves, the number of cells to visit, and the ball centres of each label."""

    width: int
    books: tuple[np.ndarray, np.ndarray]
    visits: int
    centres: dict[str, tuple[np.ndarray, np.ndarray]]


def _distances(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return (book * book).sum(axis=1) - 2 * half @ book.T


def codebook(half: np.ndarray, codes: int, rng: np.random.Generator, passes: int = 12) -> np.ndarray:
    """Centres of ``codes`` clusters of the rows (Lloyd's algorithm from random rows)."""
    book = half[rng.choice(len(half), min(codes, len(half)), replace=False)].copy()
    for _ in range(passes):
        near = _distances(half, book).argmin(axis=1)
        for k in np.unique(near):
            book[k] = half[near == k].mean(axis=0)
    return book


def nearest_cells(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The codes ``(first, second)`` of the ``count`` nearest cells of each row, nearest first.

    Codes of each half are sorted by distance. A cell of ranks (r, s) comes
    after r * s - 1 others at least, so only pairs with r * s <= count matter.
    """
    half = books[0].shape[1]
    first, second = _distances(rows[:, :half], books[0]), _distances(rows[:, half:], books[1])
    order = [np.argsort(d, axis=1, kind="stable")[:, :count] for d in (first, second)]
    ranks = np.array([(r, s) for r in range(order[0].shape[1]) for s in range(order[1].shape[1])
                      if (r + 1) * (s + 1) <= count])
    one, two = order[0][:, ranks[:, 0]], order[1][:, ranks[:, 1]]
    total = np.take_along_axis(first, one, 1) + np.take_along_axis(second, two, 1)
    best = np.argsort(total, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(one, best, 1), np.take_along_axis(two, best, 1)


def visits_for_recall(rows: np.ndarray, books, min_cosine: float, recall: float, rng: np.random.Generator) -> int:
    """How many cells a vector must visit to meet a share ``recall`` of vectors at exactly ``min_cosine`` from it."""
    away = rng.normal(size=rows.shape)
    away = units(away - (away * rows).sum(axis=1, keepdims=True) * rows)
    moved = min_cosine * rows + math.sqrt(1 - min_cosine ** 2) * away
    cells = len(books[0]) * len(books[1])
    one, two = nearest_cells(moved, books, 1)
    count = min(16, cells)
    while True:
        first, second = nearest_cells(rows, books, count)
        hit = (first == one) & (second == two)
        rank = np.where(hit.any(axis=1), hit.argmax(axis=1) + 1, cells)
        wanted = int(np.quantile(rank, recall, method="higher"))
        if wanted <= count or count == cells:
            return min(wanted, count)
        count = min(2 * count, cells)


def ball_centres(rows: np.ndarray, min_cosine: float, least: int = BALL_ROWS) -> np.ndarray:
    """Centres of groups of at least ``least`` rows that lie within half the allowed angle of their centre."""
    near = math.cos(math.acos(min_cosine) / 2)
    left, centres = rows, []
    while len(left) >= least:
        counts = np.concatenate([(left[k:k + CHUNK] @ left.T >= near).sum(axis=1) for k in range(0, len(left), CHUNK)])
        rest = np.ones(len(left), bool)
        for k in np.argsort(-counts, kind="stable"):
            if counts[k] < least:
                break
            members = rest & (left @ left[k] >= near)
            if members.sum() >= least:
                centre = units(left[members].mean(axis=0, keepdims=True))[0]
                centres.append(centre)
                rest &= left @ centre < near
        if rest.all():
            break
        left = left[rest]
    return np.array(centres).reshape(-1, rows.shape[1])


def fit_index(rows: DataFrame, min_cosine: float, recall: float, seed: int = 42) -> MultiIndex:
    """Codebooks, visits and ball centres from a bounded sample of ``rows(id, label, vector)``."""
    width = max(2, width_of(rows, "vector"))
    usable = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull())
    total, table = usable.count(), sampled(usable, SAMPLE_ROWS, "id").select("label", "vector").toArrow()
    vectors, good = matrix(table["vector"].combine_chunks(), width)
    vectors = units(vectors)
    good &= vectors.any(axis=1)
    vectors, labels = vectors[good], np.array(table["label"].to_pylist(), object)[good]
    if not len(vectors):
        vectors = np.zeros((1, width))
        labels = np.array([""], object)
    rng = np.random.default_rng(seed)
    codes = min(MAX_CODES, math.ceil(math.sqrt(total / CELL_ROWS)) or 1)
    half = width // 2
    books = codebook(vectors[:, :half], codes, rng), codebook(vectors[:, half:], codes, rng)
    visits = visits_for_recall(vectors[rng.permutation(len(vectors))[:2000]], books, min_cosine, recall, rng)
    centres, start = {}, 0
    for label in sorted(set(labels)):
        found = ball_centres(vectors[labels == label], min_cosine)
        centres[label] = (np.arange(start, start + len(found)), found)
        start += len(found)
    return MultiIndex(width, books, visits, centres)


_VISIT = pa.struct([("place", pa.int32()), ("cells", pa.list_(pa.int32()))])
_PLACES = "place int, cell int, visits array<struct<place:int,cells:array<int>>>"


def _places(index: MultiIndex, min_cosine: float):
    """Adds to each batch where a vector lives and which places it visits.

    A place is a row of the grid (its first code) or a ball (-1, -2, ...). Of
    two vectors in different cells, or balls, the one with the higher code
    visits the other, and vectors outside of balls visit balls, so that no pair meets twice.
    """
    angle = math.acos(min_cosine)
    inside, reach = math.cos(angle / 2) + SLACK, math.cos(min(1.5 * angle, math.pi)) - SLACK

    def one(vectors: np.ndarray, label: str | None) -> list[tuple]:
        numbers, centres = index.centres.get(label, ((), np.zeros((0, index.width))))
        balls = vectors @ centres.T
        home = balls.argmax(axis=1) if len(numbers) else np.zeros(len(vectors), int)
        core = balls.max(axis=1, initial=-1) >= inside
        first, second = nearest_cells(vectors, index.books, index.visits)
        out = []
        for k in range(len(vectors)):
            near = np.flatnonzero(balls[k] >= reach)
            if core[k]:
                visits = {-1 - int(numbers[b]): [0] for b in near if b <= home[k]}
                out.append((-1 - int(numbers[home[k]]), 0, visits))
                continue
            visits = {-1 - int(numbers[b]): [0] for b in near}
            own = first[k, 0], second[k, 0]
            for cell in zip(first[k], second[k]):
                if cell <= own:
                    visits.setdefault(int(cell[0]), []).append(int(cell[1]))
            out.append((int(own[0]), int(own[1]), visits))
        return out

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, good = matrix(batch.column("vector"), index.width)
            vectors = units(vectors)
            labels = np.array(batch.column("label").to_pylist(), object)
            good &= vectors.any(axis=1) & batch.column("label").is_valid().to_numpy(zero_copy_only=False)
            found: list = [(None, None, {})] * len(vectors)
            for label in set(labels[good]):
                at = np.flatnonzero(good & (labels == label))
                for k in range(0, len(at), CHUNK):
                    part = at[k:k + CHUNK]
                    for row, places in zip(part, one(vectors[part], label)):
                        found[row] = places
            visits = [[{"place": p, "cells": c} for p, c in v.items()] for _, _, v in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.int32()),
                 pa.array(visits, pa.list_(_VISIT))], names=[*batch.schema.names, "place", "cell", "visits"])
    return add


def _together(links: np.ndarray) -> np.ndarray:
    """For each column the first column that it is connected with through rows of the boolean matrix."""
    label, none = np.arange(links.shape[1]), links.shape[1]
    while True:
        low = np.where(links, label, none).min(axis=1, initial=none)
        new = np.minimum(label, np.where(links, low[:, None], none).min(axis=0, initial=none))
        new = new[new]
        if (new == label).all():
            return label
        label = new


class _Block:
    """The vectors that live in one block of a place; counts their links and keeps what connects them."""

    def __init__(self, table: pa.Table, width: int, min_cosine: float):
        self.vectors, self.cells = units(matrix(table["vector"].combine_chunks(), width)[0]), table["cell"].to_numpy()
        self.keys, self.nodes = table["key"].to_numpy(), table["node"].to_numpy()
        self.min_cosine, self.links = min_cosine, np.zeros(len(self.keys), np.int64)
        self.members = {c: np.flatnonzero(self.cells == c) for c in np.unique(self.cells)}
        self.edges: set[tuple[int, int]] = set()
        if table["place"][0].as_py() >= 0:  # members of a ball are linked anyway
            self.meet(self.vectors, table["cells"].to_pylist(), self.nodes, self.links, own=True)

    def meet(self, vectors, cells, nodes, links, own: bool = False) -> None:
        """Compare visitors with the members of the cells they visit; ``own`` if the visitors live here."""
        visitors: dict[int, list[int]] = {}
        for row, wanted in enumerate(cells):
            for cell in wanted:
                if cell in self.members:
                    visitors.setdefault(cell, []).append(row)
        for cell, rows in visitors.items():
            members = self.members[cell]
            for k in range(0, len(rows), CHUNK):
                part = np.array(rows[k:k + CHUNK])
                linked = vectors[part] @ self.vectors[members].T >= self.min_cosine
                if own:  # within a cell each pair counts once
                    linked &= (self.cells[part] != cell)[:, None] | (part[:, None] < members)
                if linked.any():
                    self._note(part, members, linked, nodes, links)

    def _note(self, rows, members, linked, nodes, links) -> None:
        np.add.at(links, rows, linked.sum(axis=1))
        np.add.at(self.links, members, linked.sum(axis=0))
        some, those = linked.any(axis=1), linked.any(axis=0)
        linked, rows, members = linked[some][:, those], rows[some], members[those]
        first = members[linked.argmax(axis=1)]
        self.edges.update(zip(nodes[rows].tolist(), self.nodes[first].tolist()))
        self.edges.update(zip(self.nodes[members].tolist(), self.nodes[members[_together(linked)]].tolist()))

    def found(self) -> pa.RecordBatch:
        edges = [e for e in self.edges if e[0] != e[1]]
        self.edges = set()
        return _found(self.keys, self.links, edges)


def _found(keys, links, edges=()) -> pa.RecordBatch:
    """Link counts of vectors, and edges between them, in one batch."""
    some = links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array([*keys[some].tolist(), *[a for a, _ in edges]], pa.int64()),
         pa.array([*links[some].tolist(), *[0] * len(edges)], pa.int64()),
         pa.array([*[None] * int(some.sum()), *[b for _, b in edges]], pa.int64())], names=["key", "links", "other"])


def _compare(width: int, min_cosine: float):
    """Over rows sorted by spot, inhabitants before visitors: hold the inhabitants of a spot, pass the visitors by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spot, waiting, block = None, [], None
        for batch in batches:
            spots = batch.column("spot").dictionary_encode()
            marks = 2 * spots.indices.to_numpy().astype(np.int64) + batch.column("visitor").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
            for start, end in zip(edges, edges[1:]):
                if start == end:
                    continue
                here, part = batch.column("spot")[start].as_py(), pa.Table.from_batches([batch.slice(start, end - start)])
                if here != spot:
                    if waiting:
                        block = _Block(pa.concat_tables(waiting), width, min_cosine)
                    if block:
                        yield block.found()
                    spot, waiting, block = here, [], None
                if not marks[start] % 2:
                    waiting.append(part)
                    continue
                if waiting:
                    block, waiting = _Block(pa.concat_tables(waiting), width, min_cosine), []
                if block:
                    links = np.zeros(len(part), np.int64)
                    block.meet(units(matrix(part["vector"].combine_chunks(), width)[0]), part["cells"].to_pylist(),
                               part["node"].to_numpy(), links)
                    yield _found(part["key"].to_numpy(), links)
        if waiting:
            block = _Block(pa.concat_tables(waiting), width, min_cosine)
        if block:
            yield block.found()
    return run


def _meetings(homes: DataFrame, visited_balls: list[int]) -> DataFrame:
    """One row for each vector and block that it lives in or visits."""
    own = F.col("visit.place") == F.col("place")
    blocks = (homes.groupBy("label", "place").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
              .select(F.col("label").alias("to_label"), F.col("place").alias("to_place"), "blocks"))
    rows = (homes.withColumn("visit", F.explode("visits"))
            .where((F.col("visit.place") >= 0) | F.col("visit.place").isin(visited_balls))
            .join(blocks, (F.col("label") == F.col("to_label")) & (F.col("visit.place") == F.col("to_place")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("home", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")))
    # A pair from two blocks of one cell meets where the lower block lives; members of one ball never need to.
    again = own & ((F.col("block") > F.col("home")) | ((F.col("place") < 0) & (F.col("block") != F.col("home"))))
    cells = F.when(again, F.array_remove("visit.cells", F.col("cell"))).otherwise(F.col("visit.cells"))
    return (rows.withColumn("cells", cells).withColumn("visitor", ~(own & (F.col("block") == F.col("home"))))
            .where(~F.col("visitor") | (F.size("cells") > 0))
            .select(F.concat_ws(" ", "to_place", "block", "label").alias("spot"), "visitor", "key", "node",
                    F.col("to_place").alias("place"), "cell", "cells", "vector"))


def linked_vectors(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", label: str = "label",
                   min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for every row.

    ``n_links`` counts the other rows of the same label whose cosine is at
    least ``min_cosine``; ``component_id`` is the smallest id reachable by
    links. Links are exact; a share of about ``recall`` of those right at the
    limit is found, and nearly all closer ones.

    Rows without label, and vectors that are null, zero or hold null or
    non-finite entries, link with nothing. A shorter vector counts as padded
    with zeros. Each row counts by itself, also if its id is null or repeated.
    """
    ship_package(rows.sparkSession)
    given = rows.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{label}`").cast("string").alias("label"),
                        F.col(f"`{vector}`").alias("vector"))
    index = fit_index(given, min_cosine, recall)
    schema = f"id {given.schema['id'].dataType.simpleString()}, label string, vector {given.schema['vector'].dataType.simpleString()}, "
    coded = stored(given.mapInArrow(_places(index, min_cosine), schema + _PLACES)
                   .withColumn("key", F.monotonically_increasing_id()), "vector-places")
    # At most as many balls as the sample has groups.
    first = F.min_by("key", F.struct(F.col("id").isNull(), "id", "key"))
    balls = F.broadcast(stored(coded.where("place < 0").groupBy(F.col("place").alias("ball"))
                               .agg(first.alias("ball_node"), F.count("*").alias("members")), "vector-balls"))
    homes = (coded.where(F.col("place").isNotNull()).join(balls, F.col("place") == F.col("ball"), "left")
             .withColumn("node", F.coalesce("ball_node", "key")))
    asked = (coded.select("place", F.explode("visits").alias("visit")).where("visit.place < 0 and visit.place != place")
             .select("visit.place").distinct().collect())
    met = _meetings(homes, [r["place"] for r in asked])
    found = stored(met.repartition("spot").sortWithinPartitions("spot", "visitor")
                   .mapInArrow(_compare(index.width, min_cosine), "key long, links long, other long"), "vector-links")
    roots = components(found.where("other is not null").select(F.col("key").alias("a"), F.col("other").alias("b")), "vector-groups")
    named = stored(roots.join(coded.select("key", "id"), F.col("node") == F.col("key")).select("node", "root", "id"), "vector-roots")
    groups = named.join(named.groupBy("root").agg(F.min("id").alias("component")), "root").select("node", "component")
    ball_groups = F.broadcast(balls.join(groups, F.col("ball_node") == F.col("node"), "left")
                              .join(coded.select("key", F.col("id").alias("ball_id")), F.col("ball_node") == F.col("key"))
                              .select("ball", "members", F.coalesce("component", "ball_id").alias("ball_component")))
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    return (coded.select("key", "id", "place").join(counts, "key", "left")
            .join(groups, F.col("key") == F.col("node"), "left")
            .join(ball_groups, F.col("place") == F.col("ball"), "left")
            .select(F.col("id").alias("vec_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("members") - 1, F.lit(0))).alias("n_links"),
                    F.coalesce("ball_component", "component", "id").alias("component_id")))


def vector_components(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding with its number of near-duplicates and the smallest id of its group, which alone is kept."""
    found = linked_vectors(read_table(spark, base, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
