"""SimHash near-duplicates, linked with BK-trees.

Each document gets a 64-bit fingerprint. Fingerprints that differ in few bits
agree on at least two of a few bit blocks, so those that share two blocks form
a shard. In each shard a BK-tree, whose children hang on edges of integer
Hamming distance, finds the fingerprints within the radius.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from skyglow.llm.common import packed, read_table, start, stored, text_function
from skyglow.llm.graph import components

SHINGLE_WORDS, MAX_BITS = 4, 4
#: A shard with more fingerprints is split on further bits. Above 2 ** 10, so that splitting always ends.
SHARD_LIMIT = 1500


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of all word shingles, repeats included, as a signed 64-bit number; 0 without words.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(shingles), 1 << 16):
        hashes = b"".join([xxhash.xxh64_digest(s, 42) for s in shingles[k:k + (1 << 16)]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


class BKTree:
    """Fingerprints under a root; a child's edge is its Hamming distance to the parent."""

    def __init__(self, code: int):
        self.codes, self.edges = [code], [{}]

    def near(self, code: int, radius: int) -> list[int]:
        """Places of the fingerprints within ``radius``; only edges that can lead to one are followed."""
        found, todo = [], [0]
        while todo:
            at = todo.pop()
            distance = (self.codes[at] ^ code).bit_count()
            if distance <= radius:
                found.append(at)
            if edges := self.edges[at]:
                todo += [to for edge, to in edges.items() if distance - radius <= edge <= distance + radius]
        return found

    def add(self, code: int) -> None:
        at = 0
        while True:
            distance = (self.codes[at] ^ code).bit_count()
            if distance not in self.edges[at]:
                break
            at = self.edges[at][distance]
        self.edges[at][distance] = len(self.codes)
        self.codes.append(code)
        self.edges.append({})


def linked(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links (fingerprint, representative) that connect what lies within ``radius``, one for each fingerprint at most."""
    unsigned = [c & 0xFFFFFFFFFFFFFFFF for c in codes]
    if len(codes) == 2:
        return [(codes[1], codes[0])] if (unsigned[0] ^ unsigned[1]).bit_count() <= radius else []
    tree, root = BKTree(unsigned[0]), list(range(len(codes)))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for k, code in enumerate(unsigned[1:], 1):
        for other in tree.near(code, radius):
            root[top(k)] = top(other)
        tree.add(code)
    return [(codes[k], codes[top(k)]) for k in range(len(codes)) if top(k) != k]


def _blocks(bits: list[int], n: int) -> list[int]:
    """Masks of ``n`` runs of nearly equal length over the given bit positions."""
    edges = [len(bits) * k // n for k in range(n + 1)]
    return [sum(1 << b for b in bits[x:y]) for x, y in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer(mask: int, radius: int) -> list[int]:
    """Masks with more bits; fingerprints within ``radius`` that agree under ``mask`` agree under one of them."""
    rest = [b for b in range(64) if not mask >> b & 1]
    return [mask | more for more in _blocks(rest, radius + 1)]


def fingerprint_links(codes: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all the distinct fingerprints ``code`` within ``radius`` bits of each other."""
    masks = [a | b for a, b in combinations(_blocks(list(range(64)), radius + 2), 2)]
    link = StructType([StructField("a", LongType()), StructField("b", LongType())])
    find = text_function(lambda: lambda found: [dict(zip("ab", x)) for x in linked(found, radius)], ArrayType(link))
    keyed = codes.select("code", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    links = []
    while True:
        keyed = keyed.withColumn("part", F.col("code").bitwiseAND(F.col("mask")))
        sizes = stored(keyed.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1"), "simhash-shards")
        small = keyed.join(sizes.where(F.col("n") <= SHARD_LIMIT), ["mask", "part"])
        shards = small.groupBy("mask", "part").agg(F.collect_list("code").alias("codes"))
        links.append(shards.select(F.explode(find("codes")).alias("link")).select("link.*"))
        large = sizes.where(F.col("n") > SHARD_LIMIT)
        masks = sorted(r["mask"] for r in large.select("mask").distinct().collect())  # at most the masks in use
        if not masks:
            break
        finer = F.create_map(*[x for m in masks for x in (
            F.lit(m), F.array(*[F.lit(_signed(f)) for f in _finer(m & 0xFFFFFFFFFFFFFFFF, radius)]))])
        keyed = (keyed.join(large, ["mask", "part"])
                 .select("code", F.explode(finer[F.col("mask")]).alias("mask")).distinct())
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``(doc_id, code, component_id)``: the fingerprint and the smallest id that its links reach.

    Links join fingerprints that differ in at most ``radius`` bits. Null texts
    and texts without words have fingerprint 0 and are linked like others.
    A null id counts only if nothing else is reachable; rows are kept as given.
    """
    start(docs.sparkSession)
    code = text_function(lambda: lambda value: fingerprint(value, shingle_words), LongType())
    coded = stored(docs.select(F.col(doc_id).alias("doc_id"), code(F.col(text)).alias("code")), "simhash-codes")
    firsts = stored(coded.groupBy("code").agg(F.min("doc_id").alias("first")), "simhash-firsts")
    roots = components(fingerprint_links(firsts.select("code"), radius), "simhash-links")
    rooted = (firsts.join(roots.withColumnRenamed("node", "code"), "code", "left")
              .withColumn("root", F.coalesce("root", "code")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return coded.join(rooted.join(smallest, "root").select("code", "component_id"), "code").select(
        "doc_id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without those that a smaller id stands for, with their columns as they are.

    Rows with a null id are kept, and so are all rows of the smallest id.
    """
    found = near_duplicates(docs, text, doc_id)
    gone = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("gone_id")).distinct()
    rows = packed(docs, doc_id).join(gone, F.col(doc_id) == F.col("gone_id"), "left_anti")
    return rows.select("row.*")


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Each document with its fingerprint in hexadecimal and the smallest document id linked with it."""
    found = near_duplicates(read_table(spark, base, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
