"""Removal of lines that many documents share.

Two Bloom filters find the suspects: one of line hashes seen once, one of
those seen twice or more. Only lines that the second filter holds are shuffled,
to count exactly in how many documents they stand and to choose the document
that keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skyglow.llm.common import packed, read_table, start, text_function, utf8, with_text

#: Bits of each filter (16 MB). Past some ten million different lines more of them are shuffled; results stay exact.
FILTER_BITS = 27
#: Each filter is merged in this many parts.
PART_BITS = 8
#: Rows of one very common line are spread over so many tasks when they meet the document that keeps the line.
SPREAD = 16
#: A shared line has at least this many characters and stands in at least so many documents.
MIN_CHARS, MIN_DOCS = 40, 5


def long_keys(text: bytes | None, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Number and key of each line whose key is long enough: stripped of ASCII space, A-Z in lower case."""
    for k, line in enumerate((text or b"").lower().split(b"\n")):
        key = line.strip()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
            yield k, key


def _spot(key: bytes) -> int:
    return xxhash.xxh3_64_intdigest(key) >> (64 - FILTER_BITS)


def _filter_parts(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """For each part of the filters, the bits that the lines of these documents set once, and more often."""
    in_part = FILTER_BITS - PART_BITS
    for batch in batches:
        spots = np.fromiter((_spot(key) for text in utf8(batch.column(0))
                             for key in {key for _, key in long_keys(text, min_chars)}), np.int64)
        bits, times = np.unique(spots, return_counts=True)
        edges = np.searchsorted(bits, np.arange((1 << PART_BITS) + 1) << in_part)
        parts = [(k, bits[a:b] & ((1 << in_part) - 1), times[a:b])
                 for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([k for k, _, _ in parts], pa.int32()),
            "seen": pa.array([b.astype(np.int32).tobytes() for _, b, _ in parts], pa.binary()),
            "twice": pa.array([b[n > 1].astype(np.int32).tobytes() for _, b, n in parts], pa.binary())})


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the bits of each part; a bit set in two places moves from the first filter into the second."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    size = 1 << (FILTER_BITS - PART_BITS)
    for batch in batches:
        for part, seen, twice in zip(*(c.to_pylist() for c in batch.columns)):
            once_bits, twice_bits = filters.setdefault(part, (np.zeros(size, bool), np.zeros(size, bool)))
            new = np.frombuffer(seen, np.int32)
            twice_bits[new[once_bits[new]]] = True
            twice_bits[np.frombuffer(twice, np.int32)] = True
            once_bits[new] = True
    for part, (_, twice_bits) in filters.items():
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                          "bits": pa.array([np.packbits(twice_bits).tobytes()], pa.binary())})


def twice_seen_filter(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS) -> np.ndarray:
    """The filter of line hashes seen in two documents or more, as packed bits of a fixed size."""
    parts = (docs.select(text)
             .mapInArrow(lambda batches: _filter_parts(batches, min_chars), "part int, seen binary, twice binary")
             .repartition(1 << PART_BITS, "part").mapInArrow(_merge_parts, "part int, bits binary"))
    size = 1 << (FILTER_BITS - PART_BITS - 3)
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in parts.collect():
        out[row["part"] * size:(row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = MIN_CHARS,
                 min_docs: int = MIN_DOCS) -> DataFrame:
    """Rows ``(doc_id, lines)``: 128-bit keys of the shared lines that a document loses, as one binary value.

    Rows with the same id count as separate documents and keep or lose a line
    together; a null id counts as the smallest.
    """
    spark = docs.sparkSession
    start(spark)
    suspects = spark.sparkContext.broadcast(twice_seen_filter(docs, text, min_chars))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = suspects.value
        for batch in batches:
            rows, keys = [], []
            for row, value in enumerate(utf8(batch.column(1))):
                for key in {key for _, key in long_keys(value, min_chars)}:
                    spot = _spot(key)
                    if bits[spot >> 3] >> (7 - (spot & 7)) & 1:
                        rows.append(row)
                        keys.append(xxhash.xxh3_128_digest(key))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())),
                                              pa.array(keys, pa.binary())], ["id", "line"])

    found = docs.select(F.col(doc_id).cast("long").alias("id"), text).mapInArrow(suspected, "id long, line binary")
    kept_by = (found.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
               .where((F.col("n") >= min_docs) & F.col("keeper").isNotNull()))
    spread = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    kept_by = kept_by.select("line", "keeper", spread.alias("slice"))
    found = found.withColumn("slice", F.coalesce(F.pmod(F.xxhash64("id"), F.lit(SPREAD)), F.lit(0)).cast("int"))
    lost = found.join(kept_by, ["line", "slice"]).where(F.coalesce(F.col("id") < F.col("keeper"), F.lit(True)))
    return lost.groupBy("id").agg(F.array_join(F.transform(F.collect_set("line"), F.hex), "").alias("lines"))


def without_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = MIN_CHARS,
                         min_docs: int = MIN_DOCS) -> DataFrame:
    """Packed documents with the text left after shared lines are removed.

    A line's key is the line without ASCII white space at its ends and with
    A-Z in lower case. Keys of ``min_chars`` characters or more that stand in
    ``min_docs`` documents or more keep their lines only in the document with
    the largest id. Columns: ``row`` (the input columns), ``n_lines`` (before),
    ``n_dropped`` and ``kept`` (the other lines; null for a null text, which
    counts as one empty line).
    """
    lost = shared_lines(docs, text, doc_id, min_chars, min_docs)

    def make():
        def clean(value: bytes | None, lines: bytes | None) -> tuple:
            if value is None:
                return 1, 0, None
            parts = value.split(b"\n")
            if lines is None:
                return len(parts), 0, value.decode("utf-8", "replace")
            raw = bytes.fromhex(lines.decode())
            keys = {raw[i:i + 16] for i in range(0, len(raw), 16)}
            gone = {k for k, key in long_keys(value, min_chars) if xxhash.xxh3_128_digest(key) in keys}
            kept = b"\n".join([x for k, x in enumerate(parts) if k not in gone])
            return len(parts), len(gone), kept.decode("utf-8", "replace")
        return clean

    clean = text_function(make, StructType([StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
                                            StructField("kept", StringType())]))
    rows = packed(docs, text).withColumn("id", F.col(f"row.`{doc_id}`").cast("long"))
    lost = lost.withColumnRenamed("id", "lost_id")
    joined = rows.join(lost, F.col("id").eqNullSafe(F.col("lost_id")), "left")
    return joined.withColumn("out", clean(F.col(text), F.col("lines"))).select("row", "out.*")


def drop_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents, all of them and with all their columns, without the lines that they lose."""
    return with_text(without_shared_lines(docs, text, doc_id), docs.columns, text, "kept")


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each document with its number of lines, the lines it loses and a digest of what stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return without_shared_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
