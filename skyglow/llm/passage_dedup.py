"""Removal of passages that an earlier document already holds, by super-k-mers.

A window is a run of words. Its minimiser is the smallest hash of the short
word sequences inside it; consecutive windows mostly share one and travel
together, packed as one string, to the minimiser's bucket. There all windows of
a bucket are sorted, which brings equal ones together exactly. Minimisers that
occur only once in the corpus cannot belong to a repeated window; a bit map of
the others keeps their strings from being sent at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skyglow.llm.common import packed, read_table, start, stored, text_function, utf8, with_text

#: Words in a window, in the sequences its minimiser is chosen from, and most windows in one packed string.
WINDOW, SEQUENCE, MAX_RUN = 50, 8, 256
#: Bits of the map of repeated minimisers: 16 for each of them, but at most 128 MB in all.
MIN_MAP_BITS, MAX_MAP_BITS = 20, 30
#: Minimisers with over this share of all repeated ones, and over this count, are frequent: at most 20,000 of them exist.
FREQUENT_SHARE, FREQUENT_LEAST = 1 / 20_000, 300


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word. Hashing a short word again costs less than looking it up."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, built from runs of the powers of two in ``size``."""
    power, done, out = words, 0, None
    step = 1
    while step <= size:
        if size & step:
            out = power if out is None else _mix(out[:len(power) - done]) * np.uint64(0x9E3779B97F4A7C15) + power[done:]
            done += step
        if 2 * step <= size:
            power = _mix(power[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) + power[step:])
        step *= 2
    return _mix(out)


def minimisers(words: np.ndarray, window: int = WINDOW, sequence: int = SEQUENCE) -> np.ndarray:
    """The minimiser of each window."""
    low, wide, width = sequence_hashes(words, sequence), 1, window - sequence + 1
    while 2 * wide <= width:
        low = np.minimum(low[:-wide], low[wide:])
        wide *= 2
    return np.minimum(low[:len(low) - (width - wide)], low[width - wide:]) if width > wide else low


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of equal minimisers, none longer than ``MAX_RUN``."""
    edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    begin, end = np.concatenate([[0], edges]), np.concatenate([edges, [len(keys)]])
    if (end - begin).max() > MAX_RUN:
        begin = np.concatenate([np.arange(a, b, MAX_RUN) for a, b in zip(begin, end)])
        end = np.concatenate([begin[1:], [len(keys)]])
    return begin, end


def _spans(starts: np.ndarray, window: int) -> bytes:
    """Sorted first words of windows as merged word ranges (begin, end), packed as 32-bit pairs."""
    gaps = np.flatnonzero(np.diff(starts) > 1)
    begin, last = starts[np.concatenate([[0], gaps + 1])], starts[np.concatenate([gaps, [len(starts) - 1]])]
    return np.stack([begin, last + window], axis=1).astype(np.int32).tobytes()


def repeated_minimisers(docs: DataFrame, text: str, window: int) -> tuple[np.ndarray, int, np.ndarray]:
    """A bit map of the minimisers that occur more than once, its size in bits as a power of two, and the frequent ones."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for value in utf8(batch.column(0)):
                words = (value or b"").split()
                if len(words) >= window:
                    keys = minimisers(word_hashes(words), window)
                    found.append(keys[runs(keys)[0]])
            yield pa.RecordBatch.from_pydict({"key": pa.array(np.concatenate(found).view(np.int64))})

    counts = docs.select(text).mapInArrow(emit, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    counts = stored(counts, "passage-minimisers")
    n, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = counts.where(F.col("n") > max(FREQUENT_LEAST, total * FREQUENT_SHARE)).select("key").collect()
    bits = min(MAX_MAP_BITS, max(MIN_MAP_BITS, (16 * n).bit_length()))
    place = F.shiftrightunsigned("key", 64 - bits)
    parts = (counts.groupBy(F.shiftright(place, 15).alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits")).collect())
    bit_map = np.zeros(1 << (bits - 3), np.uint8)
    for row in parts:
        bit_map[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bit_map, bits, np.sort(np.array([r["key"] for r in frequent], np.int64).view(np.uint64))


#: What travels to a bucket: packed words of a run of windows that begins at word ``first``; for a window of a
#: frequent minimiser no words but the places where it begins in the document; for what is decided, only ``spans``.
PARCEL = "bucket long, id long, first int, words binary, places binary, spans binary"


def _parcels(batches: Iterator[pa.RecordBatch], found, window: int) -> Iterator[pa.RecordBatch]:
    bit_map, bits, frequent = found.value
    for batch in batches:
        out: list[tuple] = []
        often: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ids = batch.column(0).to_pylist()
        for row, value in enumerate(utf8(batch.column(1))):
            words = (value or b"").split()
            if len(words) < window or ids[row] is None:
                continue
            hashed = word_hashes(words)
            keys = minimisers(hashed, window)
            begin, end = runs(keys)
            run_keys = keys[begin]
            place = run_keys >> np.uint64(64 - bits)
            repeated = bit_map[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
            common = np.isin(run_keys, frequent) & repeated
            for k in np.flatnonzero(repeated & ~common):
                out.append((int(run_keys[k].view(np.int64)), ids[row], int(begin[k]),
                            b" ".join(words[begin[k]:end[k] + window - 1]), None, None))
            if common.any():
                starts = np.concatenate([np.arange(begin[k], end[k]) for k in np.flatnonzero(common)])
                often.append((sequence_hashes(hashed, window)[starts], np.full(len(starts), row), starts))
        if often:
            out += _windows_of_batch(ids, window, *map(np.concatenate, zip(*often)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, _PARCEL_TYPES)],
                                         ["bucket", "id", "first", "words", "places", "spans"])


_PARCEL_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def _windows_of_batch(ids: list[int], window: int, keys: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> list[tuple]:
    """Parcels for windows with frequent minimisers.

    Of equal windows in a batch only the smallest document's has to be looked
    up; the others are repeated for certain. So however many documents share
    a window, its bucket gets one row from each batch.
    """
    doc = np.array([x if x is not None else 0 for x in ids], np.int64)[rows]
    order = np.lexsort((starts, doc, keys))
    keys, rows, starts, doc = keys[order], rows[order], starts[order], doc[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    smallest = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    open_, out = doc == smallest, []
    edges = np.flatnonzero(new[open_])
    k_open, s_open, d_open = keys[open_], starts[open_], doc[open_]
    for a, b in zip(edges, [*edges[1:], len(k_open)]):
        out.append((int(k_open[a].view(np.int64)), int(d_open[a]), 0, None, s_open[a:b].astype(np.int32).tobytes(), None))
    rest = np.flatnonzero(~open_)
    rest = rest[np.lexsort((starts[rest], rows[rest]))]
    cuts = np.flatnonzero(np.diff(rows[rest])) + 1
    for part in np.split(rest, cuts) if len(rest) else []:
        bucket = int(_mix(np.array([rows[part[0]] * 7919 + starts[part[0]]], np.uint64)).view(np.int64)[0])
        out.append((bucket, int(doc[part[0]]), 0, None, None, _spans(starts[part], window)))
    return out


def _sorted_buckets(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word ranges of repeated windows from parcels sorted by bucket; a bucket is never cut between two steps."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        keys = table.column("bucket").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        rest = table.slice(cut)
        if cut:
            yield _repeated(table.slice(0, cut), window)
    if rest is not None and len(rest):
        yield _repeated(rest, window)


def _repeated(table: pa.Table, window: int) -> pa.RecordBatch:
    buckets, ids = table.column("bucket").to_numpy(), table.column("id").to_numpy()
    first = table.column("first").to_numpy()
    places, spans = table.column("places").to_pylist(), table.column("spans").to_pylist()
    # A parcel with places has its window's own hash as bucket; nothing else is in there.
    single = np.flatnonzero([x is not None for x in places])
    keys, rows, starts = np.zeros(len(single), np.uint64), single, np.full(len(single), -1)
    strings = table.column("words").to_pylist()
    sent = np.flatnonzero([x is not None for x in strings])
    if len(sent):
        # All strings are hashed as one; windows that reach into the next string are left out.
        n_words = np.array([strings[k].count(b" ") + 1 for k in sent])
        found = sequence_hashes(word_hashes(b" ".join([strings[k] for k in sent]).split(b" ")), window)
        within = np.arange(n_words.sum()) - np.repeat(np.cumsum(n_words) - n_words, n_words)
        whole = np.flatnonzero(within <= np.repeat(n_words, n_words) - window)
        row = np.repeat(sent, n_words)[whole]
        keys, rows = np.concatenate([keys, found[whole]]), np.concatenate([rows, row])
        starts = np.concatenate([starts, within[whole] + first[row]])
    out = [(int(ids[row]), x) for row, x in enumerate(spans) if x is not None]
    if len(keys):
        order = np.lexsort((ids[rows], keys, buckets[rows]))
        keys, rows, starts = keys[order], rows[order], starts[order]
        at = buckets[rows]
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (at[1:] != at[:-1])])
        smallest = ids[rows[np.flatnonzero(new)]][np.cumsum(new) - 1]
        gone = np.flatnonzero(ids[rows] > smallest)
        gone = gone[np.lexsort((starts[gone], rows[gone]))]
        for part in np.split(gone, np.flatnonzero(np.diff(rows[gone])) + 1) if len(gone) else []:
            row = rows[part[0]]
            begun = np.sort(np.frombuffer(places[row], np.int32)) if places[row] is not None else starts[part]
            out.append((int(ids[row]), _spans(begun, window)))
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in out], pa.int64()), pa.array([x for _, x in out], pa.binary())],
                                      ["id", "spans"])


def repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``(id, spans)``: for each document the word ranges of windows that also begin in a document with a smaller id."""
    spark = docs.sparkSession
    start(spark)
    found = spark.sparkContext.broadcast(repeated_minimisers(docs, text, window))
    parcels = (docs.select(F.col(doc_id).cast("long").alias("id"), text)
               .mapInArrow(lambda batches: _parcels(batches, found, window), PARCEL))
    spans = (parcels.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda batches: _sorted_buckets(batches, window), "id long, spans binary"))
    return spans.groupBy("id").agg(F.array_join(F.transform(F.collect_list("spans"), F.hex), "").alias("spans"))


def without_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Packed documents with ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.

    A word is removed if a window over it also begins in a document with a
    smaller id; windows are judged on the input. Windows are compared by two
    64-bit hashes. Null texts have no words; documents without id keep theirs
    and count for no other; rows with the same id are not compared.
    """
    spans = repeated_spans(docs, text, doc_id, window).withColumnRenamed("id", "span_id")

    def make():
        def cut(value: bytes | None, packed_spans: bytes | None) -> tuple:
            words = (value or b"").split()
            if packed_spans is None:
                return len(words), 0, b" ".join(words).decode("utf-8", "replace")
            edge = np.zeros(len(words) + 1, np.int32)
            for a, b in np.frombuffer(bytes.fromhex(packed_spans.decode()), np.int32).reshape(-1, 2):
                if b <= len(words):
                    edge[a] += 1
                    edge[b] -= 1
            keep = np.cumsum(edge[:-1]) == 0
            kept = [words[k] for k in np.flatnonzero(keep)]
            return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")
        return cut

    cut = text_function(make, StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                                          StructField("kept", StringType())]))
    rows = packed(docs, text).withColumn("id", F.col(f"row.`{doc_id}`").cast("long"))
    joined = rows.join(spans, F.col("id") == F.col("span_id"), "left")
    return joined.withColumn("out", cut(F.col(text), F.col("spans"))).select("row", "out.*")


def drop_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents, all of them and with all their columns, without the passages that earlier ones hold."""
    return with_text(without_repeated_passages(docs, text, doc_id), docs.columns, text, "kept")


def passage_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each document with its number of words, the words removed as repeated and a digest of those kept."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed",
                                                  F.sha2("kept", 256).alias("kept_sha256"))
