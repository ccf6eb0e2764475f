"""Benchmark decontamination with a generalised suffix automaton.

The automaton holds all word sequences of the benchmark items. A document's
words run through it once; the length of the longest match that ends at each
word tells which words lie in a copied passage.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from skyglow.llm.common import packed, read_table, start, stored, text_function, with_text

#: Copied passages have at least this many words; a shorter item counts as a whole.
WINDOW = 13
#: Text of one automaton; a larger benchmark is matched in several, one after the other.
MAX_BLOCK_BYTES = 8_000_000
#: Letters A-Z in lower case, other ASCII but digits and a-z as space, so that split() gives the words.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Automaton:
    """A generalised suffix automaton over words that tells which items a matched sequence comes from.

    Nearly all states have one next word. That word and its state lie in
    arrays; only states with several next words have a dictionary.
    """

    def __init__(self, texts: list[list[bytes]], window: int):
        self.window, self.words = window, {}
        self.next_word, self.next_state, self.link, self.length = (array("i", [x]) for x in (-1, 0, -1, 0))
        self.more: dict[int, dict[int, int]] = {}
        numbered = [[self.words.setdefault(w, len(self.words)) for w in text] for text in texts]
        for text in numbered:
            last = 0
            for word in text:
                last = self._extend(last, word)
        self._note_items(numbered)

    def step(self, state: int, word: int) -> int:
        """The state after ``word``, 0 if no item goes on with it."""
        if self.next_word[state] == word:
            return self.next_state[state]
        return self.more[state].get(word, 0) if state in self.more else 0

    def _set_step(self, state: int, word: int, to: int) -> None:
        if self.next_word[state] in (-1, word):
            self.next_word[state], self.next_state[state] = word, to
        else:
            self.more.setdefault(state, {})[word] = to

    def _state(self, length: int, link: int) -> int:
        for values, value in ((self.next_word, -1), (self.next_state, 0), (self.link, link), (self.length, length)):
            values.append(value)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest sequence and ``word``, split off if it shares one with longer sequences."""
        target = self.step(state, word)
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target])
        self.next_word[copy], self.next_state[copy] = self.next_word[target], self.next_state[target]
        if target in self.more:
            self.more[copy] = dict(self.more[target])
        self.link[target] = copy
        while state >= 0 and self.step(state, word) == target:
            self._set_step(state, word, copy)
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if self.step(last, word):
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0), last
        while state >= 0 and not self.step(state, word):
            self._set_step(state, word, new)
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _note_items(self, texts: list[list[int]]) -> None:
        """Number the states so that those with the same ending lie together, and note where each item passes."""
        count, link = len(self.link), self.link
        by_length = np.argsort(np.array(self.length), kind="stable").tolist()
        self.size, self.place, free = array("i", [1]) * count, array("i", [0]) * count, array("i", [1]) * count
        for state in reversed(by_length[1:]):
            self.size[link[state]] += self.size[state]
        for state in by_length[1:]:
            self.place[state] = free[link[state]]
            free[link[state]] += self.size[state]
            free[state] = self.place[state] + 1
        places, items = array("i"), array("i")
        #: Short items by the state that ends them, and for each state the nearest such state among its endings.
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            state = 0
            for at, word in enumerate(text, 1):
                state = self.step(state, word)
                if at >= self.window:
                    places.append(self.place[state])
                    items.append(item)
            if 0 < len(text) < self.window:
                self.short.setdefault(state, []).append((len(text), item))
        order = np.argsort(np.array(places, np.int32), kind="stable")
        self.places, self.items = np.array(places, np.int32)[order], np.array(items, np.int32)[order]
        self.ending = array("i", [0]) * count
        for state in by_length[1:]:
            self.ending[state] = state if state in self.short else self.ending[link[state]]
        self._known: dict[int, set[int]] = {}

    def _items_of(self, state: int) -> set[int]:
        """The items that hold the last ``window`` words of a match that ended in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        if state not in self._known:
            low, high = np.searchsorted(self.places, [self.place[state], self.place[state] + self.size[state]])
            self._known[state] = set(self.items[low:high].tolist())
        return self._known[state]

    def spans(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Ranges of words inside copied passages, merged and in order, and the items they come from."""
        link, length, ending, window, words = self.link, self.length, self.ending, self.window, self.words
        next_word, next_state, more, none = self.next_word, self.next_state, self.more, {}
        out: list[tuple[int, int]] = []
        items: set[int] = set()
        state = matched = 0
        for end, text_word in enumerate(text, 1):
            word = words.get(text_word)
            if word is None:
                state = matched = 0
                continue
            while next_word[state] != word and word not in more.get(state, none):
                state = link[state]  # every known word goes on from the start, at the latest
                matched = length[state]
            state = next_state[state] if next_word[state] == word else more[state][word]
            matched += 1
            longest = 0
            if matched >= window:
                longest = window
                items |= self._items_of(state)
            at = ending[state]
            while at:
                for size, item in self.short[at]:
                    if size <= matched:
                        items.add(item)
                        longest = max(longest, size)
                at = ending[link[at]]
            if longest:
                begin = end - longest
                while out and out[-1][1] >= begin:
                    begin = min(begin, out.pop()[0])
                out.append((begin, end))
        return out, items


def _blocks(benchmark: DataFrame, text: str, item_id: str, max_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in blocks of bounded size, each collected when it is asked for."""
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             F.col(text).alias("text")).dropna(subset=["text"]).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(-(-2 * size // max_bytes)) if size > max_bytes else 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n))
    for k in range(n):
        yield [(r["id"], r["text"].encode()) for r in items.where(block == k).collect()]


def with_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
               item_id: str = "item_id", window: int = WINDOW, max_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """Packed documents with the passages that they share with the benchmark.

    Columns: ``row`` (the input columns), ``text``, ``n_words``, ``begins`` and
    ``ends`` (word ranges, end exclusive), ``n_hit`` (words in them), ``items``
    (sorted ids of the items they come from) and ``cut`` (the text without the
    passages, null if none goes). A passage is a run of ``window`` words of an
    item, or all of a shorter item. Those of ``window`` words and more are always
    cut, shorter ones only if all passages together contaminate the document.
    Null texts and items have no words; items without id have the id "".

    A large benchmark is matched in several blocks. Only one of them is in
    memory at a time; between them the documents are stored.
    """
    spark = docs.sparkSession
    start(spark)
    returns = StructType([StructField("n_words", LongType()), StructField("begins", ArrayType(IntegerType())),
                          StructField("ends", ArrayType(IntegerType())), StructField("items", ArrayType(StringType())),
                          StructField("n_hit", LongType()), StructField("cut", StringType())])

    def matcher(block: list[tuple[str, bytes]]):
        shared = spark.sparkContext.broadcast(([i for i, _ in block], Automaton([words_of(t) for _, t in block], window)))

        def make():
            ids, automaton = shared.value

            def match(value: bytes | None, begins=None, ends=None, items=None) -> tuple:
                words = words_of(value)
                spans, found = automaton.spans(words)
                spans = _merged(spans + list(zip(begins or [], ends or []))) if begins else spans
                n_hit = sum(b - a for a, b in spans)
                cut = spans if contaminates(n_hit, len(words)) else [(a, b) for a, b in spans if b - a >= window]
                return (len(words), [a for a, _ in spans], [b for _, b in spans],
                        sorted({ids[k] for k in found} | set(items or [])), n_hit,
                        without_spans(value, cut) if cut else None)
            return match
        return text_function(make, returns)

    rows, earlier = packed(docs, text), []
    for block in _blocks(benchmark, item_text, item_id, max_bytes):
        if earlier:
            rows = stored(rows, "benchmark-spans")
        rows = rows.withColumn("out", matcher(block)(F.col(text), *earlier))
        earlier = [F.col("out.begins"), F.col("out.ends"), F.col("out.items")]
    return rows.select("row", F.col(text).alias("text"), "out.*")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def contaminates(n_hit, n_words):
    """Whether copied passages make up a twentieth of a document or more; takes numbers or columns."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the given word ranges; what stands between their words goes with them."""
    at = [m.span() for m in WORD.finditer(text)]
    parts, last = [], 0
    for a, b in spans:
        parts.append(text[last:at[a][0]])
        last = at[b - 1][1]
    return b"".join([*parts, text[last:]]).decode("utf-8", "replace")


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """All documents with their columns, without the passages that they share with the benchmark.

    A benchmark item of a few words is left in place unless the document is
    contaminated: common phrases would go from clean text otherwise.
    """
    rows = with_spans(docs, benchmark, text, max_bytes=max_bytes).withColumn("kept", F.coalesce("cut", "text"))
    return with_text(rows, docs.columns, text, "kept")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Each document with the number of words it shares with benchmark items, and whether that contaminates it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return with_spans(docs, read_table(spark, base, "benchmark")).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminates(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
