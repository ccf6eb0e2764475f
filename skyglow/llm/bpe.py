"""Byte-pair encoding by traversal of a trie that shares prefixes.

The encoding of a prefix is settled by its last token alone: the token before
it is the last token of a shorter prefix. So each node of a trie of distinct
words stores one token, found from the nodes above it, and words with a common
beginning share the work. The sorted list of words is the trie here: going
through it in order visits the nodes depth first.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from skyglow.llm.common import packed, read_table, start, utf8

#: How byte-level vocabularies of this family cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Distinct words whose encodings a task remembers at one time.
MAX_WORDS = 300_000
#: Pairs of tokens whose compatibility a task remembers.
MAX_PAIRS = 200_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in vocabulary files: printable ones for themselves, others from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file in the tokenizers library's JSON format."""

    def __init__(self, content: str):
        data, letters = json.loads(content), byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.special = {text.encode(): i for text, i in special.items()}
        ids = {as_bytes(t): i for t, i in data["model"]["vocab"].items() if t not in special}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.text = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        #: For a pair of tokens the step that merges it; for a token the pair it is made of and that step.
        self.merges: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {i: (i, i, -1) for t, i in ids.items() if len(t) == 1}
        for rank, (a, b) in enumerate(pairs):
            left, right = ids[as_bytes(a)], ids[as_bytes(b)]
            self.merges[left, right] = rank
            self.made.setdefault(ids[as_bytes(a) + as_bytes(b)], (left, right, rank))
        self.ids = {t: i for t, i in ids.items() if i in self.made}
        self.longest = max(map(len, self.ids))
        self._stays: dict[tuple[int, int], bool] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' text gives just these two.

        The merges of both are undone, the latest first. At no moment may the
        parts that touch be a pair that would have been merged before the
        merges undone so far.
        """
        known = self._stays.get((left, right))
        if known is not None:
            return known
        a, b = left, right
        # Equal merges go from left to right: one across the edge comes after those on its left, before those on its right.
        limit = (len(self.merges) + 1, 0)
        while True:
            across = self.merges.get((a, b))
            if across is not None and (across, 1) < limit:
                answer = False
                break
            step_a, step_b = self.made[a][2], self.made[b][2]
            if step_a < 0 and step_b < 0:
                answer = True
                break
            if step_a > step_b:
                limit, a = (step_a, 1), self.made[a][1]
            else:
                limit, b = (step_b, 2), self.made[b][0]
        if len(self._stays) > MAX_PAIRS:
            self._stays.clear()
        self._stays[left, right] = answer
        return answer

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The tokens of each distinct word, as little-endian 32-bit numbers."""
        out, before, last, size = {}, b"", [], []
        for word in sorted(words):
            shared = len(os.path.commonprefix([before, word]))
            del last[shared:], size[shared:]
            for end in range(shared + 1, len(word) + 1):
                for n in range(min(end, self.longest), 0, -1):
                    token = self.ids.get(word[end - n:end])
                    if token is not None and (n == end or self.stays_apart(last[end - n - 1], token)):
                        last.append(token)
                        size.append(n)
                        break
            tokens, at = array("I"), len(word)
            while at:
                tokens.append(last[at - 1])
                at -= size[at - 1]
            tokens.reverse()
            out[word] = tokens.tobytes()
            before = word
        return out


class Encoder:
    """Encodes and decodes whole texts, remembering the words seen so far."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}
        special = sorted((t.decode() for t in vocabulary.special), key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit numbers; special tokens in a text get their own ids.

        All new words of the texts go through one trie.
        """
        found, known = [self._words(t) for t in texts], self.known
        new = {w for words in found for w in words if w not in known}
        if new:
            if len(known) + len(new) > MAX_WORDS:
                known.clear()
                new = {w for words in found for w in words}
            by_bytes = {w.encode("utf-8", "replace"): w for w in new}
            for text, token in self.vocabulary.special.items():
                if word := by_bytes.pop(text, None):
                    known[word] = array("I", [token]).tobytes()
            for raw, tokens in self.vocabulary.encode_words(list(by_bytes)).items():
                known[by_bytes[raw]] = tokens
        return [b"".join(map(known.__getitem__, words)) for words in found]

    def _words(self, text: str) -> list[str]:
        """The text cut into words; special tokens stay whole."""
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        return [w for k, part in enumerate(self.special.split(text)) for w in ([part] if k % 2 else WORDS.findall(part))]

    def decode(self, tokens: bytes) -> str:
        """The text of the tokens, special ones included."""
        return b"".join(map(self.vocabulary.text.__getitem__, array("I", tokens))).decode("utf-8", "replace")


def tokenized(docs: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """Packed documents with ``n_tokens``, ``tokens`` (little-endian 32-bit ids) and ``decoded``.

    The ids are those of the tokenizers library for the same file. A null text
    counts as empty and has no tokens.
    """
    spark = docs.sparkSession
    start(spark)
    with open(vocabulary_file, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    returns = StructType([StructField("n_tokens", LongType()), StructField("tokens", BinaryType()),
                          StructField("decoded", StringType())])

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(content.value))
        for column in batches:
            tokens = encoder.encode_all([(t or b"").decode("utf-8", "replace") for t in utf8(column)])
            columns = [pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                       pa.array(map(encoder.decode, tokens), pa.string())]
            yield pa.StructArray.from_arrays(columns, returns.names)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return packed(docs, text).withColumn("out", F.arrow_udf(encode, returns)(F.col(text))).select("row", "out.*")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_digests(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"ids_sha256": F.sha2("tokens", 256), "decoded_sha256": F.sha2("decoded", 256)})


def encoded(docs: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """The documents with ``n_tokens``, ``tokens`` and digests of the ids and of the decoded text.

    Input columns with the name of an added one are replaced.
    """
    added = ["n_tokens", "tokens", "ids_sha256", "decoded_sha256"]
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c.lower() not in added]
    return _with_digests(tokenized(docs, vocabulary_file, text)).select(*kept, *added)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Each document with its number of tokens and digests of the token ids and of the text decoded from them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return encoded(docs, vocabulary_path()).drop("text", "tokens")
