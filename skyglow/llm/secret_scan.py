"""Secret scan that reads assignments.

Beside fixed patterns it parses the assignments of source and configuration
text into pairs of names and literals, follows constants from name to name,
and scores each literal by the names it ends up in.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from skyglow.llm.common import packed, read_table, start, text_function

#: Fixed patterns: kind, pattern, group whose length counts, its least length. Matches that are too short are dropped.
PATTERNS = [
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
#: The kind of spans that parsing adds.
NAMED = "named"
ORDER = {kind: k for k, kind in enumerate([*(p[0] for p in PATTERNS), NAMED])}

#: Signs of assignments; comparisons, matches and ``::`` are none.
SIGN = re.compile(r"(?<![=!<>:])(?::=|=>|=(?![=~])|:(?!:))")
NAME_BEFORE = re.compile(r"""(?a)([A-Za-z_$][\w$.-]*)(?:["'`?!\]]|\[\d*\]|\(\d*\))*[ \t]*$""")
#: Types of texts in common languages.
TEXT_TYPE = r"(?:string|str|text|n?(?:var)?char2?|any)"
#: ``name type`` before a sign: any type after ``var``, else one of texts.
NAME_TYPE = re.compile(rf"""(?ai)(?<![\w$])(?:var[ \t]+([a-z_$][\w$]*)[ \t]+[\w.*\[\]]+|"""
                       rf"""([a-z_$][\w$]*)[ \t]+(?:(?:as|constant)[ \t]+)?{TEXT_TYPE}(?:\(\w*\))?)[ \t]*$""")
#: The type in ``name: type =``, once brackets with their content are gone.
TYPE = re.compile(r"(?a)[ \t]*(?:&[ \t]*(?:'\w+[ \t]+)?(?:mut[ \t]+)?)?[\w.$?*]+(?:(?:::|[ \t]*\|[ \t]*)[\w.$?*]+)*[ \t]*")
BRACKETS = re.compile(r"\[[^\[\]]*\]|<[^<>]*>|\([^()]*\)")
#: A bare value holds equals signs only at its end, so that a run of assignments is read once and not again at each sign.
VALUE = re.compile(r"""(?a)[ \t]*(?:"((?:\\.|[^"\\\n])*)"|'((?:\\.|[^'\\\n])*)'|`([^`]*)`|([\w$+/.~-]+=*))""")
JOIN = re.compile(r"[ \t]*(?:\+|\.\.)[ \t]*")
#: Characters before a sign in which its name is looked for.
NAME_REACH = 200
#: Characters of a constant's text that are kept for scoring what it is joined into.
SCORED_CHARS = 10_000

#: Words in a name that mark what is assigned to it as secret, with their weights.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3,
             "credentials": 3, "auth": 1, "bearer": 2, "key": 1, "private": 1, "api": 1, "access": 1, "signing": 1, "salt": 1}
#: Beginnings or parts of values that stand for a secret but are none.
PLACEHOLDER = re.compile(r"(?i)example|changeme|placeholder|your[_-]|x{4}|\*{3}|<|\$\{|%\(|^(true|false|null|none)$|^https?:")
NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_weight(name: str) -> int:
    """How strongly a name says that its value is secret."""
    return sum(SENSITIVE.get(w.lower(), 0) for w in NAME_WORD.findall(name))


def literal_weight(value: str) -> int:
    """How much a literal looks like a secret: long, of mixed characters and without a pattern; negative for placeholders."""
    if len(value) < 8 or " " in value or PLACEHOLDER.search(value):
        return -9
    entropy = -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(any(test(c) for c in value) for test in (str.isdigit, str.islower, str.isupper))
    return (entropy >= 3) + (kinds >= 2) + (len(value) >= 20) - (entropy < 2)


def is_type(text: str) -> bool:
    """Whether the text between a colon and an equals sign can be a type."""
    count = 1
    while count:
        text, count = BRACKETS.subn("", text)
    return TYPE.fullmatch(text) is not None


def literals(text: str, start: int) -> list[tuple[str, int, int, bool]]:
    """The parts ``(value, start, end, quoted)`` of the value at ``start``, several if joined by +."""
    parts, value = [], VALUE.match(text, start)
    while value:
        k = value.lastindex
        if k:
            parts.append((value[k], value.start(k), value.end(k), k < 4))
        joined = None if text[value.end() - 1] == "=" else JOIN.match(text, value.end())
        value = joined and VALUE.match(text, joined.end())
    return parts


def assignments(text: str):
    """``(names, parts, replaces)`` of each assignment in order.

    ``name: type = value`` and ``name type = value`` are one assignment to the
    name. Where the type could itself be a name, as in ``if debug: token =
    value``, both count. A bare word after a colon, as in ``if token: return``,
    may be no value at all and replaces none.
    """
    colon = None  # The last assignment by colon and its end, until it is known whether a type follows.
    last = 0  # No name reaches back over the sign before.
    for sign in SIGN.finditer(text):
        start, end = sign.span()
        reach = max(0, start - NAME_REACH)
        after = max(reach, last)
        last = end
        name, parts = NAME_BEFORE.search(text, after, start), literals(text, end)
        names = [name[1]] if name else []
        if colon and sign[0] == "=" and parts and colon[1] >= reach and is_type(text[colon[1]:start]) and (
                parts[0][3] or text[start - 1] in " \t" or re.fullmatch(TEXT_TYPE, names[0] if names else "")):
            names, colon = colon[0][0] + names, None
        elif sign[0] != ":" and (typed := NAME_TYPE.search(text, after, start)):
            names.append(typed[1] or typed[2])
        if colon and colon[0][1]:
            yield colon[0]
        colon = None
        if names and sign[0] == ":":
            colon = (names, parts, any(p[3] for p in parts)), end
        elif names and parts:
            yield names, parts, True
    if colon and colon[0][1]:
        yield colon[0]


def named_secrets(text: str, least: int = 4) -> list[tuple[int, int]]:
    """Spans of all literals that reach a sensitive name, directly or through constants.

    A constant refers to the constants it was joined from, so long chains of
    joins take no more room than the text itself. Only its first
    ``SCORED_CHARS`` characters count for the score of later values.
    """
    constants: dict[str, tuple[str, list]] = {}
    found: set[tuple[int, int]] = set()
    seen: dict[int, list] = {}
    for names, parts, replaces in assignments(text):
        value, sources = "", []
        for part, a, b, quoted in parts:
            known = None if quoted or text.startswith("(", b) else constants.get(part)
            value += known[0] if known else part
            sources.append(known[1] if known else (a, b))
        for name in names:
            if replaces or name not in constants:
                constants[name] = (value[:SCORED_CHARS], sources)
        weight = max(map(name_weight, names))
        if weight >= 2 and weight + literal_weight(value) >= least:
            waiting = [sources]
            while waiting:
                source = waiting.pop()
                if isinstance(source, tuple):
                    found.add(source)
                elif id(source) not in seen:
                    seen[id(source)] = source
                    waiting += source
    return sorted(found)


def scan(text: str) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` in order; parsing adds those that no fixed pattern covers."""
    spans = [(kind, *m.span()) for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text)
             if len(m[group]) >= least]
    base = sorted((a, b) for _, a, b in spans)
    if "=" in text or ":" in text:
        spans += [(NAMED, a, b) for a, b in named_secrets(text) if not any(x <= a and b <= y for x, y in base)]
    return sorted(spans, key=lambda s: (s[1], ORDER[s[0]], s[2]))


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Packed documents with ``secrets``: kind, start and end (exclusive, in characters) of each span; none for a null text."""
    start(docs.sparkSession)
    span = StructType([StructField("kind", StringType()), StructField("begin", IntegerType()),
                       StructField("end", IntegerType())])

    def make():
        return lambda value: [dict(zip(("kind", "begin", "end"), s)) for s in scan((value or b"").decode("utf-8", "replace"))]
    return packed(docs, text).select("row", text_function(make, ArrayType(span))(F.col(text)).alias("secrets"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Each document with counts of the fixed patterns, a digest of their spans, and all spans found."""
    rows = with_secrets(read_table(spark, base, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
    return rows.select(
        "row.doc_id", *[_count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != NAMED)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def _count(kind: str):
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
