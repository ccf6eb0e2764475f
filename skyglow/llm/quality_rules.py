"""Quality rules: a learned decision list over text statistics.

Sequential covering learns the rules. Each rule is a conjunction of
thresholds on document statistics. It grows literal by literal from counts of
labelled documents, is pruned on documents it did not grow on, and then takes
the documents that it covers away from the later rules. The result is an
ordered Spark conditional expression. Counting, statistics and scoring all use
DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyglow.llm.common import labelled_sample, packed, read_table, stored

#: Separators of words.
SPACE = " \t\n\x0b\f\r"
#: Statistics the rules may test, as shares that do not depend on the length of a text.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "upper_share": "n_upper / word_chars",
    "mean_word_chars": "word_chars / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
    "dup_line_share": "n_dup_lines / n_lines",
}


def _value(feature: str) -> Column:
    """The value of a feature; 0 for a text without words."""
    above, below = FEATURES[feature].split(" / ")
    return F.coalesce(F.try_divide(F.col(above).cast("double"), F.col(below).cast("double")), F.lit(0.0))


def _word(words: str, i: Column) -> Column:
    return F.get(F.col(words), i)


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the statistics of the whole text in each row.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the
    words inside five-word windows that occur twice or more in the text, the
    first occurrence included; ``n_dup_lines`` counts lines with a word that
    equal an earlier line. A null or empty text has zero of everything.
    Windows are compared by 64-bit hashes within one text.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    df = (df.withColumn("_trimmed", F.btrim(value, F.lit(SPACE)))
          .withColumn("_lines", lines)
          .withColumn("_words", F.when(F.col("_trimmed") == "", F.array().cast("array<string>"))
                      .otherwise(F.split("_trimmed", "[ \\t-\\r]+")))
          .withColumn("n_words", F.size("_words").cast("long")))
    window = F.transform(F.sequence(F.lit(0), (F.col("n_words") - 5).cast("int")),
                         lambda i: F.xxhash64(*[_word("_words", i + k) for k in range(5)]))
    df = (df.withColumn("_windows", F.when(F.col("n_words") >= 5, window).otherwise(F.array().cast("array<bigint>")))
          .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
          .withColumn("n_distinct_words", F.size(F.array_distinct("_words")).cast("long"))
          .withColumn("n_symbols", F.regexp_count(value, F.lit("[#*$%&|<>]")).cast("long"))
          .withColumn("n_marks", F.regexp_count(value, F.lit("[!?]")).cast("long"))
          .withColumn("n_upper", F.regexp_count(value, F.lit("[A-Z]")).cast("long"))
          .withColumn("n_lines", F.size("_lines").cast("long"))
          .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    # Only texts with a repeated window pay for the sort that finds where the windows stand.
    ranked = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_ranked", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ranked))
    repeated = F.filter("_ranked", lambda x, k: (x["h"] == _word("_ranked", k - 1)["h"])
                        | (x["h"] == _word("_ranked", k + 1)["h"]))
    df = df.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.least(F.lit(5), F.coalesce(_word("_starts", k + 1) - s, F.lit(5)))),
        F.lit(0), lambda total, n: total + n)
    # Zero, but not known to the optimizer as such: it keeps filters on the statistics from being moved
    # below them, where all the steps above would run again for each word.
    zero = F.least(F.monotonically_increasing_id(), F.lit(0))
    return (df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)) + zero)
            .drop("_trimmed", "_lines", "_words", "_windows", "_ranked", "_starts"))


def base_failed() -> Column:
    """The fixed rule: under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Literal:
    """One threshold test: ``feature > cut`` or ``feature <= cut``; ``step`` is the cut's place among the cuts."""
    feature: str
    above: bool
    step: int
    cut: float

    def covers(self, cell: Row) -> bool:
        return (cell[self.feature] > self.step) == self.above

    def on_values(self) -> Column:
        value = _value(self.feature)
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:g}"


@dataclass
class DecisionList:
    """Ordered rules that reject a document; one that no rule covers is kept."""
    rules: list[list[Literal]] = field(default_factory=list)

    def rule_number(self) -> Column:
        """The number, from 1, of the first rule that rejects the document; null if none does."""
        out = F.lit(None).cast("int")
        for k, rule in reversed(list(enumerate(self.rules, 1))):
            out = F.when(_all(x.on_values() for x in rule), F.lit(k)).otherwise(out)
        return out

    def __str__(self) -> str:
        return "\n".join(f"{k}. reject if " + " and ".join(map(str, r)) for k, r in enumerate(self.rules, 1))


def _all(conditions) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def learn(sample: DataFrame, n_cuts: int = 24, max_rules: int = 10, max_literals: int = 3,
          min_rows: int = 5, min_precision: float = 0.9) -> DecisionList:
    """Learn a decision list from ``sample``: columns of :func:`with_statistics`, and ``label`` (0 reject, 1 keep).

    Spark bins the statistics at quantiles of each label and counts the
    documents of each combination of bins; the search works on these counts,
    so the sample must be of bounded size. Two thirds of it grow the rules,
    the rest prunes them. A rule is accepted if at least ``min_precision`` of
    the documents that it covers there, and ``min_rows`` in all, are labelled
    0. An empty sample, or one with a single label, gives no rules.
    """
    values = sample.select("label", (F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(3)) > 0).alias("growing"),
                           *[_value(x).alias(x) for x in FEATURES])
    values = stored(values, "quality-sample")
    shares = [k / n_cuts for k in range(1, n_cuts)] + [0.98, 0.99, 0.995]
    found = values.groupBy("label").agg(*[F.percentile_approx(x, shares, 2000).alias(x) for x in FEATURES]).collect()
    if len(found) < 2:
        return DecisionList()
    cuts = {x: sorted({c for row in found for c in row[x]}) for x in FEATURES}
    cells = (values.groupBy("label", "growing", *[_step(x, cuts[x]).alias(x) for x in FEATURES])
             .agg(F.count("*").alias("n")).collect())
    out = DecisionList()
    while len(out.rules) < max_rules:
        rule = _grow([c for c in cells if c["growing"]], cuts, max_literals, min_rows)
        rule = _prune(cells, rule, min_rows, min_precision)
        if not rule:
            break
        out.rules.append(rule)
        cells = [c for c in cells if not all(x.covers(c) for x in rule)]
    return out


def _step(feature: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(feature)))


def _counts(cells: list[Row]) -> tuple[int, int]:
    """Documents labelled 0, and others."""
    bad = sum(c["n"] for c in cells if c["label"] == 0)
    return bad, sum(c["n"] for c in cells) - bad


def _grow(cells: list[Row], cuts: dict[str, list[float]], max_literals: int, min_rows: int) -> list[Literal]:
    """Add the literal with the largest gain of information until no kept document is covered."""
    rule: list[Literal] = []
    while len(rule) < max_literals:
        bad, good = _counts(cells)
        if bad < min_rows or (rule and not good):
            break
        best = (0.0, None)
        for x in cuts:
            at = [[0, 0] for _ in range(len(cuts[x]) + 1)]
            for c in cells:
                at[c[x]][c["label"] != 0] += c["n"]
            p = n = 0
            for step, cut in enumerate(cuts[x]):
                p, n = p + at[step][0], n + at[step][1]
                for above, (hits, misses) in ((False, (p, n)), (True, (bad - p, good - n))):
                    if hits >= min_rows:
                        gain = hits * (log2(hits / (hits + misses)) - log2(bad / (bad + good)))
                        best = max(best, (gain, Literal(x, above, step, cut)), key=lambda b: b[0])
        if best[1] is None:
            break
        rule.append(best[1])
        cells = [c for c in cells if best[1].covers(c)]
    return rule


def _prune(cells: list[Row], rule: list[Literal], min_rows: int, min_precision: float) -> list[Literal]:
    """The beginning of ``rule`` that does best on the documents it did not grow on; empty if none is precise enough."""
    best: tuple[float, list[Literal]] = (0.0, [])
    for k in range(1, len(rule) + 1):
        cells = [c for c in cells if rule[k - 1].covers(c)]
        bad, good = _counts([c for c in cells if not c["growing"]])
        precision = bad / (bad + good) if bad else 0.0
        if _counts(cells)[0] >= min_rows and precision >= min_precision and precision > best[0]:
            best = (precision, rule[:k])
    return best[1]


def learn_from(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> DecisionList:
    """Learn from up to ``max_rows`` labelled documents; ``labels`` has ``doc_id`` and ``quality``."""
    rows = with_statistics(labelled_sample(docs, labels, "quality", max_rows))
    return learn(rows.where(~base_failed()))


def judged(df: DataFrame, rules: DecisionList, text: str = "text") -> DataFrame:
    """``df`` with its statistics, ``base_failed``, ``rule`` (the first that rejects) and ``kept``.

    A null text has no words and fails the fixed rule. Input columns with the
    name of an added one are replaced.
    """
    return (with_statistics(df, text).withColumn("base_failed", base_failed())
            .withColumn("rule", rules.rule_number())
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the fixed rule nor a learned one rejects, with their columns as they are."""
    kept = judged(packed(docs, "text"), learn_from(docs, labels)).where("kept")
    return kept.select("row.*")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Each document with its word statistics and whether the fixed and the learned rules keep it."""
    docs = read_table(spark, base, "documents")
    rules = learn_from(docs, read_table(spark, base, "labels"))
    return judged(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
