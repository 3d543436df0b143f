"""Quality rules on texts, cheapest rejection first.

Each rule is a column that is true where a text fails.  The cascade tries the
rules one after another and stops at the first failure.  Their order comes from
a sample: the rule that rejects most for its running time goes first.  The order
changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words: the space and the characters 0x09 to 0x0D.
BLANK = "\\x20\\x09-\\x0D"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: Rows on which costs and rejections are measured.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text; `fails` is a Boolean column over `text`."""

    name: str
    fails: Column


@dataclass(frozen=True)
class Measured:
    rule: Rule
    seconds: float
    rejected: float

    @property
    def worth(self) -> float:
        return self.rejected / max(self.seconds, 1e-6)


def whole_text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"[{BLANK}]+"), lambda w: w != "")


def let(value: Column, use) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found at least twice in the text."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def repeats(found: Column) -> Column:
        twice = lambda x, i: (F.get(found, i - 1)["h"] == x["h"]) | (F.get(found, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(found, lambda x, i: F.coalesce(twice(x, i), F.lit(False))), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("words"))
        add = lambda sum_, i: F.struct(i.alias("last"), (sum_["words"] + F.least(F.lit(WINDOW), i - sum_["last"])).alias("words"))
        return F.aggregate(starts, none, add, lambda sum_: sum_["words"])

    def in_order(found: Column) -> Column:
        return F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(let(in_order(found), lambda s: covered(repeats(s))))

    enough = F.size(words) > WINDOW
    return F.when(enough, let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))).otherwise(F.lit(0).cast("long"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, text and the counts that the rules look at."""
    text = whole_text()
    return (
        docs.select("doc_id", text.alias("text"), words_of(text).alias("words"))
        .select(
            "doc_id",
            "text",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            duplicate_lines(F.col("text")).alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
    )


def base_rules() -> list[Rule]:
    """Too short a text, or one that mostly repeats itself."""
    words = words_of(whole_text())
    return [
        Rule("few_words", F.size(words) < MIN_WORDS),
        Rule("repeated_words", let(words, lambda w: 100 * repeated_words(w) > MAX_REPEATED_PERCENT * F.size(w))),
    ]


def style_rules() -> list[Rule]:
    """Signs of tables, markup, spam and noise instead of prose."""
    text = whole_text()
    n_words = F.greatest(F.regexp_count(text, F.lit(f"[^{BLANK}]+")), F.lit(1))
    share = lambda pattern, percent: 100 * F.regexp_count(text, F.lit(pattern)) > percent * n_words
    return [
        Rule("symbols", share(SYMBOLS, 10)),
        Rule("shouting", share("!", 30)),
        Rule("duplicate_lines", 100 * duplicate_lines(text) > 30 * (F.regexp_count(text, F.lit("\n")) + 1)),
        Rule("no_letters", share(f"(?<![^{BLANK}])[^\\p{{L}}{BLANK}]+(?![^{BLANK}])", 20)),
        Rule("word_length", ~(F.length(F.regexp_replace(text, f"[{BLANK}]+", "")) / n_words).between(2, 15)),
    ]


def measure_rules(docs: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Measured]:
    """The rules with their running time and share of rejections on a sample of rows, best worth first."""
    total = docs.count()
    sample = docs.select("text").sample(fraction=min(1.0, rows / max(total, 1)), seed=7).repartition(1).persist()
    size = max(sample.count(), 1)
    found = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(rule.fails).count()
        found.append(Measured(rule, time.perf_counter() - began, rejected / size))
    sample.unpersist()
    return sorted(found, key=lambda m: -m.worth)


def passes(rules: list[Rule]) -> Column:
    """True where no rule fails; a later rule runs only where all earlier ones passed."""
    return reduce(lambda rest, rule: F.when(rule.fails, False).otherwise(rest), reversed(rules), F.lit(True))


def ordered(docs: DataFrame, rules: list[Rule]) -> list[Rule]:
    return [m.rule for m in measure_rules(docs, rules)]


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each row of `docs`.

    A null text has no words and fails.  Rows are neither merged nor dropped,
    whatever their doc_id; an empty table gives no rows, and other columns are
    ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rules = ordered(docs, style_rules())
    return (
        text_measures(docs)
        .withColumn("base_failed", failed)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            F.when(F.col("base_failed"), False).otherwise(passes(rules)).alias("kept"),
        )
    )


def keep_quality(docs: DataFrame) -> DataFrame:
    """The rows of `docs` whose text passes every rule, with all their columns."""
    return docs.where(passes(ordered(docs, [*base_rules(), *style_rules()])))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdicts of all `documents`."""
    return quality_report(spark.read.parquet(f"{tables}/documents.parquet"))
