"""Secrets in texts: known formats, and random-looking strings by their entropy.

Known formats are assignments to names such as `password`, access key ids and
long hexadecimal strings.  Besides these, every candidate string of 20 or more
key characters that mixes letters and digits is passed by a sliding window.  The
window's Shannon entropy is kept up to date from character counts, one character
in and one out at a time, and is held against a limit for the string's character
class.  Well-known harmless strings are on an allow-list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 8, 16, 32
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: A string of key characters with a letter and a digit, not part of a longer word.  Further such strings may
#: follow after dots, and a short word and a dot may stand before, as in signed tokens and keys with a prefix.
CANDIDATE = (
    r"(?<![\p{L}\p{N}+/_=.-])(?:[A-Za-z0-9_-]{1,19}\.)?+(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
    r"[A-Za-z0-9+/_=-]{20,}+(?:\.[A-Za-z0-9+/_=-]{20,}+)*+(?![\p{L}\p{N}])"
)
#: Least entropy, in bits, of a window of a secret, by character class.
HEX_BITS, MIXED_BITS = 3.0, 3.6
#: Candidates that are no secrets: UUIDs, dates and times, paths and names made of words, placeholders.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"|^/?(?:[a-z]++|[0-9]++)(?:[./_=-]++(?:[a-z]++|[0-9]++))*+/?$"
    r"|example|placeholder|0123456789|abcdefgh|(.)\1{5}"
)


def spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Kind, start, end and match of every match of a pattern, left to right; ends are exclusive.

    Between the matches lie the parts that splitting the text leaves, so their
    lengths give the positions.  Positions count code points.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("match"), F.slice(gaps, F.lit(1), F.size(found)).alias("gap"))
    none = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,match:string>>)").alias("all"))

    def add(sum_: Column, x: Column) -> Column:
        start = sum_["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        return F.struct(end.alias("at"), F.concat(sum_["all"], F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match")))).alias("all"))

    matches = F.aggregate(pairs, none, add, lambda sum_: sum_["all"])
    if keep is not None:
        matches = F.filter(matches, lambda m: keep(m["match"]))
    rank = F.lit(KINDS.index(kind))
    named = F.transform(matches, lambda m: F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.when(text.rlike(pattern), named).otherwise(F.expr(f"cast(array() as {SPANS})"))


SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any `window` characters in a row.

    With c the count of a character in the window, the entropy follows from the sum of
    c * log2(c).  A step changes two counts: that of the character coming in and that
    of the one going out, so each step costs the same however long the string is.
    """
    part = lambda c: c * math.log2(c) if c else 0.0
    gain = F.lit([part(c + 1) - part(c) for c in range(window)])

    def changes(characters: Column) -> Column:
        def change(c: Column, i: Column) -> Column:
            inner = F.slice(characters, F.greatest(i - window + 1, F.lit(0)) + 1, F.least(i, F.lit(window - 1)))
            more = lambda x: F.get(gain, F.least(i, F.lit(window - 1)) - F.size(F.array_remove(inner, x)))
            return F.when(i >= window, more(c) - more(F.get(characters, i - window))).otherwise(more(c))

        return F.transform(characters, change)

    def step(state: Column, change: Column) -> Column:
        now, seen = state["sum"] + change, state["seen"] + 1
        return F.struct(seen.alias("seen"), now.alias("sum"), F.when(seen >= window, F.least(state["least"], now)).otherwise(state["least"]).alias("least"))

    none = F.struct(F.lit(0).alias("seen"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))
    return F.transform(
        F.array(F.split(string, "")),
        lambda characters: F.aggregate(changes(characters), none, step, lambda state: math.log2(window) - state["least"] / window),
    )[0]


def random_looking(string: Column) -> Column:
    limit = F.when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
    return F.when(string.rlike(ALLOWED), False).otherwise(window_entropy(string) >= limit)


def assigned_length(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2))


def scan(docs: DataFrame) -> DataFrame:
    """`docs` with `base`, the known formats in each text, and `found`, these and the random-looking strings.

    Both are sorted by start, then by kind in the order of KINDS.  A
    random-looking string that overlaps a known format is not listed again.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.sort_array(
        F.concat(
            spans(text, ASSIGN, "assign", lambda m: assigned_length(m) >= MIN_ASSIGNED),
            spans(text, ACCESS, "access", lambda m: F.length(m) >= MIN_ACCESS),
            spans(text, f"(?<![0-9a-f])[0-9a-f]{{{MIN_HEX},}}", "hex"),
        )
    )
    new = F.filter(F.col("_random"), lambda r: ~F.exists(F.col("base"), lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return (
        docs.withColumn("base", base)
        .withColumn("_random", spans(text, CANDIDATE, "entropy", random_looking))
        .withColumn("found", F.sort_array(F.concat("base", new)))
        .drop("_random")
    )


def listed(found: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets in each row of `docs`.

    A null or empty text has none.  Rows are neither merged nor dropped, whatever
    their doc_id; an empty table gives no rows, and other columns are ignored.
    """
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan(docs.select("doc_id", "text")).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced by a mask; all rows stay, and n_chars follows the text."""
    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def hide(sum_: Column, s: Column) -> Column:
        clear = F.substring(F.col("text"), sum_["at"] + 1, F.greatest(s["start"] - sum_["at"], F.lit(0)))
        new = s["end"] > sum_["at"]
        joined = s["start"] < sum_["at"]
        return F.struct(
            F.greatest(sum_["at"], s["end"]).alias("at"),
            F.when(new & ~joined, F.concat(sum_["text"], clear, F.lit(mask))).otherwise(sum_["text"]).alias("text"),
        )

    rest = lambda sum_: F.concat(sum_["text"], F.expr("text").substr(sum_["at"] + 1, F.length("text")))
    hidden = F.when(F.size("found") > 0, F.aggregate("found", none, hide, rest)).otherwise(F.col("text"))
    row = scan(docs.select("text", F.struct("*").alias("row"))).withColumn("masked", hidden)
    new = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("found") > 0, F.length("masked").cast("long")).otherwise(F.col("row")["n_chars"])
    return row.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every text of `documents`."""
    return secret_report(spark.read.parquet(f"{tables}/documents.parquet"))
