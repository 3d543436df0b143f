"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches of bounded bytes inside Arrow functions that return
lengths only.  A text is split at safe boundaries first: no piece of the
vocabulary holds a space after another character, so a single space between two
other characters always starts a new piece, and the parts' counts add up to the
count of the whole.  A part that was met before is not encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest token sequence a text may have before it is marked.
TOKEN_LIMIT = 4096
#: Bytes of text encoded at once.
BATCH_BYTES = 4 << 20
#: Characters of remembered parts, with PART_OVERHEAD for each, that a worker holds at most.
REMEMBERED_CHARS = 48_000_000
PART_OVERHEAD = 64

#: The vocabulary's own sign for a space; where a text holds it, it counts as one.
SPACE_SIGN = "▁"
_SAFE_SPACE = re.compile(f"(?<=[^ {SPACE_SIGN}]) (?=[^ {SPACE_SIGN}])")


def split_safely(text: str) -> list[str]:
    """Parts of a text whose token counts add up to the text's count."""
    if "  " in text or SPACE_SIGN in text or text[:1] == " " or text[-1:] == " ":
        return _SAFE_SPACE.split(text)
    return text.split(" ")


class PieceCounter:
    """Counts the tokens of texts, remembering the counts of parts it has met."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.known: dict[str, int] = {}
        self.held = 0

    def count(self, texts: list[str]) -> list[int]:
        parts = [split_safely(t) if t else [] for t in texts]
        new = set().union(*parts).difference(self.known)
        size = sum(map(len, new)) + PART_OVERHEAD * len(new)
        if self.held + size > REMEMBERED_CHARS:
            self.known, self.held = {}, 0
            new = set().union(*parts)
            size = sum(map(len, new)) + PART_OVERHEAD * len(new)
        self.held += size
        todo = iter(new)
        while batch := list(islice(todo, 20_000)):
            self.known.update(zip(batch, map(len, self.model.encode(batch, num_threads=1)), strict=True))
        return [sum(map(self.known.__getitem__, p)) for p in parts]


@lru_cache(maxsize=2)
def piece_counter(model_file: str) -> PieceCounter:
    return PieceCounter(model_file)


def by_bytes(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The texts in lists of about `most` bytes; null is the empty text."""
    batch: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        batch.append(text)
        size += len(text)
        if size >= most:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def token_count(model_file: str):
    """A column function: tokens of a text column under a piece model."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = piece_counter(model_file)
        for texts in batches:
            yield pa.array([n for part in by_bytes(texts) for n in counter.count(part)], type=pa.int64())

    return count


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each row of `docs`.

    A null or empty text has 0 bytes and 0 tokens.  Rows are neither merged nor
    dropped, whatever their doc_id, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(model_file)(F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every text of `documents` under the 32k piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/piece_bpe_32k.model")
