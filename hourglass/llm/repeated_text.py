"""Long passages that occur again: removal of repeated strings across documents.

The index holds a sparse suffix array for each batch of documents.  Of every
string of LENGTH bytes, the position whose opening has the least hash is sampled,
so equal strings sample the same position.  A row of the array stands for a run of
neighbouring strings that share a sampled position and have it in the same half;
rows are ordered by the hash of the core, the bytes that all such strings share,
which brings equal cores together.  A new batch is scanned
against the levels that exist, and levels of similar size are then merged, so
that n batches leave about log(n) levels.

Rows with the same core are compared by their whole content.  Where runs only
overlap, their strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.storage import checkpointed, written
from hourglass.llm.words import chunks, mix, powers

LENGTH = 100
#: Bytes of a suffix's opening, whose hash decides which position is sampled.
OPENING = 16
#: A string whose sampled position lies at least so many bytes after its start has it in the second half.
HALF = (LENGTH - OPENING + 1) // 2
#: Documents of a batch.
BATCH_DOCUMENTS = 50_000_000
#: Text bytes that are handled at once; a longer text is handled in parts of this size.
PART = 1 << 20

_PLACE = np.uint64((1 << 24) - 1)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
SUFFIX = "doc_id long, start long, strings int, core long, content long, again boolean"


def prefix_sums(body: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(body) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[body] * powers(len(body) + 1)[0][: len(body)], out=sums[1:])
    return sums


def hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Least of every `width` neighbours."""
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def runs(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start in the text, number of strings, core, content and repetition of each run of strings."""
    found = []
    for at in range(0, max(len(body) - LENGTH + 1, 0), PART):
        part = body[at : at + PART + LENGTH - 1]
        sums = prefix_sums(part)
        places = np.arange(len(part) - OPENING + 1)
        opening = (sums[OPENING:] - sums[:-OPENING]) * powers(len(sums))[1][: len(places)]
        opening = mix(opening)
        sampled = sliding_least((opening & ~_PLACE) | places.astype(np.uint64), LENGTH - OPENING + 1) & _PLACE
        begin = np.arange(len(sampled)) + at
        text = np.searchsorted(offsets, begin, side="right") - 1
        whole = begin + LENGTH <= offsets[text + 1]
        begin, text, sampled = begin[whole], text[whole], sampled[whole].astype(np.int64)
        if not len(begin):
            continue
        late = sampled - (begin - at) >= HALF
        new = np.flatnonzero(np.concatenate([[True], (sampled[1:] != sampled[:-1]) | (late[1:] != late[:-1]) | (text[1:] != text[:-1])]))
        size = np.diff(np.append(new, len(begin)))
        first, late, place = begin[new] - at, late[new], sampled[new]
        core = hashes(sums, place - HALF * late, np.where(late, place + OPENING, place + LENGTH - HALF + 1)) ^ late
        found.append((text[new], begin[new] - offsets[text[new]], size, core, hashes(sums, first, first + size - 1 + LENGTH)))
    if not found:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    row, start, size, core, content = (np.concatenate(c) for c in zip(*found, strict=True))
    return row, start, size, core.view(np.int64), content.view(np.int64), repeats(row, content)


def repeats(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether the same value occurs earlier in the same row's text."""
    again = np.ones(len(row), dtype=bool)
    again[np.unique(mix(value.view(np.uint64) + mix(row.astype(np.uint64))), return_index=True)[1]] = False
    return again


def suffixes(docs: DataFrame) -> DataFrame:
    """The sparse suffix array of some documents, in no order yet."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, body, offsets in chunks(batch.column("text"), PART):
                row, start, size, core, content, again = runs(body, offsets)
                columns = [ids[row + first], start, size.astype(np.int32), core, content, again]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "start", "strings", "core", "content", "again"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sample, SUFFIX)


def string_hashes(docs: DataFrame) -> DataFrame:
    """doc_id, start, hash and repetition of each string in the listed runs of `docs`."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, listed = batch.column("doc_id").to_numpy(), batch.column("runs")
            for first, body, offsets in chunks(batch.column("text"), PART):
                sums = prefix_sums(body)
                row, begin = [], []
                for k in range(len(offsets) - 1):
                    for run in listed[first + k].as_py():
                        begin.append(np.arange(run["start"], run["start"] + run["strings"]))
                        row.append(np.full(run["strings"], k))
                row, begin = np.concatenate(row), np.concatenate(begin)
                order = np.lexsort((begin, row))
                row, begin = row[order], begin[order]
                at = offsets[row] + begin
                value = hashes(sums, at, at + LENGTH)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + first]), pa.array(begin), pa.array(value.view(np.int64)), pa.array(repeats(row, value))],
                    names=["doc_id", "start", "value", "again"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text", "runs").mapInArrow(strings, "doc_id long, start long, value long, again boolean")


def repeated_runs(new: DataFrame, levels: list[DataFrame], texts: DataFrame) -> DataFrame:
    """doc_id, start and stop of the bytes in new documents that an earlier string covers.

    `new` and `levels` are suffix arrays, and `texts` holds the documents of all
    of them.  New documents have larger ids than indexed ones.
    """
    known = reduce(DataFrame.unionByName, levels, new.where("not again"))
    common = checkpointed(known.groupBy("core").agg(F.count("start").alias("n")).where("n > 1").select("core"))
    shared = written(known.drop("again").join(common, "core"))
    run = F.struct("doc_id", "start", "strings")
    first = checkpointed(shared.groupBy("core", "content").agg(F.min(run).alias("first"), F.count("doc_id").alias("copies")))
    stop = F.col("start") + F.col("strings") + (LENGTH - 1)
    again = new.where("again").select("doc_id", "start", stop.alias("stop"))
    copied = first.where("copies > 1").select("core", "content", F.col("first.doc_id").alias("first_id"))
    later = shared.join(copied, ["core", "content"]).where("doc_id > first_id").select("doc_id", "start", stop.alias("stop"))
    mixed = first.groupBy("core").agg(F.count("content").alias("n")).where("n > 1").select("core")
    apart = first.join(mixed, "core").select("first.*").groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("runs"))
    strings = written(string_hashes(texts.join(apart, "doc_id")))
    earliest = strings.groupBy("value").agg(F.min("doc_id").alias("first_id"), F.count("start").alias("n")).where("n > 1")
    single = strings.join(earliest, "value").where("again or doc_id > first_id")
    return reduce(DataFrame.unionAll, [again, later, single.select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))])


@dataclass
class SuffixIndex:
    """Levels of sparse suffix arrays, the largest first, and how many documents each holds."""

    levels: list[tuple[int, DataFrame]] = field(default_factory=list)

    def add(self, new: DataFrame, documents: int) -> None:
        """Store a batch's suffix array, merged with the levels that are not larger."""
        rows = new.where("not again")
        while self.levels and self.levels[-1][0] <= documents:
            size, level = self.levels.pop()
            rows, documents = rows.unionByName(level), documents + size
        self.levels.append((documents, written(rows.repartition("core").sortWithinPartitions("core"))))


def repeated_bytes(docs: DataFrame, batch_documents: int = BATCH_DOCUMENTS) -> DataFrame:
    """doc_id, start and stop of all bytes that an earlier string covers, batch by batch in the order of doc_id."""
    total = docs.count()
    batches = max(1, -(-total // batch_documents))
    limits = docs.stat.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.001) if batches > 1 else []
    index, found = SuffixIndex(), []
    for low, high in zip([None, *limits], [*limits, None], strict=True):
        after = F.lit(True) if low is None else F.col("doc_id") > low
        upto = F.lit(True) if high is None else F.col("doc_id") <= high
        new = suffixes(docs.where(after & upto))
        found.append(repeated_runs(new, [level for _, level in index.levels], docs.where(upto)))
        if high is not None:
            index.add(new, batch_documents)
    return reduce(DataFrame.unionAll, found)


def without_repeats(docs: DataFrame, batch_documents: int = BATCH_DOCUMENTS) -> DataFrame:
    """doc_id, counts of all and of removed bytes, the spans removed, and the text that is left, as bytes.

    A byte goes if a string of LENGTH bytes that covers it also starts earlier,
    in a document with a smaller doc_id or further up in the same one.  Null and
    short texts lose nothing.  doc_id must be unique; an empty table gives no
    rows, and other columns are ignored.
    """
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, spans = batch.column("doc_id"), batch.column("spans")
            for first, body, offsets in chunks(batch.column("text")):
                rows = []
                for k in range(len(offsets) - 1):
                    text = body[offsets[k] : offsets[k + 1]]
                    removed = n = 0
                    if (listed := spans[first + k]).is_valid:
                        edge = np.zeros(len(text) + 1, dtype=np.int64)
                        np.add.at(edge, listed.values.field("start").to_numpy(), 1)
                        np.add.at(edge, listed.values.field("stop").to_numpy(), -1)
                        gone = np.cumsum(edge[:-1]) > 0
                        removed, n = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                        kept = text[~gone]
                    else:
                        kept = text
                    rows.append((ids[first + k].as_py(), len(text), removed, n, kept.tobytes()))
                types = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    spans = written(repeated_bytes(docs, batch_documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left").mapInArrow(remove, schema)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes that repeat earlier text in all `documents`, with a digest of what is left of each."""
    left = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
