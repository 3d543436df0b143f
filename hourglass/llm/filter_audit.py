"""How the filters of a text pipeline interact: what each one removes in every order.

Each document gets a mask with one bit for every filter that it fails.  Counts of masks
per part of the corpus say all about every order of the filters, so no order is run.

Whether a text repeats an earlier one needs a comparison across the corpus.  A counting
Bloom filter over the texts goes first.  It has many slices, and each holds small counters
for its share of the texts.  Tasks send the counters that their texts touch, which are
added up per slice.  A text with a counter of one is the only one of its kind.  The others
are possible repeats, and only their digests are grouped for the smallest id of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.storage import written

BLANK = "\\x20\\x09-\\x0D"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SIGNS = "[#$%&*|]"
#: The filters by letter; the last one removes repeated texts.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

#: Texts that one slice of the sketch is made for, its counters, and the counters of one text.
SLICE_TEXTS = 1 << 20
SLICE_COUNTERS = 1 << 23
PROBES = 3


def own_failures() -> Column:
    """Mask of the filters that look at one text alone."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, f"[{BLANK}]+"), lambda w: w != "")
    counted = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    failures = (
        counted["all"] < MIN_WORDS,
        100 * counted["distinct"] < MIN_DISTINCT_PERCENT * counted["all"],
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS_PERCENT * F.length(text),
        text.rlike(SIGNS),
    )
    return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures)), F.lit(0))


def counters_of(digest: Column) -> list[Column]:
    """Numbers of a text's counters within its slice."""
    return [F.pmod(F.xxhash64(digest, F.lit(k)), F.lit(SLICE_COUNTERS)).cast("int") for k in range(PROBES)]


def repeated_counters(texts: DataFrame) -> DataFrame:
    """slice and `bits`, a bit for every counter that more than one of the slice's texts share.

    A task counts its own texts first, up to two, so a text with very many copies sends
    no more than others do.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = []
        for batch in batches:
            place = batch.column("slice").to_numpy().astype(np.int64) * SLICE_COUNTERS
            own = np.stack([place + batch.column(f"c{k}").to_numpy() for k in range(PROBES)], axis=1)
            own.sort(axis=1)
            first = np.ones_like(own, dtype=bool)
            first[:, 1:] = own[:, 1:] != own[:, :-1]
            cells.append(own[first])
        if not cells:
            return
        cell, n = np.unique(np.concatenate(cells), return_counts=True)
        cuts = np.searchsorted(cell, np.unique(cell // SLICE_COUNTERS) * SLICE_COUNTERS)
        for cells_, n_ in zip(np.split(cell, cuts[1:]), np.split(n, cuts[1:]), strict=True):
            inside = (cells_ % SLICE_COUNTERS).astype(np.int32)
            number = pa.array([cells_[0] // SLICE_COUNTERS], type=pa.int32())
            sketch = [pa.array([inside[some].tobytes()]) for some in (n_ == 1, n_ > 1)]
            yield pa.RecordBatch.from_arrays([number, *sketch], names=["slice", "once", "more"])

    def merge(parts: pa.Table) -> pa.Table:
        total = np.zeros(SLICE_COUNTERS, dtype=np.uint8)
        for once, more in zip(parts["once"], parts["more"], strict=True):
            cells = np.frombuffer(once.as_buffer(), dtype=np.int32)
            total[cells] = np.minimum(total[cells] + 1, 2)
            total[np.frombuffer(more.as_buffer(), dtype=np.int32)] = 2
        bits = np.packbits(total > 1, bitorder="little").view(np.int64)
        return pa.table({"slice": parts["slice"][:1], "bits": pa.array([bits])})

    counters = texts.select("slice", *(c.alias(f"c{k}") for k, c in enumerate(counters_of(F.col("digest")))))
    return (
        counters.mapInArrow(count, "slice int, once binary, more binary").groupBy("slice").applyInArrow(merge, "slice int, bits array<long>")
    )


def repeated_texts(texts: DataFrame) -> DataFrame:
    """doc_id and digest of every text that equals that of a smaller doc_id.

    `texts` holds doc_id and `digest`, the SHA-256 of the whole text.
    """
    slices = 1 + texts.count() // SLICE_TEXTS
    sliced = texts.select("doc_id", "digest", F.pmod(F.xxhash64("digest"), F.lit(slices)).cast("int").alias("slice"))
    shared = written(repeated_counters(sliced)).withColumnRenamed("slice", "_slice")
    marked = lambda c: F.getbit(F.element_at("bits", F.shiftright(c, 6) + 1), F.pmod(c, F.lit(64))) == 1
    test = F.col("slice") == F.col("_slice")
    for counter in counters_of(F.col("digest")):
        test &= marked(counter)
    possible = written(sliced.join(shared, test).select("doc_id", "digest"))
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    return possible.join(first, ["doc_id", "digest"], "left_anti")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones of each part and mask of failed filters."""
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = written(
        docs.select(
            "doc_id", F.coalesce("source", F.lit("")).alias("part"), own_failures().alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
        )
    )
    repeats = repeated_texts(facts.select("doc_id", "digest")).distinct().withColumn("repeat", F.lit(REPEATED))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    mask = F.col("mask").bitwiseOR(F.coalesce("repeat", F.lit(0)))
    return (
        facts.join(repeats, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
        .groupBy("part", mask.alias("mask"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )


def order_effects() -> list[tuple]:
    """For every order, step and mask: whether a document with the mask is kept, removed, redundant or failed by this filter only; and its Shapley weight.

    A document that fails n filters is removed by each of them in one n-th of all orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    effects = []
    for order in orders:
        before = 0
        for step, name in enumerate(order, 1):
            for mask in range(1 << len(FILTERS)):
                fails, gone = bool(mask & bit[name]), bool(mask & before)
                share = len(orders) // mask.bit_count() if fails else 0
                effects.append((order, step, mask, int(not fails and not gone), int(fails and not gone), int(fails and gone), int(mask == bit[name]), share))
            before |= bit[name]
    return effects


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes, part by part, at each step of all orders of the filters.

    A null text counts as empty, and so does a null source.  Equal rows of `docs` count
    one by one, and none is a repeat of a row with its own doc_id.  Documents without
    labels are neither good nor toxic.  An empty table gives no rows, and other columns
    are ignored.
    """
    effects = docs.sparkSession.createDataFrame(
        order_effects(), "filter_order string, step int, mask int, keeps long, removes long, again long, alone long, share long"
    )
    total = lambda effect, count="n": F.sum(F.col(effect) * F.col(count))
    return (
        written(mask_counts(docs, labels)).join(F.broadcast(effects), "mask")
        .groupBy("part", "filter_order", "step")
        .agg(
            total("keeps").alias("kept"),
            total("removes").alias("removed"),
            total("again").alias("redundant"),
            total("alone").alias("unique_fails"),
            total("removes", "good").alias("good_lost"),
            total("removes", "toxic").alias("toxic_lost"),
            total("share").alias("shapley"),
        )
    )


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Interaction of five filters over all `documents`."""
    return audit_filters(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
