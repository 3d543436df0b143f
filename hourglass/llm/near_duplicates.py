"""Near-duplicate documents by MinHash, confirmed on their full word shingles.

Texts with equal shingle sets form one class.  Each class has the minima of
many universal hashes over its set; bands of minima put similar classes into
common buckets.  Every class is compared with the first class of its buckets:
signatures first, then the full sets.  Those unlike it are compared with the
first of those left over, and so on until none is left.  Where a group of similar classes still
falls apart, the parts are compared with each other, so that no bucket emits all
its pairs and no link is missed because its two ends met in a third text's
bucket.  Components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.components import connected_components
from hourglass.llm.storage import checkpointed
from hourglass.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: 32 bands of 4 minima miss a pair at the limit with a chance of about 5 in a million.
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
#: Sign bits of two signatures that agree at least, of 128; a pair at the limit has 112 on average, with a deviation of 3.7.
AGREEING = 94
#: Sets of at most this many shingles are compared in full, whatever their signs.
SMALL = 16
#: Open classes that one task compares with their group.
BLOCK_ROWS = 128

_rng = np.random.default_rng(1)
_FACTORS = (_rng.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _rng.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint64).astype(np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash over a set of shingles."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(least, (x[at : at + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def sign_bits(least: np.ndarray) -> np.ndarray:
    """A well-mixed bit of each minimum, as two numbers of 64 bits."""
    own = np.arange(HASHES, dtype=np.uint64) << np.uint64(32)
    return np.packbits((mix(least.astype(np.uint64) | own) >> np.uint64(63)).astype(np.uint8)).view(np.int64)


def band_keys(least: np.ndarray) -> np.ndarray:
    """A key for each band; equal keys mean equal minima in the same band."""
    rows = least.reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key ^ rows[:, k]) + np.uint64(k)
    return key.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two set fingerprints, the band keys and the sign bits of the minima."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sign_a long, sign_b long"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            sizes, marks = np.zeros(n, dtype=np.int64), np.zeros((4, n), dtype=np.int64)
            keys = np.zeros((n, BANDS), dtype=np.int64)
            for row, shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                sizes[row] = len(shingles)
                least = minima(shingles)
                total = np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum(dtype=np.uint64)], dtype=np.uint64)
                marks[:, row] = [*total.view(np.int64), *sign_bits(least)]
                keys[row] = band_keys(least)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, type=pa.int32()), pa.array(keys.ravel()))
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(marks[0]), pa.array(marks[1]), lists, pa.array(marks[2]), pa.array(marks[3])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sign_a", "sign_b"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def shingles_of(docs: DataFrame) -> DataFrame:
    """doc_id and the sorted distinct shingle hashes of each text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            held, first, size = [], 0, 0
            for row, shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                held.append(shingles.view(np.int64))
                size += len(shingles)
                if size >= 1 << 20 or row == len(batch) - 1:
                    offsets = np.cumsum([0, *map(len, held)])
                    lists = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(np.concatenate(held)))
                    yield pa.RecordBatch.from_arrays([ids.slice(first, len(held)), lists], names=["doc_id", "shingles"])
                    held, first, size = [], row + 1, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, "doc_id long, shingles array<long>")


def signs_agree(a: str, b: str) -> Column:
    return F.expr(f"128 - bit_count({a}.sign_a ^ {b}.sign_a) - bit_count({a}.sign_b ^ {b}.sign_b)") >= AGREEING


def may_agree(a: str, b: str) -> Column:
    """Whether two sets are worth comparing in full."""
    return signs_agree(a, b) | (F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") <= SMALL)


def sets_agree(a: str, b: str) -> Column:
    """Whether two full sets reach the similarity limit; sets of too different sizes are not compared."""
    n, m = F.size(f"{a}.shingles"), F.size(f"{b}.shingles")
    common = F.size(F.array_intersect(f"{a}.shingles", f"{b}.shingles"))
    near = 100 * F.least(n, m) >= SIMILAR_PERCENT * F.greatest(n, m)
    return F.when(near, (100 + SIMILAR_PERCENT) * common >= SIMILAR_PERCENT * (n + m)).otherwise(False)


def pairs_left_over(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a and b: the like classes of each bucket, from rows sorted by bucket and class.

    In each round all buckets compare their classes with their first one; the first
    and those like it leave.
    """

    def compare(key: np.ndarray, a: np.ndarray, size: np.ndarray, *signs: np.ndarray) -> Iterator[pa.RecordBatch]:
        while len(key):
            new = np.append(True, key[1:] != key[:-1])
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            agree = 128 - sum(np.bitwise_count((s ^ s[first]).view(np.uint64)).astype(np.int64) for s in signs)
            like = ~new & ((agree >= AGREEING) | (np.maximum(size, size[first]) <= SMALL))
            if like.any():
                yield pa.RecordBatch.from_arrays([pa.array(a[like]), pa.array(a[first][like])], names=["a", "b"])
            stay = ~new & ~like
            key, a, size, *signs = (c[stay] for c in (key, a, size, *signs))

    held: list[list[np.ndarray]] = []
    for batch in rows:
        columns = [c.to_numpy() for c in batch.columns]
        if not len(batch):
            continue
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if held and (last or held[-1][0][-1] != columns[0][0]):
            yield from compare(*map(np.concatenate, zip(*held, [c[:last] for c in columns], strict=True)))
            held = []
        elif last:
            yield from compare(*(c[:last] for c in columns))
        held.append([c[last:] for c in columns])
    if held:
        yield from compare(*map(np.concatenate, zip(*held, strict=True)))


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """a and b: classes with a common bucket that may agree; each joins the first class of a bucket that it is like."""
    buckets = classes.select(F.col("doc_id").alias("a"), F.explode("bands").alias("key"))
    first = buckets.groupBy("key").agg(F.min("a").alias("b"), F.count("a").alias("n")).where("n > 1")
    pairs = buckets.join(first, "key").where("a != b").groupBy("a", "b").agg(F.collect_list(F.when(F.col("n") > 2, F.col("key"))).alias("keys"))
    signs = classes.select("doc_id", "n_shingles", "sign_a", "sign_b")
    compared = checkpointed(
        pairs.join(signs.alias("x"), F.col("a") == F.col("x.doc_id"))
        .join(signs.alias("y"), F.col("b") == F.col("y.doc_id"))
        .select("a", "b", may_agree("x", "y").alias("like"), F.when(~may_agree("x", "y"), F.col("keys")).alias("keys"), "x.n_shingles", "x.sign_a", "x.sign_b")
    )
    left = compared.select(F.explode("keys").alias("key"), "a", "n_shingles", "sign_a", "sign_b").repartition("key").sortWithinPartitions("key", "a")
    return compared.where("like").select("a", "b").unionAll(left.mapInArrow(pairs_left_over, "a long, b long")).distinct()


def links_between_parts(members: DataFrame) -> DataFrame:
    """a and b: parts of one group that some confirmed link joins.

    `members` has each class with its group, the part it is in so far, its signs
    and its shingles.  The classes outside the group's largest part are compared
    with the whole group, a block of them in each task.
    """
    sizes = members.groupBy("group", "part").agg(F.count("doc_id").alias("n"))
    groups = (
        sizes.groupBy("group")
        .agg(F.count("part").alias("parts"), F.max_by("part", F.struct("n", "part")).alias("largest"), (F.sum("n") - F.max("n")).alias("open"))
        .where("parts > 1")
        .withColumn("blocks", F.ceil(F.col("open") / BLOCK_ROWS).cast("int"))
    )
    split = members.join(groups.select("group", "largest", "blocks"), "group")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    x = split.where("part != largest").withColumn("block", block).alias("x")
    y = split.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("y")
    apart = (F.col("x.part") != F.col("y.part")) & ((F.col("y.part") == F.col("y.largest")) | (F.col("x.doc_id") < F.col("y.doc_id")))
    same = (F.col("x.group") == F.col("y.group")) & (F.col("x.block") == F.col("y.block"))
    return (
        x.join(y, same & apart & F.when(may_agree("x", "y"), sets_agree("x", "y")).otherwise(False))
        .select(F.col("x.part").alias("a"), F.col("y.part").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of each document.

    Documents are linked when their shingle sets share at least 75 percent of
    their union.  A text of fewer than five words is one shingle; a null text or
    one without words has none and is linked with nothing.  doc_id must be
    unique; an empty table gives no rows, and other columns are ignored.
    """
    signed = checkpointed(signatures(docs))
    filled = signed.where("n_shingles > 0")
    same_set = ["n_shingles", "set_a", "set_b"]
    first = filled.groupBy(*same_set).agg(F.min("doc_id").alias("class"), F.count("doc_id").alias("copies"))
    copies = checkpointed(
        filled.select("doc_id", *same_set).join(first.where("copies > 1").drop("copies"), same_set).where("doc_id != class").select("doc_id", "class")
    )
    classes = filled.join(copies.select("doc_id"), "doc_id", "left_anti")
    pairs = checkpointed(candidate_pairs(classes))
    groups = checkpointed(connected_components(pairs).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "group"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(groups.select("doc_id"), "doc_id", "left_semi")
    sets = checkpointed(shingles_of(texts))
    links = checkpointed(
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.doc_id"))
        .select("b", F.struct("x.doc_id", "x.shingles").alias("x"))
        .join(sets.alias("y"), F.col("b") == F.col("y.doc_id"))
        .where(sets_agree("x", "y"))
        .select(F.col("x.doc_id").alias("a"), "b")
    )
    parts = connected_components(links).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "part")
    placed = checkpointed(groups.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")))
    members = placed.join(signed.select("doc_id", "n_shingles", "sign_a", "sign_b"), "doc_id").join(sets, "doc_id")
    joined = connected_components(links_between_parts(members)).withColumnRenamed("node", "part")
    merged = placed.join(joined, "part", "left").select("doc_id", F.coalesce("component", "part").alias("component"))
    return (
        signed.select("doc_id", "n_shingles")
        .join(copies, "doc_id", "left")
        .withColumn("class", F.coalesce("class", "doc_id"))
        .join(merged.withColumnRenamed("doc_id", "class"), "class", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near duplicates of a document with a smaller doc_id, with all their columns."""
    again = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(again, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near duplicates among all `documents`."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
