"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns each unit vector, and its largest coordinate names the nearest signed
axis: the vector's cell.  Several rotations give several tables.  A query also
probes the cells of its next largest coordinates, and the vectors found there
are ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.llm.storage import checkpointed

NEAREST = 5
TABLES = 12
PROBES = 12
#: Every vec_id divisible by this is a query.
QUERY_STEP = 50
#: Vectors or queries of one cell that a task compares at once.
BLOCK_ROWS = 20_000
SEED = 20_240


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalized Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """How near each vector is to every signed axis after the table's pseudo-rotation."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], size=(3, width))
    for s in signs:
        x = hadamard(x * s)
    return np.concatenate([x, -x], axis=1)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = flat.chunk(0) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """id, vector and width of the rows that have a direction: finite, not null, not all zero."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(finite & F.exists(x, lambda v: v != 0)).select(
        F.col("vec_id").alias("id"), x.alias("vector"), F.size(x).alias("width")
    )


def in_cells(vectors: DataFrame, tables: int, probes: int | None) -> DataFrame:
    """Each vector once for every cell that it lies in or probes; None probes all cells of a table."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                x = matrix(part.column("vector"))
                for table in range(tables):
                    scores = axis_scores(x, table)
                    most = probes or scores.shape[1]
                    best = scores.argmax(1)[:, None] if most == 1 else np.argsort(-scores, axis=1, kind="stable")[:, :most]
                    rows = np.repeat(np.arange(len(part)), best.shape[1])
                    for at in range(0, len(rows), BLOCK_ROWS):
                        these = rows[at : at + BLOCK_ROWS]
                        cell = table * scores.shape[1] + best.ravel()[at : at + BLOCK_ROWS]
                        yield part.take(pa.array(these)).append_column("cell", pa.array(cell.astype(np.int32)))

    return vectors.mapInArrow(cells, "id long, vector array<float>, width int, cell int")


def nearest_in_block(nearest: int):
    """An Arrow function: the nearest vectors of one block to each query of another."""
    out = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(vectors):
            q, v = matrix(queries["vector"]), matrix(vectors["vector"])
            q_id, v_id = queries["id"].to_numpy(), vectors["id"].to_numpy()
            q_norm, v_norm = np.sqrt((q * q).sum(1)), np.sqrt((v * v).sum(1))
            unit = (v / v_norm[:, None]).T
            step = max(1, 4_000_000 // len(v))
            for at in range(0, len(q), step):
                near = (q[at : at + step] / q_norm[at : at + step, None]) @ unit
                near[q_id[at : at + step, None] == v_id] = -np.inf
                k = min(nearest, near.shape[1])
                limit = np.partition(near, -k, axis=1)[:, -k] - 1e-9
                a, b = np.nonzero((near >= limit[:, None]) & (near > -np.inf))
                a += at
                parts = [slice(k, k + BLOCK_ROWS) for k in range(0, len(a), BLOCK_ROWS)]
                score = np.concatenate([np.zeros(0), *((q[a[p]] * v[b[p]]).sum(1) for p in parts)]) / (q_norm[a] * v_norm[b])
                order = np.lexsort((v_id[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                rank = np.arange(len(a)) - np.searchsorted(a, a)
                keep = rank < nearest
                found.append((q_id[a[keep]], v_id[b[keep]], score[keep]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return search


def search(queries: DataFrame, vectors: DataFrame, nearest: int, tables: int, probes: int | None) -> DataFrame:
    """query_id, rank, vec_id and score of the nearest vectors found in the probed cells.

    A crowded cell is cut into blocks on both sides, and each pair of blocks is
    compared in a task of its own.  The table of cell sizes has at most
    tables * 2 * (padded width) rows for each width.
    """
    asked, stored = in_cells(queries, tables, probes), in_cells(vectors, tables, 1)
    key = ["width", "cell"]
    blocks = lambda df, name: df.groupBy(*key).agg(F.ceil(F.count("id") / BLOCK_ROWS).cast("int").alias(name))
    sizes = checkpointed(blocks(asked.drop("vector"), "q_blocks").join(blocks(stored.drop("vector"), "v_blocks"), key))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(F.broadcast(sizes), key).withColumn("q", own("q_blocks")).withColumn("v", every("v_blocks"))
    right = stored.join(F.broadcast(sizes), key).withColumn("v", own("v_blocks")).withColumn("q", every("q_blocks"))
    group = [*key, "q", "v"]
    columns = [*group, "id", "vector"]
    found = (
        left.select(*columns).groupBy(*group).cogroup(right.select(*columns).groupBy(*group))
        .applyInArrow(nearest_in_block(nearest), "query_id long, vec_id long, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """The nearest other vectors found for each query row, by cosine; ties go to the smaller vec_id.

    Of equal vectors only the smallest ids can be among the nearest, so each
    different vector is stored under `nearest` + 1 ids at most.  A query that
    finds fewer than `nearest` vectors is answered by probing every cell.
    Vectors that are null, zero or not finite take no part, vectors are compared
    with others of their length only, and an empty table gives no rows.
    """
    same = Window.partitionBy("vector").orderBy("id")
    stored = usable(vectors).withColumn("n", F.row_number().over(same)).where(F.col("n") <= nearest + 1).drop("n")
    stored = checkpointed(stored)
    asked = usable(queries)
    found = checkpointed(search(asked, stored, nearest, tables, probes))
    answered = found.where(F.col("rank") == nearest).select(F.col("query_id").alias("id"))
    short = checkpointed(asked.join(answered, "id", "left_anti"))
    if short.isEmpty():
        return found
    rest = search(short, stored, nearest, 1, None)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(rest)


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of `embeddings`, among all of them."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
