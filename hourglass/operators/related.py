"""Products whose viewers overlap most, to choose what to show next.

Visitors are dealt into buckets of bounded size.  A task counts the pairs of products seen by
the visitors of one bucket and passes on sums of pairs, so neither pairs of single
visitors nor the visitors of a popular product ever come together in one place.  Products
go by numbers in byte order until the related ones are chosen.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.wire import strip_line_ending
from hourglass.session import held

# The function below travels to the Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RELATED = 10
#: Views, one a visitor and product, that a bucket holds on average.
BUCKET_VIEWS = 500_000
#: Pairs that a task collects before it adds them up, and different pairs that it holds before it passes them on.
HELD_PAIRS = 4_000_000


def common_viewers(views: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a bucket's visitors saw each pair of products, the smaller number first.

    A pair may come several times, each time with a part of its visitors.
    """
    batches = list(views)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    ids, product = np.unique(table["id"].to_numpy(), return_inverse=True)
    visitor = table["visitor"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((product, visitor))
    product, visitor = product[order].astype(np.int64), visitor[order]
    pairs, times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    fresh: list[np.ndarray] = []

    def added_up() -> tuple[np.ndarray, np.ndarray]:
        pair, n = np.unique(np.concatenate(fresh), return_counts=True)
        fresh.clear()
        both, at = np.unique(np.concatenate([pairs, pair]), return_inverse=True)
        return both, np.bincount(at, weights=np.concatenate([times, n])).astype(np.int64)

    def rows() -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pairs), 100_000):
            pair = pairs[at : at + 100_000]
            columns = ids[pair // len(ids)], ids[pair % len(ids)], times[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "other", "common_viewers"])

    # Rows that lie `apart` from each other and share a visitor are a pair; each visitor's products are in order.
    first = np.arange(len(product))
    apart = 1
    while len(first := first[first + apart < len(product)]):
        first = first[visitor[first] == visitor[first + apart]]
        fresh.append(product[first] * len(ids) + product[first + apart])
        if sum(map(len, fresh)) > HELD_PAIRS:
            pairs, times = added_up()
            if len(pairs) > HELD_PAIRS:
                yield from rows()
                pairs, times = pairs[:0], times[:0]
        apart += 1
    if fresh:
        pairs, times = added_up()
    yield from rows()


def related_products(archive: DataFrame, most: int = RELATED, bucket_views: int = BUCKET_VIEWS) -> DataFrame:
    """For every product, the ``most`` others with the most similar viewers, ranked from 1.

    Similarity is the number of visitors who saw both, divided by those who saw at least one.
    Equally similar products are ranked in byte order.  Visitor '' is no known person.
    """
    seen = archive.where((F.col("action") == "page_view") & (F.col("visitor") != ""))
    views = held(seen.select(strip_line_ending(F.col("product")).alias("product"), "visitor").distinct())
    counts = views.groupBy("product").agg(F.count(F.lit(1)).alias("viewers"))
    products = held(counts.orderBy("product").withColumn("id", F.monotonically_increasing_id()))
    buckets = 1 + views.count() // bucket_views
    pairs = held(
        views.join(products, "product")
        .select("visitor", "id")
        .repartition(buckets, "visitor")
        .mapInArrow(common_viewers, "id long, other long, common_viewers long")
        .groupBy("id", "other")
        .agg(F.sum("common_viewers").alias("common_viewers"))
    )
    swapped = pairs.select(F.col("other").alias("id"), F.col("id").alias("other"), "common_viewers")
    viewers = products.select("id", "viewers")
    other = products.select(F.col("id").alias("other"), F.col("viewers").alias("other_viewers"))
    similarity = F.col("common_viewers") / (F.col("viewers") + F.col("other_viewers") - F.col("common_viewers"))
    best_first = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    best = (
        pairs.unionByName(swapped)
        .join(viewers, "id")
        .join(other, "other")
        .withColumn("similarity", similarity)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= most)
    )
    related = products.select(F.col("id").alias("other"), F.col("product").alias("related_product"))
    return (
        best.drop("viewers").join(products, "id").join(related, "other").select("product", "rank", "related_product", "common_viewers", "similarity")
    )


# Expected-result SQL (DuckDB): every visitor's products joined with each other.
RELATED_PRODUCTS_SQL = """
WITH v AS (SELECT DISTINCT regexp_replace(product, '\\r?\\n$', '') AS product, visitor FROM activity_archive WHERE action = 'page_view' AND visitor <> ''),
n AS (SELECT product, count(*) AS viewers FROM v GROUP BY ALL),
p AS (SELECT a.product, b.product AS related_product, count(*) AS common_viewers FROM v a JOIN v b USING (visitor) WHERE a.product <> b.product GROUP BY ALL),
s AS (SELECT p.*, common_viewers / (x.viewers + y.viewers - common_viewers) AS similarity
      FROM p JOIN n x ON x.product = p.product JOIN n y ON y.product = p.related_product),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product ORDER BY similarity DESC, related_product) AS INTEGER) AS rank FROM s)
SELECT product, rank, related_product, common_viewers, similarity FROM r WHERE rank <= 10
"""
