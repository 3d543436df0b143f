"""Stored outputs: idempotent batch view, hour-exact refresh, lossless compaction, publish round trip."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from shared_tables import tables_dir
from hourglass.operators.activity import activity_by_product
from hourglass.plans import batch
from hourglass.schemas import ARCHIVE_PARTITION_COLUMNS, BATCH_VIEW_COLUMNS
from hourglass.sources import tables
from hourglass.sources.archive import compact_archive, write_archive
from hourglass.sources.batch_view import refresh_batch_view, write_batch_view


def parquet_files(folder):
    return len(glob.glob(f"{folder}/**/*.parquet", recursive=True))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_batch_layer_rerun_changes_nothing(spark, scratch):
    folder, view = tables_dir("sf0.001"), f"{scratch}/view"
    first = rows(batch.batch_layer(spark, folder, view_path=view, show=False))
    stored = rows(tables.read_batch_view(spark, view).select(*BATCH_VIEW_COLUMNS))
    batch.batch_layer(spark, folder, view_path=view, show=False)
    assert rows(tables.read_batch_view(spark, view).select(*BATCH_VIEW_COLUMNS)) == stored
    assert len(stored) == len(first)


def test_refresh_replaces_only_recomputed_hours(spark, scratch):
    view = f"{scratch}/view"
    old = spark.createDataFrame(
        [("a", 0, 1, 1, 1), ("a", 0, 1, 1, 1), ("b", 3600000, 9, 9, 9), ("c", 3600000, 1, 0, 0)],
        "product string, timestamp_hour long, purchase_count long, add_to_cart_count long, page_view_count long",
    )
    write_batch_view(old, view, mode="append")
    new = spark.createDataFrame([("a", 3600000, 2, 0, 0)], old.schema)
    refreshed = rows(refresh_batch_view(spark, new, view))
    assert refreshed == sorted([("a", 0, 1, 1, 1), ("a", 0, 1, 1, 1), ("a", 3600000, 2, 0, 0)], key=repr)
    assert rows(refresh_batch_view(spark, new, view)) == refreshed


def test_compaction_keeps_every_row_in_fewer_files(spark, scratch):
    source = tables.archive(spark, tables_dir("sf0.001"))
    scattered, compacted = f"{scratch}/scattered", f"{scratch}/compacted"
    source.repartition(8).write.partitionBy(*ARCHIVE_PARTITION_COLUMNS).parquet(scattered)
    compact_archive(tables.read_archive(spark, scattered), compacted)
    assert rows(tables.read_archive(spark, compacted)) == rows(source)
    folders = len({os.path.dirname(f) for f in glob.glob(f"{compacted}/**/*.parquet", recursive=True)})
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One file per folder, plus one more for each folder cut by a task boundary.
    assert folders <= parquet_files(compacted) <= folders + tasks - 1
    assert parquet_files(compacted) < parquet_files(scattered)


def test_hot_folders_spread_over_several_files(spark, scratch):
    source = tables.archive(spark, tables_dir("sf0.001"))
    out = f"{scratch}/spread"
    write_archive(source, out, target_rows_per_file=3)
    assert rows(tables.read_archive(spark, out)) == rows(source)
    biggest = source.groupBy("topic", "kafkaPartition", "timestamp_hour").count().agg(F.max("count")).first()[0]
    per_folder = {}
    for f in glob.glob(f"{out}/**/*.parquet", recursive=True):
        per_folder[os.path.dirname(f)] = per_folder.get(os.path.dirname(f), 0) + 1
    assert max(per_folder.values()) >= -(-biggest // 3) > 1


def test_product_repair_replaces_only_affected_folders(spark, scratch):
    from hourglass.sources.archive import repair_products_in_place, strip_product_line_ending

    source = tables.archive(spark, tables_dir("sf0.001"))
    path = f"{scratch}/archive"
    write_archive(source, path)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}
    affected = {
        tuple(r) for r in source.where(F.col("product").endswith("\n"))
        .select("topic", "kafkaPartition", "timestamp_hour").distinct().collect()
    }
    assert repair_products_in_place(spark, path, f"{scratch}/staging") == len(affected) > 0
    assert rows(tables.read_archive(spark, path)) == rows(strip_product_line_ending(source))
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}
    untouched = [f for f in before if not any(f"timestamp_hour={h}/" in f and f"kafkaPartition={k}/" in f and f"topic={t}/" in f for t, k, h in affected)]
    assert untouched and all(f in after and after[f] == before[f] for f in untouched)
