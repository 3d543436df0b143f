"""The streamed archive: retries, recorded offsets, repairs in place, and switching readers by name."""

from __future__ import annotations

import glob
import os

import pytest
from hourglass.schemas import ARCHIVE_COLUMNS
from hourglass.sources import archive as arc
from hourglass.sources.tables import archive as archive_table
from hourglass.sources.tables import read_archive
from shared_tables import assert_same_rows, duck_over, tables_dir


def rows(df):
    return sorted(map(tuple, df.select(*ARCHIVE_COLUMNS).collect()), key=repr)


def files(folder):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def offsets(spark, root):
    return {(r.kafkaPartition, r.untilOffset) for r in arc.read_offsets_table(spark, f"{root}/offsets").collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_removed_copies_match_expected_sql(spark, scratch, scale):
    folder, path = tables_dir(scale), f"{scratch}/archive"
    arc.write_archive(archive_table(spark, folder), path)
    arc.remove_copies_in_place(spark, path, f"{scratch}/staging")
    assert_same_rows(read_archive(spark, path), duck_over(folder), arc.ARCHIVE_WITHOUT_COPIES_SQL)


def test_readers_by_name_switch_as_a_whole(spark, scratch, monkeypatch):
    source = archive_table(spark, tables_dir("odd"))
    source.repartition(6).write.partitionBy("topic", "kafkaPartition", "timestamp_hour").parquet(f"{scratch}/old")
    table = f"activity_{os.path.basename(scratch).replace('-', '_')}"
    arc.create_archive_table(spark, table, f"{scratch}/old")
    under_way = spark.table(table)
    assert rows(under_way) == rows(source)
    compact = arc.compact_archive
    monkeypatch.setattr(arc, "compact_archive", lambda old, target: compact(old.limit(5), target))
    with pytest.raises(RuntimeError, match="left as it was"):
        arc.switch_archive_table(spark, table, f"{scratch}/broken")
    assert rows(spark.table(table)) == rows(source)
    monkeypatch.setattr(arc, "compact_archive", compact)
    arc.switch_archive_table(spark, table, f"{scratch}/new")
    assert rows(spark.table(table)) == rows(source) == rows(under_way)
    assert all("/new/" in f for f in spark.table(table).inputFiles())
    assert len(files(f"{scratch}/new")) < len(files(f"{scratch}/old"))


def test_repairs_read_the_archive_where_it_lies(spark, scratch):
    """The list of affected folders goes to the archive's rows; these are not shuffled to meet it."""
    path, plans = f"{scratch}/archive", []
    arc.write_archive(archive_table(spark, tables_dir("sf0.001")), path)
    archive = arc.read_segments(spark, path)
    affected = archive.where("product like 'T%'").select("topic", "kafkaPartition", "timestamp_hour").distinct()

    def repair(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    before, threshold = rows(archive), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert arc.replace_folders(spark, path, archive, affected, repair, f"{scratch}/staging") > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
    assert rows(read_archive(spark, path)) == before
