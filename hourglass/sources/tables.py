"""Readers for the tables a deployment keeps, always with their fixed schemas.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``: ``weblog_envelopes`` (the retained message log),
``activity_archive``, ``weblog_files`` (edge-host log lines) and
``product_activity_prior`` (the stored hourly view).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourglass.schemas import (
    ARCHIVE_SCHEMA,
    BATCH_VIEW_SCHEMA,
    ENVELOPE_SCHEMA,
    LOG_LINE_SCHEMA,
)
from hourglass.session import folders_listed_together


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """The message log as envelopes: topic, partition, offset, key, value, log_ts."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Edge-host log lines already split into (path, line_no, line) rows."""
    return spark.read.schema(LOG_LINE_SCHEMA).parquet(path)


def read_batch_view(spark: SparkSession, path: str) -> DataFrame:
    """A stored hourly view (flat or partitioned by ``timestamp_hour``)."""
    return spark.read.schema(BATCH_VIEW_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, *paths: str) -> DataFrame:
    """The activity archive: one or more archive folders read as one table.

    Each folder may be flat or partitioned by topic, kafkaPartition and
    timestamp_hour; the fixed schema types the partition values, so nothing is
    inferred.  Folders written under different checkpoints are read together
    by passing them all; each is scanned on its own (partition discovery
    needs one root per scan) and the scans are unioned.
    """
    if not paths:
        raise ValueError("read_archive needs at least one archive folder")
    with folders_listed_together(spark):
        parts = [spark.read.schema(ARCHIVE_SCHEMA).parquet(p).select(*ARCHIVE_SCHEMA.fieldNames()) for p in paths]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelopes(spark, table_path(tables_dir, "weblog_envelopes"))


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, table_path(tables_dir, "activity_archive"))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_lines(spark, table_path(tables_dir, "weblog_files"))


def prior_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_batch_view(spark, table_path(tables_dir, "product_activity_prior"))
