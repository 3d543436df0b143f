"""The stored hourly view written by the batch layer, and its refresh.

The view is Parquet partitioned by ``timestamp_hour``.  Writes use dynamic
partition overwrite: exactly the hours present in the new rows are replaced
and every other stored hour is left untouched, so rerunning a batch with the
same cutoff changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.schemas import BATCH_VIEW_COLUMNS
from hourglass.sources.tables import read_batch_view


def write_batch_view(counts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store hourly action counts partitioned by ``timestamp_hour``.

    ``mode="overwrite"`` replaces only the hours produced (dynamic partition
    overwrite); ``mode="append"`` adds rows blindly.
    """
    (
        counts.select(*BATCH_VIEW_COLUMNS)
        .repartitionByRange(F.col("timestamp_hour"), F.xxhash64("product"))
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("timestamp_hour")
        .parquet(path)
    )


def refresh_batch_view(spark: SparkSession, new_counts: DataFrame, view_path: str) -> DataFrame:
    """Replace every stored hour that has new rows; keep the other hours as they are.

    Prior rows of a replaced hour all go, also for products absent from the
    new rows; untouched hours keep their repeats and conflicting copies.
    Returns the refreshed view as read back from storage.
    """
    write_batch_view(new_counts, view_path, mode="overwrite")
    return read_batch_view(spark, view_path).select(*BATCH_VIEW_COLUMNS)
