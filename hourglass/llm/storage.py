"""Intermediate results that outlive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hourglass.session import checkpoint_root, new_run_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files when they end.

    Else these stay on the executors' disks until the driver happens to collect
    its garbage, although nothing reads them once the result is stored.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed now and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """The rows of `df`, written now as Parquet in the shared checkpoint folder; smaller than a checkpoint."""
    path = new_run_dir(df.sparkSession, "table")
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame) -> Iterator[DataFrame]:
    """The rows of `df`, written like those of `written` and removed at the end of the block."""
    path = new_run_dir(df.sparkSession, "table")
    folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        with shuffles_dropped(df.sparkSession):
            df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
