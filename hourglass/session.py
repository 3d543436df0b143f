"""Session helpers: recommended settings and the shared work folder.

Jobs that need to cut lineage or keep streaming checkpoints and change tables
put them under the folder the cluster names in ``spark.checkpoint.dir``.  Only
when that setting is absent (a local session, a test) does hourglass pick a
fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings hourglass jobs are written for.  AQE coalesces small shuffle
# partitions, splits skewed ones and turns joins into broadcasts only after
# measuring the small side at run time.  Writes that replace hours pass
# dynamic partition overwrite themselves, so the session default is untouched.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings hourglass relies on (UTC, AQE, RocksDB state)."""
    for k, v in RECOMMENDED_CONF.items():
        if k == "spark.sql.streaming.stateStore.providerClass" and spark.conf.get(k, None):
            continue
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set up locally only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourglass-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def held(rows: DataFrame) -> DataFrame:
    """``rows`` computed once, for several uses, in the shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Tables of many folders that are opened inside are listed by a few tasks for each core.

    Otherwise every folder gets a task of its own, which takes much longer to start
    than the folder takes to list.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    old = spark.conf.get(key)
    spark.conf.set(key, str(min(int(old), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
