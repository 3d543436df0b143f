"""Idle expiry over a replayed log: per key, what happened since its last pause of over 120 minutes.

A key (product, hour) restarts from zero when a message arrives more than ``gap`` after
the key's previous one, by the log's append time (``log_ts``).  Files of a log may be
replayed in any order, so no watermark can close a session early.  Instead each micro-batch
stores *fragments*: per key and minute of arrival, the first and last arrival, the counts
and a visitor sketch.  Rows are combined before the shuffle, so a hot product sends one
row a minute and task.  Reading merges fragments into sessions by their gaps.  A minute is
shorter than ``gap``, so no session begins inside a fragment, and the result is exact in any
batch order.

The running speed layer, whose clock only moves forward, keeps its state in
:mod:`hourglass.streaming.live`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.wire import under_exposed
from hourglass.operators.activity import action_counts
from hourglass.operators.sketches import visitor_sketch
from hourglass.schemas import KEY
from hourglass.streaming.common import IDLE_TIMEOUT_MS, read_change_table, write_batch_partition

ARRIVAL_BUCKET_US = 60 * 1_000_000
COUNTS = ("purchase_count", "add_to_cart_count", "page_view_count")

FRAGMENT_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("timestamp_hour", T.LongType()),
        T.StructField("first_us", T.LongType()),
        T.StructField("last_us", T.LongType()),
        *(T.StructField(c, T.LongType()) for c in COUNTS),
        T.StructField("sketch", T.BinaryType()),
    ]
)


def activity_fragments(batch: DataFrame, arrival: str = "log_ts", bucket_us: int = ARRIVAL_BUCKET_US) -> DataFrame:
    """One micro-batch's messages as one row per key and arrival bucket."""
    us = F.unix_micros(F.col(arrival))
    return (
        batch.select(*KEY, "action", "visitor", us.alias("_us"))
        .withColumn("_bucket", F.col("_us") - F.pmod(F.col("_us"), F.lit(bucket_us)))
        .groupBy(*KEY, "_bucket")
        .agg(F.min("_us").alias("first_us"), F.max("_us").alias("last_us"), *action_counts(), visitor_sketch().alias("sketch"))
        .drop("_bucket")
    )


def fragment_writer(path: str, arrival: str = "log_ts", bucket_us: int = ARRIVAL_BUCKET_US) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each micro-batch's fragments in ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(activity_fragments(batch, arrival, bucket_us), batch_id, path)

    return write


def _merged() -> list:
    """Aggregates that merge fragments into one."""
    return [
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        *(F.sum(c).alias(c) for c in COUNTS),
        F.hll_union_agg("sketch").alias("sketch"),
    ]


def last_sessions(fragments: DataFrame, gap_ms: int = IDLE_TIMEOUT_MS) -> DataFrame:
    """Per key, the counts, views per purchase, visitor estimate and start of its last session.

    Fragments are ordered by first arrival; one starts a new session when it begins more
    than ``gap`` after the latest arrival before it.
    """
    sessions = _sessions(fragments, gap_ms).withColumn("_last", F.max("_session").over(Window.partitionBy(*KEY)))
    return (
        sessions.where(F.col("_session") == F.col("_last"))
        .groupBy(*KEY)
        .agg(*_merged())
        .select(
            *KEY,
            *COUNTS,
            under_exposed().alias("under_exposed"),
            F.hll_sketch_estimate("sketch").alias("unique_visitors"),
            F.timestamp_micros("first_us").alias("session_start"),
        )
    )


def _sessions(fragments: DataFrame, gap_ms: int) -> DataFrame:
    """Fragments tagged with their key's session number (ordered by first arrival)."""
    gap_us = gap_ms * 1000
    order = Window.partitionBy(*KEY).orderBy("first_us", "last_us")
    prev_end = F.max("last_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (prev_end.isNull() | (F.col("first_us") - prev_end > gap_us)).cast("int")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fragments.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(upto))


def read_fragments(spark: SparkSession, path: str, snapshot: str | None = None) -> DataFrame:
    """Stored fragments, from a snapshot (if any) plus the batches written after it."""
    fragments = read_change_table(spark, path, FRAGMENT_SCHEMA)
    if not snapshot:
        return fragments
    upto = int(snapshot.rstrip("/").rsplit("=", 1)[1])
    full = T.StructType([*FRAGMENT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(snapshot).unionByName(fragments.where(F.col("batch_id") > upto))


def snapshot_fragments(spark: SparkSession, path: str, snapshots_root: str, gap_ms: int = IDLE_TIMEOUT_MS) -> str | None:
    """Fold every stored fragment into one fragment per key and session, as a new snapshot folder.

    A folded fragment spans its session; no gap inside it exceeds ``gap_ms``, so sessions
    merge exactly as before.  Returns ``<root>/upto=<batch>``, or None while nothing is stored.
    """
    fragments = read_fragments(spark, path)
    upto = fragments.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    target = f"{snapshots_root}/upto={int(upto)}"
    folded = _sessions(fragments.where(F.col("batch_id") <= upto), gap_ms).groupBy(*KEY, "_session").agg(*_merged(), F.max("batch_id").alias("batch_id"))
    folded.drop("_session").write.mode("errorifexists").parquet(target)
    return target


def idle_expiry_sql(parsed_envelopes_sql: str, topic: str = "web-activity", gap_ms: int = IDLE_TIMEOUT_MS) -> str:
    """Expected-result SQL (DuckDB): counts of each key's last session by append-time gaps."""
    return f"""
WITH p AS (
  SELECT * FROM ({parsed_envelopes_sql}) WHERE topic = '{topic}'
), g AS (
  SELECT *, CASE WHEN lag(log_ts) OVER w IS NULL
                   OR epoch_us(log_ts) - epoch_us(lag(log_ts) OVER w) > {gap_ms * 1000}
                 THEN 1 ELSE 0 END AS opens
  FROM p WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY log_ts, "partition", "offset")
), s AS (
  SELECT *, sum(opens) OVER (PARTITION BY product, timestamp_hour ORDER BY log_ts, "partition", "offset"
                             ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
), l AS (
  SELECT *, max(sid) OVER (PARTITION BY product, timestamp_hour) AS last_sid FROM s
)
SELECT product, timestamp_hour,
       count_if(action = 'purchase') AS purchase_count,
       count_if(action = 'add_to_cart') AS add_to_cart_count,
       count_if(action = 'page_view') AS page_view_count,
       CASE WHEN count_if(action = 'purchase') = 0 THEN 0
            ELSE count_if(action = 'page_view') // count_if(action = 'purchase') END AS under_exposed,
       timezone('UTC', min(log_ts)) AS session_start
FROM l WHERE sid = last_sid
GROUP BY product, timestamp_hour
"""
