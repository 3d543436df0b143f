"""Running per-key totals and visitor sketches held in Spark's state store.

Both are plain streaming aggregations in update mode: each micro-batch's rows
are combined map-side, shuffled once on the key, and merged into the stored
state, and only the keys the batch touched are emitted.  There is no
watermark, so an event of any age updates its own hour and the final totals
equal a batch count over the same messages whatever the batch sizes or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.wire import under_exposed
from hourglass.operators.activity import action_counts
from hourglass.operators.parse import parse_envelopes
from hourglass.operators.sketches import visitor_sketch
from hourglass.schemas import KEY
from hourglass.session import new_run_dir
from hourglass.sources.event_stream import read_event_stream
from hourglass.sources.publish import DEFAULT_TOPIC
from hourglass.sources.tables import table_path
from hourglass.streaming.common import (
    finish,
    latest_by_key,
    read_change_table,
    start_change_table,
    stream_partitions,
    trigger,
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("timestamp_hour", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("add_to_cart_count", T.LongType()),
        T.StructField("page_view_count", T.LongType()),
        T.StructField("under_exposed", T.LongType()),
    ]
)
PARTS_SCHEMA = T.StructType([*COUNTS_SCHEMA.fields, T.StructField("mark_hour", T.TimestampType())])
VISITORS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("timestamp_hour", T.LongType()),
        T.StructField("unique_visitors", T.LongType()),
    ]
)


def running_activity(parsed: DataFrame) -> DataFrame:
    """Running action totals and views per purchase per key, as an update stream."""
    return parsed.groupBy(*KEY).agg(*action_counts()).withColumn("under_exposed", under_exposed())


def running_visitors(parsed: DataFrame) -> DataFrame:
    """Running visitor estimate per key from a sketch kept as state."""
    return parsed.groupBy(*KEY).agg(F.hll_sketch_estimate(visitor_sketch()).alias("unique_visitors"))


def watermarked_activity(parsed: DataFrame, delay: str = "120 minutes") -> DataFrame:
    """Running totals with an opt-in watermark, in one part per key and ``mark_hour``.

    State of an hour is dropped once the watermark passes it, and events older
    than the watermark are dropped too: bounded state, at the price of late
    events.  Spark filters late input with the watermark of the previous
    micro-batch, so a drop shows one batch after the watermark moved.

    The watermark follows the earlier of the event's hour and the hour the log
    appended it (``log_ts``), so a visitor's fast clock cannot push it ahead of
    the log.  A key whose events ran ahead has several parts, which
    :func:`merge_marked_parts` adds up.
    """
    event_hour = F.timestamp_millis(F.greatest(F.col("timestamp_hour"), F.lit(0)))
    append_hour = F.date_trunc("hour", F.col("log_ts"))
    far_ahead = F.col("timestamp_hour") > F.unix_millis(F.col("log_ts"))
    timed = parsed.withColumn("mark_hour", F.when(far_ahead, append_hour).otherwise(event_hour))
    return (
        timed.withWatermark("mark_hour", delay)
        .groupBy(*KEY, "mark_hour")
        .agg(*action_counts())
        .withColumn("under_exposed", under_exposed())
        .select(*[f.name for f in PARTS_SCHEMA.fields])
    )


def merge_marked_parts(parts: DataFrame) -> DataFrame:
    """Totals per key over the latest parts of a watermarked aggregation."""
    counts = ("purchase_count", "add_to_cart_count", "page_view_count")
    return parts.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in counts]).withColumn("under_exposed", under_exposed())


def activity_state_snapshot(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every live key of a running-totals query with its counts, changed or not.

    Reads the query's state store from its checkpoint (Spark's ``statestore``
    source) on demand, so the snapshot costs nothing while the query runs and
    scales with the state, not with a complete-mode output of every batch.
    """
    counts = F.col("value").cast("struct<p:bigint,a:bigint,v:bigint>")
    return (
        spark.read.format("statestore")
        .load(checkpoint)
        .select(
            F.col("key.product").alias("product"),
            F.col("key.timestamp_hour").alias("timestamp_hour"),
            counts["p"].alias("purchase_count"),
            counts["a"].alias("add_to_cart_count"),
            counts["v"].alias("page_view_count"),
        )
        .withColumn("under_exposed", under_exposed())
    )


def visitors_state_snapshot(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every live key of a running-visitors query with the estimate of its stored sketch."""
    return (
        spark.read.format("statestore")
        .load(checkpoint)
        .select(
            F.col("key.product").alias("product"),
            F.col("key.timestamp_hour").alias("timestamp_hour"),
            F.hll_sketch_estimate(F.col("value.buf")).alias("unique_visitors"),
        )
    )


def _parsed_stream(
    spark: SparkSession, tables_dir: str, topic: str, max_files: int | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    source = table_path(tables_dir, "weblog_envelopes")
    return parse_envelopes(read_event_stream(spark, topic, source, "files", max_files), keep=keep)


def _run_to_latest(
    spark: SparkSession, updates: DataFrame, schema: T.StructType, name: str, keys: tuple[str, ...] = KEY, bounded: bool = True
) -> DataFrame:
    run = new_run_dir(spark, name)
    with stream_partitions(spark):
        q = start_change_table(updates, f"{run}/changes", f"{run}/checkpoint", trigger(bounded))
    finish(q, bounded=bounded)
    return latest_by_key(read_change_table(spark, f"{run}/changes", schema), keys)


def running_activity_job(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the topic's log through the running totals and return the latest row per key."""
    updates = running_activity(_parsed_stream(spark, tables_dir, topic, max_files_per_trigger))
    return _run_to_latest(spark, updates, COUNTS_SCHEMA, "running-activity")


def running_visitors_job(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the topic's log through the running sketches and return the latest estimate per key."""
    updates = running_visitors(_parsed_stream(spark, tables_dir, topic, max_files_per_trigger))
    return _run_to_latest(spark, updates, VISITORS_SCHEMA, "running-visitors")


def watermarked_activity_job(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    delay: str = "120 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the topic's log through the watermarked aggregation; final totals per key."""
    parsed = _parsed_stream(spark, tables_dir, topic, max_files_per_trigger, keep=("log_ts",))
    parts = _run_to_latest(
        spark, watermarked_activity(parsed, delay), PARTS_SCHEMA, "watermarked-activity", (*KEY, "mark_hour")
    )
    return merge_marked_parts(parts)


def reconcile(stream_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Per key found on either side: stream count minus batch count, a missing side counting 0."""
    names = ("purchase", "add_to_cart", "page_view")
    s = stream_counts.select(*KEY, *[F.col(f"{n}_count").alias(f"s_{n}") for n in names])
    b = batch_counts.select(*KEY, *[F.col(f"{n}_count").alias(f"b_{n}") for n in names])
    zero = F.lit(0).cast("long")
    return s.join(b, list(KEY), "full_outer").select(
        *KEY,
        *[
            (F.coalesce(F.col(f"s_{n}"), zero) - F.coalesce(F.col(f"b_{n}"), zero)).alias(f"{n}_diff")
            for n in names
        ],
    )


def stream_batch_reconciliation_job(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Compare the speed layer's final running counts with batch counts of the same messages."""
    from hourglass.operators.activity import activity_by_product
    from hourglass.sources.tables import envelopes

    streamed = running_activity_job(spark, tables_dir, topic, max_files_per_trigger)
    parsed = parse_envelopes(envelopes(spark, tables_dir).where(F.col("topic") == topic))
    return reconcile(streamed, activity_by_product(parsed))



def running_activity_sql(parsed_envelopes_sql: str, topic: str = DEFAULT_TOPIC) -> str:
    """Expected-result SQL (DuckDB): final running totals equal batch counts of the topic's parsed messages."""
    return f"""
SELECT *, CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS under_exposed
FROM (SELECT product, timestamp_hour,
             count_if(action = 'purchase') AS purchase_count,
             count_if(action = 'add_to_cart') AS add_to_cart_count,
             count_if(action = 'page_view') AS page_view_count
      FROM ({parsed_envelopes_sql}) WHERE topic = '{topic}'
      GROUP BY product, timestamp_hour)
"""


def reconciliation_sql(parsed_envelopes_sql: str, topic: str = DEFAULT_TOPIC) -> str:
    """Expected-result SQL: a correct speed layer has a zero diff for every key of the topic."""
    return f"""
SELECT product, timestamp_hour, CAST(0 AS BIGINT) AS purchase_diff,
       CAST(0 AS BIGINT) AS add_to_cart_diff, CAST(0 AS BIGINT) AS page_view_diff
FROM ({parsed_envelopes_sql}) WHERE topic = '{topic}'
GROUP BY product, timestamp_hour
"""
