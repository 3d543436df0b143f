"""Data-quality reports over the log and the archive.

None of these funnels a log partition into one task: adjacency and run
starts are found per fixed-size offset block, with a small per-block table
linking neighbouring blocks, so a partition holding a third of all messages
still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.parse import parse_envelopes
from hourglass.schemas import MS_PER_HOUR
from hourglass.session import checkpoint_root, held

OFFSET_BLOCK = 1 << 20
WATERMARK_DELAY_MS = 120 * 60 * 1000


def archive_duplicate_batches(archive: DataFrame) -> DataFrame:
    """Archived messages (by topic, kafkaPartition, fromOffset) stored more than once.

    Rows without ``fromOffset`` (the older writer) are not judged: identical
    older rows may be distinct events.
    """
    return (
        archive.where(F.col("fromOffset").isNotNull())
        .groupBy("topic", "kafkaPartition", "fromOffset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def repeated_messages(envelopes: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Producer retries: messages whose non-null value equals the one at the previous offset.

    ``first_offset`` is the lowest offset of the unbroken run of equal values
    ending at the copy, i.e. the last non-copy offset at or before it.

    Offsets are cut into fixed-size blocks.  One window pass per (topic,
    partition, block) -- the only shuffle of the message values -- compares
    each message with the one before it and finds run starts inside the
    block; it keeps only the copies and each block's first and last message,
    checkpointed once.  The first message of a block is compared with the
    last one of the block before through a small table with one row per
    block, which also carries the last run start across blocks.  No task
    holds more than ``block`` messages, however large one log partition is.
    """
    part = ["topic", "partition"]
    keys = [*part, "offset"]
    cols = [*part, "_block"]
    env = envelopes.select(*keys, "value").withColumn(
        "_block", F.col("offset") - F.pmod(F.col("offset"), F.lit(block))
    )
    in_block = Window.partitionBy(*cols).orderBy("offset")
    whole_block = Window.partitionBy(*cols)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_offset = F.lag("offset").over(in_block)
    prev_value = F.lag("value").over(in_block)
    marked = env.select(
        *cols,
        "offset",
        "value",
        prev_offset.isNull().alias("_first"),
        F.lead("offset").over(in_block).isNull().alias("_last"),
        (
            F.col("value").isNotNull()
            & (prev_offset == F.col("offset") - 1)
            & F.coalesce(F.col("value") == prev_value, F.lit(False))
        ).alias("_copy"),
    )
    local_start = F.when(~F.col("_copy") & ~F.col("_first"), F.col("offset"))
    ends = F.col("_first") | F.col("_last")
    marks = (
        marked.withColumn("_local", F.max(local_start).over(upto))
        .withColumn("_local_last", F.max(local_start).over(whole_block))
        .where(F.col("_copy") | ends)
        .select(*cols, "offset", F.when(ends, F.col("value")).alias("value"), "_first", "_last", "_copy", "_local", "_local_last")
    )
    # Copies plus two rows per block: small, and read twice below, so the
    # single window pass over the values is written out once.
    checkpoint_root(envelopes.sparkSession)
    staged = marks.checkpoint(eager=True)

    blocks = (
        staged.where(F.col("_first") | F.col("_last"))
        .groupBy(*cols)
        .agg(
            F.min_by(F.struct("offset", "value"), "offset").alias("_head"),
            F.max_by(F.struct("offset", "value"), "offset").alias("_tail"),
            F.max("_local_last").alias("_local_last"),
        )
    )
    prev = blocks.select(
        F.col("topic").alias("_prev_topic"),
        F.col("partition").alias("_prev_partition"),
        F.col("_tail.offset").alias("_prev_offset"),
        F.col("_tail.value").alias("_prev_value"),
    )
    linked = blocks.join(
        prev,
        (F.col("topic") == F.col("_prev_topic"))
        & (F.col("partition") == F.col("_prev_partition"))
        & (F.col("_prev_offset") == F.col("_head.offset") - 1),
        "left",
    ).select(
        "topic",
        "partition",
        "_block",
        F.col("_head.offset").alias("_head_offset"),
        (
            F.col("_head.value").isNotNull()
            & F.coalesce(F.col("_head.value") == F.col("_prev_value"), F.lit(False))
        ).alias("_head_copy"),
        "_local_last",
    )
    head_start = F.when(~F.col("_head_copy"), F.col("_head_offset"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = linked.select(
        *cols,
        "_head_offset",
        "_head_copy",
        head_start.alias("_head_start"),
        F.max(F.coalesce(F.col("_local_last"), head_start)).over(earlier).alias("_carry"),
    )
    inner = (
        staged.where(F.col("_copy"))
        .join(per_block, cols)
        .select(*keys, F.coalesce(F.col("_local"), F.col("_head_start"), F.col("_carry")).alias("first_offset"))
    )
    heads = per_block.where(F.col("_head_copy")).select(
        *part, F.col("_head_offset").alias("offset"), F.col("_carry").alias("first_offset")
    )
    return inner.unionByName(heads)


def late_event_report(envelopes: DataFrame) -> DataFrame:
    """How many hours parsed events lag (+) or lead (-) the hour they reached the log.

    Both sides are reduced to hour numbers before subtracting, so extreme event
    timestamps cannot overflow.
    """
    h = MS_PER_HOUR
    log_hour = F.expr(f"(unix_millis(log_ts) - pmod(unix_millis(log_ts), {h})) div {h}")
    event_hour = F.expr(f"timestamp_hour div {h}")
    lateness = (log_hour - event_hour).alias("lateness_hours")
    return (
        parse_envelopes(envelopes, keep=("log_ts",))
        .select("topic", lateness)
        .groupBy("topic", "lateness_hours")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def watermark_drops(envelopes: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, batch_s: int = 4, block: int = 10_000) -> DataFrame:
    """Parsed messages per topic and event hour that a watermark keeps and drops.

    Every topic is a stream of its own with a micro-batch each ``batch_s`` seconds of
    append time.  Its watermark trails the latest event of earlier micro-batches by
    ``delay_ms``; an event counts as no later than its append time, so fast clocks do not
    move it.  An hour that ended at or before the watermark is dropped.

    The running maximum is taken inside blocks of micro-batches, and over the blocks'
    own maxima, so no task handles all micro-batches of a topic.
    """
    known = F.least(F.col("timestamp_ms"), F.unix_millis("log_ts"))
    counts = held(
        parse_envelopes(envelopes, keep=("log_ts",))
        .groupBy("topic", F.expr(f"unix_seconds(log_ts) div {batch_s}").alias("batch"), "timestamp_hour")
        .agg(F.count(F.lit(1)).alias("messages"), F.max(known).alias("latest"))
    )
    earlier = lambda *keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    batches = counts.groupBy("topic", "batch", F.expr(f"batch div {block}").alias("block")).agg(F.max("latest").alias("latest"))
    blocks = batches.groupBy("topic", "block").agg(F.max("latest").alias("latest")).select(
        "topic", "block", F.max("latest").over(earlier("topic", by="block")).alias("_before")
    )
    inside = F.max("latest").over(earlier("topic", "block", by="batch"))
    marks = batches.withColumn("_inside", inside).join(blocks, ["topic", "block"]).select(
        "topic", "batch", F.try_subtract(F.greatest("_inside", "_before"), F.lit(delay_ms + MS_PER_HOUR)).alias("mark")
    )
    dropped = F.coalesce(F.col("timestamp_hour") <= F.col("mark"), F.lit(False))
    return counts.join(marks, ["topic", "batch"]).groupBy("topic", "timestamp_hour").agg(
        F.sum(F.when(dropped, 0).otherwise(F.col("messages"))).alias("kept_messages"),
        F.sum(F.when(dropped, F.col("messages")).otherwise(0)).alias("dropped_messages"),
    )


# Expected-result SQL (DuckDB): archived messages stored more than once.
ARCHIVE_DUPLICATE_BATCHES_SQL = """
SELECT topic, "kafkaPartition", "fromOffset", count(*) AS copies
FROM activity_archive WHERE "fromOffset" IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

# Expected-result SQL: producer retries with the start of their run.
REPEATED_MESSAGE_REPORT_SQL = """
WITH flagged AS (
  SELECT topic, "partition", "offset",
         coalesce(value = lag(value) OVER w AND lag("offset") OVER w = "offset" - 1, false) AS is_copy
  FROM weblog_envelopes
  WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
), runs AS (
  SELECT *, max(CASE WHEN NOT is_copy THEN "offset" END)
              OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS first_offset
  FROM flagged
)
SELECT topic, "partition", "offset", first_offset FROM runs WHERE is_copy
"""


def late_event_report_sql(parsed_envelopes_sql: str) -> str:
    """Expected-result SQL: parsed messages per topic and lateness in hours."""
    return f"""
SELECT topic,
       (epoch_us(log_ts) // 1000 - (epoch_us(log_ts) // 1000) % 3600000) // 3600000
         - timestamp_hour // 3600000 AS lateness_hours,
       count(*) AS messages
FROM ({parsed_envelopes_sql}) GROUP BY ALL
"""


def watermark_drops_sql(parsed_envelopes_sql: str) -> str:
    """Expected-result SQL: kept and dropped messages under a 120-minute watermark, in 4-second micro-batches."""
    return f"""
WITH p AS (SELECT *, epoch_us(log_ts) // 4000000 AS batch FROM ({parsed_envelopes_sql})),
b AS (SELECT topic, batch, max(least(timestamp_ms, epoch_us(log_ts) // 1000)) AS latest FROM p GROUP BY ALL),
w AS (SELECT topic, batch, max(latest) OVER (PARTITION BY topic ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b)
SELECT topic, timestamp_hour,
       count(*) FILTER (WHERE mark IS NULL OR timestamp_hour > mark - 10800000) AS kept_messages,
       count(*) FILTER (WHERE timestamp_hour <= mark - 10800000) AS dropped_messages
FROM p JOIN w USING (topic, batch) GROUP BY ALL
"""
