"""Per-key activity aggregates of the batch layer, its look-back, and site and day rollups.

Every aggregate is a single ``groupBy`` whose counters are algebraic, so Spark
combines them map-side before the shuffle: a hot product costs one partial
row per map task, not one row per event.  Exact distinct visitors use Spark's
distinct-aggregate rewrite, which first de-duplicates on (key, visitor) -- a
shuffle spread over visitors, not concentrated on the hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions.wire import truncate_to, under_exposed
from hourglass.schemas import KEY, KNOWN_ACTIONS, MS_PER_DAY

LOOKBACK_S = 6 * 60 * 60


def action_counts() -> list[Column]:
    """purchase_count, add_to_cart_count, page_view_count: exact, case-sensitive matches."""
    return [F.count_if(F.col("action") == a).alias(f"{a}_count") for a in KNOWN_ACTIONS]


def other_action_count() -> Column:
    return F.count_if(~F.col("action").isin(*KNOWN_ACTIONS)).alias("other_actions")


def distinct_visitors(name: str = "unique_visitors") -> Column:
    """Exact number of distinct visitor strings ('' is a visitor like any other)."""
    return F.count_distinct("visitor").alias(name)


def lookback_start_ms(as_of_s: int, lookback_s: int = LOOKBACK_S) -> int:
    return (int(as_of_s) - lookback_s) * 1000


def recent_activity(activity: DataFrame, as_of_s: int, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Rows whose hour began at most ``lookback_s`` before ``as_of_s``.

    Inclusive, tested on the start of the hour, with no upper bound, so future
    hours pass.  The bound is a literal, so on a partitioned archive it prunes
    ``timestamp_hour`` folders and on flat files it is pushed to the scan.
    """
    return activity.where(F.col("timestamp_hour") >= F.lit(lookback_start_ms(as_of_s, lookback_s)))


def activity_by_product(activity: DataFrame) -> DataFrame:
    """Purchases, cart adds and page views per product and hour.

    Other actions count nowhere but still make their key's row; repeats count
    each time.
    """
    return activity.groupBy(*KEY).agg(*action_counts())


def visitors_by_product(activity: DataFrame) -> DataFrame:
    """Exact distinct visitors per product and hour over all actions."""
    return activity.groupBy(*KEY).agg(distinct_visitors())


def activity_and_visitors(activity: DataFrame) -> DataFrame:
    """Action counts and exact visitors in one aggregation: one scan and one distinct rewrite."""
    return activity.groupBy(*KEY).agg(*action_counts(), distinct_visitors())


def with_under_exposed(counts: DataFrame) -> DataFrame:
    """Add page views per purchase: integer division, 0 without purchases."""
    return counts.withColumn("under_exposed", under_exposed())


def hourly_action_totals(activity: DataFrame) -> DataFrame:
    """Site-wide counts per hour, other actions and exact distinct visitors of the hour."""
    return activity.groupBy("timestamp_hour").agg(
        *action_counts(), other_action_count(), distinct_visitors()
    )


def daily_product_activity(activity: DataFrame) -> DataFrame:
    """Per product and UTC day: the three counts and the day's exact distinct visitors."""
    return (
        activity.withColumn("day", truncate_to(F.col("timestamp_hour"), MS_PER_DAY))
        .groupBy("product", "day")
        .agg(*action_counts(), distinct_visitors())
    )


def unknown_action_report(activity: DataFrame) -> DataFrame:
    """Each action string other than the three known ones: rows, first and last hour."""
    return (
        activity.where(~F.col("action").isin(*KNOWN_ACTIONS))
        .groupBy("action")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("timestamp_hour").alias("first_hour"),
            F.max("timestamp_hour").alias("last_hour"),
        )
    )


def stored_view_conflicts(view: DataFrame) -> DataFrame:
    """Keys of a stored hourly view held by more than one row, and how many versions.

    ``versions`` counts distinct count triples, so 1 means exact repeats only.
    """
    return (
        view.groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("purchase_count", "add_to_cart_count", "page_view_count").alias("versions"),
        )
        .where(F.col("rows") > 1)
    )


# Expected-result SQL (DuckDB) of the counters, shared by the queries below.
_COUNTS_SQL = """
count_if(action = 'purchase') AS purchase_count,
count_if(action = 'add_to_cart') AS add_to_cart_count,
count_if(action = 'page_view') AS page_view_count"""

# Expected-result SQL: activity_by_product over the whole archive.
ACTIVITY_BY_PRODUCT_SQL = f"""
SELECT product, timestamp_hour, {_COUNTS_SQL}
FROM activity_archive GROUP BY product, timestamp_hour
"""

# Expected-result SQL: exact visitors per product and hour over the whole archive.
VISITORS_BY_PRODUCT_SQL = """
SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors
FROM activity_archive GROUP BY product, timestamp_hour
"""


def batch_under_exposed_sql(as_of_s: int) -> str:
    """Expected-result SQL: counts and views per purchase over the recent archive."""
    return f"""
SELECT *, CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS under_exposed
FROM (SELECT product, timestamp_hour, {_COUNTS_SQL}
      FROM activity_archive WHERE timestamp_hour >= {lookback_start_ms(as_of_s)}
      GROUP BY product, timestamp_hour)
"""


def batch_layer_sql(as_of_s: int) -> str:
    """Expected-result SQL: counts and exact visitors over the recent archive."""
    return f"""
SELECT product, timestamp_hour, {_COUNTS_SQL}, count(DISTINCT visitor) AS unique_visitors
FROM activity_archive WHERE timestamp_hour >= {lookback_start_ms(as_of_s)}
GROUP BY product, timestamp_hour
"""


# Expected-result SQL: site-wide totals per hour.
HOURLY_ACTION_TOTALS_SQL = f"""
SELECT timestamp_hour, {_COUNTS_SQL},
       count_if(action NOT IN ('purchase', 'add_to_cart', 'page_view')) AS other_actions,
       count(DISTINCT visitor) AS unique_visitors
FROM activity_archive GROUP BY timestamp_hour
"""

# Expected-result SQL: per product and UTC day.
DAILY_PRODUCT_ACTIVITY_SQL = f"""
SELECT product, timestamp_hour // 86400000 * 86400000 AS day, {_COUNTS_SQL},
       count(DISTINCT visitor) AS unique_visitors
FROM activity_archive GROUP BY ALL
"""

# Expected-result SQL: unknown actions of the archive.
UNKNOWN_ACTION_REPORT_SQL = """
SELECT action, count(*) AS rows, min(timestamp_hour) AS first_hour, max(timestamp_hour) AS last_hour
FROM activity_archive
WHERE action NOT IN ('purchase', 'add_to_cart', 'page_view')
GROUP BY action
"""

# Expected-result SQL: keys of the stored view written more than once.
STORED_VIEW_CONFLICTS_SQL = """
SELECT product, timestamp_hour, count(*) AS rows,
       count(DISTINCT (purchase_count, add_to_cart_count, page_view_count)) AS versions
FROM product_activity_prior GROUP BY product, timestamp_hour HAVING count(*) > 1
"""


def file_activity_by_product_sql(parsed_log_lines_sql: str) -> str:
    """Expected-result SQL: counts and exact visitors per product and hour of the log files."""
    return f"""
SELECT product, timestamp_hour, {_COUNTS_SQL}, count(DISTINCT visitor) AS unique_visitors
FROM ({parsed_log_lines_sql}) GROUP BY product, timestamp_hour
"""


def serving_layer_sql(parsed_envelopes_sql: str, topic: str = "web-activity") -> str:
    """Expected-result SQL: counts and views per purchase over the archive and the unarchived log."""
    return f"""
WITH done AS (
  SELECT topic, "kafkaPartition" AS "partition", max("untilOffset") AS u
  FROM activity_archive WHERE topic = '{topic}' GROUP BY ALL
), speed AS (
  SELECT p.product, p.timestamp_hour, p.action
  FROM ({parsed_envelopes_sql}) p LEFT JOIN done d USING (topic, "partition")
  WHERE p.topic = '{topic}' AND (d.u IS NULL OR p."offset" >= d.u)
), allrows AS (
  SELECT product, timestamp_hour, action FROM activity_archive UNION ALL SELECT * FROM speed
)
SELECT *, CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS under_exposed
FROM (SELECT product, timestamp_hour, {_COUNTS_SQL} FROM allrows GROUP BY product, timestamp_hour)
"""
