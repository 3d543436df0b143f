"""What visitors do over time: visits, attribution of purchases, funnels, comparison of referrers.

Events are first combined per visitor and stretch of time, so that a visitor with very many
events is spread over tasks.  Only one small row per stretch is then looked at in order.
Arrival order and repeated reads of the log do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.wire import strip_line_ending, truncate_to
from hourglass.schemas import MS_PER_DAY
from hourglass.session import held

VISIT_GAP_MS = 30 * 60 * 1000
INTERNAL = "Internal"


def stretch(length_ms: int) -> Column:
    """Number of the stretch of time that holds ``timestamp_ms``; no two times in it are ``length_ms`` apart."""
    return F.expr(f"timestamp_ms div {length_ms} - if(timestamp_ms < 0, 1, 0)")


def visitor_sessions(parsed: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits: runs of a visitor's events without a pause longer than ``gap_ms``.

    All events of one stretch of ``gap_ms`` belong to the same visit, so only the first and
    last event of each stretch decide where visits begin.  Events of visitor '' are left out.
    """
    facts = held(
        parsed.where(F.col("visitor") != "")
        .groupBy("visitor", stretch(gap_ms).alias("stretch"), "product")
        .agg(
            F.min(F.struct("timestamp_ms", "referrer")).alias("landing"),
            F.max("timestamp_ms").alias("last"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("action") == "purchase").alias("purchases"),
        )
    )
    in_order = Window.partitionBy("visitor").orderBy("stretch")
    ends = facts.groupBy("visitor", "stretch").agg(F.min("landing.timestamp_ms").alias("first"), F.max("last").alias("last"))
    pause = F.try_subtract(F.col("first"), F.lag("last").over(in_order))
    goes_on = F.coalesce(pause <= gap_ms, F.lit(False))
    starts = ends.withColumn("_start", F.when(~goes_on, F.col("first"))).select(
        "visitor", "stretch", F.last("_start", ignorenulls=True).over(in_order).alias("session_start")
    )
    return (
        facts.join(starts, ["visitor", "stretch"])
        .groupBy("visitor", "session_start", "product")
        .agg(F.min("landing").alias("landing"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
        .groupBy("visitor", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.min("landing")["referrer"].alias("landing_referrer"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
            F.count(F.lit(1)).alias("products"),
        )
    )


def referrer_attribution(parsed: DataFrame) -> DataFrame:
    """Purchases per day and referrer, each credited to the visitor's latest arrival from outside.

    An arrival is an event with a referrer other than 'Internal'; the purchase can itself be
    one.  Of arrivals at the same time the smallest referrer wins, and without any it is null.
    """
    bought = F.col("action") == "purchase"
    moments = held(
        parsed.where(F.col("visitor") != "")
        .groupBy("visitor", "timestamp_ms")
        .agg(
            F.min(F.when(F.col("referrer") != INTERNAL, F.col("referrer"))).alias("arrival"),
            F.count_if(bought).alias("purchases"),
            F.count_if(bought & (F.col("referrer") == INTERNAL)).alias("internal"),
        )
        .withColumn("stretch", stretch(MS_PER_DAY))
    )
    so_far = Window.partitionBy("visitor", "stretch").orderBy("timestamp_ms")
    days = Window.partitionBy("visitor").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("arrival", F.when(F.col("arrival").isNotNull(), F.col("timestamp_ms")))
    carried = moments.groupBy("visitor", "stretch").agg(latest.alias("_latest")).select(
        "visitor", "stretch", F.last("_latest", ignorenulls=True).over(days).alias("_before")
    )
    credited = moments.withColumn("_today", F.last("arrival", ignorenulls=True).over(so_far)).where("purchases > 0")
    return (
        credited.join(carried, ["visitor", "stretch"])
        .groupBy(truncate_to(F.col("timestamp_ms"), MS_PER_DAY).alias("day"), F.coalesce("_today", "_before").alias("referrer"), "visitor")
        .agg(F.sum("purchases").alias("purchases"), F.sum("internal").alias("internal"))
        .groupBy("day", "referrer")
        .agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers"), F.sum("internal").alias("internal_purchases"))
    )


def product_funnel(archive: DataFrame) -> DataFrame:
    """Per product, its viewers, those of them who put it in the cart, and those of these who bought it.

    One bit per action tells what a visitor did with a product, so one pass over visitors
    gives all three sets, each within the one before.  Visitor '' counts nowhere.
    """
    bits = {"page_view": 1, "add_to_cart": 2, "purchase": 4}
    bit = F.when(F.col("visitor") == "", 0)
    for action, value in bits.items():
        bit = bit.when(F.col("action") == action, value)
    did = archive.groupBy(strip_line_ending(F.col("product")).alias("product"), "visitor").agg(F.bit_or(bit.otherwise(0)).alias("did"))
    all_of = lambda mask: F.count_if(F.col("did").bitwiseAND(mask) == mask)
    return did.groupBy("product").agg(all_of(1).alias("viewers"), all_of(3).alias("carted"), all_of(7).alias("bought"))


# Asked of the SQL view ``activity``: traffic, visitors and buyers per day and referrer.  Visitors
# are reduced to one row each first, so the exact counts need no expansion of the events.
REFERRER_PERFORMANCE_QUERY = """
SELECT day, referrer, sum(purchases) AS purchase_count, sum(carts) AS add_to_cart_count, sum(views) AS page_view_count,
       count(*) AS unique_visitors, count_if(purchases > 0) AS buyers, count_if(purchases > 0) / count(*) AS buyer_share
FROM (
  SELECT timestamp_hour - timestamp_hour % 86400000 AS day, referrer, visitor, count_if(action = 'purchase') AS purchases,
         count_if(action = 'add_to_cart') AS carts, count_if(action = 'page_view') AS views
  FROM activity
  GROUP BY 1, 2, 3
)
GROUP BY day, referrer
"""


# Expected-result SQL (DuckDB) for the reports above.
REFERRER_PERFORMANCE_SQL = """
SELECT timestamp_hour // 86400000 * 86400000 AS day, referrer, count_if(action = 'purchase') AS purchase_count,
       count_if(action = 'add_to_cart') AS add_to_cart_count, count_if(action = 'page_view') AS page_view_count,
       count(DISTINCT visitor) AS unique_visitors, count(DISTINCT visitor) FILTER (WHERE action = 'purchase') AS buyers,
       count(DISTINCT visitor) FILTER (WHERE action = 'purchase') / count(DISTINCT visitor) AS buyer_share
FROM activity_archive GROUP BY ALL
"""

PRODUCT_FUNNEL_SQL = """
WITH a AS (SELECT regexp_replace(product, '\\r?\\n$', '') AS product, visitor, action FROM activity_archive),
seen AS (SELECT DISTINCT product, visitor FROM a WHERE action = 'page_view' AND visitor <> ''),
cart AS (SELECT DISTINCT product, visitor FROM a SEMI JOIN seen USING (product, visitor) WHERE action = 'add_to_cart'),
paid AS (SELECT DISTINCT product, visitor FROM a SEMI JOIN cart USING (product, visitor) WHERE action = 'purchase')
SELECT p.product, (SELECT count(*) FROM seen s WHERE s.product = p.product) AS viewers,
       (SELECT count(*) FROM cart c WHERE c.product = p.product) AS carted,
       (SELECT count(*) FROM paid b WHERE b.product = p.product) AS bought
FROM (SELECT DISTINCT product FROM a) p
"""


def visitor_sessions_sql(parsed_envelopes_sql: str, gap_ms: int = VISIT_GAP_MS) -> str:
    """Expected-result SQL (DuckDB): every event compared with the visitor's one before it."""
    return f"""
WITH e AS (SELECT * FROM ({parsed_envelopes_sql}) WHERE visitor <> ''),
g AS (SELECT *, CASE WHEN timestamp_ms::HUGEINT - lag(timestamp_ms) OVER w <= {gap_ms} THEN 0 ELSE 1 END AS opens
      FROM e WINDOW w AS (PARTITION BY visitor ORDER BY timestamp_ms)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY visitor ORDER BY timestamp_ms ROWS UNBOUNDED PRECEDING) AS n FROM g),
t AS (SELECT *, max(n) OVER (PARTITION BY visitor, timestamp_ms) AS visit FROM s)
SELECT visitor, min(timestamp_ms) AS session_start, max(timestamp_ms) AS session_end,
       (min((timestamp_ms, referrer)))[2] AS landing_referrer, count(*) AS events,
       count_if(action = 'purchase') AS purchases, count(DISTINCT product) AS products
FROM t GROUP BY visitor, visit
"""


def referrer_attribution_sql(parsed_envelopes_sql: str) -> str:
    """Expected-result SQL (DuckDB): each purchase looks up its visitor's latest arrival."""
    return f"""
WITH e AS (SELECT * FROM ({parsed_envelopes_sql}) WHERE visitor <> ''),
t AS (SELECT visitor, timestamp_ms AS at, min(referrer) AS came_from FROM e WHERE referrer <> 'Internal' GROUP BY ALL)
SELECT timestamp_ms // 86400000 * 86400000 AS day, came_from AS referrer, count(*) AS purchases,
       count(DISTINCT e.visitor) AS buyers, count_if(referrer = 'Internal') AS internal_purchases
FROM (SELECT * FROM e WHERE action = 'purchase') e ASOF LEFT JOIN t ON e.visitor = t.visitor AND e.timestamp_ms >= t.at
GROUP BY 1, 2
"""
