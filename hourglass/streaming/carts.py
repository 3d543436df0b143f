"""Products that visitors put in the cart and have not bought since, kept up to date by a stream.

One row of state per visitor and product holds the latest cart and purchase times.  They
are maxima, so the list is the same in any order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.parse import parse_envelopes
from hourglass.session import new_run_dir
from hourglass.sources.event_stream import read_event_stream
from hourglass.sources.tables import table_path
from hourglass.streaming.common import finish, trigger
from hourglass.streaming.live import LiveViews, start_running_state


def cart_state(parsed: DataFrame) -> DataFrame:
    """Latest cart and purchase times and number of page views per visitor and product; visitor '' has no cart."""
    latest = lambda action: F.max(F.when(F.col("action") == action, F.col("timestamp_ms")))
    return (
        parsed.where(F.col("visitor") != "")
        .groupBy("visitor", "product")
        .agg(latest("add_to_cart").alias("carted_at"), latest("purchase").alias("bought_at"), F.count_if(F.col("action") == "page_view").alias("page_views"))
    )


def abandoned_carts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The list after the last finished micro-batch of :func:`cart_state`."""
    value = F.col("value").cast("struct<carted_at:bigint,bought_at:bigint,page_views:bigint>")
    carts = spark.read.format("statestore").load(checkpoint).select("key.visitor", "key.product", value.alias("v")).select("visitor", "product", "v.*")
    waiting = F.col("bought_at").isNull() | (F.col("bought_at") < F.col("carted_at"))
    return carts.where(F.col("carted_at").isNotNull() & waiting).select("visitor", "product", "carted_at", "page_views")


def abandoned_carts_job(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow all topics until the log is consumed; the view ``AbandonedCarts`` shows the list after every micro-batch."""
    checkpoint = f"{new_run_dir(spark, 'carts')}/checkpoint"
    stream = read_event_stream(spark, None, table_path(tables_dir, "weblog_envelopes"), "files", max_files_per_trigger)
    query = start_running_state(cart_state(parse_envelopes(stream)), checkpoint, trigger(True))
    LiveViews(spark, checkpoint, lambda s, c: {"AbandonedCarts": abandoned_carts(s, c)}).follow(query)
    finish(query)
    return abandoned_carts(spark, checkpoint)


def abandoned_carts_sql(parsed_envelopes_sql: str) -> str:
    """Expected-result SQL (DuckDB): pairs with a cart and no purchase at or after it."""
    return f"""
SELECT visitor, product, max(timestamp_ms) FILTER (WHERE action = 'add_to_cart') AS carted_at, count_if(action = 'page_view') AS page_views
FROM ({parsed_envelopes_sql}) WHERE visitor <> '' GROUP BY visitor, product
HAVING carted_at IS NOT NULL AND coalesce(max(timestamp_ms) FILTER (WHERE action = 'purchase') < carted_at, true)
"""
