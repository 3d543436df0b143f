"""Batch jobs over a tables folder.

Every job takes ``(spark, tables_dir)`` plus keyword parameters, reads the
tables it needs with their fixed schemas, and returns a DataFrame.  Jobs that
store something (the batch view, a quarantine table, a rewritten archive)
write it under a fresh folder of the shared checkpoint root unless a target
is given, and return what was stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import activity as act
from hourglass.operators import offsets as off
from hourglass.operators import quality, related, sketches, visitors
from hourglass.operators.parse import parse_envelopes, parse_log_lines, quarantine_envelopes
from hourglass.schemas import KEY
from hourglass.session import new_run_dir
from hourglass.sources import tables
from hourglass.sources.archive import compact_archive, read_offsets_table, repair_archive_products
from hourglass.sources.batch_view import write_batch_view
from hourglass.sources.publish import DEFAULT_TOPIC, encode_messages, publish_messages
from hourglass.sources.views import register_views, show_views

# Default cutoff of the batch layer: 2026-03-08 06:00 UTC, in epoch seconds.
BATCH_AS_OF_S = 1772949600

BATCH_LAYER_SCHEMA = (
    "product string, timestamp_hour long, purchase_count long, add_to_cart_count long, "
    "page_view_count long, unique_visitors long"
)


def parse_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parseable log message as a typed activity row with its topic, partition and offset."""
    return parse_envelopes(tables.envelopes(spark, tables_dir))


def malformed_line_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write every message that does not parse, with its reason, to a quarantine table.

    Bad messages never fail the job; they are set aside for counting and
    inspection.  Returns the quarantine table as stored.
    """
    target = target or new_run_dir(spark, "quarantine")
    quarantine_envelopes(tables.envelopes(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.schema("topic string, partition int, offset long, value string, reason string").parquet(
        target
    )


def activity_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.activity_by_product(tables.archive(spark, tables_dir))


def visitors_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.visitors_by_product(tables.archive(spark, tables_dir))


def batch_under_exposed(spark: SparkSession, tables_dir: str, as_of_s: int = BATCH_AS_OF_S) -> DataFrame:
    """Counts and page views per purchase per product and hour of the recent archive."""
    recent = act.recent_activity(tables.archive(spark, tables_dir), as_of_s)
    return act.with_under_exposed(act.activity_by_product(recent))


def watermarked_activity_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that a 120-minute watermark keeps and drops, per topic and event hour."""
    return quality.watermark_drops(tables.envelopes(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = visitors.VISIT_GAP_MS) -> DataFrame:
    """Visits of all topics' visitors, with the referrer that began each."""
    return visitors.visitor_sessions(parse_envelopes(tables.envelopes(spark, tables_dir)), gap_ms)


def referrer_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per day, credited to the referrer that last brought the visitor to the shop."""
    return visitors.referrer_attribution(parse_envelopes(tables.envelopes(spark, tables_dir)))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers, carts and buyers per product of the archive."""
    return visitors.product_funnel(tables.archive(spark, tables_dir))


def related_products(spark: SparkSession, tables_dir: str, most: int = related.RELATED) -> DataFrame:
    """For every product of the archive, the others whose viewers overlap most with its own."""
    return related.related_products(tables.archive(spark, tables_dir), most)


def register_activity(spark: SparkSession, tables_dir: str) -> None:
    """Offer the whole archive to SQL as the view ``activity``."""
    register_views(activity=tables.archive(spark, tables_dir))


def referrer_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic, visitors and buyers per day and referrer, asked in SQL of the view ``activity``."""
    register_activity(spark, tables_dir)
    return spark.sql(visitors.REFERRER_PERFORMANCE_QUERY)


def hourly_action_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.hourly_action_totals(tables.archive(spark, tables_dir))


def daily_product_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.daily_product_activity(tables.archive(spark, tables_dir))


def unknown_action_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.unknown_action_report(tables.archive(spark, tables_dir))


def stored_view_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.stored_view_conflicts(tables.prior_view(spark, tables_dir))


def log_file_ingest(spark: SparkSession, tables_dir: str, path_suffix: str = ".tsv") -> DataFrame:
    """Parsed edge-host log lines with their file position."""
    return parse_log_lines(tables.log_lines(spark, tables_dir), path_suffix)


def file_activity_by_product(spark: SparkSession, tables_dir: str, path_suffix: str = ".tsv") -> DataFrame:
    """Action counts and exact visitors per product and hour of the edge-host log files."""
    return act.activity_and_visitors(log_file_ingest(spark, tables_dir, path_suffix))


def batch_layer(
    spark: SparkSession,
    tables_dir: str,
    as_of_s: int = BATCH_AS_OF_S,
    view_path: str | None = None,
    show: bool = True,
) -> DataFrame:
    """The batch layer: counts and exact visitors per product and hour of the recent archive.

    Reads the archive with its fixed schema, keeps hours at most six hours
    older than ``as_of_s``, stores the action counts partitioned by hour
    (replacing exactly the hours produced, so a rerun changes nothing), prints
    both results and returns them as one DataFrame.  The aggregate is computed
    once and written to a folder of its own; the stored view, the printout and
    the result all read that table, so nothing is recomputed or cached.
    """
    recent = act.recent_activity(tables.archive(spark, tables_dir), as_of_s)
    result_path = new_run_dir(spark, "batch-layer")
    act.activity_and_visitors(recent).write.mode("errorifexists").parquet(result_path)
    both = spark.read.schema(BATCH_LAYER_SCHEMA).parquet(result_path)
    view_path = view_path or new_run_dir(spark, "batch-view")
    write_batch_view(both, view_path, mode="overwrite")
    register_views(activity_by_product=both.drop("unique_visitors"), visitors_by_product=both.select(*KEY, "unique_visitors"))
    if show:
        show_views(
            visitors_by_product=both.select(*KEY, "unique_visitors"),
            activity_by_product=both.drop("unique_visitors"),
        )
    return both


def refresh_stored_view(
    spark: SparkSession,
    archive: DataFrame,
    view_path: str,
    as_of_s: int,
) -> DataFrame:
    """Recompute the recent hours from ``archive`` and replace exactly those hours in the stored view."""
    from hourglass.sources.batch_view import refresh_batch_view

    new_counts = act.activity_by_product(act.recent_activity(archive, as_of_s))
    return refresh_batch_view(spark, new_counts, view_path)


def archive_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off.archive_offsets(tables.archive(spark, tables_dir))


def resume_offsets(spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    return off.resume_offsets(tables.envelopes(spark, tables_dir), tables.archive(spark, tables_dir), topic)


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off.consumer_lag(tables.envelopes(spark, tables_dir), tables.archive(spark, tables_dir))


def archive_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off.archive_completeness(tables.envelopes(spark, tables_dir), tables.archive(spark, tables_dir))


def archive_duplicate_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.archive_duplicate_batches(tables.archive(spark, tables_dir))


def repeated_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_messages(tables.envelopes(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_event_report(tables.envelopes(spark, tables_dir))


def compact_archive_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the archive into one file per folder in a new folder and read it back."""
    target = target or new_run_dir(spark, "archive-compacted")
    compact_archive(tables.archive(spark, tables_dir), target)
    return tables.read_archive(spark, target)


def archive_product_cleanup(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite the archive with product line endings removed into a new folder and read it back."""
    target = target or new_run_dir(spark, "archive-repaired")
    repair_archive_products(tables.archive(spark, tables_dir), target)
    return tables.read_archive(spark, target)


def store_visitor_sketches(spark: SparkSession, archive: DataFrame, target: str) -> DataFrame:
    """Build one visitor sketch per product and hour, store them, and return the stored table."""
    sketches.visitor_sketches(archive).write.mode("errorifexists").parquet(target)
    return spark.read.schema("product string, timestamp_hour long, sketch binary").parquet(target)


def visitor_sketches(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store hourly visitor sketches of the archive and report their estimates."""
    target = target or new_run_dir(spark, "visitor-sketches")
    return sketches.estimates(store_visitor_sketches(spark, tables.archive(spark, tables_dir), target))


def daily_visitors_from_sketches(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Distinct visitors per product and UTC day, merged from stored hourly sketches."""
    target = target or new_run_dir(spark, "visitor-sketches")
    hourly = store_visitor_sketches(spark, tables.archive(spark, tables_dir), target)
    return sketches.estimates(sketches.daily_sketches(hourly), keys=("product", "day"))


def site_visitors_by_hour(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Distinct visitors of the whole site per hour, merged from stored hourly sketches."""
    target = target or new_run_dir(spark, "visitor-sketches")
    hourly = store_visitor_sketches(spark, tables.archive(spark, tables_dir), target)
    return sketches.estimates(sketches.site_sketches(hourly), keys=("timestamp_hour",))


def sketch_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.sketch_error_report(tables.archive(spark, tables_dir))


def not_yet_archived(
    envelopes: DataFrame, archive: DataFrame, topic: str = DEFAULT_TOPIC, offsets: DataFrame | None = None
) -> DataFrame:
    """Parsed log messages of ``topic`` at or after the archived position of their partition.

    The position comes from ``offsets`` (the small table archive ingest keeps:
    topic, kafkaPartition, untilOffset) when given, else from the archive.
    """
    positions = offsets if offsets is not None else off.archive_offsets(archive)
    done = positions.where(F.col("topic") == topic).select(
        "topic", F.col("kafkaPartition").alias("partition"), "untilOffset"
    )
    fresh = (
        envelopes.where(F.col("topic") == topic)
        .join(off.per_partition_table(done), ["topic", "partition"], "left")
        .where(F.col("untilOffset").isNull() | (F.col("offset") >= F.col("untilOffset")))
        .drop("untilOffset")
    )
    return parse_envelopes(fresh)


def _serving_rows(spark: SparkSession, tables_dir: str, topic: str, offsets_path: str | None):
    archive = tables.archive(spark, tables_dir)
    offsets = read_offsets_table(spark, offsets_path) if offsets_path else None
    speed = not_yet_archived(tables.envelopes(spark, tables_dir), archive, topic, offsets)
    return archive, speed


def serving_layer_view(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, offsets_path: str | None = None
) -> DataFrame:
    """Counts and views per purchase over the archive plus the log messages not yet archived.

    ``offsets_path`` names the offsets table kept beside the archive; without
    it the archived positions are computed from the archive itself.
    """
    archive, speed = _serving_rows(spark, tables_dir, topic, offsets_path)
    cols = [*KEY, "action"]
    return act.with_under_exposed(act.activity_by_product(archive.select(*cols).unionByName(speed.select(*cols))))


def serving_visitors_view(
    spark: SparkSession, tables_dir: str, topic: str = DEFAULT_TOPIC, offsets_path: str | None = None
) -> DataFrame:
    """Estimated visitors over both parts: one sketch per key and part, merged per key."""
    archive, speed = _serving_rows(spark, tables_dir, topic, offsets_path)
    parts = sketches.visitor_sketches(archive).unionByName(sketches.visitor_sketches(speed))
    return sketches.estimates(sketches.merge_sketches(parts, KEY))


def event_publish(
    spark: SparkSession,
    tables_dir: str,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    text_path: str | None = None,
) -> DataFrame:
    """Publish parsed edge-log events as keyless wire lines, one message per event.

    With ``bootstrap_servers`` the messages go to Kafka with ``acks=all`` and
    are returned as sent; otherwise they are written as text files and the
    returned messages are read back from those files.
    """
    messages = encode_messages(log_file_ingest(spark, tables_dir), topic)
    if bootstrap_servers:
        publish_messages(messages, bootstrap_servers=bootstrap_servers)
        return messages
    text_path = text_path or new_run_dir(spark, "published")
    publish_messages(messages, text_path=text_path)
    return spark.read.option("lineSep", "\n").text(text_path).select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.concat(F.col("value"), F.lit("\n")).alias("value"),
    )

