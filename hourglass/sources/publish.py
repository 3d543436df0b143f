"""Publishing events to a log topic as keyless wire lines.

With a broker, messages go through Spark's Kafka sink with ``acks=all``
(acknowledged by all in-sync replicas).  Without one, the same lines are
written as text files, one message per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.wire import encode_wire_line

DEFAULT_TOPIC = "web-activity"


def encode_messages(events: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One (topic, key, value) message per event: a NULL key and the wire line plus '\\n'."""
    value = encode_wire_line(
        F.col("timestamp_ms"),
        F.col("referrer"),
        F.col("action"),
        F.col("prevPage"),
        F.col("visitor"),
        F.col("page"),
        F.col("product"),
    )
    return events.select(F.lit(topic).alias("topic"), F.lit(None).cast("string").alias("key"), value.alias("value"))


def kafka_write_options(bootstrap_servers: str) -> dict[str, str]:
    """Producer options for publishing: every message acknowledged by all in-sync replicas."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all"}


def publish_messages(
    messages: DataFrame,
    bootstrap_servers: str | None = None,
    text_path: str | None = None,
) -> None:
    """Send (topic, key, value) messages to Kafka, or write their lines as text files.

    In text form each message is one line; the line separator stands in for
    the value's trailing '\\n'.
    """
    if bootstrap_servers:
        messages.write.format("kafka").options(**kafka_write_options(bootstrap_servers)).save()
        return
    if not text_path:
        raise ValueError("publish_messages needs bootstrap_servers or text_path")
    lines = messages.select(F.regexp_replace(F.col("value"), r"\n\z", "").alias("value"))
    lines.write.mode("errorifexists").option("lineSep", "\n").text(text_path)


def encode_activity(events: DataFrame) -> DataFrame:
    """Each event as one wire line (``value``), with its trailing line break."""
    return encode_messages(events).select("value")


def publish_events(
    events: DataFrame,
    topic: str = DEFAULT_TOPIC,
    bootstrap_servers: str | None = None,
    text_path: str | None = None,
) -> None:
    """Send activity rows to ``topic`` as keyless wire lines (Kafka), or write them as text files."""
    publish_messages(encode_messages(events, topic), bootstrap_servers=bootstrap_servers, text_path=text_path)
