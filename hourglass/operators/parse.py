"""Parsing wire lines into activity rows: log messages, their quarantine, archive rows, log-file lines.

All of it is narrow (no shuffle): each message is parsed where it is read,
so parsing pipelines with the scan inside one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.functions import wire
from hourglass.schemas import ARCHIVE_COLUMNS

_F = "_wire_fields"
_R = "_wire_reason"


def _clean_log_value(value: Column) -> Column:
    """A log message value less one line ending and then its trailing tabs."""
    return wire.strip_trailing_tabs(wire.strip_line_ending(value))


def _clean_file_line(line: Column) -> Column:
    """A log-file line less one leading BOM, one trailing '\\r' and trailing tabs."""
    return wire.strip_trailing_tabs(wire.strip_carriage_return(wire.strip_byte_order_mark(line)))


def _with_fields(df: DataFrame, raw: Column, clean: Column) -> DataFrame:
    fields = wire.split_fields(clean)
    return df.withColumn(_F, fields).withColumn(_R, wire.parse_failure(raw, F.col(_F)))


def parse_envelopes(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse log messages into activity rows that keep their log position.

    A value parses when, less one trailing ``\\r\\n``/``\\n`` and then its
    trailing tabs, it has exactly seven tab-separated fields and the first is
    an integer within signed 64 bits.  Others (and NULL values) are dropped
    silently; :func:`quarantine_envelopes` keeps them.  ``keep`` names extra
    envelope columns to carry along (e.g. ``log_ts``).
    """
    staged = _with_fields(envelopes, F.col("value"), _clean_log_value(F.col("value")))
    return staged.where(F.col(_R).isNull()).select(
        "topic", "partition", "offset", *wire.activity_columns(F.col(_F)), *keep
    )


def parse_activity(lines: DataFrame, column: str = "value") -> DataFrame:
    """Parse any DataFrame of wire lines (e.g. ``spark.read.text``) into activity rows.

    The line column is cleaned like a log message (one line ending, then
    trailing tabs) and replaced by the typed activity columns; every other
    column is kept.  Malformed lines give no row.
    """
    staged = _with_fields(lines, F.col(column), _clean_log_value(F.col(column)))
    others = [c for c in lines.columns if c != column]
    return staged.where(F.col(_R).isNull()).select(*others, *wire.activity_columns(F.col(_F)))


def quarantine_envelopes(envelopes: DataFrame) -> DataFrame:
    """Every log message that does not parse, with the first failing check as ``reason``.

    Reasons: ``null`` (no value), ``field_count`` (not seven fields after
    cleaning, the empty string included), ``timestamp`` (first field not an
    integer within 64 bits).  Together with :func:`parse_envelopes` every
    message appears exactly once.
    """
    staged = _with_fields(envelopes, F.col("value"), _clean_log_value(F.col("value")))
    return staged.where(F.col(_R).isNotNull()).select(
        "topic", "partition", "offset", "value", F.col(_R).alias("reason")
    )


def to_archive_rows(parsed: DataFrame) -> DataFrame:
    """Flatten parsed, positioned activity into the 11 archive columns.

    ``fromOffset`` is the message's own offset and ``untilOffset`` one past it,
    so the highest ``untilOffset`` of a partition is exactly where to resume.
    """
    return parsed.select(
        "timestamp_hour",
        "referrer",
        "action",
        "prevPage",
        "page",
        "visitor",
        "product",
        "topic",
        F.col("partition").alias("kafkaPartition"),
        F.col("offset").alias("fromOffset"),
        (F.col("offset") + 1).alias("untilOffset"),
    ).select(*ARCHIVE_COLUMNS)


def parse_log_lines(lines: DataFrame, path_suffix: str | None = ".tsv") -> DataFrame:
    """Parse edge-host log lines (path, line_no, line) into activity rows.

    Only paths ending in ``path_suffix`` are read (rotated ``.tsv.1`` copies are
    skipped).  Each line loses one leading U+FEFF, one trailing ``\\r`` and its
    trailing tabs; headers, blank and malformed lines give no row.
    """
    if path_suffix:
        lines = lines.where(F.col("path").endswith(path_suffix))
    staged = _with_fields(lines, F.col("line"), _clean_file_line(F.col("line")))
    return staged.where(F.col(_R).isNull()).select(
        "path", "line_no", *wire.activity_columns(F.col(_F))
    )


# Expected-result SQL (DuckDB dialect) for the parsed log messages, over a view named
# ``weblog_envelopes``; the other expected-result queries build on it.
PARSED_ENVELOPES_SQL = """
SELECT topic, "partition", "offset", log_ts,
       TRY_CAST(f[1] AS BIGINT) AS timestamp_ms,
       TRY_CAST(f[1] AS BIGINT) // 3600000 * 3600000 AS timestamp_hour,
       f[2] AS referrer, f[3] AS action, f[4] AS "prevPage",
       f[5] AS visitor, f[6] AS page, f[7] AS product
FROM (
  SELECT *, string_split(rtrim(regexp_replace(value, '\\r?\\n$', ''), chr(9)), chr(9)) AS f
  FROM weblog_envelopes
  WHERE value IS NOT NULL
)
WHERE len(f) = 7
  AND regexp_full_match(f[1], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

# Expected-result SQL for the columns and rows of parse_activity.
PARSE_ACTIVITY_SQL = f"""
SELECT topic, "partition", "offset", timestamp_ms, timestamp_hour,
       referrer, action, "prevPage", visitor, page, product
FROM ({PARSED_ENVELOPES_SQL})
"""

# Expected-result SQL for malformed_line_quarantine.
QUARANTINE_SQL = """
SELECT topic, "partition", "offset", value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN len(f) <> 7 THEN 'field_count'
            ELSE 'timestamp' END AS reason
FROM (
  SELECT *, string_split(rtrim(regexp_replace(value, '\\r?\\n$', ''), chr(9)), chr(9)) AS f
  FROM weblog_envelopes
)
WHERE value IS NULL OR len(f) <> 7
   OR NOT regexp_full_match(f[1], '-?[0-9]+')
   OR TRY_CAST(f[1] AS BIGINT) IS NULL
"""

# Expected-result SQL for the parsed edge-host log lines (paths ending '.tsv').
PARSED_LOG_LINES_SQL = """
SELECT path, line_no,
       TRY_CAST(f[1] AS BIGINT) AS timestamp_ms,
       TRY_CAST(f[1] AS BIGINT) // 3600000 * 3600000 AS timestamp_hour,
       f[2] AS referrer, f[3] AS action, f[4] AS "prevPage",
       f[5] AS visitor, f[6] AS page, f[7] AS product
FROM (
  SELECT *, string_split(rtrim(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', ''), chr(9)), chr(9)) AS f
  FROM weblog_files
  WHERE suffix(path, '.tsv')
)
WHERE len(f) = 7
  AND regexp_full_match(f[1], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""


def published_messages_sql(parsed_log_lines_sql: str, topic: str = "web-activity") -> str:
    """Expected-result SQL: the keyless wire-line messages published for parsed log lines."""
    return f"""
SELECT '{topic}' AS topic, CAST(NULL AS VARCHAR) AS key,
       concat_ws(chr(9), CAST(timestamp_ms AS VARCHAR), referrer, action, "prevPage", visitor, page, product)
         || chr(10) AS value
FROM ({parsed_log_lines_sql})
"""


# Expected-result SQL: archive rows with one line ending removed from product.
ARCHIVE_PRODUCT_CLEANUP_SQL = """
SELECT timestamp_hour, referrer, action, "prevPage", page, visitor,
       regexp_replace(product, '\\r?\\n$', '') AS product,
       topic, "kafkaPartition", "fromOffset", "untilOffset"
FROM activity_archive
"""
