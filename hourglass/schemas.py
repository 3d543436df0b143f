"""Fixed schemas of every record hourglass reads or writes.

Readers always pass one of these schemas: Parquet partition values would
otherwise be type-inferred (small hour values come back as ``int``).
"""

from pyspark.sql import types as T

# Grouping key of every per-product report.
KEY = ("product", "timestamp_hour")

# The three actions the reports count; matching is exact and case-sensitive.
KNOWN_ACTIONS = ("purchase", "add_to_cart", "page_view")

# Field order of a wire line.
WIRE_FIELDS = ("timestamp_ms", "referrer", "action", "prevPage", "visitor", "page", "product")

# The six text fields of an activity row, in wire order.
TEXT_FIELDS = WIRE_FIELDS[1:]

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# One message of the log, as a log reader returns it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("log_ts", T.TimestampType()),
    ]
)

# One archived event.  ``page`` comes before ``visitor``, as the archive has
# always stored it.
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_hour", T.LongType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("prevPage", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("visitor", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafkaPartition", T.IntegerType()),
        T.StructField("fromOffset", T.LongType()),
        T.StructField("untilOffset", T.LongType()),
    ]
)
ARCHIVE_COLUMNS = tuple(f.name for f in ARCHIVE_SCHEMA.fields)
ARCHIVE_PARTITION_COLUMNS = ("topic", "kafkaPartition", "timestamp_hour")
# Top folder level of an archive that a stream writes: one segment per micro-batch.
SEGMENT = "segment"

# One line of an edge-host log file.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The stored hourly view written by the batch layer.
BATCH_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("timestamp_hour", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
        T.StructField("add_to_cart_count", T.LongType()),
        T.StructField("page_view_count", T.LongType()),
    ]
)
BATCH_VIEW_COLUMNS = tuple(f.name for f in BATCH_VIEW_SCHEMA.fields)

# Highest archived position per log partition.
OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafkaPartition", T.IntegerType()),
        T.StructField("untilOffset", T.LongType()),
    ]
)
