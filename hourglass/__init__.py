"""hourglass: clickstream analytics on Spark.

Web activity events arrive as tab-separated wire lines, either through a
partitioned message log (Kafka, or envelope files with the same shape) or as
edge-host text log files.  hourglass parses them, archives them as partitioned
Parquet together with their log positions, and reports purchases, cart adds,
page views, views per purchase and visitors per product and hour.

The same DataFrame transforms serve an exact batch layer over the archive and a
Structured Streaming speed layer with running totals, HyperLogLog visitor
sketches, idle-key expiry and checkpoint recovery.

Packages:

* ``hourglass.functions`` - column expressions (wire parsing, hour buckets,
  views per purchase, encoding).
* ``hourglass.operators`` - DataFrame -> DataFrame transforms (parsing,
  aggregates, sketches, offsets, data-quality reports).
* ``hourglass.sources`` - readers and writers (log, archive, stored view,
  log files, publishing, SQL views).
* ``hourglass.plans`` - batch jobs taking ``(spark, tables_dir)``.
* ``hourglass.streaming`` - Structured Streaming jobs.
"""

__all__ = ["schemas"]
