"""Writing and maintaining the activity archive: streaming append, compaction, repairs, switching readers.

The archive is Parquet partitioned by ``topic / kafkaPartition / timestamp_hour``.
A streaming query writes each micro-batch into a segment of its own, one folder
level above, so a retried batch replaces its own rows and no others.  The highest
archived offsets are recorded after a segment is complete, never before.

Compaction writes a new archive folder, and readers switch to it as a whole, so no
reader ever sees old and new files together.  Repairs replace only the folders that
hold rows to change.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hourglass.functions.wire import strip_line_ending
from hourglass.operators.offsets import archive_offsets
from hourglass.schemas import ARCHIVE_COLUMNS, ARCHIVE_PARTITION_COLUMNS, ARCHIVE_SCHEMA, OFFSETS_SCHEMA, SEGMENT
from hourglass.session import folders_listed_together
from hourglass.sources.tables import read_archive


# Rows per output file when rewriting the archive; a folder with more rows is
# written as several files by several tasks.  Also caps any one file.
TARGET_ROWS_PER_FILE = 4_000_000


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists on the cluster's storage."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _folder_clustered(rows: DataFrame, target_rows_per_file: int) -> DataFrame:
    """Partition rows by a hash of their folder, so each task writes few files and a fair share of them.

    Creating a file costs as much as writing thousands of rows, and most folders may
    be small, so tasks need like numbers of folders as well as of rows.  A folder
    with more than half a task's share of the rows (one log partition holding a third
    of all) is cut into pieces by a hash of the row, for several tasks.  There are
    fewer than twice as many such folders as tasks.  The partition count covers the
    rows at ``target_rows_per_file`` each, and never drops below the shuffle
    parallelism.  A retried task writes the same rows again.
    """
    spark = rows.sparkSession
    parallelism = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = rows.count()
    parts = max(parallelism, -(-total // target_rows_per_file), 1)
    folder = [c for c in (SEGMENT, *ARCHIVE_PARTITION_COLUMNS) if c in rows.columns]
    pieces = F.ceil(F.count(F.lit(1)) * 2 * parts / max(total, 1))
    large = rows.groupBy(*folder).agg(pieces.alias("_pieces")).where(F.col("_pieces") > 1)
    piece = F.pmod(F.xxhash64(*ARCHIVE_COLUMNS), F.coalesce("_pieces", F.lit(1)))
    return rows.join(F.broadcast(large), folder, "left").repartition(parts, *folder, piece).select(*rows.columns)


def write_archive(
    rows: DataFrame, path: str, target_rows_per_file: int = TARGET_ROWS_PER_FILE, mode: str = "append"
) -> None:
    """Write archive rows (batch) partitioned by topic, kafkaPartition and timestamp_hour."""
    (
        _folder_clustered(rows.select(*ARCHIVE_COLUMNS), target_rows_per_file)
        .write.mode(mode)
        .option("maxRecordsPerFile", target_rows_per_file)
        .partitionBy(*ARCHIVE_PARTITION_COLUMNS)
        .parquet(path)
    )


def record_offsets(archived: DataFrame, offsets_path: str, query: str, batch_id: int) -> None:
    """Record how far each log partition is archived, counting the rows of one more micro-batch.

    Two small tables take turns, each with everything the query has archived so far, so
    one of them is whole at any time.
    """
    spark = archived.sparkSession
    slot = lambda n: f"{offsets_path}/query={query}/slot={n % 2}"
    known = archive_offsets(archived)
    if folder_exists(spark, slot(batch_id + 1)):
        known = known.unionByName(spark.read.schema(OFFSETS_SCHEMA).parquet(slot(batch_id + 1)))
    known.groupBy("topic", "kafkaPartition").agg(F.max("untilOffset").alias("untilOffset")).coalesce(1).write.mode("overwrite").parquet(slot(batch_id))


def read_offsets_table(spark: SparkSession, path: str) -> DataFrame:
    """The highest archived ``untilOffset`` per topic and partition, as recorded beside the archive."""
    recorded = spark.read.schema(OFFSETS_SCHEMA).parquet(path)
    return recorded.groupBy("topic", "kafkaPartition").agg(F.max("untilOffset").alias("untilOffset"))


def segment_writer(
    path: str, checkpoint: str, offsets_path: str | None = None, target_rows_per_file: int = TARGET_ROWS_PER_FILE
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that archives each micro-batch once, then records its offsets.

    A segment is named after the query, whose id is kept in its checkpoint, and the
    micro-batch.  The query can so continue an archive that another one began.

    The rows of each folder are counted first, so that only folders with many rows are cut
    into several files.  Positions do not tell: a log may have wide gaps between them.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]
        segment = f"{query}-{batch_id}"
        folder = [*ARCHIVE_PARTITION_COLUMNS]
        pieces = F.ceil(F.count(F.lit(1)) / target_rows_per_file)
        folders = batch.groupBy(*folder).agg(pieces.alias("_pieces"), F.max("untilOffset").alias("untilOffset")).persist()
        large = folders.where(F.col("_pieces") > 1).drop("untilOffset")
        piece = F.pmod(F.xxhash64(*ARCHIVE_COLUMNS), F.coalesce("_pieces", F.lit(1)))
        # With a fixed count, small partitions are not merged: they may hold many folders, each a file to write.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        try:
            (
                batch.join(F.broadcast(large), folder, "left")
                .repartition(tasks, *folder, piece)
                .select(*batch.columns, F.lit(segment).alias(SEGMENT))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("maxRecordsPerFile", target_rows_per_file)
                .partitionBy(SEGMENT, *ARCHIVE_PARTITION_COLUMNS)
                .parquet(path)
            )
            if offsets_path:
                record_offsets(folders, offsets_path, query, batch_id)
        finally:
            folders.unpersist()

    return write


def start_archive_sink(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict,
    offsets_path: str | None = None,
    target_rows_per_file: int = TARGET_ROWS_PER_FILE,
) -> StreamingQuery:
    """Append a stream of archive rows to ``path``, each micro-batch exactly once.

    Rows are shuffled on the folder columns, so a micro-batch writes one file per folder
    from many parallel tasks however its input was split.  A folder with more than
    ``target_rows_per_file`` rows in a micro-batch is written by several tasks.  The
    small files that accumulate are merged by :func:`compact_archive`.
    """
    return (
        rows.select(*ARCHIVE_COLUMNS)
        .writeStream.foreachBatch(segment_writer(path, checkpoint, offsets_path, target_rows_per_file))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def compact_archive(archive: DataFrame, target: str, target_rows_per_file: int = TARGET_ROWS_PER_FILE) -> None:
    """Rewrite ``archive`` into ``target`` with few large files per folder.

    Every row is kept as it is (repeats, nulls); only the file layout changes.
    ``target`` must be a new folder: the old folder stays intact until readers
    switch over, so they see old files or new ones, never both.
    """
    write_archive(archive, target, target_rows_per_file=target_rows_per_file, mode="errorifexists")


def strip_product_line_ending(archive: DataFrame) -> DataFrame:
    """Archive rows with one trailing ``\\r\\n`` or ``\\n`` removed from ``product``.

    Only that ending goes; other trailing white space, case and inner text
    stay, and every other column is unchanged.
    """
    return archive.withColumn("product", strip_line_ending(F.col("product"))).select(*ARCHIVE_COLUMNS)


def repair_archive_products(
    archive: DataFrame, target: str, target_rows_per_file: int = TARGET_ROWS_PER_FILE
) -> None:
    """Write the archive with repaired product spellings into the new folder ``target``."""
    write_archive(
        strip_product_line_ending(archive), target, target_rows_per_file=target_rows_per_file, mode="errorifexists"
    )


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The archive rows of one folder, with their segment if the folder has segments."""
    with folders_listed_together(spark):
        segmented = SEGMENT in spark.read.parquet(path).columns
        schema = T.StructType([*ARCHIVE_SCHEMA.fields, T.StructField(SEGMENT, T.StringType())]) if segmented else ARCHIVE_SCHEMA
        return spark.read.schema(schema).parquet(path)


def replace_folders(
    spark: SparkSession, archive_path: str, archive: DataFrame, affected: DataFrame, repair: Callable[[DataFrame], DataFrame], staging: str
) -> int:
    """Replace the ``affected`` folders of an archive by their repaired rows; return how many there are.

    ``affected`` has one row per folder, and ``repair`` gets all rows that these hold.
    The list of folders goes to every task, so the archive is read where it lies and only
    repaired rows are shuffled.  They are written to ``staging``, a new folder, before any
    file is replaced, so a failed run can be repeated.  All other folders and files stay as
    they are.  A folder that keeps no row gets an empty file.
    """
    folder = affected.columns
    affected.write.mode("errorifexists").parquet(f"{staging}/folders")
    folders = spark.read.schema(affected.schema).parquet(f"{staging}/folders")
    repaired = repair(archive.join(F.broadcast(folders), folder, "left_semi"))
    repaired.write.mode("errorifexists").parquet(f"{staging}/rows")
    rows = spark.read.schema(repaired.schema).parquet(f"{staging}/rows")
    (
        _folder_clustered(rows, TARGET_ROWS_PER_FILE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", TARGET_ROWS_PER_FILE)
        .partitionBy(*folder)
        .parquet(archive_path)
    )
    for emptied in folders.join(rows.select(*folder).distinct(), folder, "left_anti").toLocalIterator():
        place = "/".join(f"{c}={emptied[c]}" for c in folder)
        rows.drop(*folder).limit(0).coalesce(1).write.mode("overwrite").parquet(f"{archive_path}/{place}")
    return folders.count()


def _folders(archive: DataFrame) -> list[str]:
    return [c for c in (SEGMENT, *ARCHIVE_PARTITION_COLUMNS) if c in archive.columns]


def repair_products_in_place(spark: SparkSession, archive_path: str, staging: str) -> int:
    """Replace only the archive folders holding a product with a line ending; return how many."""
    archive = read_segments(spark, archive_path)
    folder = _folders(archive)
    affected = archive.where(F.col("product").endswith("\n")).select(*folder).distinct()
    repair = lambda rows: rows.withColumn("product", strip_line_ending(F.col("product")))
    return replace_folders(spark, archive_path, archive, affected, repair, staging)


def without_copies(rows: DataFrame) -> DataFrame:
    """``rows`` less the copies of positioned ones; of equal rows in several segments the first segment's stays.

    Rows without ``fromOffset`` all stay, since equal ones may be distinct events.
    """
    positioned = rows.where(F.col("fromOffset").isNotNull())
    rest = [c for c in rows.columns if c not in ARCHIVE_COLUMNS]
    once = positioned.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"), *(F.min(c).alias(c) for c in rest))
    return once.select(*rows.columns).unionByName(rows.where(F.col("fromOffset").isNull()))


def remove_copies_in_place(spark: SparkSession, archive_path: str, staging: str) -> int:
    """Drop archived messages that were stored more than once; return how many folders were replaced.

    Copies are equal in every column.  They are found by log position and a hash of the
    other columns, so the search shuffles a few numbers a row, and only the folders that
    hold copies are read in full.
    """
    archive = read_segments(spark, archive_path)
    folder = _folders(archive)
    place = ["topic", "kafkaPartition", "timestamp_hour", "fromOffset"]
    narrow = archive.where(F.col("fromOffset").isNotNull()).select(
        *place, F.xxhash64(*[c for c in ARCHIVE_COLUMNS if c not in place]).alias("_rest"), *(c for c in folder if c not in place)
    )
    extra = [F.collect_set(c).alias(c) for c in folder if c not in place]
    copied = narrow.groupBy(*place, "_rest").agg(F.count(F.lit(1)).alias("_copies"), *extra).where(F.col("_copies") > 1)
    if extra:
        copied = copied.withColumn(SEGMENT, F.explode(SEGMENT))
    affected = copied.select(*folder).distinct()
    return replace_folders(spark, archive_path, archive, affected, without_copies, staging)


def erase_visitors(spark: SparkSession, archive_path: str, visitors: Sequence[str], staging: str, offsets_path: str) -> int:
    """Remove every row of the named visitors from an archive; return how many folders were replaced.

    How far each log partition is archived is recorded first, so that ingestion does not
    read the erased messages again even where they were a partition's last.  ``staging``
    never holds erased rows.
    """
    archive = read_segments(spark, archive_path)
    folder = _folders(archive)
    record_offsets(archive, offsets_path, f"erasure-{uuid.uuid4().hex}", 0)
    named = F.coalesce(F.col("visitor").isin(*visitors), F.lit(False)) if visitors else F.lit(False)
    affected = archive.where(named).select(*folder).distinct()
    return replace_folders(spark, archive_path, archive, affected, lambda rows: rows.where(~named), staging)


def rows_digest(rows: DataFrame) -> tuple:
    """Number of rows and two order-free checksums; equal for equal multisets of archive rows."""
    each = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ARCHIVE_COLUMNS])
    halves = each.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(each, 32)
    return tuple(rows.agg(F.count(F.lit(1)), *(F.sum(half.cast("decimal(20,0)")) for half in halves)).first())


def create_archive_table(spark: SparkSession, table: str, path: str) -> None:
    """Name the archive folder ``path`` in the catalog, for readers that go by name."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ARCHIVE_SCHEMA.fields)
    with folders_listed_together(spark):
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}'")


def read_archive_table(spark: SparkSession, table: str) -> DataFrame:
    """The archive rows behind a catalog name."""
    with folders_listed_together(spark):
        return spark.table(table).select(*ARCHIVE_COLUMNS)


def switch_archive_table(spark: SparkSession, table: str, target: str) -> None:
    """Compact the archive behind ``table`` into the new folder ``target`` and point the table there.

    Readers by name get the old folder until the table's location changes, which is one
    step, and the new one after it.  The copy is compared with the old rows first, and the
    old folder stays for readers under way.
    """
    old = read_archive_table(spark, table)
    compact_archive(old, target)
    if rows_digest(read_archive(spark, target)) != rows_digest(old):
        raise RuntimeError(f"{target} does not hold the rows of {table}; the table is left as it was")
    with folders_listed_together(spark):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
        spark.catalog.refreshTable(table)


# Expected-result SQL (DuckDB): compaction keeps exactly the rows of the archive.
COMPACT_ARCHIVE_SQL = "SELECT * FROM activity_archive"

# Expected-result SQL: positioned rows once each, older rows as they are.
ARCHIVE_WITHOUT_COPIES_SQL = """
SELECT DISTINCT * FROM activity_archive WHERE "fromOffset" IS NOT NULL
UNION ALL
SELECT * FROM activity_archive WHERE "fromOffset" IS NULL
"""


def erased_archive_sql(visitors: Sequence[str]) -> str:
    """Expected-result SQL: the archive without the named visitors."""
    names = ", ".join("'" + v.replace("'", "''") + "'" for v in visitors)
    return f"SELECT * FROM activity_archive WHERE visitor NOT IN ({names})"
