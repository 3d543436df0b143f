"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps,
with the same columns; the last one returns the packed pieces.  Every stage's
result is written as Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hourglass.llm.mixing import keep_mixed
from hourglass.llm.near_duplicates import keep_first_of_group
from hourglass.llm.packing import pack_documents
from hourglass.llm.quality import keep_quality
from hourglass.llm.secret_scan import redact
from hourglass.llm.storage import written


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_first_of_group(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask the secrets in the texts."""
    return redact(docs)


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Thin out domains that exceed their share, toxic text above all."""
    return keep_mixed(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def packed_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents that are left into token sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("source mix", source_mix),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the `documents` of a tables folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables))
    return docs
