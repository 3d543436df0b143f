"""Each batch job returns exactly the rows of its expected-result SQL over the same tables."""

from __future__ import annotations

import pytest

from shared_tables import assert_same_rows, duck_over, tables_dir
from hourglass.operators import quality as qual
from hourglass.operators import related as rel
from hourglass.plans import batch


@pytest.mark.parametrize("block", [1, 2, 7])
def test_repeated_messages_spans_offset_blocks(spark, block):
    """Runs that cross offset block boundaries still find their first offset."""
    folder = tables_dir("odd")
    env = spark.read.parquet(f"{folder}/weblog_envelopes.parquet")
    small_blocks = qual.repeated_messages(env, block=block)
    assert_same_rows(small_blocks, duck_over(folder), qual.REPEATED_MESSAGE_REPORT_SQL)


def test_related_products_over_many_buckets(spark):
    folder = tables_dir("sf0.001")
    found = rel.related_products(batch.tables.archive(spark, folder), bucket_views=50)
    assert_same_rows(found, duck_over(folder), rel.RELATED_PRODUCTS_SQL)
