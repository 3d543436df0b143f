"""Physical plans: pruning and pushdown reach the scan, batch jobs stay on the JVM."""

from __future__ import annotations

from shared_tables import tables_dir
from hourglass.operators.activity import activity_by_product, recent_activity
from hourglass.plans import batch
from hourglass.sources import tables
from hourglass.sources.archive import write_archive
from hourglass.streaming import expiry


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_prunes_archive_folders(spark, scratch):
    folder = f"{scratch}/archive"
    write_archive(tables.archive(spark, tables_dir("sf0.001")), folder)
    recent = recent_activity(tables.read_archive(spark, folder), 1772949600)
    plan = plan_text(recent)
    assert "PartitionFilters: [isnotnull(timestamp_hour" in plan and "1772928000000" in plan


def test_lookback_is_pushed_to_flat_files(spark):
    recent = recent_activity(tables.archive(spark, tables_dir("sf0.001")), 1772949600)
    assert "PushedFilters: [IsNotNull(timestamp_hour), GreaterThanOrEqual(timestamp_hour,1772928000000)]" in plan_text(
        recent
    )


def test_scan_reads_only_needed_columns(spark):
    counts = activity_by_product(tables.archive(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp_hour:bigint,action:string,product:string>" in plan_text(counts)


def test_batch_jobs_use_no_python(spark):
    folder = tables_dir("sf0.001")
    for job in (
        batch.parse_activity,
        batch.activity_by_product,
        batch.serving_layer_view,
        batch.serving_visitors_view,
        batch.repeated_message_report,
        batch.archive_completeness_check,
        batch.sketch_error_report,
    ):
        plan = plan_text(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_replayed_messages_are_combined_before_the_shuffle(spark):
    """A hot product sends one row a minute and task."""
    from hourglass.operators.parse import parse_envelopes

    parsed = parse_envelopes(tables.envelopes(spark, tables_dir("sf0.001")), keep=("log_ts",))
    plan = plan_text(expiry.activity_fragments(parsed))
    assert "Python" not in plan
    assert "ObjectHashAggregate" in plan[plan.rfind("Exchange hashpartitioning") :]
