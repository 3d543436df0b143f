"""Visitor sketches: estimates stay within 5% (plus one) of exact counts, and merge like sets."""

from __future__ import annotations

from pyspark.sql import functions as F

from shared_tables import tables_dir
from hourglass.plans import batch
from hourglass.schemas import KEY
from hourglass.sources import tables


def within_tolerance(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact + 1


def check(estimates, exact, keys):
    joined = estimates.join(exact, list(keys), "full_outer").collect()
    assert joined, "no rows"
    bad = [r for r in joined if r.unique_visitors is None or r.exact is None or not within_tolerance(r.unique_visitors, r.exact)]
    assert not bad, bad[:3]


def test_hourly_daily_and_site_estimates(spark):
    folder = tables_dir("sf0.01")
    archive = tables.archive(spark, folder)
    check(batch.visitor_sketches(spark, folder), archive.groupBy(*KEY).agg(F.count_distinct("visitor").alias("exact")), KEY)
    day = archive.withColumn("day", F.col("timestamp_hour") - F.col("timestamp_hour") % 86400000)
    check(
        batch.daily_visitors_from_sketches(spark, folder),
        day.groupBy("product", "day").agg(F.count_distinct("visitor").alias("exact")),
        ("product", "day"),
    )
    check(
        batch.site_visitors_by_hour(spark, folder),
        archive.groupBy("timestamp_hour").agg(F.count_distinct("visitor").alias("exact")),
        ("timestamp_hour",),
    )


def test_serving_visitors_counts_a_visitor_of_both_parts_once(spark):
    folder = tables_dir("sf0.01")
    archive = tables.archive(spark, folder)
    speed = batch.not_yet_archived(tables.envelopes(spark, folder), archive)
    both = archive.select(*KEY, "visitor").unionByName(speed.select(*KEY, "visitor"))
    check(batch.serving_visitors_view(spark, folder), both.groupBy(*KEY).agg(F.count_distinct("visitor").alias("exact")), KEY)


def test_error_report(spark):
    report = batch.sketch_error_report(spark, tables_dir("sf0.01"))
    assert report.where(~(F.abs(F.col("estimated_visitors") - F.col("exact_visitors")) <= F.col("exact_visitors") * 0.05 + 1)).count() == 0
    assert report.where(F.col("rel_error").isNull()).count() == 0
