"""Streaming jobs without an exact result, checked against brute-force counts of the same messages."""

from __future__ import annotations

from shared_tables import duck_over, tables_dir
from hourglass.operators.parse import PARSED_ENVELOPES_SQL
from hourglass.streaming import running
from hourglass.streaming.expiry import IDLE_TIMEOUT_MS

SCALE = "sf0.001"


def close(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact + 1


def exact_by_key(sql):
    con = duck_over(tables_dir(SCALE))
    return {(r[0], r[1]): r[2:] for r in con.execute(sql).fetchall()}


TOPIC_VISITORS_SQL = f"""
SELECT product, timestamp_hour, count(DISTINCT visitor)
FROM ({PARSED_ENVELOPES_SQL}) WHERE topic = 'web-activity' GROUP BY ALL
"""

LAST_SESSION_VISITORS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_ENVELOPES_SQL}) WHERE topic = 'web-activity'),
g AS (SELECT *, CASE WHEN lag(log_ts) OVER w IS NULL
                       OR epoch_us(log_ts) - epoch_us(lag(log_ts) OVER w) > {IDLE_TIMEOUT_MS * 1000}
                     THEN 1 ELSE 0 END AS opens
      FROM p WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY log_ts)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY product, timestamp_hour ORDER BY log_ts
                                 ROWS UNBOUNDED PRECEDING) AS sid FROM g),
l AS (SELECT *, max(sid) OVER (PARTITION BY product, timestamp_hour) AS last_sid FROM s)
SELECT product, timestamp_hour, count(DISTINCT visitor), epoch_us(min(log_ts))
FROM l WHERE sid = last_sid GROUP BY ALL
"""


def test_running_visitors_estimates(spark):
    exact = exact_by_key(TOPIC_VISITORS_SQL)
    got = {(r.product, r.timestamp_hour): r.unique_visitors for r in running.running_visitors_job(spark, tables_dir(SCALE)).collect()}
    assert got.keys() == exact.keys()
    assert all(close(got[k], exact[k][0]) for k in exact)


def test_watermark_only_drops(spark):
    """Under a watermark every kept count is at most the unwatermarked one; a huge delay keeps all."""
    folder = tables_dir(SCALE)
    full = {(r[0], r[1]): r[2:5] for r in running.running_activity_job(spark, folder).collect()}
    tight = running.watermarked_activity_job(spark, folder).collect()
    for r in tight:
        kept = (r.purchase_count, r.add_to_cart_count, r.page_view_count)
        assert all(a <= b for a, b in zip(kept, full[(r.product, r.timestamp_hour)]))
    loose = running.watermarked_activity_job(spark, folder, delay="36500 days").collect()
    assert {(r.product, r.timestamp_hour): (r.purchase_count, r.add_to_cart_count, r.page_view_count) for r in loose} == full
