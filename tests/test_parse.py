"""Wire parsing: hand-written edge cases, quarantine reasons and the encode/parse round trip."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourglass.operators.parse import parse_envelopes, parse_log_lines, quarantine_envelopes
from hourglass.sources.publish import encode_messages

TAIL = "\tBing\tpage_view\t\tV1\tP1\t"


def envelopes(spark, values):
    rows = [("t", 0, i, None, v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, log_ts timestamp")


def parsed_by_offset(spark, values):
    return {r["offset"]: r for r in parse_envelopes(envelopes(spark, values)).collect()}


def test_line_cases(spark):
    values = [
        "3600000" + TAIL + "X",  # 0 kept
        "7199999" + TAIL + "X\n",  # 1 line ending dropped
        "7200000" + TAIL + 'Acme,"Soap, Mild"',  # 2 quotes are data
        "3600000" + TAIL + "X\t\t",  # 3 trailing tabs dropped
        "-1" + TAIL + "X",  # 4 truncates toward zero
        "3600000" + TAIL,  # 5 six fields
        "3600000" + TAIL + "\n",  # 6 empty product after the line ending goes: six fields
        "3600000" + TAIL + "X\tY",  # 7 eight fields
        "",  # 8 empty
        None,  # 9 null
        "abc" + TAIL + "X",  # 10 not a number
        " 3600000" + TAIL + "X",  # 11 padded
        "99999999999999999999" + TAIL + "X",  # 12 beyond 64 bits
        "3600000" + TAIL + "X\r\n",  # 13 CRLF dropped
        "3600000.5" + TAIL + "X",  # 14 decimal
        "+3600000" + TAIL + "X",  # 15 prefixed
        "-9223372036854775808" + TAIL + "X",  # 16 smallest long
        "3600000\n" + TAIL + "X",  # 17 digits then a line break inside the field
    ]
    got = parsed_by_offset(spark, values)
    assert sorted(got) == [0, 1, 2, 3, 4, 13, 16]
    assert (got[0]["timestamp_hour"], got[0]["product"]) == (3600000, "X")
    assert (got[1]["timestamp_hour"], got[1]["product"]) == (3600000, "X")
    assert got[2]["product"] == 'Acme,"Soap, Mild"'
    assert got[3]["product"] == "X"
    assert got[4]["timestamp_hour"] == 0 and got[4]["timestamp_ms"] == -1
    assert got[13]["product"] == "X"
    assert got[16]["timestamp_hour"] == -9223372036854000000
    assert got[0]["prevPage"] == "" and got[0]["visitor"] == "V1" and got[0]["page"] == "P1"


def test_quarantine_reasons_cover_the_rest(spark):
    values = ["", None, "abc" + TAIL + "X", "1" + TAIL + "X\tY", "1" + TAIL + "X"]
    env = envelopes(spark, values)
    bad = {r["offset"]: r["reason"] for r in quarantine_envelopes(env).collect()}
    assert bad == {0: "field_count", 1: "null", 2: "timestamp", 3: "field_count"}
    assert parse_envelopes(env).count() + len(bad) == len(values)


def test_log_line_cleaning(spark):
    rows = [
        ("/a.tsv", 1, "\ufeff3600000" + TAIL + "X"),  # byte order mark
        ("/a.tsv", 2, "#fields: ts referrer action"),  # header
        ("/a.tsv", 3, ""),  # blank
        ("/a.tsv", 4, "3600000" + TAIL + "X\r"),  # carriage return
        ("/a.tsv", 5, "3600000" + TAIL + "X\t\t\r"),  # tabs before the carriage return
        ("/a.tsv.1", 1, "3600000" + TAIL + "X"),  # rotated copy
    ]
    lines = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {(r["path"], r["line_no"]): r["product"] for r in parse_log_lines(lines).collect()}
    assert got == {("/a.tsv", 1): "X", ("/a.tsv", 4): "X", ("/a.tsv", 5): "X"}


text = st.text(alphabet=st.characters(exclude_characters="\t\n\r", exclude_categories=("Cs",)), max_size=12)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), text, text, text, text, text, text.filter(lambda s: s != "")),
        min_size=1,
        max_size=30,
    )
)
def test_encode_then_parse_round_trip(spark, events):
    cols = "timestamp_ms long, referrer string, action string, prevPage string, visitor string, page string, product string"
    df = spark.createDataFrame(events, cols)
    msgs = encode_messages(df).select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value",
        F.lit(None).cast("timestamp").alias("log_ts"),
    )
    back = parse_envelopes(msgs).select(*[c.split()[0] for c in cols.split(", ")])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(events, key=repr)
