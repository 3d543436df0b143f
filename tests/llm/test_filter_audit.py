"""Removals in every order of the filters equal those of running each order document by document."""

from __future__ import annotations

import re
from itertools import permutations

from hourglass.llm import filter_audit
from hourglass.llm.filter_audit import audit_filters, repeated_texts
from tests.llm.conftest import DOCUMENT, prose

LABELS = "doc_id long, quality int, toxic int, source string, n int"


def failed(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(
        name
        for name, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
        }.items()
        if fails
    )


def plain_audit(rows: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    texts = {r[0]: r[1] or "" for r in rows}
    fails = {i: failed(t) + ("E" if any(t == texts[j] for j in texts if j < i) else "") for i, t in texts.items()}
    orders = ["".join(p) for p in permutations("ABCDE")]
    found = []
    for part in {r[3] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[3] or "") == part]
        first = [next((f for f in order if f in fails[i]), None) for order in orders for i in ids]
        for order in orders:
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[i]}
                gone = left & failing
                redundant = len(failing - left)
                left -= failing
                found.append((
                    part, order, step, len(left), len(gone), redundant, sum(fails[i] == name for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone), first.count(name),
                ))
    return sorted(found)


def test_equals_running_every_order(spark):
    good = prose(1, 260)
    texts = [good, good, None, "", prose(2, 250), good + " #", good + " #", "ab " * 300, "AB " * 300, good.upper(), prose(3, 5), "AB " * 300,
             " ".join(["é漢"] * 150 + prose(4, 160).split()), good + " ", prose(2, 250), "x | Y", prose(5, 40_000)]
    rows = [(i * 3, t, None, [None, "", "a", "b"][i % 4], None, "x", 1, "clash") for i, t in enumerate(texts)]
    labels = {0: (1, 0), 3: (1, 0), 12: (0, 1), 15: (1, 1), 18: (None, None), 27: (0, None), 999: (1, 1)}
    table = spark.createDataFrame([(i, q, t, "x", 1) for i, (q, t) in labels.items()], LABELS)
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(5)
    assert sorted(map(tuple, audit_filters(docs, table).collect())) == plain_audit(rows, labels)


def test_repeats_in_a_crowded_sketch(spark, monkeypatch):
    """Many texts in few counters, and several slices, still give exactly the repeats."""
    monkeypatch.setattr(filter_audit, "SLICE_TEXTS", 400)
    monkeypatch.setattr(filter_audit, "SLICE_COUNTERS", 1024)
    texts = spark.range(3000).selectExpr("id as doc_id", "cast(sha2(cast(if(id % 3 = 0, 7, id div 2) as string), 256) as binary) as digest").repartition(6)
    want, seen = set(), set()
    for i in range(3000):
        key = 7 if i % 3 == 0 else i // 2
        want |= {i} if key in seen else set()
        seen.add(key)
    assert {r["doc_id"] for r in repeated_texts(texts).collect()} == want


def test_empty_table(spark, no_docs):
    assert audit_filters(no_docs, spark.createDataFrame([], LABELS)).collect() == []
