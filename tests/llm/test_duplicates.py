"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

from hourglass.llm.components import connected_components
from hourglass.llm.near_duplicates import candidate_pairs, keep_first_of_group, near_duplicate_groups
from hourglass.llm.repeated_text import without_repeats
from tests.llm.conftest import DOCUMENT, document, prose


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))) if words else frozenset()


def test_groups_equal_those_of_all_pairs(docs, no_docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    kept = keep_first_of_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in texts if group[i] == i}
    assert near_duplicate_groups(no_docs).count() == 0


def test_like_classes_meet_behind_an_unlike_one(spark):
    signs = {1: 0, 2: -1, 3: -1, 4: 0x0F0F0F0F0F0F0F0F, 5: 0x0F0F0F0F0F0F0F0F, 6: -1}
    rows = [(i, 100, [7, 8] if i < 6 else [9], s, s) for i, s in signs.items()]
    classes = spark.createDataFrame(rows, "doc_id long, n_shingles long, bands array<long>, sign_a long, sign_b long")
    assert {(r.a, r.b) for r in candidate_pairs(classes).collect()} == {(3, 2), (5, 4)}


def test_short_texts_at_the_limit_are_grouped(spark):
    rows = []
    for i in range(0, 1000, 2):
        text = prose(i, 8)
        rows += [document(i, text), document(i + 1, " ".join(text.split()[:7]))]
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 31)}, **{k: 100 for k in range(100, 130)}}


def test_repeated_bytes_go_whatever_the_batches(docs, no_docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        body = (text or "").encode()
        gone = set()
        for p in range(len(body) - 99):
            if body[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(body[p : p + 100])
        want[i] = (len(body), len(gone), sum(k - 1 not in gone for k in gone), bytes(b for k, b in enumerate(body) if k not in gone))
    for size in (1000, 4):
        found = without_repeats(docs, batch_documents=size).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    assert without_repeats(no_docs).count() == 0
