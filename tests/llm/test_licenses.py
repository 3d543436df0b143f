"""License phrases equal a plain search; notices are found with changes, and only then."""

from __future__ import annotations

import re

import pytest

from hourglass.llm.license_scan import NOTICES, PHRASES, Template, license_blocks, license_report
from tests.llm.conftest import DOCUMENT, document, prose

# License notices made up for the test.
TEXTS = {
    1: "Released under the MIT License.", 2: "mit\nLICENSE -- mit_license / MIT licenses, Mit, license", 3: None, 4: "", 5: "...",
    6: prose(5, 3000) + " GNU General  Public\tLicense " + prose(6, 3000) + " apache license", 7: "General Public", 8: "É mit É license 2",
    9: "license mit license", 10: prose(9, 200), 11: "public license general public license general",
}


def plain_places(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, p.label) for p in PHRASES for i in range(len(words)) if words[i : i + len(p.words)] == p.words]
    places = [i for i, _ in found]
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({k for _, k in found}))


def test_phrases_equal_plain_search(spark, docs, texts):
    for rows, want in ((spark.createDataFrame([document(i, t) for i, t in TEXTS.items()], DOCUMENT), TEXTS), (docs, texts)):
        got = {r["doc_id"]: tuple(r)[1:6] for r in license_report(rows).collect()}
        assert got == {i: plain_places(t) for i, t in want.items()}


@pytest.mark.parametrize("number", range(len(NOTICES)))
def test_notice_inside_a_text(spark, number):
    notice = NOTICES[number]
    words = notice.text.split()
    changed = words[: len(words) // 2] + ["indeed"] + words[len(words) // 2 :] if len(words) > 12 else words
    texts = [prose(1, 500) + " " + " ".join(w) + " " + prose(2, 500) for w in (words, changed, words[: len(words) // 2])]
    got = license_report(spark.createDataFrame([document(i, t) for i, t in enumerate(texts)], DOCUMENT)).orderBy("doc_id").collect()
    assert notice.label in got[0]["labels"].split(",") and got[0]["score"] == 1.0
    assert notice.label in got[1]["labels"].split(",")
    assert notice.label not in got[2]["labels"].split(",") or notice.label in got[2]["base_labels"].split(",")


def test_filters_lose_no_block(spark):
    """A text's blocks are those that comparing every run of words finds."""
    template = Template("x", "a b c d e f g a h")
    pieces = ["a b c d e f g a h", "h g f e d c b a a", "a b c d z z z a h", "a a a a a b c d e", "q a b c d e f q h", "b c d e f"]
    texts = [f"{'z ' * i}{p}{' y' * (3 - i % 4)}" for i, p in enumerate(pieces)] + ["y z y z y z y z"]
    held = lambda words: max(len(set(template.words) & set(words[i : i + 9])) / 8 for i in range(len(words)))
    rows = license_blocks(spark.createDataFrame([document(i, t) for i, t in enumerate(texts)], DOCUMENT), (template,), 0.7).collect()
    got = {r["doc_id"]: max((b["share"] for b in r["blocks"]), default=None) for r in rows}
    assert got == {i: s if (s := held(t.split())) >= 0.7 else None for i, t in enumerate(texts)}


def test_empty_table(no_docs):
    assert license_report(no_docs).collect() == []
