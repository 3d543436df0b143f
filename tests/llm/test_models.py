"""Language-model scores, domain mixing, neighbours and page text."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from hourglass.llm import html_text, language_model, mixing, neighbours
from hourglass.session import checkpoint_root
from tests.llm.conftest import DOCUMENT, document, prose


def test_scores(docs, no_docs, texts):
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, ws in words.items() if not held_out[i] for w in ws)
    total = sum(counts.values())
    for r in language_model.score_texts(docs).collect():
        ws = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0
    assert language_model.score_texts(no_docs).count() == 0


def test_scores_follow_the_words_before(spark):
    r = random.Random(3)
    follow = {w: r.sample("abcdefgh", 3) for w in "abcdefgh"}
    rows = []
    for i in range(200):
        words = [r.choice("abcdefgh")]
        while len(words) < 12:
            words.append(r.choice(follow[words[-1]]) if r.random() < 0.9 else r.choice("abcdefgh"))
        rows.append((i, words))
    rows.append((1000, sorted(rows[0][1])))
    counts = [Counter(), Counter(), Counter()]
    for i, words in rows:
        if zlib.crc32(str(i).encode()) % 7 != 2:
            line = ["^", "^", *words, "$"]
            for k in range(2, len(line)):
                counts[0][(line[k],)] += 1
                counts[1][tuple(line[k - 1 : k + 1])] += 1
                counts[2][tuple(line[k - 2 : k + 1])] += 1
    total = sum(counts[0].values()) + len(counts[0])
    docs = spark.createDataFrame([document(i, " ".join(words)) for i, words in rows], DOCUMENT)
    training = docs.where("crc32(cast(cast(doc_id as string) as binary)) % 7 != 2")
    spelling = language_model.learn_automaton(language_model.corpus_counts(training, language_model.spelling_codes))
    letters = np.arange(8)
    by_spelling = dict(zip("abcdefgh", 10 ** spelling.score(*language_model.spelled(np.frombuffer(b"abcdefgh", np.uint8), letters, letters + 1)), strict=True))
    spelled = lambda word: (len(counts[0]) - 1) * by_spelling[word] if word in by_spelling else 1

    def after(context: tuple) -> list[int]:
        return [n for g, n in counts[len(context)].items() if g[:-1] == context]

    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return (counts[0][gram] + spelled(gram[0])) / total
        seen = after(gram[:-1])
        return (counts[len(gram) - 1][gram] + len(seen) * chance(gram[1:])) / (sum(seen) + len(seen)) if seen else chance(gram[1:])

    def without_itself(line: list[str]) -> float:
        """The score of a text that was learned from, by the counts of all others."""
        own = Counter(tuple(line[k - size : k + 1]) for size in range(3) for k in range(2, len(line)))
        own_contexts = Counter(tuple(line[k - size : k]) for size in (1, 2) for k in range(2, len(line)))
        score = 0.0
        for k in range(2, len(line)):
            word = tuple(line[k : k + 1])
            score += math.log10((counts[0][word] - own[word] + spelled(*word)) / (total - len(line) + 2))
            for size in (1, 2):
                gram = tuple(line[k - size : k + 1])
                seen = after(gram[:-1])
                score += math.log10(1 + (counts[size][gram] - own[gram]) / (len(seen) * chance(gram[1:])))
                score -= math.log10(1 + (sum(seen) - own_contexts[gram[:-1]]) / len(seen))
        return score

    found = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    means = {True: [], False: []}
    for i, words in rows:
        line = ["^", "^", *words, "$"]
        held_out = found[i].held_out
        want = sum(math.log10(chance(tuple(line[k - 2 : k + 1]))) for k in range(2, len(line))) if held_out else without_itself(line)
        assert math.isclose(found[i].score, want, rel_tol=1e-5)
        means[held_out].append(found[i].score)
    assert abs(np.mean(means[True]) - np.mean(means[False])) < 0.05 * abs(np.mean(means[True]))
    assert found[0].score > found[1000].score + 1


def test_long_unknown_words_lower_the_score(spark):
    held_out = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    rows = [document(i, prose(i, 50)) for i in range(100) if i not in held_out]
    rows += [document(held_out[0], "x" * 100_000), document(held_out[1], "x")]
    found = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert found[held_out[0]] < found[held_out[1]] - 1000


def test_words_met_once_in_a_row_are_not_stored(spark):
    r = np.random.default_rng(7)
    rows = [document(i, " ".join(f"w{w}" for w in r.integers(0, 3000, 200))) for i in range(1000)]
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(4)
    stored = lambda: sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    before = stored()
    assert language_model.score_texts(docs).count() == 1000
    assert stored() - before < 12 * 200_000


def test_automaton_is_a_distribution():
    stream, first = language_model.spelled(np.frombuffer(b"abcabdabc", np.uint8), np.array([0, 3, 6]), np.array([3, 6, 9]))
    codes = language_model.grams(stream, first)
    orders = [np.unique(codes & ((1 << (8 * (k + 1))) - 1), return_counts=True) for k in range(language_model.CONTEXT + 1)]
    model = language_model.build_automaton(orders)
    assert np.allclose((10.0 ** model.log10).sum(1), 1, atol=1e-4)
    scores = model.score(stream, first)
    assert scores[0] == scores[2] > scores[1]


def test_mix_meets_targets_and_drops_toxic_text(spark, no_docs):
    # Made-up texts: a word of its own marks each domain.
    marks = {0: "garden", 1: "###", 2: "vile"}
    rows = [(i, f"{prose(i, 40)} {marks[i % 3]} {marks[i % 3]}") for i in range(300)]
    docs = spark.createDataFrame([document(*r) for r in [*rows, (1000, None), (1001, "")]], DOCUMENT)
    labels = spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 2)) for i in range(0, 300) if i % 5], "doc_id long, quality int, toxic int")
    found = mixing.mix_documents(docs, labels).collect()
    unseen = [r for r in found if r.doc_id < 300 and r.doc_id % 5 == 0]
    assert sum(r.domain == mixing.DOMAINS[r.doc_id % 3] for r in unseen) >= 0.95 * len(unseen)
    totals = np.array([sum(r.n_tokens * r.rate * r[d] for r in found) for d in mixing.DOMAINS])
    assert np.allclose(totals / totals.sum(), [0.95, 0.05, 0], atol=0.02)
    kept = {r.doc_id for r in mixing.keep_mixed(docs, labels).collect()}
    assert not any(i % 3 == 2 for i in kept if i < 300) and all(i in kept for i in range(0, 300, 3))
    scarce = docs.where("doc_id % 3 != 1 or doc_id = 1")
    assert {r.doc_id for r in mixing.keep_mixed(scarce, labels).collect()} >= set(range(0, 300, 3))
    assert mixing.mix_documents(no_docs, labels).count() == 0
    assert mixing.mix_documents(docs, labels.limit(0)).count() == len(found)


def test_copies_have_the_target_shares(spark):
    # Made-up texts: a word of its own marks each domain.
    marks = {0: "garden", 1: "###", 2: "vile"}
    labels = lambda ids: spark.createDataFrame([(i, int(i % 3 != 1), int(i % 3 == 2)) for i in ids], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([document(i, f"{prose(i, 15)} {marks[i % 3]} {marks[i % 3]}") for i in range(3000)], DOCUMENT)
    for low_quality in (0.05, 0.45):
        targets = {"clean": 1 - low_quality, "low_quality": low_quality, "toxic": 0.0}
        copied = np.zeros(3)
        for r in mixing.mix_documents(docs, labels(range(1500)), targets).collect():
            copied[r.doc_id % 3] += r.n_tokens * r.copies
        assert np.allclose(copied / copied.sum(), list(targets.values()), atol=0.02)


def test_neighbours_recall(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 32))
    x[10] = x[11] = x[12] = x[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(5000, None, 0), (5050, [0.0] * 32, 0), (5100, [float("nan")] * 32, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    want = set()
    for q in range(0, 1500, 50):
        near = unit @ unit[q]
        near[q] = -2
        want |= {(q, int(v)) for v in np.argsort(-near, kind="stable")[:5]}
    assert len(found) == len(want) and len({(r.query_id, r.vec_id) for r in found} & want) >= 0.9 * len(want)
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0][:3] == [10, 11, 12]
    few = table.where("vec_id < 3")
    assert {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(few, few.where("vec_id = 0")).collect()} == {(0, 1), (0, 2)}
    assert neighbours.nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_page_text(spark):
    # A made-up page with the usual parts around an article.
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><header><h1>Site</h1></header><nav><a>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><div id=page><h1>A &amp; B</h1><p>First   <b>bold</b>\n text, long enough to count.<p>Short."
        "<script>x('</p>')</script><form>Name</form><ul><li>One item of a list</ul><p>More text of the article, of a fair length.</div>"
        "<aside>Side</aside><div class='comments'><p>Nice post!</p></div><footer>&copy; 2020</footer>"
    )
    want = "A & B\nFirst bold text, long enough to count.\nShort.\nOne item of a list\nMore text of the article, of a fair length."
    rows = [(1, "u", page, 0), (2, "u", None, 0), (3, None, "", 0), (4, "u", "<article>é", 0), (4, "u", "<nav>x</nav>", 0)]
    found = html_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [(r.page_id, r.text, r.n_chars) for r in found] == [(1, want, len(want)), (2, "", 0), (3, "", 0), (4, "é", 1), (4, "", 0)]


BODY = "".join(f"<p>{prose(i, 40)}</p>" for i in range(6))
BODY_TEXT = "\n".join(prose(i, 40) for i in range(6))
SIDE = f"<div class='sidebar widget'>{prose(50, 12)}</div><div class='post-comments'><p>{prose(51, 30)}</p></div><form>{prose(52, 4)}</form>"


@pytest.mark.parametrize(
    ("page", "want"),
    {
        "page-wide form": (f"<form id=all><nav>x</nav><article><h1>A</h1>{BODY}</article>{SIDE}</form>", f"A\n{BODY_TEXT}"),
        "comments-open": (f"<article class='post comments-open'><h1>A</h1>{BODY}</article>{SIDE}", f"A\n{BODY_TEXT}"),
        "page builder": (f"<div class='elementor-widget-container'><h1>A</h1>{BODY}</div>{SIDE}", f"A\n{BODY_TEXT}"),
        "section name": (f"<article>{BODY}<section id='social-effects'><p>More.</p></section></article>{SIDE}", f"{BODY_TEXT}\nMore."),
        "headline beside the body": (f"<div>Shop</div><div id=x><h1>A</h1><p>Lead.</p><div class=text>{BODY}</div></div>{SIDE}", f"A\nLead.\n{BODY_TEXT}"),
        "more comments than text": (f"<div><h1>A</h1>{BODY}</div><div id=comments>{BODY * 3}<article class='comment-body'>{BODY}</article></div>", f"A\n{BODY_TEXT}"),
    }.values(),
)
def test_whole_articles_stay(page, want):
    # Made-up page layouts as content management systems write them.
    assert html_text.main_text(f"<html><head><title>T</title></head><body class='has-sidebar'>{page}<footer>F</footer></body></html>") == want


def test_unclosed_tags_end_soon():
    began = time.monotonic()
    assert html_text.main_text("<div><b>x" * 20_000 + "</i>" * 20_000).startswith("x")
    assert time.monotonic() - began < 5
