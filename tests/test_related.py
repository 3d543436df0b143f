"""Pairs of products that one visitor saw, counted in bounded memory."""

from __future__ import annotations

import time
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from hourglass.operators import related


def viewed(products):
    """Record batches of the views of each visitor; the visitors are made up for the test."""
    pairs = [(visitor, product) for visitor, seen in products.items() for product in seen]
    return iter([pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs, strict=True)], names=["visitor", "id"])])


def test_visitor_of_very_many_products():
    """Three million pairs of one visitor are added up a few times, not once for each product."""
    begun = time.monotonic()
    found = list(related.common_viewers(viewed({"robot": range(2500)})))
    assert sum(b.num_rows for b in found) == 2500 * 2499 // 2
    assert time.monotonic() - begun < 60


@pytest.mark.parametrize("most", [1, 5, 1000])
def test_partial_sums_add_up(monkeypatch, most):
    monkeypatch.setattr(related, "HELD_PAIRS", most)
    products = {"a": [30, 10, 20, 50], "b": [20, 30, 50], "c": [10], "d": [50, 10, 30, 40, 20]}
    found = Counter()
    for batch in related.common_viewers(viewed(products)):
        for row in batch.to_pylist():
            found[row["id"], row["other"]] += row["common_viewers"]
    assert found == Counter(pair for seen in products.values() for pair in combinations(sorted(seen), 2))
