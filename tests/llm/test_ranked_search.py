"""Ranked search against a plain computation of every score, on small rows that each test builds."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from faultline.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def _every_score(documents, items, best):
    """item_id, rank, doc_id, score from the formula, in whole numbers."""
    texts = [(doc_id, Counter(_terms(text))) for doc_id, text in documents]
    filled = sum(1 for _, terms in texts if terms)
    total = sum(sum(terms.values()) for _, terms in texts)
    held = Counter(term for _, terms in texts for term in terms)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(_terms(text))
    rows = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, counts in texts:
            middle = 100 - 50 + (50 * sum(counts.values()) * filled) // total
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1)))
                * ((1000000000 * counts[t]) // (1000 * counts[t] + 20 * middle))
                for t in terms if t in counts
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünter", "é", "λ", "x9"]
    share = 1 / np.arange(1, len(vocabulary) + 1)
    texts = [" ".join(random.choice(vocabulary, n, p=share / share.sum())) for n in random.integers(1, 120, 3000)]
    odd = [None, "", "... !?", "W1", "w1", "w1-w2_W3", "λ" * 60, " ".join(random.choice(vocabulary, 40_000)), *texts[:40]]
    documents = [(7 * i, text) for i, text in enumerate([*texts, *odd])] + [(7, texts[1]), (None, texts[2])]
    items = [(i, " ".join(random.choice(vocabulary, n))) for i, n in enumerate(random.integers(1, 30, 30))]
    # Nulls, no terms, an unknown term, a repeated row, and one item in two rows.
    return documents, [*items, (90, None), (91, " ?"), (92, "nowhere"), items[0], (1, "w5 w6"), (None, "w9 w10")]


@pytest.mark.parametrize(("best", "block_terms"), [(10, 200_000), (50, 60)])
def test_results_equal_every_score_by_the_formula(spark, rows, monkeypatch, best, block_terms):
    monkeypatch.setattr(ranked_search, "BUCKET", 64)
    monkeypatch.setattr(ranked_search, "GATHERED", 20_000)
    documents, items = rows
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, term string, score int")
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    found = ranked_search.ranked_documents(docs.repartition(3), wanted, best, block_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == _every_score(documents, items, best)


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.ranked_documents(documents.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(documents, items.limit(0)).count() == 0
    assert ranked_search.ranked_documents(documents, items).count() == 1


def test_short_vectors_are_skipped(monkeypatch):
    """Once enough documents are found, buckets of shorter vectors are not searched."""
    item = ranked_search.Item(np.array([0, 1]), np.array([3, 2]))
    searched = []
    monkeypatch.setattr(ranked_search, "BUCKET", 1)
    real = ranked_search.Bucket.search
    monkeypatch.setattr(ranked_search.Bucket, "search", lambda self, *a: (searched.append(self.ids[0]), real(self, *a)))
    impact = np.array([900, 100, 10, 1])
    vectors = (np.arange(4), np.arange(4), np.zeros(4, np.int64), impact)
    ranked_search._search_vectors([item], [vectors], best=1)
    assert item.ids.tolist() == [0] and item.scores.tolist() == [2700] and searched == [0]
