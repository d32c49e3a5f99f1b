"""Ranked search against scoring every document; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from courselake.llm import ranking

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms_of(text):
    return [t.translate(UPPER) for t in TERMS.findall(text or "")]


def direct_ranking(docs, items, count):
    """Scores of all documents for all items, from the definition."""
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    counted = [(i, terms) for i, terms in counted if terms]
    n, words = len(counted), sum(t.total() for _, t in counted)
    holders = Counter(term for _, terms in counted for term in terms)
    found = set()
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms_of(text)}
        scored = []
        for i, terms in counted:
            m = 50 + 50 * terms.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * terms[t] // (1000 * terms[t] + 20 * m))
                        for t in wanted & terms.keys())
            scored.append((-score, -1 if i is None else i, i))
        found |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:count], 1) if score}
    return found


def random_text(draw, size):
    return " ".join(random.Random(draw.randrange(400)).choice(["a", "Bé", "c3", "thé-x", "日本"]) + str(int(draw.paretovariate(0.7))) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    docs = [(i, random_text(draw, int(5 * draw.paretovariate(0.8)) % 3000)) for i in range(600)]
    docs += [(700 + i, docs[7][1]) for i in range(40)] + [(None, docs[9][1]), (801, None), (802, ""), (803, "?!"), (7, docs[7][1])]
    items = [(i, random_text(draw, 30)) for i in range(12)] + [(20, docs[7][1]), (20, "a1"), (None, docs[9][1]), (21, None), (22, "..")]
    return docs, items


@pytest.mark.parametrize("limits", [{}, {"HELD_POSTINGS": 300, "BLOCK_TERMS": 60, "CHUNK_BYTES": 900}])
def test_ranking_equals_scoring_everything(spark, texts, monkeypatch, limits):
    docs, items = texts
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    got = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                 spark.createDataFrame(items, "item_id long, text string"), count=10)
    rows = [tuple(r) for r in got.collect()]
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert len(rows) == len(set(rows)) and set(rows) == direct_ranking(docs, items, 10)


def test_ranking_of_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id long, text string")
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
    assert ranking.rank_documents(docs.limit(0), items).count() == 0


def test_reading_stops_before_the_weakest_postings():
    """Short documents settle the ranking, so most of the long ones are never read."""
    import numpy as np

    of = np.arange(10_000)
    lengths = np.where(of < 100, 60 + of, 5_000)
    block = ranking.Postings(of, lengths, of, np.zeros(10_000, np.int64), np.ones(10_000, np.int64))
    docs, scores = block.best(np.array([0]), np.array([5]), 10, 0)
    assert sorted(docs[np.argsort(-scores)][:10]) == list(range(10)) and len(docs) < 200
