"""Ranked search compared with scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cyclekit.llm.search import SearchIndex

SCHEMA = "doc_id long, text string, item_id string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def expected(docs, items, k):
    found = [(i, terms(text)) for i, text in docs]
    found = [(i, own, own.total()) for i, own in found if own]
    n_docs, n_terms = len(found), sum(n for *_, n in found)
    holding = Counter(word for _, own, _ in found for word in own)
    ranked = []
    for item, text in set(items):
        scores = []
        for i, own, n in found:
            damping = 8 * (25 + 75 * n * n_docs // n_terms)
            score = sum(repeats * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1)))
                        * (1_000_000_000 * own[word] // (1000 * own[word] + damping))
                        for word, repeats in terms(text).items() if word in own)
            if score:
                scores.append((-score, i is None, i))
        ranked += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return sorted(ranked, key=str)


@pytest.fixture(scope="module")
def rows():
    """Texts over few common and many rare words, with ties, repeated rows and empty, null and long texts."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(words[int(300 * rng.random() ** 3)] for _ in range(n))
    out = [(i, text(rng.randint(1, 60))) for i in range(400)]
    out += [(400 + i, "W1-w2 été W250") for i in range(15)]
    return [*out, (500, None), (501, ""), (502, "?!"), (503, text(20_000)), (2**63 - 1, "w250 w250"), (None, "w250 w250"), out[3], out[3]]


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_rankings_match_scoring_every_document(spark, rows, k):
    items = [("a", "w1 w250 w250"), ("b", "w0 w1 w2 w3 w4 w5 w299"), ("c", "ÉTÉ été"), ("d", None), ("e", "unheard"), (None, "W2"),
             ("a", "w1 w250 w250"), ("f", "")]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in rows], SCHEMA).repartition(3)
    found = SearchIndex.build(docs).search(spark.createDataFrame(items, "item_id string, text string"), k)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, items, k)


def test_queries_in_parts_rank_alike(spark, rows, monkeypatch):
    index = SearchIndex.build(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    items = spark.createDataFrame([(i, f"w{i} w{i + 7} w{i * 9}") for i in range(30)], "item_id long, text string")
    whole = sorted(map(tuple, index.search(items).collect()))
    monkeypatch.setattr("cyclekit.llm.search.QUERY_BYTES", 100)
    assert sorted(map(tuple, index.search(items).collect())) == whole


def test_empty_tables_find_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert SearchIndex.build(docs.limit(0)).search(items).count() == 0
    assert SearchIndex.build(docs).search(items.limit(0)).count() == 0
