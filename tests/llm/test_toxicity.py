"""Toxicity scores on held-out documents made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from cyclekit.llm.toxicity import TOXIC, fit_from_labels, score_documents, word_grams

SCHEMA = "doc_id long, text string, toxic int, score string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "ve", "dor", "pi", "na"]


def made_up_rows(n, seed=1):
    """Random words; toxic texts hold forms of two invented insults, in any spelling of upper and lower case."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
    out = []
    for i in range(n):
        words = [word() for _ in range(rng.choice([5, 20, 200]))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            for _ in range(1 + len(words) // 40):
                insult = rng.choice(["zgrux", "Bvark"]) + word()
                words.insert(rng.randrange(len(words)), rng.choice([insult, insult.upper()]))
        out.append((i, " ".join(words), toxic, "clash"))
    return out


def test_held_out_documents_are_told_apart(spark):
    df = spark.createDataFrame(made_up_rows(3000), SCHEMA).repartition(3)
    model = fit_from_labels(df, df.where("doc_id < 2000").select("doc_id", "toxic"))
    got = score_documents(df.where("doc_id >= 2000"), model, "toxic").collect()
    toxic, ordinary = ([r for r in got if r.toxic == x] for x in (1, 0))
    assert len(got) == 1000
    assert np.mean([r.score >= TOXIC for r in toxic]) > 0.95 and np.mean([r.score >= TOXIC for r in ordinary]) < 0.01
    assert np.mean([r.expression.lower().startswith(("zgrux", "bvark")) for r in toxic]) > 0.95


def test_odd_texts_and_labels_have_a_score(spark):
    rows = made_up_rows(100)
    texts = spark.createDataFrame([(1, None), (2, ""), (3, " ?! "), (4, "zgruxka " * 50_000), (4, "zgruxka"), (None, "中文 zgruxlo")], "doc_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None), (5, 1), (5, 1)], "doc_id long, toxic int")
    for model in (fit_from_labels(docs, labels), fit_from_labels(docs, labels.limit(0))):
        got = score_documents(texts, model).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if r.doc_id in (1, 2, 3)}) == 1
        assert len({r.score for r in got if r.doc_id == 4}) == 1
    assert score_documents(texts.limit(0), model).count() == 0


def test_grams_hold_the_eight_last_bytes():
    data = np.frombuffer(b"Ab abcdefghij", np.uint8)
    word, grams = word_grams(data, np.array([0, 3]), np.array([2, 13]))
    read = sorted((int(w), int(g).to_bytes(8, "big").lstrip(b"\0")) for w, g in zip(word, grams, strict=True))
    assert read == sorted([(0, b"a"), (0, b"ab"), (0, b"ab\0"), *((1, b"abcdefghij"[max(0, i - 8):i]) for i in range(1, 11)), (1, b"defghij\0")])
