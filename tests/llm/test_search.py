"""Ranked search against a plain version in Python, over made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from kindred.llm import search

SCHEMA = "doc_id long, text string, score int, rank string"
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(30_000))


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, k=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(sum(c.values()) for _, c in counted)
    found = set()
    for item, text in items.items():
        scores = []
        for doc, counts in counted:
            damping = 25 + 75 * sum(counts.values()) * n_docs // max(1, n_terms)
            score = 0
            for term in terms(text):
                if tf := counts[term]:
                    df = sum(1 for _, c in counted if c[term])
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * damping))
            if score > 0:
                scores.append((-score, doc is None, doc))
        found |= {(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k])}
    return found


def made_up_texts(seed, n):
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgÉé9", k=draw.randint(1, 9))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    return [", ".join(draw.choices(vocabulary, weights, k=draw.randint(1, 120))) for _ in range(n)]


def test_best_documents_match_brute_force(spark, monkeypatch):
    texts = made_up_texts(1, 250)
    docs = [*enumerate(texts), (250, None), (251, ""), (252, " .,\x00 "), (253, LONG), (254, texts[3]), (255, texts[3]), (None, texts[3])]
    items = {1: texts[3], 2: texts[5].upper(), 3: "absent-from-all", 4: "", 5: "w1x1 w2x2 w2x2", None: texts[9], 7: texts[10] + "\n" + texts[11]}
    rows = [*((i, t) for i, t in items.items() if i != 7), (7, texts[10]), (7, texts[11]), (7, texts[11]), (8, None)]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA).repartition(4)
    asked = spark.createDataFrame(rows, "item_id long, text string")
    expected = plain_search(docs, items)
    assert {tuple(r) for r in search.search(frame, asked).collect()} == expected
    # The same rows come back from many small blocks of questions and documents, whose bounds exclude more.
    monkeypatch.setattr(search, "QUESTIONS", 3)
    monkeypatch.setattr(search, "SKETCHED_ROWS", 7)
    monkeypatch.setattr(search, "FIRST_STEP", 2)
    assert {tuple(r) for r in search.search(frame, asked).collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "two")], "item_id long, text string")
    for d, a in ((docs.limit(0), asked), (docs, asked.limit(0)), (docs.limit(0), asked.limit(0))):
        found = search.search(d, a)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
