"""Ranked search against a plain evaluation of every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from possum.llm import lexical_search

DOCS, ITEMS = "doc_id long, text string, item_id string, rank int", "item_id long, text string, score int"
LOWER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_ranking(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n // length
            score = sum(floor(1000 * log((2 * n + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [3, 50])
def test_ranking_equals_plain_evaluation(spark, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "ITEMS", 7)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 4)
    rng = random.Random(k)
    # Made up for the test: few common words and many rare ones, with case, accents and marks.
    words = [f"{a}{b}" for a in ("The", "été", "x-", "日本") for b in ("", "A", "b,", "É")] + [f"w{i}" for i in range(200)]

    def text(size):
        return " ".join(words[min(int(rng.paretovariate(0.6)) - 1, len(words) - 1)] for _ in range(size))

    docs = [(i, text(rng.choice([1, 5, 40, 400]))) for i in range(400)] + [(i, "the w7 w7") for i in range(1000, 1100)]
    docs += [(900, None), (901, ""), (902, " - \n"), (903, "the w9"), (903, "the w9")]
    items = [(i, text(rng.choice([1, 10, 150]))) for i in range(20)] + [(50, None), (51, "- ."), (52, "unheardof"), (53, "w7")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*row, "x", 1) for row in docs], DOCS).repartition(6),
        spark.createDataFrame([(*row, 1) for row in items], ITEMS), k)
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, k)


def test_empty_tables_find_nothing(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a", 1)], ITEMS)
    assert lexical_search.rank_documents(none, one).count() == 0
    assert lexical_search.rank_documents(spark.createDataFrame([(1, "a", "x", 1)], DOCS), one.limit(0)).count() == 0
