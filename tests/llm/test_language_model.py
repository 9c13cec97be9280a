"""Scores of the language model against plain word counts and on texts with an order to learn."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from possum.llm import language_model
from possum.llm.language_model import score_documents

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


def scored(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    return score_documents(docs, F.col("doc_id") % 5 != 0).collect()


def check_counts(rows, found):
    counts = Counter(w for i, text in rows if i is not None and i % 5 for w in tokens(text))
    total, different = sum(counts.values()), len(counts)
    expected = sorted((str(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total,
                       sum(log10((counts[w] + 1) / (total + different + 1)) for w in tokens(t))) for i, t in rows)
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    assert [x[:4] for x in got] == [x[:4] for x in expected]
    assert [x[4] for x in got] == pytest.approx([x[4] for x in expected])


def test_learns_the_order_of_words(spark):
    rng = random.Random(4)
    rows = []
    for i in range(800):
        at, text = rng.randrange(30), []
        for _ in range(rng.randrange(20, 60)):
            at = (at * 7 + rng.choice([1, 2])) % 30
            text.append(f"W{at}" if rng.random() < 0.9 else f"rare{rng.randrange(10**6)}")
        rows.append((i, " ".join(text)))
    found = scored(spark, rows)
    check_counts(rows, found)
    held_out = [r for r in found if not r.trained]
    assert len(held_out) == 160
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in found)


@pytest.mark.parametrize("dictionary", [2, 1 << 17])
def test_odd_rows(spark, monkeypatch, dictionary):
    monkeypatch.setattr(language_model, "DICTIONARY", dictionary)
    rows = [(1, None), (2, ""), (3, "one  Two\ttwo"), (3, "one  Two\ttwo"), (None, "É é three"), (5, "one unseen"), (6, "a " * 3000), (7, "two")]
    check_counts(rows, scored(spark, rows))


def test_words_outside_the_dictionary_are_counted_too(spark, monkeypatch):
    monkeypatch.setattr(language_model, "DICTIONARY", 30)
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(80)))) for i in range(300)]
    check_counts(rows, scored(spark, rows))


def test_nothing_to_learn_from(spark):
    assert scored(spark, []) == []
    assert [r.n_known for r in scored(spark, [(5, "some words")])] == [0]
