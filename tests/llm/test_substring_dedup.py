"""Removal of repeated passages against a brute-force count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from possum.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, source string, spans int"


def brute_force(rows, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {i + j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(size)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows, size, seed):
    docs = spark.createDataFrame([(i, t, "web", 1) for i, t in rows], SCHEMA).repartition(3)
    got = remove_repeated_passages(docs, size, seed)
    assert got.columns == ["doc_id", "n_words", "n_removed", "text", "kept_sha256"]
    assert sorted([(r[0], r[1], r[2], r[4]) for r in got.collect()], key=str) == brute_force(rows, size)


def test_random_texts_with_shared_passages(spark):
    rng = random.Random(5)
    vocabulary = ["a", "é", "of", "straße", "longerthaneightbytes", "x" * 70, "tail bound", "日本"]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows = []
    for i in range(60):
        text = rng.choice([" ", "\n", "\t\v"]).join(rng.choices(vocabulary, k=rng.randrange(0, 60)))
        if i % 3 == 0:
            cut = rng.randrange(0, 20)
            text += "\n" + " ".join(passage.split(" ")[cut:]) + " " + rng.choice(vocabulary)
        rows.append((i, text))
    check(spark, rows, 10, 3)
    check(spark, rows, 6, 6)


def test_odd_rows(spark):
    line = "one two three four five six seven"
    rows = [(1, None), (2, ""), (3, " \n"), (None, line), (None, line + " eight"), (4, "the " * 30), (5, line),
            (5, line), (6, "short"), (7, "  lead and trail  "), (8, "w " * 4 + "z")]
    check(spark, rows, 5, 2)


def test_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
