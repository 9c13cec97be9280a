"""Removal of repeated lines against a comparison of all lines with all earlier ones."""

from __future__ import annotations

import random
import re

import pytest

from possum.llm.line_dedup import PARTS, _members, _pair_keys, remove_repeated_lines

SCHEMA = "doc_id long, text string, place string, n int"


def words(line):
    return re.findall(r"[^\x20\x09-\x0D]+", line)


def brute_force(rows, least=0.8, least_words=5):
    """Texts by doc_id; rows come in the order of doc_id."""
    seen, out = [], {}
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            own = set(words(line))
            if len(words(line)) < least_words or not any(len(own & x) >= least * len(own | x) - 1e-9 for x in seen):
                kept.append(line)
            if len(words(line)) >= least_words:
                seen.append(own)
        out[doc_id] = "\n".join(kept)
    return out


def removed(spark, rows, **options):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)
    out = remove_repeated_lines(docs, **options)
    assert out.columns == ["doc_id", "text", "place", "n", "n_lines", "n_removed"]
    return out.collect()


def test_edited_copies_of_lines(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["the", "of", "é"] * 10
    lines = [rng.choices(vocabulary, k=rng.randrange(1, 25)) for _ in range(40)]
    rows = []
    for i in range(80):
        text = []
        for line in rng.choices(lines, k=4):
            line = list(line)
            for _ in range(rng.randrange(0, 4)):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                rng.shuffle(line)
            text.append(rng.choice([" ", "\t", "  "]).join(line))
        rows.append((i, "\n".join(text)))
    assert {r.doc_id: r.text for r in removed(spark, rows)} == brute_force(rows)


def test_odd_rows(spark):
    line = "one two three four five six"
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, f"{line}\n{line}\nYes."), (5, f"Yes.\n{line} seven"), (None, line), (6, line), (6, line)]
    found = sorted(((r.doc_id or 0, r.text, r.n_lines, r.n_removed) for r in removed(spark, rows)), key=str)
    assert found == sorted([(0, line, 1, 0), (1, None, 0, 0), (2, "", 1, 0), (3, "\n\n", 3, 0), (4, "Yes.", 3, 2),
                            (5, "Yes.", 2, 1), (6, "", 1, 1), (6, "", 1, 1)], key=str)


def test_no_rows_and_low_similarity(spark):
    assert removed(spark, []) == []
    with pytest.raises(ValueError):
        removed(spark, [], least=0.5)


def test_parts_hold_every_pair_of_words_once(spark):
    sets = spark.createDataFrame([(i, [i * 100 + k for k in range(30)], 0) for i in range(20)], "place int, words array<int>, bits long")
    parts = [[r.key for r in _pair_keys(sets, 0.8, part).collect()] for part in range(PARTS)]
    every = [r.key for r in sets.selectExpr("explode(transform(slice(words, 1, 14), (w, i) -> hash(w, words[i + 1]))) AS key").collect()]
    assert sorted(key for part in parts for key in part) == sorted(every)
    assert max(map(len, parts)) < len(every) / 2


def test_like_lines_make_no_more_rows_than_they_have_pairs_of_words(spark):
    sets = spark.createDataFrame([((i, 0), list(range(30)), 0) for i in range(50)], "place struct<id:long,at:long>, words array<int>, bits long")
    none = sets.select("place.*").limit(0)
    rows = sum(_members(sets, none, 0.8, part).count() for part in range(PARTS))
    assert rows == sum(_pair_keys(sets, 0.8, part).count() for part in range(PARTS)) == 50 * 14
