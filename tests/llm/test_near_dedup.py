"""Groups of near copies against an alignment of all texts with each other."""

from __future__ import annotations

import random
import re
from difflib import SequenceMatcher

from possum.llm import near_dedup
from possum.llm.near_dedup import keep_one_of_each_group, near_duplicate_groups

SCHEMA = "doc_id long, text string, node string, group_id int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return [tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)


def test_groups_of_edited_copies(spark):
    rng = random.Random(8)
    rows = []
    for base in range(32):
        text = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(60, 200))]
        for copy in range(4):
            edited = list(text)
            for _ in range(copy):
                edited[rng.randrange(len(edited))] = "edited"
            rows.append((base * 10 + copy, " ".join(edited)))
        rng.shuffle(text)
        rows.append((base * 10 + 9, " ".join(text)))
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(table(spark, rows)).collect()}
    assert len(groups) == len(rows)
    texts, missed, wanted = {i: shingles(t) for i, t in rows}, 0, 0
    for i, text in texts.items():
        if i % 10:
            other = texts[i // 10 * 10]
            same = sum(m.size for m in SequenceMatcher(None, text, other, autojunk=False).get_matching_blocks())
            near = same / (len(text) + len(other) - same)
            wanted += near >= 0.85
            missed += near >= 0.85 and groups[i] != groups[i // 10 * 10]
            assert i % 10 != 9 or groups[i] == i
    assert wanted > 40 and missed <= 0.05 * wanted


def test_pairs_among_texts_of_one_template(spark):
    rng = random.Random(9)
    template = [f"t{i}" for i in range(260)]
    rows = []
    for pair in range(500):
        own = [f"u{pair}x{i}" for i in range(rng.randrange(36, 44))]
        rows.append((2 * pair, " ".join(template[:130] + own + template[130:])))
        # One to six of the template's words differ, which leaves a similarity of 0.82 to 0.97.
        edited = list(template)
        for place in rng.sample(range(10, 250, 12), rng.randrange(1, 7)):
            edited[place] = f"e{pair}"
        rows.append((2 * pair + 1, " ".join(edited[:130] + own + edited[130:])))
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(table(spark, rows)).collect()}
    assert groups == {i: i // 2 * 2 for i, _ in rows}


def test_odd_rows(spark):
    text = "one two three four five six seven"
    rows = [(1, None), (2, ""), (3, " \n"), (4, text), (5, text), (5, text), (6, "short"), (7, "short"), (None, "no id"), (8, "word " * 5000)]
    groups = {(r.doc_id, r.group_id) for r in near_duplicate_groups(table(spark, rows)).collect()}
    assert groups == {(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 6), (None, None), (8, 8)}
    kept = keep_one_of_each_group(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "node", "group_id"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 6, 8]


def test_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
    assert keep_one_of_each_group(table(spark, [])).count() == 0


def test_shingles_of_all_texts_are_counted(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TEXTS_A_COUNT", 20)
    texts = spark.createDataFrame([(i, f"one two three four five own{i}") for i in range(40)], "node long, text string")
    found = near_dedup._frequencies(texts, 5)
    assert found.max() == 5 and (found > 0).sum() == 1    # 40 texts share one shingle: 2**5 <= 40
