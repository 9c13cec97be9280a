"""Language, quality, mixing and packing of documents on small tables made here."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from possum.llm import language_id, mixing, packing, quality_classifier, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, score string, size int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, "x", 1) for i, t, lang, source in rows], SCHEMA).repartition(3)


def made_up_text(rng, letters, words):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(words))


ODD = [(901, None, "aa", None), (902, "", "aa", "b"), (903, "12 -", None, "b"), (None, "aba", "aa", "c"), (904, "aab", "aa", "c"),
       (904, "aab", "aa", "c")]


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, "abcdefaab" if i % 2 else "cdefghhgé", 30), "aa" if i % 2 else "bb", "s") for i in range(200)]
    profiles = language_id.prototypes(table(spark, rows[:100] + ODD))
    found = language_id.identify_languages(table(spark, rows[100:] + ODD), profiles).collect()
    assert len(found) == 106 and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == r.lang for r in found if r.doc_id and r.doc_id < 900) >= 98
    assert {r.lang_pred for r in found if r.doc_id in (901, 902, 903)} == {"und"}
    assert {r.lang_pred for r in language_id.identify_languages(table(spark, rows[:5]), {}).collect()} == {"und"}


def labelled(spark, rng):
    rows, labels = [], []
    for i in range(400):
        poor = i % 4 == 0
        text = made_up_text(rng, "abcdefgh", 80)
        rows.append((i, text + " ### $$$ buy!! now!!" * 8 if poor else text, "aa", "s"))
        labels.append((i, int(not poor), 0))
    return rows, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifier_on_held_out_texts(spark):
    rows, labels = labelled(spark, random.Random(2))
    model = quality_classifier.fit(table(spark, rows), labels.where("doc_id < 300"))
    found = quality_classifier.score_quality(table(spark, rows[300:] + ODD), model).collect()
    assert len(found) == 106 and all(0 <= r.score <= 1 for r in found)
    assert all((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in found if r.doc_id and r.doc_id < 900)
    untrained = quality_classifier.fit(table(spark, []), labels)
    assert {r.score for r in quality_classifier.score_quality(table(spark, ODD), untrained).collect()} == {0.5}


def statistics(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rules_and_statistics(spark):
    rng = random.Random(3)
    rows, labels = labelled(spark, rng)
    texts = [" ".join(rng.choices(["a", "b", "é#"], k=rng.randrange(9))) + rng.choice(["", "\n", "\n \n"]) for _ in range(40)]
    extra = [(1000 + i, "\n".join(rng.choices(texts, k=rng.randrange(1, 6))), "aa", "s") for i in range(60)] + ODD
    given = {(i, t): statistics(t) for i, t, *_ in rows + extra}
    found = quality_rules.judge_documents(table(spark, rows + extra), labels).collect()
    assert len(found) == len(rows) + len(extra)
    by_id = {i: s for (i, _), s in given.items()}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_id[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
        if r.doc_id is not None and r.doc_id < 400:
            assert r.kept == (r.doc_id % 4 != 0)
    assert quality_rules.judge_documents(table(spark, []), labels).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, "abc", rng.randrange(1, 60)), "aa", rng.choice("aaaaaabcd")) for i in range(900)] + ODD
    docs = table(spark, rows)
    planned = mixing.plan_mix(docs).collect()
    assert len(planned) == len(rows)
    words, taken, target = {}, {}, {}
    for r in planned:
        assert r.size == len((r.text or "").split()) and len(r.shards) <= 2
        words[r.source] = words.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * len(r.shards)
        target[r.source] = r.target
    assert target == pytest.approx(mixing.source_targets(words))
    assert all(abs(taken[s] - target[s]) <= 60 for s in words)
    assert sorted(map(str, planned)) == sorted(map(str, mixing.plan_mix(docs.repartition(5)).collect()))
    assert mixing.mix_sources(docs).count() == sum(len(r.shards) for r in planned)
    assert mixing.plan_mix(table(spark, [])).count() == 0


def test_mix_of_long_documents_meets_its_targets(spark):
    length = 300_000
    docs = spark.range(24).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), F.lit(length)).alias("text"),
                                  F.when(F.col("id") < 3, "a").when(F.col("id") < 12, "b").otherwise("c").alias("source"))
    planned = mixing.plan_mix(docs).select("source", "target", F.size("shards").alias("uses")).collect()
    for source in "abc":
        own = [r for r in planned if r.source == source]
        assert abs(length * sum(r.uses for r in own) - own[0].target) <= length, source


def test_packed_documents_come_back_whole(spark):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(5)
    rows = [(i, rng.choice(["", " \n", " ", "é's "]) + made_up_text(rng, "abcdeé日,.'", rng.choice([3, 40, 700])), "aa", "s") for i in range(120)]
    packed = packing.pack_documents(table(spark, rows + ODD), os.path.join(folder, "byte_bpe_50k.json")).collect()
    pieces, sequences = {}, {}
    for r in packed:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text, *_ in rows:
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = b"".join(r.ids for r in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*coder.encode(text, add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 1024 for r in own[1:]) and zlib.crc32(own[0].ids) >= 0
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(pieces[904]) == 2 and packing.pack_documents(table(spark, []), "unused").count() == 0
