"""Documents joined and cut come back whole, from sequences without gaps."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from possum.llm import concatenation, packing

SCHEMA = "doc_id long, text string, task string, piece int"


def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def texts():
    # Made up for the test: odd white space, several scripts, special tokens' names, and texts of many sequences.
    rng = random.Random(4)
    words = ["abc", "d'll", "é日本", "x y", "<|endoftext|>", "\n\n", " ", "\t", "12", "--"]
    made = [" ".join(rng.choices(words, k=rng.choice([0, 1, 7, 60, 3000]))) for _ in range(60)]
    return [*enumerate(made), (900, None), (901, ""), (902, " \n"), (None, "a"), (903, "a b"), (903, "a b")]


def check_sequences(pieces, capacity):
    """Every sequence is filled from 0 without gaps; returns the sequences' lengths."""
    sequences = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    return {number: sum(length for _, length in placed) for number, placed in sequences.items()}


@pytest.mark.parametrize("capacity", [64, 2048])
def test_cut_documents_come_back_whole(spark, capacity):
    path = tokenizer_path()
    coder = Tokenizer.from_file(path)
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    pieces = concatenation.concatenate_and_cut(docs, path, capacity).collect()
    lengths = check_sequences(pieces, capacity)
    assert sorted(lengths) == list(range(len(lengths)))
    assert all(lengths[n] == capacity for n in range(len(lengths) - 1))
    own = {}
    for r in pieces:
        own.setdefault(r.doc_id, []).append(r)
    for i, text in rows:
        found = sorted(own[i], key=lambda r: (r.start, r.sequence_id))
        want = [*coder.encode(text or "", add_special_tokens=False).ids, 1]
        if i == 903:
            assert sum(r.length for r in found) == 2 * len(want)
            continue
        assert np.frombuffer(b"".join(r.ids for r in found), "<u4").tolist() == want
        assert [r.start for r in found] == np.cumsum([0, *(r.length for r in found)])[:-1].tolist()
        assert {r.doc_tokens for r in found} == {len(want)}


def test_no_documents_give_no_sequence(spark):
    assert concatenation.concatenate_and_cut(spark.createDataFrame([], SCHEMA), tokenizer_path()).count() == 0


def test_names_of_special_tokens_get_their_ids(spark):
    path = tokenizer_path()
    docs = spark.createDataFrame([(1, "a <|endoftext|>b", "x", 1)], SCHEMA)
    for packed, end in ((concatenation.concatenate_and_cut(docs, path), 1), (packing.pack_documents(docs, path), 2)):
        ids = np.frombuffer(packed.first().ids, "<u4").tolist()
        assert ids == [*Tokenizer.from_file(path).encode("a <|endoftext|>b", add_special_tokens=False).ids, end]
        assert 50256 in ids
