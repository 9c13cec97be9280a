"""Extra columns keep their values, whatever names an operator uses inside."""

from __future__ import annotations

import pytest

from possum.llm import line_dedup, mixing, near_dedup

NAMES = ["_id", "_mark", "_gone", "_node", "_again", "number", "block", "blocks", "uses", "_place", "_source", "_shard", "_others", "size", "a.b"]


@pytest.mark.parametrize("operator", [line_dedup.remove_repeated_lines, near_dedup.keep_one_of_each_group, mixing.mix_sources, mixing.plan_mix])
def test_clashing_names(spark, operator):
    rows = [(i, f"word{i} " * 9 + "and one\nmore", "s", *[f"{name} {i}" for name in NAMES]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    out = operator(docs)
    added = {"plan_mix": {"size"}}.get(operator.__name__, set())
    for r in out.collect():
        assert all(r[name] == f"{name} {r.doc_id}" for name in NAMES if name not in added)
