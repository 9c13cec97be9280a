"""How the mix of sources is planned."""

from __future__ import annotations

from possum.llm.mixing import plan_mix


def test_texts_are_not_shuffled_to_find_their_blocks(spark):
    docs = spark.createDataFrame([(i, f"some words of text {i}", "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    planned = plan_mix(docs)
    plan = planned._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert planned.count() == 40
