"""Helpers that deal rows over tasks."""

from __future__ import annotations

from possum.plans.workspace import ROWS_A_PART, dealt


def test_a_larger_table_gets_more_parts_not_larger_ones(spark):
    rows = spark.range(100)
    assert dealt(rows, 100, "id").rdd.getNumPartitions() == 1
    assert dealt(rows, 20 * ROWS_A_PART, "id").rdd.getNumPartitions() == 20
    assert dealt(rows, 0, "id").rdd.getNumPartitions() == 1
