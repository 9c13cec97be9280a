"""Intermediate tables and what their writing leaves behind."""

from __future__ import annotations

from possum.llm.line_dedup import remove_repeated_lines
from possum.llm.near_dedup import keep_one_of_each_group
from possum.llm.storage import only_result_stays, stored
from possum.plans.fs import list_names
from possum.plans.workspace import checkpoint_root


def test_no_shuffle_files_stay_behind(spark):
    def files():
        return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, given = files(), spark.conf.get(setting)
    table = stored(spark.range(1000).repartition(5, "id"), "storage-test")
    assert files() <= before
    assert spark.conf.get(setting) == given
    assert table.count() == 1000


def test_tables_on_the_way_go_and_results_stay(spark):
    def tables():
        return set(list_names(spark, f"{checkpoint_root(spark)}/possum"))

    @only_result_stays
    def doubled(n):
        return stored(stored(spark.range(n), "storage-way").selectExpr("2 * id AS id"), "storage-doubled")

    before, mine = tables(), stored(spark.range(3), "storage-mine")
    found = only_result_stays(lambda: stored(doubled(4).union(mine), "storage-both"))()
    assert sorted(r.id for r in found.collect()) == [0, 0, 1, 2, 2, 4, 6]
    assert {name.rsplit("-", 1)[0] for name in tables() - before} == {"storage-mine", "storage-both"}

    docs = stored(spark.createDataFrame([(i, "one two three four five six seven\nand one more line of words") for i in range(4)],
                                        "doc_id long, text string"), "storage-docs")
    before = tables()
    assert remove_repeated_lines(docs).count() == 4 and keep_one_of_each_group(docs).count() == 1
    assert {name.rsplit("-", 1)[0] for name in tables() - before} == {"line-removals", "near-groups"}
