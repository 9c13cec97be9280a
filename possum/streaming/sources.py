"""File streams over a folder of Parquet files.

A stream reads the files of one table as they appear in a folder. The schema
is taken once from the files already there, so the stream never infers it
per batch. ``pattern`` selects the table's files when several tables share a
folder; each file is processed exactly once across restarts, as recorded in
the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from possum.plans import fs
from possum.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files named ``<table>.parquet`` or ``<table>-*.parquet`` in ``folder``.

    Where ``<table>.parquet`` is itself a folder, as Spark writes it, the
    stream reads the parts in it.
    """
    pattern = f"{{{table}.parquet,{table}-*.parquet}}"
    if fs.is_folder(spark, table_path(folder, table)):
        folder, pattern = table_path(folder, table), "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    if "cuahang_id" in df.columns and dict(df.dtypes)["cuahang_id"] != "string":
        df = df.withColumn("cuahang_id", F.col("cuahang_id").cast("string"))
    return df


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process every file not yet processed, then stop (restartable from ``checkpoint``)."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
