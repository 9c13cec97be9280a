"""possum: point-of-sale loading and revenue analytics on Apache Spark.

The package has two halves that share one data model:

* a loader that copies operational tables into a raw layer incrementally
  (watermark extraction, column-name cleaning, load stamps, keyed upserts), and
* a per-bill revenue report over stores, shifts, bills, bill lines and
  discounts, plus the reports, audits and streams built on top of it.

Every function takes and returns Spark DataFrames; reads and writes stay at
the edges (``possum.sources`` and ``possum.plans``).
"""

from possum.config import ReportParams, TableSpec, DEFAULT_SPECS, DEFAULT_STORES

__all__ = ["ReportParams", "TableSpec", "DEFAULT_SPECS", "DEFAULT_STORES"]
