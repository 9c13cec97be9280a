"""Ready-made jobs: each takes a SparkSession and a folder of source tables.

The folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Jobs use the default report parameters and a fixed load instant so their
results are repeatable; the operators they call take every parameter.
"""

from possum.jobs.report import (bill_revenue, bill_revenue_by_period, bill_revenue_incremental,
                                bill_revenue_labelled,
                                bill_revenue_reconcile, bill_revenue_vi_order, bill_totals,
                                customer_discount, eligible_bills, goods_discount,
                                invoice_discount)

__all__ = ["bill_revenue", "bill_revenue_by_period", "bill_revenue_incremental",
           "bill_revenue_labelled",
           "bill_revenue_reconcile", "bill_revenue_vi_order", "bill_totals", "customer_discount",
           "eligible_bills", "goods_discount", "invoice_discount"]
