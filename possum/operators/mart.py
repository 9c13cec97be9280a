"""The sales mart: a fact row per line sold, and the stores, products and customers it points to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.config import PosTables, ReportParams
from possum.operators.analytics import product_name_canonical, store_dimension
from possum.operators.customers import customer_clean
from possum.operators.graphs import customer_identity_resolution
from possum.operators.product_revenue import line_revenue
from possum.plans.raw_store import RawStore

FACTS, STORES, PRODUCTS, CUSTOMERS = "mart_sales", "mart_stores", "mart_products", "mart_customers"
# Each key of the facts: its dimension and the column there.
DIMENSIONS = {"store_code": (STORES, "code"), "hanghoa_id": (PRODUCTS, "hanghoa_id"), "person_id": (CUSTOMERS, "id")}


class UnknownKeyError(ValueError):
    """Facts point to a row that their dimension lacks."""


def sales_facts(t: PosTables, persons: DataFrame, p: ReportParams = ReportParams()) -> DataFrame:
    """:func:`line_revenue` with the person who bought; ``persons`` has id and person_id."""
    bought = (t.bill.where(F.col("khachhang_id").isNotNull()).groupBy(F.col("cuahang_id").alias("store_code"), F.col("id").alias("bill_id"))
              .agg(F.max("khachhang_id").alias("khachhang_id")))
    who = bought.join(persons.select(F.col("id").alias("khachhang_id"), "person_id").distinct(), "khachhang_id").drop("khachhang_id")
    return line_revenue(t, p).join(who, ["store_code", "bill_id"], "left").select(
        "line_id", "bill_id", "store_code", "business_date", "hanghoa_id", "person_id", "quantity", "amount", "goods_discount", "revenue")


def check_keys(store: RawStore) -> None:
    """Every key that a fact has must be in its dimension; raises otherwise."""
    facts = store.read(FACTS)
    for column, (dimension, key) in DIMENSIONS.items():
        known = store.read(dimension).select(F.col(key).alias(column))
        unknown = facts.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti").limit(5).collect()
        if unknown:
            raise UnknownKeyError(f"{column} not in {dimension}: {[r[0] for r in unknown]}")


def build_sales_mart(store: RawStore, t: PosTables, customer: DataFrame, p: ReportParams = ReportParams()) -> None:
    """Store the three dimensions, then the facts, and check that the facts' keys are known."""
    persons = customer_identity_resolution(customer)
    store.replace(STORES, store_dimension(t.store))
    store.replace(PRODUCTS, product_name_canonical(t.line))
    first = persons.select(F.col("person_id").alias("id")).distinct()
    store.replace(CUSTOMERS, customer_clean(customer).join(first, "id", "left_semi"))
    store.replace(FACTS, sales_facts(t, persons, p))
    check_keys(store)
