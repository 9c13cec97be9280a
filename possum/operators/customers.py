"""Customer cleaning, lifetime value and RFM scores.

Scores need each customer's position among all customers. A global window
would put every customer in one task, so :func:`count_below` ranks values in
buckets cut at approximate quantiles: per-bucket totals (a few hundred rows)
give each bucket's offset, and a window inside each bucket gives the rest.
The result is exact; only the bucket cut points are approximate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.config import VALID_STATUS
from possum.functions.text import email_key, phone_key, tidy, title_words
from possum.operators.report import MONEY

DEFAULT_AS_OF = dt.date(2025, 10, 21)


def customer_clean(customer: DataFrame) -> DataFrame:
    """One row per customer row: tidy title-case name, 10-digit phone, lower-case email."""
    return customer.select(
        "id",
        title_words(tidy(F.col("ten_khach_hang"))).alias("name"),
        phone_key("so_dien_thoai").alias("phone"),
        email_key("email").alias("email"),
        F.col("ngay_sinh").alias("birth_date"),
        F.col("diem_tich_luy").alias("points"),
        F.col("cuahang_id").alias("home_store"),
        "created_date")


def customer_lifetime_value(bill: DataFrame, customer: DataFrame,
                            status: int = VALID_STATUS) -> DataFrame:
    """Per customer id on valid bills: first and last visit, visits, gross, home store."""
    zero = F.lit(0).cast(MONEY)
    gross = (F.coalesce(F.col("sum"), zero) + F.coalesce(F.col("vat"), zero)
             + F.coalesce(F.col("phuphi"), zero))
    per_customer = (bill.where((F.col("trangthai") == status) & F.col("khachhang_id").isNotNull())
                    .groupBy("khachhang_id")
                    .agg(F.min("start").alias("first_visit"), F.max("start").alias("last_visit"),
                         F.count(F.lit(1)).alias("visits"),
                         F.sum(gross).cast(MONEY).alias("gross")))
    homes = customer.select(F.col("id").alias("khachhang_id"),
                            F.col("cuahang_id").alias("home_store"))
    return per_customer.join(homes, "khachhang_id", "left")


def count_below(df: DataFrame, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out`` = number of rows whose ``value`` is strictly smaller (NULLs excluded).

    Distinct values are counted first; they are cut into ``buckets`` ranges at
    approximate quantiles, so every range holds a similar share of values and
    no task sees all of them. The only driver-side data is the cut points.
    There are as many ranges as the session has shuffle partitions, unless given.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    cuts = sorted(set(counts.approxQuantile(value, [i / buckets for i in range(1, buckets)],
                                            0.001))) if buckets > 1 else []
    bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda b: b < F.col(value))) \
        if cuts else F.lit(0)
    counts = counts.withColumn("_b", bucket)
    totals = counts.groupBy("_b").agg(F.sum("_c").alias("_t"))
    offsets = totals.select(
        "_b", (F.sum("_t").over(Window.orderBy("_b")) - F.col("_t")).alias("_off"))
    within = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.join(offsets, "_b")
              .select(value, (F.col("_off") + F.coalesce(F.sum("_c").over(within), F.lit(0)))
                      .alias(out)))
    return df.join(ranked, value, "left")


def _score(below: str, n: F.Column) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * F.col(below) / n)).cast("int")


def customer_rfm_segments(ltv: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scores 1-5 on recency, frequency and spend, and the segment code ``rfm``.

    For visits and gross a customer's score rises with the number of customers
    holding a strictly smaller value; for recency, a strictly larger one.
    """
    n = ltv.count()
    base = ltv.select("khachhang_id", "visits", "gross",
                      F.datediff(F.lit(as_of), F.to_date("last_visit")).cast("int")
                      .alias("recency_days"))
    base = base.withColumn("_neg_recency", -F.col("recency_days"))
    scored = count_below(count_below(count_below(base, "visits", "_f"), "gross", "_m"),
                         "_neg_recency", "_r")
    total = F.lit(max(n, 1))
    return scored.select(
        "khachhang_id", "recency_days",
        _score("_r", total).alias("r_score"), _score("_f", total).alias("f_score"),
        _score("_m", total).alias("m_score")).withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                            F.col("m_score").cast("string")))


def fit_clusters(ltv: DataFrame, k: int = 5, seed: int = 7,
                 as_of: dt.date = DEFAULT_AS_OF):
    """Fit k-means on standardised recency, log visits and log gross spend.

    Returns the fitted pipeline model and the customers with their scaled
    ``_features`` vector and ``cluster``. Spark ML's k-means (k-means||
    start) runs distributed; the model itself is just k centres.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats = ltv.select(
        "khachhang_id", "visits", "gross",
        F.datediff(F.lit(as_of), F.to_date("last_visit")).cast("int").alias("recency_days"),
        F.log1p(F.col("visits").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("gross").cast("double"), F.lit(0.0))).alias("_m"))
    feats = feats.withColumn("_r", F.col("recency_days").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed)])
    model = pipeline.fit(feats)
    return model, model.transform(feats)


def customer_clusters_kmeans(ltv: DataFrame, k: int = 5, seed: int = 7,
                             as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Behaviour groups of known customers by recency, frequency and spend.

    Features are days since the last visit, log visits and log gross spend,
    each standardised so no single unit dominates the distance.
    """
    _, assigned = fit_clusters(ltv, k, seed, as_of)
    return assigned.select("khachhang_id", F.col("cluster").cast("int").alias("cluster"),
                           "recency_days", F.col("visits").cast("bigint").alias("visits"),
                           "gross")
