"""Which known customers come back: retention by first month, and who is likely to return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.config import VALID_STATUS
from possum.functions.timefns import month_start

RETURN_DAYS = 90


def _visits(bill: DataFrame, status: int) -> DataFrame:
    return bill.where((F.col("trangthai") == status) & F.col("khachhang_id").isNotNull())


def customer_retention_cohorts(bill: DataFrame, status: int = VALID_STATUS) -> DataFrame:
    """Per month of first visits and months since: how many of these customers visited, and their share.

    A customer counts once a month, which is settled before anything else. So
    one with very many visits weighs no more than one with a few.
    """
    months = _visits(bill, status).select("khachhang_id", month_start("start").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("khachhang_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (months.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count("*").alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention")))


_FEATURES = ["recency", "tenure", "visits", "last_90", "last_365"]


def _habits(visits: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per customer with a visit up to ``cutoff``: how recently, how long and how often they came."""
    ago = F.datediff(F.lit(cutoff), F.col("start").cast("date"))
    counts = visits.where(ago >= 0).groupBy("khachhang_id").agg(
        F.min(ago).alias("recency"), F.max(ago).alias("tenure"), F.count("*").alias("visits"),
        F.count_if(ago < 90).alias("last_90"), F.count_if(ago < 365).alias("last_365"))
    return counts.select("khachhang_id", *[F.log1p(c).alias(c) for c in _FEATURES])


def customer_return_prediction(bill: DataFrame, cutoff: dt.date, days: int = RETURN_DAYS, status: int = VALID_STATUS) -> DataFrame:
    """(khachhang_id, probability) that a known customer visits within ``days`` after ``cutoff``.

    A logistic regression learns from the customers' habits ``days`` before the
    cutoff, and whether they came in that time. Visits after the cutoff are
    never read. Where all customers or none came, everybody gets that share.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    visits = _visits(bill, status).where(F.col("start").cast("date") <= F.lit(cutoff)).select("khachhang_id", "start")
    before = cutoff - dt.timedelta(days=days)
    came = visits.where(F.col("start").cast("date") > F.lit(before)).select("khachhang_id").distinct().withColumn("came", F.lit(1.0))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    known = _habits(visits, before).join(came, "khachhang_id", "left").fillna(0.0, ["came"])
    share = known.agg(F.avg("came")).first()[0]
    now = _habits(visits, cutoff)
    if share is None or share in (0.0, 1.0):
        return now.select("khachhang_id", F.lit(share or 0.0).alias("probability"))
    model = LogisticRegression(labelCol="came", regParam=1e-3).fit(vectors.transform(known))
    # Stated as an expression, so that the result needs no function of the fitted model in its tasks.
    score = sum((F.lit(float(w)) * F.col(c) for c, w in zip(_FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("khachhang_id", (1 / (1 + F.exp(-score))).alias("probability"))
