"""Which earlier buyers of an action log buy again in a given month.

Everything known of a user before that month is folded into a few numbers, on
which a logistic regression is fitted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.hashing import md5_bucket, seeded_text
from kestrel.operators.loyalty import PURCHASE

FEATURES = ["clicks", "carts", "purchases", "follows", "buying_months", "months_since", "recent_purchases", "recent_rows"]


def earlier_buyers(log: DataFrame, month: int = 11, seed: int = 42, folds: int = 5) -> DataFrame:
    """One row per user with a purchase before ``month``: user_id, bought_again
    (a purchase in ``month`` too), held_out (one user in ``folds``, by a seeded
    hash) and ``FEATURES``, which only rows of earlier months decide. Rows
    whose month isn't a whole number are left out."""
    rows = log.filter(F.col("user_id").isNotNull() & F.col("month").rlike("^[0-9]+$")).select(
        "user_id", "action", F.col("month").try_cast("int").alias("month")).filter(F.col("month") <= month)

    def count_of(action: int) -> F.Column:
        return F.count(F.when(F.col("action") == action, 1))

    # Combined per user and month before the shuffle, so a very active user costs a few rows.
    monthly = rows.groupBy("user_id", "month").agg(
        count_of(0).alias("clicks"), count_of(1).alias("carts"), count_of(PURCHASE).alias("purchases"),
        count_of(3).alias("follows"), F.count(F.lit(1)).alias("rows"))
    before, bought, last = F.col("month") < month, F.col("purchases") > 0, F.col("month") == month - 1

    def total(column: str, when: F.Column) -> F.Column:
        return F.log1p(F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)))

    users = monthly.groupBy("user_id").agg(
        F.max(~before & bought).alias("bought_again"),
        *[total(c, before).alias(c) for c in ("clicks", "carts", "purchases", "follows")],
        F.count(F.when(before & bought, 1)).cast("double").alias("buying_months"),
        (month - F.max(F.when(before & bought, F.col("month")))).cast("double").alias("months_since"),
        total("purchases", last).alias("recent_purchases"), total("rows", last).alias("recent_rows"))
    held_out = md5_bucket(seeded_text(seed, "user_id"), folds) == 0
    return users.filter("buying_months > 0").withColumn("held_out", held_out)


def fit_repeat_buyers(buyers: DataFrame) -> PipelineModel:
    """A model of ``bought_again`` from the buyers that aren't held out."""
    known = buyers.filter(~F.col("held_out")).withColumn("label", F.col("bought_again").cast("double"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[assemble, LogisticRegression(regParam=0.01, maxIter=50)]).fit(known)


def score_buyers(model: PipelineModel, buyers: DataFrame) -> DataFrame:
    """``user_id, bought_again, held_out, score``: the chance to buy again."""
    return model.transform(buyers).select("user_id", "bought_again", "held_out",
                                          vector_to_array("probability")[1].alias("score"))
