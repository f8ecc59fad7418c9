"""Prediction of repeat buyers from the action log."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import repeat_buyers as ops
from kestrel.session import run_folder
from kestrel.sources.tables import read_table


def repeat_buyer_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, load it back, and score every earlier buyer.
    Without a buyer to learn from, every score is a half."""
    folder = run_folder(spark, "repeat_buyer_prediction")
    log = read_table(spark, data_dir, "user_log", ["user_id", "month", "action"])
    ops.earlier_buyers(log).write.parquet(f"{folder}/buyers")
    buyers = spark.read.parquet(f"{folder}/buyers")
    if buyers.filter("NOT held_out").isEmpty():
        return buyers.select("user_id", "bought_again", "held_out", F.lit(0.5).alias("score"))
    ops.fit_repeat_buyers(buyers).save(f"{folder}/model")
    return ops.score_buyers(PipelineModel.load(f"{folder}/model"), buyers)
