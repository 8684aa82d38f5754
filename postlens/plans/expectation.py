"""Training the engagement model on earlier posts and applying it to later ones."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.expectation import expectation_error, expected_engagement, fit_expectation, post_features
from postlens.sources.sinks import checkpointed, write_table


@dataclass
class ExpectationRun:
    expected: DataFrame
    model_path: str
    report: DataFrame


def predict_engagement(spark: SparkSession, posts: DataFrame, cutoff: dt.date, root: str) -> ExpectationRun:
    """Learn from the posts before ``cutoff`` and say what those from then on could expect.

    The fitted model is saved under ``root``, and next to it the error on the later posts, with that of
    expecting the median of the earlier ones for every post. Raises ValueError without an earlier post to learn from.
    """
    features = checkpointed(post_features(posts, cutoff))
    earlier = features.where((F.col("created_day") < F.lit(cutoff)) & F.col("engagement_count").isNotNull())
    usual = earlier.agg(F.percentile_approx("engagement_count", 0.5)).first()[0]
    if usual is None:
        raise ValueError(f"no post with an engagement count before {cutoff}")
    model = fit_expectation(features, cutoff)
    model_path = f"{root}/model"
    model.write().overwrite().save(model_path)
    expected = expected_engagement(model, features.where(F.col("created_day") >= F.lit(cutoff)))
    write_table(expectation_error(expected, float(usual)), f"{root}/later_error")
    return ExpectationRun(expected, model_path, spark.read.parquet(f"{root}/later_error"))
