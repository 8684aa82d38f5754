"""What engagement a post can expect, learned from earlier posts with Spark ML.

Boosted trees predict the logarithm of a post's engagement from what is known when it
appears: followers, text, hashtags, time and how the account's earlier posts did. The post's own counts
of reposts and likes are never used.
"""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import word_tokens
from postlens.functions.time import utc_hour_of_day
from postlens.operators.engagement import with_engagement

#: Trees, and their depth.
TREES, DEPTH = 40, 5

FEATURES = ["followers", "hashtags", "characters", "words", "links", "mentions", "hour", "weekday", "earlier_posts", "earlier_level", "earlier_rate"]


def post_features(posts: DataFrame, cutoff: dt.date) -> DataFrame:
    """``tweet_id``, ``created_day``, ``engagement_count`` and the features of every post with a day.

    The account's record covers its posts of earlier days, and of days before ``cutoff`` only. It is
    summed up per account and day first, so a busy account adds a row a day to the window, not one per post.
    """
    counted = with_engagement(posts).where(F.col("created_day").isNotNull())
    log_count, log_followers = F.log1p("engagement_count"), F.log1p("followers_count")
    rows = counted.select(
        "tweet_id",
        "created_day",
        "engagement_count",
        "screen_name",
        F.least("created_day", F.lit(cutoff)).alias("as_of"),
        F.coalesce(log_followers, F.lit(-1.0)).alias("followers"),
        F.col("hashtag_count").alias("hashtags"),
        F.length("text").alias("characters"),
        F.size(word_tokens(F.col("cleaned_text"))).alias("words"),
        F.regexp_count("text", F.lit("https?://")).alias("links"),
        F.regexp_count("text", F.lit("@[A-Za-z0-9_]")).alias("mentions"),
        F.coalesce(utc_hour_of_day(F.col("created_at")), F.lit(-1)).alias("hour"),
        F.weekday("created_day").alias("weekday"),
        F.when(F.col("created_day") < F.lit(cutoff), log_count).alias("level"),
        F.when(F.col("created_day") < F.lit(cutoff), log_count - log_followers).alias("rate"),
    )
    sums = [f"sum({c}) as s_{c}" for c in ("level", "rate")] + [f"count({c}) as n_{c}" for c in ("level", "rate")]
    daily = rows.groupBy("screen_name", "as_of").agg(*map(F.expr, sums))
    before = Window.partitionBy("screen_name").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    so_far = {c: F.sum(c).over(before) for c in ("s_level", "n_level", "s_rate", "n_rate")}
    record = daily.select(
        F.col("screen_name").alias("account"),
        F.col("as_of").alias("day"),
        F.coalesce(so_far["n_level"], F.lit(0)).alias("earlier_posts"),
        F.coalesce(F.try_divide(so_far["s_level"], so_far["n_level"]), F.lit(-1.0)).alias("earlier_level"),
        F.coalesce(F.try_divide(so_far["s_rate"], so_far["n_rate"]), F.lit(-20.0)).alias("earlier_rate"),
    )
    same = rows["screen_name"].eqNullSafe(record["account"]) & (rows["as_of"] == record["day"])
    return rows.join(record, same, "left").select("tweet_id", "created_day", "engagement_count", *FEATURES)


def fit_expectation(features: DataFrame, cutoff: dt.date) -> PipelineModel:
    """Fit to the posts before ``cutoff`` that have an engagement count."""
    training = features.where((F.col("created_day") < F.lit(cutoff)) & F.col("engagement_count").isNotNull())
    trees = GBTRegressor(labelCol="log_count", maxIter=TREES, maxDepth=DEPTH, seed=1)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(
        training.withColumn("log_count", F.log1p("engagement_count"))
    )


def expected_engagement(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(tweet_id, engagement_count, expected_engagement) of each post."""
    expected = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("expected_engagement")
    return model.transform(features).select("tweet_id", "engagement_count", expected)


def expectation_error(expected: DataFrame, usual: float) -> DataFrame:
    """One row: posts with a count, the mean error of their expected logarithm, and that of always expecting ``usual``."""
    log_count = F.log1p("engagement_count")
    return expected.agg(
        F.count("engagement_count").alias("n_posts"),
        F.avg(F.abs(F.log1p("expected_engagement") - log_count)).alias("error"),
        F.avg(F.abs(F.log1p(F.lit(usual)) - log_count)).alias("error_of_usual"),
    )
