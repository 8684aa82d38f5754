"""Approximate aggregates: distinct accounts, length quantiles, heavy-hitter hashtags, sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import text_length

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts_daily(posts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return posts.groupBy("keyword", "created_day").agg(
        F.approx_count_distinct("screen_name", rsd).alias("n_accounts_est")
    )


def approx_length_quantiles(posts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    n = text_length(F.col("text"))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return posts.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_posts"), q.alias("__q")).select(
        "keyword",
        "n_posts",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def approx_top_hashtags(uses: DataFrame, support: float = 0.0075) -> DataFrame:
    """Heavy-hitter tags per keyword from (keyword, tag) use rows, from one mergeable sketch per keyword.

    Reports the tags whose estimated uses reach ``support`` of the keyword's. At most ``1 / support``
    tags can, and the sketch tracks many more, so no tag clearly above it is missed.
    """
    top = F.expr("approx_top_k(tag, 200, 10000)")
    tops = uses.groupBy("keyword").agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    found = tops.select("keyword", "total", F.explode("top").alias("use"))
    return found.where(F.col("use.count") >= F.col("total") * support).select(
        "keyword", F.col("use.item").alias("tag"), F.col("use.count").alias("n_uses_est")
    )


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each post kept independently with probability ``fraction``, decided by a seeded hash of its id.

    The decision depends only on the id and the seed, so the same sample comes
    back however the table is partitioned or re-read.
    """
    scale = 1_000_000_000
    u = F.pmod(F.xxhash64(F.col("tweet_id"), F.lit(seed)), F.lit(scale))
    return posts.where(u < F.lit(int(round(fraction * scale))))
