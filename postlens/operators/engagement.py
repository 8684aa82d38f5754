"""Engagement metrics, daily totals, running rates and rankings over a posts table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.engagement import engagement_count, engagement_rate
from postlens.functions.time import utc_hour_of_day
from postlens.operators.ingest import POSTS_CTE
from postlens.operators.ordering import with_position


def with_engagement(posts: DataFrame, scale: int = 0) -> DataFrame:
    """Add ``engagement_count`` (64-bit) and ``engagement_rate`` (count per follower, rounded)."""
    count = engagement_count(F.col("retweet_count"), F.col("favorite_count"), F.col("hashtag_count"))
    return posts.withColumn("engagement_count", count).withColumn(
        "engagement_rate", engagement_rate(F.col("engagement_count"), F.col("followers_count"), scale)
    )


def filter_keyword(posts: DataFrame, keyword: str) -> DataFrame:
    """Posts tagged with exactly this keyword."""
    return posts.where(F.col("keyword") == keyword)


def daily_engagement_by_keyword(posts: DataFrame) -> DataFrame:
    """Total engagement per keyword and day with posts (a NULL day included)."""
    return (
        with_engagement(posts)
        .groupBy("keyword", "created_day")
        .agg(F.sum("engagement_count").alias("engagement_count_per_day"))
    )


def daily_engagement(posts: DataFrame) -> DataFrame:
    """Total engagement per day over all keywords."""
    return (
        with_engagement(posts)
        .groupBy("created_day")
        .agg(F.sum("engagement_count").alias("engagement_count_per_day"))
    )


def running_mean_by_instant(rated: DataFrame, instants: DataFrame) -> DataFrame:
    """Join each post to the running mean of its day up to its instant.

    ``instants`` holds one row per (created_day, created_at) with the sum
    ``__sum`` and count ``__n`` of the non-NULL rates at that instant; the
    window runs over these (at most one row per second of a day), never over
    the posts themselves.
    """
    upto = Window.partitionBy("created_day").orderBy(F.col("created_at").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = instants.select(
        F.col("created_day").alias("__day"),
        F.col("created_at").alias("__at"),
        (F.sum("__sum").over(upto) / F.sum("__n").over(upto)).alias("daily_avg_engg_rate"),
    )
    joined = rated.join(
        running,
        rated["created_day"].eqNullSafe(running["__day"]) & rated["created_at"].eqNullSafe(running["__at"]),
        "left",
    )
    return joined.select("tweet_id", "created_day", "created_at", "engagement_rate", "daily_avg_engg_rate")


def running_engagement_rate(posts: DataFrame) -> DataFrame:
    """Running mean of the rounded engagement rate within each day, up to each post's instant.

    Posts at the same instant share one value; NULL rates are skipped.
    """
    rated = with_engagement(posts).select("tweet_id", "created_day", "created_at", "engagement_rate")
    instants = rated.groupBy("created_day", "created_at").agg(
        F.sum("engagement_rate").alias("__sum"), F.count("engagement_rate").alias("__n")
    )
    return running_mean_by_instant(rated, instants)


def engagement_series(posts: DataFrame) -> DataFrame:
    """Per keyword, every post's engagement rate numbered in time order (NULL times last)."""
    rated = with_engagement(posts).select("keyword", "tweet_id", "created_at", "engagement_rate")
    order = [F.col("created_at").asc_nulls_last(), F.col("tweet_id").asc_nulls_last()]
    return with_position(rated, order, "point", groups=["keyword"]).select(
        "keyword", "point", "tweet_id", "created_at", "engagement_rate"
    )


def top_accounts_by_engagement(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per keyword, accounts ranked by total engagement; ranks up to ``k``, ties kept.

    ``rank() <= k`` lets Spark keep a per-task top-k ahead of the shuffle.
    """
    totals = (
        with_engagement(posts)
        .where(F.col("screen_name").isNotNull())
        .groupBy("keyword", "screen_name")
        .agg(F.sum("engagement_count").alias("total"))
        .where(F.col("total").isNotNull())
    )
    return rank_accounts(totals, k)


def rank_accounts(totals: DataFrame, k: int = 10) -> DataFrame:
    """Accounts up to rank ``k`` by ``total`` within their keyword, ties kept."""
    w = Window.partitionBy("keyword").orderBy(F.col("total").desc())
    return totals.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def top_posts_per_day(posts: DataFrame) -> DataFrame:
    """Per day, every post tied at the day's highest like count."""
    w = Window.partitionBy("created_day").orderBy(F.col("favorite_count").desc())
    return (
        posts.where(F.col("created_day").isNotNull() & F.col("favorite_count").isNotNull())
        .withColumn("__r", F.rank().over(w))
        .where(F.col("__r") == 1)
        .select("created_day", "tweet_id", "keyword", "favorite_count", "text")
    )


def hourly_engagement_profile(posts: DataFrame) -> DataFrame:
    """Posts and engagement per keyword and UTC hour of day."""
    return (
        with_engagement(posts)
        .where(F.col("created_at").isNotNull())
        .groupBy("keyword", utc_hour_of_day(F.col("created_at")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("engagement_count").alias("engagement_sum"))
    )


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

# Posts with their engagement count and rate.
ENGAGED_CTE = f"""{POSTS_CTE},
engaged AS (
  SELECT *,
         CAST(retweet_count AS BIGINT) + favorite_count + hashtag_count AS engagement_count,
         round((CAST(retweet_count AS BIGINT) + favorite_count + hashtag_count)::DOUBLE
               / nullif(followers_count, 0)) AS engagement_rate
  FROM posts
)"""

ENGAGEMENT_COUNT_SQL = f"WITH {ENGAGED_CTE} SELECT tweet_id, engagement_count FROM engaged"

ENGAGEMENT_RATE_SQL = f"""WITH {ENGAGED_CTE}
SELECT tweet_id, engagement_count, followers_count, engagement_rate FROM engaged"""

FILTER_KEYWORD_SQL = f"WITH {POSTS_CTE} SELECT * FROM posts WHERE keyword = 'coffee'"

DAILY_ENGAGEMENT_BY_KEYWORD_SQL = f"""WITH {ENGAGED_CTE}
SELECT keyword, created_day, CAST(sum(engagement_count) AS BIGINT) AS engagement_count_per_day
FROM engaged GROUP BY keyword, created_day"""

DAILY_ENGAGEMENT_SQL = f"""WITH {ENGAGED_CTE}
SELECT created_day, CAST(sum(engagement_count) AS BIGINT) AS engagement_count_per_day
FROM engaged GROUP BY created_day"""

RUNNING_ENGAGEMENT_RATE_SQL = f"""WITH {ENGAGED_CTE}
SELECT tweet_id, created_day, created_at, engagement_rate,
       avg(engagement_rate) OVER (PARTITION BY created_day ORDER BY created_at ASC NULLS LAST
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS daily_avg_engg_rate
FROM engaged"""

ENGAGEMENT_SERIES_SQL = f"""WITH {ENGAGED_CTE}
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY created_at ASC NULLS LAST, tweet_id) AS point,
       tweet_id, created_at, engagement_rate
FROM engaged"""

TOP_ACCOUNTS_BY_ENGAGEMENT_SQL = f"""WITH {ENGAGED_CTE}, totals AS (
  SELECT keyword, screen_name, CAST(sum(engagement_count) AS BIGINT) AS total
  FROM engaged WHERE screen_name IS NOT NULL GROUP BY keyword, screen_name
  HAVING sum(engagement_count) IS NOT NULL
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY keyword ORDER BY total DESC) AS INTEGER) AS rank FROM totals
)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_POSTS_PER_DAY_SQL = f"""WITH {POSTS_CTE}, p AS (
  SELECT * FROM posts WHERE created_day IS NOT NULL AND favorite_count IS NOT NULL
)
SELECT created_day, tweet_id, keyword, favorite_count, text FROM p
QUALIFY favorite_count = max(favorite_count) OVER (PARTITION BY created_day)"""

HOURLY_ENGAGEMENT_PROFILE_SQL = f"""WITH {ENGAGED_CTE}
SELECT keyword, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS n_posts,
       CAST(sum(engagement_count) AS BIGINT) AS engagement_sum
FROM engaged WHERE created_at IS NOT NULL GROUP BY keyword, hour(created_at)"""

HOURLY_KEYWORD_COUNTS_SQL = f"""WITH {POSTS_CTE}
SELECT keyword, date_trunc('hour', created_at) AS window_start, count(*) AS n_posts
FROM posts WHERE created_at IS NOT NULL GROUP BY ALL"""

BACKFILL_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT * FROM posts WHERE created_day BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'"""


def keyword_share_of_voice(posts: DataFrame) -> DataFrame:
    """Per day and keyword: posts and engagement, and their shares of the day's totals.

    The share window runs over the per-(day, keyword) totals, a handful of rows
    per day, never over the posts.
    """
    totals = with_engagement(posts).groupBy("created_day", "keyword").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("engagement_count").alias("engagement_sum")
    )
    day = Window.partitionBy("created_day")
    return totals.select(
        "created_day",
        "keyword",
        "n_posts",
        "engagement_sum",
        (F.col("n_posts") / F.sum("n_posts").over(day)).alias("post_share"),
        F.try_divide(F.col("engagement_sum").cast("double"), F.sum("engagement_sum").over(day).cast("double")).alias(
            "engagement_share"
        ),
    )


KEYWORD_SHARE_OF_VOICE_SQL = f"""WITH {ENGAGED_CTE}, t AS (
  SELECT created_day, keyword, count(*) AS n_posts, CAST(sum(engagement_count) AS BIGINT) AS engagement_sum
  FROM engaged GROUP BY ALL
)
SELECT created_day, keyword, n_posts, engagement_sum,
       n_posts / sum(n_posts) OVER (PARTITION BY created_day) AS post_share,
       engagement_sum::DOUBLE / nullif(sum(engagement_sum) OVER (PARTITION BY created_day), 0) AS engagement_share
FROM t"""
