"""Run summaries over a posts table: size, top post, top account, length statistics, preview."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import text_length
from postlens.operators.ingest import POSTS_CTE
from postlens.sources.sinks import checkpointed


def table_shape(posts: DataFrame) -> DataFrame:
    """One row: how many posts and how many columns the table has."""
    return posts.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(posts.columns)).cast("int").alias("n_columns")
    )


def _at_maximum(posts: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals its maximum, all ties kept; none for empty or all-NULL input.

    Each task keeps only its own top rows before they meet.
    """
    rank = F.rank().over(Window.orderBy(F.col(column).desc()))
    return posts.where(F.col(column).isNotNull()).withColumn("__rank", rank).where("__rank = 1").drop("__rank")


def most_favorited(posts: DataFrame) -> DataFrame:
    """Text of every post tied at the highest like count."""
    return _at_maximum(posts, "favorite_count").select("tweet_id", "text")


def most_followed(posts: DataFrame) -> DataFrame:
    """Account behind every post tied at the highest follower count, one row per post.

    The leading account may have written a large part of all posts, so these are never gathered in one task.
    """
    reach = checkpointed(posts.where(F.col("followers_count").isNotNull()).select("tweet_id", "screen_name", "followers_count"))
    return reach.where(F.col("followers_count") == F.lit(reach.agg(F.max("followers_count")).first()[0]))


def word_count_stats(posts: DataFrame) -> DataFrame:
    """One row: average, greatest and least number of words per post, stop words and repeats included."""
    words = F.size(F.filter(F.split("cleaned_text", "[ \\t]"), lambda w: w != ""))
    counts = posts.where(F.col("cleaned_text").isNotNull()).select(words.alias("n"))
    return counts.agg(
        F.round(F.avg("n"), 4).alias("avg_word_count"), F.max("n").alias("max_word_count"), F.min("n").alias("min_word_count")
    )


def with_text_length(posts: DataFrame) -> DataFrame:
    return posts.withColumn("tweet_length", text_length(F.col("text")))


def length_stats(posts: DataFrame) -> DataFrame:
    """Mean (4 places), longest and shortest raw text length in characters."""
    n = text_length(F.col("text"))
    return posts.agg(
        F.round(F.avg(n), 4).alias("avg_tweet_length"),
        F.max(n).alias("max_tweet_length"),
        F.min(n).alias("min_tweet_length"),
    )


def preview(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` posts with the smallest ``tweet_id``, all columns, for display."""
    return posts.orderBy("tweet_id").limit(n)


# ---- reference SQL (DuckDB); POSTS_CTE defines the ingested posts ---------------------------

TABLE_SHAPE_SQL = f"WITH {POSTS_CTE} SELECT count(*) AS n_rows, CAST(11 AS INTEGER) AS n_columns FROM posts"

MOST_FAVORITED_SQL = f"""WITH {POSTS_CTE}
SELECT tweet_id, text FROM posts WHERE favorite_count = (SELECT max(favorite_count) FROM posts)"""

MOST_FOLLOWED_SQL = f"""WITH {POSTS_CTE}
SELECT tweet_id, screen_name, followers_count FROM posts
WHERE followers_count = (SELECT max(followers_count) FROM posts)"""

# Mean rounded half up to 4 places, computed exactly from the integer sum and count.
LENGTH_STATS_SQL = f"""WITH {POSTS_CTE}
SELECT CASE WHEN count(*) > 0 THEN
         ((2 * sum(length(text)) * 10000 + count(*)) // (2 * count(*))) / 10000.0 END AS avg_tweet_length,
       CAST(max(length(text)) AS INTEGER) AS max_tweet_length,
       CAST(min(length(text)) AS INTEGER) AS min_tweet_length
FROM posts"""

TEXT_LENGTH_SQL = f"WITH {POSTS_CTE} SELECT tweet_id, CAST(length(text) AS INTEGER) AS tweet_length FROM posts"

WORD_COUNT_STATS_SQL = f"""WITH {POSTS_CTE},
counts AS (SELECT len(list_filter(string_split_regex(cleaned_text, '[ \\t]'), lambda w: w <> '')) AS n FROM posts)
SELECT round(avg(n), 4) AS avg_word_count, max(n)::INT AS max_word_count, min(n)::INT AS min_word_count FROM counts"""
