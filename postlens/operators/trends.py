"""What the talk about a keyword is newly about, and which words moved its mood."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ingest import POSTS_CTE
from postlens.operators.lookup import broadcast_if_small

#: Calendar days that a day is compared with.
DAYS_BEFORE = 7


def trending_words(tokenized: DataFrame, k: int = 10) -> DataFrame:
    """Per keyword and day, the words whose share of the posts rose most against the week before.

    ``tokenized`` has ``keyword``, ``created_day`` and ``tokens``; posts without a day are left out. ``rise`` is the
    share of the day's posts with the word minus that of the posts of the seven calendar days before, taken
    together, to 6 places. Days without any post in the week before have no rows. Words up to rank ``k`` are
    returned if they rose, with all ties.

    Posts are reduced to counts per word and day first; the moving sums then run over at most one row per day.
    """
    posts = tokenized.where(F.col("created_day").isNotNull()).withColumn("__day", F.unix_date("created_day"))
    before = lambda *group: Window.partitionBy(*group).orderBy("__day").rangeBetween(-DAYS_BEFORE, -1)
    volumes = (
        posts.groupBy("keyword", "__day").agg(F.count(F.lit(1)).alias("__posts"))
        .withColumn("__posts_before", F.sum("__posts").over(before("keyword")))
        .where(F.col("__posts_before").isNotNull())
    )
    words = posts.select("keyword", "created_day", "__day", F.explode(F.array_distinct("tokens")).alias("token"))
    uses = (
        words.groupBy("keyword", "created_day", "__day", "token").agg(F.count(F.lit(1)).alias("n_posts"))
        .withColumn("__uses_before", F.coalesce(F.sum("n_posts").over(before("keyword", "token")), F.lit(0)))
    )
    rise = F.col("n_posts") / F.col("__posts") - F.col("__uses_before") / F.col("__posts_before")
    # One row per keyword and day, so always small.
    rising = uses.join(F.broadcast(volumes), ["keyword", "__day"]).withColumn("rise", F.round(rise, 6)).where("rise > 0")
    by_rise = Window.partitionBy("keyword", "created_day").orderBy(F.col("rise").desc())
    ranked = rising.withColumn("rank", F.rank().over(by_rise).cast("int")).where(F.col("rank") <= k)
    return ranked.select("keyword", "created_day", "token", "n_posts", "rise", "rank")


def sentiment_drivers(tokenized: DataFrame, stem_weights: DataFrame) -> DataFrame:
    """(keyword, created_day, stem, n_occurrences, contribution): what each stem did to the day's mean sentiment.

    A stem contributes its weight times how much more often the day's posts use it than those of the seven calendar days
    before. Contributions add up to the change of the mean. Only posts with words and a day count; days without any
    such post in the week before have no rows. ``stem_weights`` is (token, stem, weight).
    """
    posts = tokenized.where(F.col("created_day").isNotNull() & (F.size("tokens") > 0)).withColumn("__day", F.unix_date("created_day"))
    week = Window.partitionBy("keyword").orderBy("__day").rangeBetween(-DAYS_BEFORE, -1)
    volumes = posts.groupBy("keyword", "created_day", "__day").agg(F.count(F.lit(1)).alias("__posts"))
    volumes = volumes.withColumn("__posts_before", F.sum("__posts").over(week)).where(F.col("__posts_before").isNotNull())
    words = posts.select("keyword", "__day", F.explode("tokens").alias("token")).groupBy("keyword", "__day", "token").count()
    uses = words.join(broadcast_if_small(stem_weights), "token").groupBy("keyword", "__day", "stem", "weight").agg(F.sum("count").alias("n"))
    # Each day's uses count for that day and as "before" for the seven after it.
    spread = uses.select("keyword", "stem", "weight", "n", "__day", F.explode(F.sequence(F.lit(0), F.lit(DAYS_BEFORE))).alias("__after"))
    moved = spread.groupBy("keyword", "stem", "weight", (F.col("__day") + F.col("__after")).alias("__day")).agg(
        F.sum(F.when(F.col("__after") == 0, F.col("n")).otherwise(0)).alias("n_occurrences"),
        F.sum(F.when(F.col("__after") > 0, F.col("n")).otherwise(0)).alias("__before"),
    )
    change = F.col("n_occurrences") / F.col("__posts") - F.col("__before") / F.col("__posts_before")
    return moved.join(F.broadcast(volumes), ["keyword", "__day"]).select(
        "keyword", "created_day", "stem", "n_occurrences", (F.col("weight").cast("double") * change).alias("contribution")
    )


TRENDING_WORDS_DAILY_SQL = rf"""WITH {POSTS_CTE}, p AS (SELECT * FROM posts WHERE created_day IS NOT NULL),
uses AS (
  SELECT keyword, created_day, token, count(*) AS n FROM (
    SELECT keyword, created_day, unnest(list_distinct(regexp_extract_all(cleaned_text, '[a-z0-9]+'))) AS token FROM p
  ) WHERE token NOT IN (SELECT word FROM stop_words) GROUP BY ALL
), days AS (SELECT keyword, created_day, count(*) AS n FROM p GROUP BY ALL),
rises AS (
  SELECT u.keyword, u.created_day, u.token, u.n AS n_posts,
    round(u.n / d.n
      - coalesce((SELECT sum(b.n) FROM uses b WHERE b.keyword = u.keyword AND b.token = u.token
                  AND b.created_day BETWEEN u.created_day - 7 AND u.created_day - 1), 0)
      / (SELECT sum(b.n) FROM days b WHERE b.keyword = u.keyword
         AND b.created_day BETWEEN u.created_day - 7 AND u.created_day - 1), 6) AS rise
  FROM uses u JOIN days d ON d.keyword = u.keyword AND d.created_day = u.created_day
)
SELECT *, CAST(rank() OVER (PARTITION BY keyword, created_day ORDER BY rise DESC) AS INTEGER) AS rank
FROM rises WHERE rise > 0 QUALIFY rank <= 10"""
