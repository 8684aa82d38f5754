"""Whether the posts of one keyword do better than those of another, or whether it may be chance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.ingest import POSTS_CTE


def compare_keywords(posts: DataFrame, first: str, second: str, measures: list[str]) -> DataFrame:
    """One row per measure: values of each keyword, ``first_higher`` and ``z`` (a rank sum test).

    ``first_higher`` is the chance that a post of the first keyword has a greater value than one of the second, equal
    values counting half; ``z`` says by how many standard deviations it is off one half. Only the order of values
    matters, so a few viral posts don't decide. NULL values are left out; ``first_higher`` is NULL if a keyword has
    none, ``z`` also if all are equal.

    Posts are counted per different value first; the running sum goes over those counts.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    values = posts.where(F.col("keyword").isin(first, second)).select("keyword", pairs.alias("m")).select("keyword", "m.*")
    counts = values.where(F.col("value").isNotNull()).groupBy("measure", "value").agg(
        F.count_if(F.col("keyword") == first).alias("a"), F.count_if(F.col("keyword") == second).alias("b")
    )
    below = F.sum("b").over(Window.partitionBy("measure").orderBy("value")) - F.col("b") / 2
    ties = (F.col("a") + F.col("b")).cast("double")
    sums = counts.withColumn("wins", F.col("a") * below).groupBy("measure").agg(
        F.sum("a").alias("n_first"), F.sum("b").alias("n_second"), F.sum("wins").alias("wins"), F.sum(ties * ties * ties - ties).alias("ties")
    )
    # Every measure gets its row, with or without values.
    listed = posts.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    n_first, n_second = (F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("n_first", "n_second"))
    rows = listed.join(sums, "measure", "left").select("measure", n_first, n_second, "wins", "ties")
    a, b = F.col("n_first").cast("double"), F.col("n_second").cast("double")
    n = a + b
    share = F.try_divide(F.col("wins"), a * b)
    variance = F.try_divide(n + 1 - F.try_divide(F.col("ties"), n * (n - 1)), 12 * a * b)
    # With all values equal the variance is 0 but for rounding.
    varied = F.col("ties") < n * n * n - n
    z = F.when(varied, F.try_divide(share - 0.5, F.sqrt(variance)))
    return rows.select("measure", "n_first", "n_second", share.alias("first_higher"), z.alias("z"))


#: The comparison of engagement counts and rates by ranks; sentiment needs stems, which SQL can't give.
COMPARE_KEYWORDS_SQL = f"""WITH {POSTS_CTE}, v AS (
  SELECT keyword, CAST(retweet_count AS BIGINT) + favorite_count + hashtag_count AS e, followers_count AS f FROM posts
), m AS (
  SELECT 'engagement_count' AS measure, keyword, CAST(e AS DOUBLE) AS value FROM v
  UNION ALL SELECT 'engagement_rate', keyword, CASE WHEN f <> 0 THEN round(e / f) END FROM v
), r AS (
  SELECT *, rank() OVER (PARTITION BY measure ORDER BY value) + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS place,
         count(*) OVER (PARTITION BY measure, value) AS t FROM m WHERE value IS NOT NULL
), s AS (
  SELECT measure, count(*) FILTER (keyword = 'tea') AS n1, count(*) FILTER (keyword = 'coffee') AS n2, count(*) AS n,
         sum(place) FILTER (keyword = 'tea') AS places, sum(CAST(t AS DOUBLE) * t - 1) AS ties FROM r GROUP BY measure
), h AS (SELECT *, (places - n1 * (n1 + 1) / 2) / (n1 * n2) AS first_higher FROM s)
SELECT measure, n1 AS n_first, n2 AS n_second, first_higher,
       (first_higher - 0.5) / sqrt((n + 1 - ties / (n * (n - 1))) / (12 * n1 * n2)) AS z
FROM h"""
