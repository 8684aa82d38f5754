"""How each day's reported engagement changed afterwards, as late statuses and re-fetches landed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.engagement import engagement_count, hashtag_count
from postlens.functions.text import first_keyword
from postlens.functions.time import created_day, parse_created_at
from postlens.operators.ingest import CREATED_AT_SQL, latest_fetch, status_text


def daily_engagement_revisions(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """(keyword, created_day, reported_on, n_posts, engagement_count_per_day): every report that changed a day's figures.

    A report made at the end of a landing day (UTC) counts each status by its latest fetch until then. So each landing day
    of a status adds its new share and takes the one before back, and the reports are running sums of these
    changes. Where a re-fetch takes a day's last post away, ``n_posts`` is 0 and the total NULL.
    """
    value = engagement_count(F.col("retweet_count"), F.col("favorite_count"), hashtag_count(F.col("entities.hashtags")))
    fetches = statuses.select(
        "id",
        "fetched_at",
        created_day(F.col("fetched_at")).alias("reported_on"),
        F.when(F.col("retweeted_status").isNull(), first_keyword(status_text(), keywords)).alias("keyword"),
        created_day(parse_created_at(F.col("created_at"))).alias("created_day"),
        value.alias("value"),
    ).withColumn("landing", F.struct("id", "reported_on"))
    last_of_day = latest_fetch(fetches, key="landing")
    old = F.lag(F.struct("keyword", "created_day", "value")).over(Window.partitionBy("id").orderBy("reported_on"))
    shares = F.array(
        F.struct(F.lit(1).alias("sign"), F.struct("keyword", "created_day", "value").alias("s")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("s"))
    )
    changes = last_of_day.withColumn("old", old).select("reported_on", F.explode(shares).alias("c"))
    changes = changes.where(F.col("c.s.keyword").isNotNull())
    group = ["keyword", "created_day"]
    daily = changes.groupBy(F.col("c.s.keyword").alias("keyword"), F.col("c.s.created_day").alias("created_day"), "reported_on").agg(
        F.sum("c.sign").alias("posts"),
        F.sum(F.when(F.col("c.s.value").isNotNull(), F.col("c.sign")).otherwise(0)).alias("values"),
        F.sum(F.coalesce(F.col("c.s.value") * F.col("c.sign"), F.lit(0))).alias("value"),
    )
    # At most one row per landing day in each group.
    in_order = Window.partitionBy(*group).orderBy("reported_on")
    so_far = {c: F.sum(c).over(in_order) for c in ("posts", "values", "value")}
    reports = daily.select(
        *group, "reported_on", so_far["posts"].alias("n_posts"), F.when(so_far["values"] > 0, so_far["value"]).alias("engagement_count_per_day")
    )
    figures = F.struct("n_posts", "engagement_count_per_day")
    return reports.withColumn("__before", F.lag(figures).over(in_order)).where(~figures.eqNullSafe(F.col("__before"))).drop("__before")


DAILY_ENGAGEMENT_REVISIONS_SQL = f"""
WITH s AS MATERIALIZED (
  SELECT id, fetched_at, CAST(fetched_at::TIMESTAMP AS DATE) AS landed, retweeted_status IS NULL AS original,
         lower(coalesce(extended_tweet.full_text, full_text)) AS body, CAST(({CREATED_AT_SQL}) AS DATE) AS created_day,
         CAST(retweet_count AS BIGINT) + favorite_count + coalesce(len(entities.hashtags), 0) AS e
  FROM statuses
), known AS (
  SELECT d.landed AS reported_on, s.* FROM (SELECT DISTINCT landed FROM s) d JOIN s ON s.landed <= d.landed
  QUALIFY row_number() OVER (PARTITION BY d.landed, id ORDER BY fetched_at DESC) = 1
), reports AS (
  SELECT CASE WHEN contains(body, 'tea') THEN 'tea' ELSE 'coffee' END AS keyword,
         created_day, reported_on, count(*) AS n_posts, CAST(sum(e) AS BIGINT) AS total
  FROM known WHERE original AND (contains(body, 'tea') OR contains(body, 'coffee')) GROUP BY ALL
), grid AS (
  SELECT g.keyword, g.created_day, d.landed AS reported_on, coalesce(r.n_posts, 0) AS n_posts, r.total,
         lag(coalesce(r.n_posts, 0)) OVER w AS n_before, lag(r.total) OVER w AS before
  FROM (SELECT DISTINCT keyword, created_day FROM reports) g CROSS JOIN (SELECT DISTINCT landed FROM s) d
  LEFT JOIN reports r ON r.keyword = g.keyword AND r.created_day IS NOT DISTINCT FROM g.created_day AND r.reported_on = d.landed
  WINDOW w AS (PARTITION BY g.keyword, g.created_day ORDER BY d.landed)
)
SELECT keyword, created_day, reported_on, n_posts, total AS engagement_count_per_day
FROM grid WHERE n_posts <> coalesce(n_before, 0) OR total IS DISTINCT FROM before"""
