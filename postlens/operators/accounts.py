"""Per-account reports: engagement, follower drift, name changes, activity and reposts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.engagement import engagement_count, hashtag_count
from postlens.functions.time import created_day, parse_created_at
from postlens.operators.ingest import CREATED_AT_SQL, latest_fetch


def account_engagement_summary(statuses: DataFrame) -> DataFrame:
    """Per ``user.id`` over its original statuses: latest name, volume, engagement and reach.

    A hot account (one may write a tenth of the archive) is reduced map-side
    by the partial aggregation before the shuffle.
    """
    eng = engagement_count(F.col("retweet_count"), F.col("favorite_count"), hashtag_count(F.col("entities.hashtags")))
    # Row-local columns first, so the shuffle on the id carries only these.
    narrow = statuses.select(
        "id",
        "fetched_at",
        F.col("retweeted_status").isNull().alias("__original"),
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.followers_count").alias("followers_count"),
        parse_created_at(F.col("created_at")).alias("created_ts"),
        eng.alias("engagement"),
    )
    rows = latest_fetch(narrow).where(F.col("__original"))
    return rows.groupBy("user_id").agg(
        F.max_by("screen_name", F.struct("created_ts", "id")).alias("screen_name"),
        F.count(F.lit(1)).alias("n_posts"),
        F.sum("engagement").alias("total_engagement"),
        F.max("followers_count").alias("max_followers"),
    )


def follower_change(statuses: DataFrame) -> DataFrame:
    """Per account: follower count at first and last sight (greatest count on tied fetch times)."""
    rows = statuses.select(
        F.col("user.id").alias("user_id"), F.col("user.followers_count").alias("f"), "fetched_at"
    ).where(F.col("f").isNotNull())
    agg = rows.groupBy("user_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min_by("f", F.struct(F.col("fetched_at"), -F.col("f"))).alias("first_followers"),
        F.max_by("f", F.struct("fetched_at", "f")).alias("last_followers"),
    )
    return agg.withColumn("change", F.col("last_followers").cast("long") - F.col("first_followers").cast("long"))


def screen_name_history(statuses: DataFrame) -> DataFrame:
    """Every (account, name) pair of accounts seen under two or more names."""
    per_name = (
        statuses.where(F.col("user.screen_name").isNotNull())
        .select(
            F.col("user.id").alias("user_id"),
            F.col("user.screen_name").alias("screen_name"),
            parse_created_at(F.col("created_at")).alias("ts"),
        )
        .groupBy("user_id", "screen_name")
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("n_rows"))
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return per_name.withColumn("__names", names).where(F.col("__names") >= 2).drop("__names")


def posting_activity_daily(statuses: DataFrame) -> DataFrame:
    """Per account and event day: original statuses and reposts, from each id's latest fetch."""
    day = created_day(parse_created_at(F.col("created_at")))
    narrow = statuses.select(
        "id", "fetched_at", F.col("user.id").alias("user_id"), day.alias("created_day"),
        F.col("retweeted_status").isNull().alias("__original"),
    )
    return (
        latest_fetch(narrow)
        .where(F.col("created_day").isNotNull())
        .groupBy("user_id", "created_day")
        .agg(
            F.count_if(F.col("__original")).alias("n_originals"),
            F.count_if(~F.col("__original")).alias("n_reposts"),
        )
    )


def repost_amplification(statuses: DataFrame) -> DataFrame:
    """Per reposted original: distinct reposts, distinct reposting accounts, first and last repost time."""
    narrow = statuses.where(F.col("retweeted_status").isNotNull()).select(
        "id",
        "fetched_at",
        F.col("retweeted_status.id").alias("original_id"),
        F.col("user.id").alias("user_id"),
        parse_created_at(F.col("created_at")).alias("ts"),
    )
    return (
        latest_fetch(narrow)
        .groupBy("original_id")
        .agg(
            F.count(F.lit(1)).alias("n_reposts"),
            F.count_distinct("user_id").alias("n_accounts"),
            F.min("ts").alias("first_repost_at"),
            F.max("ts").alias("last_repost_at"),
        )
    )


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

ACCOUNT_ENGAGEMENT_SUMMARY_SQL = f"""WITH latest AS (
  SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), o AS (
  SELECT "user".id AS user_id, "user".screen_name AS screen_name, "user".followers_count AS followers_count,
         id, {CREATED_AT_SQL} AS ts,
         CAST(retweet_count AS BIGINT) + favorite_count + coalesce(len(entities.hashtags), 0) AS engagement
  FROM latest WHERE retweeted_status IS NULL
)
SELECT user_id,
       arg_max_null(screen_name, (coalesce(epoch_us(ts), -9223372036854775807), id)) AS screen_name,
       count(*) AS n_posts, CAST(sum(engagement) AS BIGINT) AS total_engagement,
       max(followers_count) AS max_followers
FROM o GROUP BY user_id"""

FOLLOWER_CHANGE_SQL = """WITH r AS (
  SELECT "user".id AS user_id, "user".followers_count AS f, fetched_at::TIMESTAMP AS fetched_at FROM statuses
  WHERE "user".followers_count IS NOT NULL
), a AS (
  SELECT user_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen FROM r GROUP BY user_id
)
SELECT a.user_id, a.first_seen, a.last_seen,
       (SELECT max(f) FROM r WHERE r.user_id = a.user_id AND r.fetched_at = a.first_seen) AS first_followers,
       (SELECT max(f) FROM r WHERE r.user_id = a.user_id AND r.fetched_at = a.last_seen) AS last_followers,
       CAST((SELECT max(f) FROM r WHERE r.user_id = a.user_id AND r.fetched_at = a.last_seen) AS BIGINT)
         - (SELECT max(f) FROM r WHERE r.user_id = a.user_id AND r.fetched_at = a.first_seen) AS change
FROM a"""

SCREEN_NAME_HISTORY_SQL = f"""WITH n AS (
  SELECT "user".id AS user_id, "user".screen_name AS screen_name, min({CREATED_AT_SQL}) AS first_seen,
         max({CREATED_AT_SQL}) AS last_seen, count(*) AS n_rows
  FROM statuses WHERE "user".screen_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM n QUALIFY count(*) OVER (PARTITION BY user_id) >= 2"""

POSTING_ACTIVITY_DAILY_SQL = f"""WITH latest AS (
  SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), d AS (
  SELECT "user".id AS user_id, CAST(({CREATED_AT_SQL}) AS DATE) AS created_day, retweeted_status FROM latest
)
SELECT user_id, created_day, count(*) FILTER (WHERE retweeted_status IS NULL) AS n_originals,
       count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS n_reposts
FROM d WHERE created_day IS NOT NULL GROUP BY ALL"""

REPOST_AMPLIFICATION_SQL = f"""WITH r AS (
  SELECT * FROM statuses WHERE retweeted_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
SELECT retweeted_status.id AS original_id, count(*) AS n_reposts, count(DISTINCT "user".id) AS n_accounts,
       min({CREATED_AT_SQL}) AS first_repost_at, max({CREATED_AT_SQL}) AS last_repost_at
FROM r GROUP BY retweeted_status.id"""
