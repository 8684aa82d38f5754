"""Landing hygiene: validation, copy removal, current state, and late-arrival sizing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import created_day, parse_created_at
from postlens.operators.ingest import CREATED_AT_SQL, POSTS_CTE, latest_fetch, status_text


def quarantine_reason():
    """First failing check of a status, NULL when it passes: no_text, bad_time, no_author."""
    return (
        F.when(status_text().isNull(), F.lit("no_text"))
        .when(parse_created_at(F.col("created_at")).isNull(), F.lit("bad_time"))
        .when(F.col("user.screen_name").isNull(), F.lit("no_author"))
    )


def split_valid(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid statuses unchanged, quarantined rows with id, fetched_at, created_at and reason)."""
    checked = statuses.withColumn("__reason", quarantine_reason())
    valid = checked.where(F.col("__reason").isNull()).drop("__reason")
    bad = checked.where(F.col("__reason").isNotNull()).select(
        "id", "fetched_at", "created_at", F.col("__reason").alias("reason")
    )
    return valid, bad


def dedupe_statuses(statuses: DataFrame) -> DataFrame:
    """One row per landed row content with its number of copies.

    Rows equal in (id, fetched_at) are copies of one landing, so grouping on
    those two columns groups whole rows while shuffling sixteen bytes per row.
    """
    return statuses.groupBy("id", "fetched_at").agg(F.count(F.lit(1)).alias("copies"))


def first_landing(statuses: DataFrame) -> DataFrame:
    return latest_fetch(statuses.select("id", "created_at", (-F.unix_micros("fetched_at")).alias("__neg"), "fetched_at"), order="__neg").drop("__neg")


def late_arrival_report(statuses: DataFrame) -> DataFrame:
    """Per event day, from each id's first landing: volume, late (>24 h), early (clock skew), worst delay."""
    first = first_landing(statuses)
    ts = parse_created_at(F.col("created_at"))
    delay = first.select(
        created_day(ts).alias("created_day"),
        ((F.unix_micros("fetched_at") - F.unix_micros(ts)) / F.lit(1e6)).alias("delay_s"),
    ).where(F.col("delay_s").isNotNull())
    return delay.groupBy("created_day").agg(
        F.count(F.lit(1)).alias("n_statuses"),
        F.count_if(F.col("delay_s") > 86400).alias("n_late_1d"),
        F.count_if(F.col("delay_s") < 0).alias("n_negative"),
        (F.max("delay_s") / F.lit(3600.0)).alias("max_delay_hours"),
    )


def duplicate_text_groups(posts: DataFrame) -> DataFrame:
    """Copy-paste posts: each non-empty cleaned text shared by two or more statuses.

    ``posts`` has one row per status. Accounts are counted in two steps, by text and
    account first, so a text that a bot posted a million times is spread over many tasks.
    """
    return (
        posts.where(F.col("cleaned_text").isNotNull() & (F.col("cleaned_text") != ""))
        .groupBy("cleaned_text")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_distinct("screen_name").alias("n_accounts"),
            F.min("tweet_id").alias("first_tweet_id"),
        )
        .where(F.col("n_posts") >= 2)
    )


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

QUARANTINE_BAD_STATUSES_SQL = f"""WITH c AS (
  SELECT id, fetched_at::TIMESTAMP AS fetched_at, created_at,
         CASE WHEN coalesce(extended_tweet.full_text, full_text) IS NULL THEN 'no_text'
              WHEN ({CREATED_AT_SQL}) IS NULL THEN 'bad_time'
              WHEN "user".screen_name IS NULL THEN 'no_author' END AS reason
  FROM statuses
)
SELECT * FROM c WHERE reason IS NOT NULL"""

DEDUPE_STATUSES_SQL = """
SELECT id, fetched_at::TIMESTAMP AS fetched_at, count(*) AS copies FROM statuses GROUP BY ALL"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH first AS (
  SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at ASC) = 1
), d AS (
  SELECT CAST(({CREATED_AT_SQL}) AS DATE) AS created_day,
         (epoch_us(fetched_at::TIMESTAMP) - epoch_us({CREATED_AT_SQL})) / 1e6 AS delay_s
  FROM first
)
SELECT created_day, count(*) AS n_statuses, count(*) FILTER (WHERE delay_s > 86400) AS n_late_1d,
       count(*) FILTER (WHERE delay_s < 0) AS n_negative, max(delay_s) / 3600.0 AS max_delay_hours
FROM d WHERE delay_s IS NOT NULL GROUP BY created_day"""

DUPLICATE_TEXT_GROUPS_SQL = f"""WITH {POSTS_CTE}
SELECT cleaned_text, count(DISTINCT tweet_id) AS n_posts, count(DISTINCT screen_name) AS n_accounts,
       min(tweet_id) AS first_tweet_id
FROM posts WHERE cleaned_text <> '' GROUP BY cleaned_text HAVING count(DISTINCT tweet_id) >= 2"""
