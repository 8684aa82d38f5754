"""From landed statuses to the cleaned, keyword-tagged posts table.

A landing holds exact copies and re-fetches of the same status. Every
per-status table is built from each id's latest fetch, found with one
shuffle on ``id``; filters that only look at a single row (reposts, text,
keywords) run after it, because the latest fetch decides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.engagement import hashtag_count
from postlens.functions.text import clean_text, first_keyword, mentions_any, resolve_text
from postlens.functions.time import created_day, parse_created_at
from postlens.schema import POSTS_BASE, POSTS_COLUMNS


def status_text() -> Column:
    """Resolved body of a nested status row."""
    return resolve_text(F.col("extended_tweet.full_text"), F.col("full_text"))


def latest_fetch(statuses: DataFrame, key: str = "id", order: str = "fetched_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (rows tied on both are copies).

    Planned as a shuffle on the key with a per-partition top-1 ahead of it, so
    only one row per key and map task crosses the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return statuses.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def exclude_retweets(statuses: DataFrame) -> DataFrame:
    """Statuses that are not reposts (``retweeted_status`` is NULL)."""
    return statuses.where(F.col("retweeted_status").isNull())


def search_keywords(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Statuses whose resolved, lower-cased text contains any keyword; NULL text never matches."""
    return statuses.where(mentions_any(status_text(), keywords))


def with_keyword(df: DataFrame, keywords: Sequence[str], text: Column | None = None) -> DataFrame:
    """Add ``keyword``: the first listed keyword in the text, NULL when none."""
    return df.withColumn("keyword", first_keyword(status_text() if text is None else text, keywords))


def tag_keyword(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Label each status with its first keyword and drop those with none."""
    return with_keyword(statuses, keywords).where(F.col("keyword").isNotNull())


def flatten_statuses(statuses: DataFrame) -> DataFrame:
    """Nested status fields as flat columns; ``created_at`` stays the raw string."""
    return statuses.select(
        F.col("id").alias("tweet_id"),
        "created_at",
        F.col("user.id").alias("user_id"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.followers_count").alias("followers_count"),
        "retweet_count",
        "favorite_count",
        status_text().alias("text"),
        hashtag_count(F.col("entities.hashtags")).alias("hashtag_count"),
        F.col("retweeted_status").isNotNull().alias("is_repost"),
        "fetched_at",
    )


def posts_base_columns(keywords: Sequence[str]) -> list[Column]:
    """The nine posts columns, typed and named, as expressions over a nested status row."""
    text = status_text()
    cols = {
        "created_at": parse_created_at(F.col("created_at")),
        "screen_name": F.col("user.screen_name"),
        "followers_count": F.col("user.followers_count"),
        "tweet_id": F.col("id"),
        "retweet_count": F.col("retweet_count"),
        "favorite_count": F.col("favorite_count"),
        "text": text,
        "hashtag_count": hashtag_count(F.col("entities.hashtags")),
        "keyword": first_keyword(text, keywords),
    }
    return [cols[f.name].cast(f.dataType).alias(f.name) for f in POSTS_BASE.fields]


def conform_posts(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """The fixed nine-column posts schema, one row per status, nothing filtered."""
    return statuses.select(*posts_base_columns(keywords))


def add_clean_columns(posts: DataFrame) -> DataFrame:
    """Append ``cleaned_text`` and ``created_day`` to conformed posts."""
    return posts.withColumn("cleaned_text", clean_text(F.col("text"))).withColumn(
        "created_day", created_day(F.col("created_at"))
    )


def original_statuses(statuses: DataFrame) -> DataFrame:
    """Each id's latest fetch, reposts dropped, with a non-NULL resolved body."""
    latest = latest_fetch(statuses)
    return exclude_retweets(latest).where(status_text().isNotNull())


def tagged_originals(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Original statuses (latest fetch, no reposts, with a body) tagged with their first keyword."""
    return with_keyword(original_statuses(statuses), keywords).where(F.col("keyword").isNotNull())


def hashtag_uses(tagged: DataFrame) -> DataFrame:
    """(keyword, tweet_id, tag): one row per hashtag entity, lower-cased; NULL entity texts skipped."""
    return (
        tagged.select("keyword", F.col("id").alias("tweet_id"), F.explode("entities.hashtags").alias("h"))
        .where(F.col("h.text").isNotNull())
        .select("keyword", "tweet_id", F.lower("h.text").alias("tag"))
    )


def keyword_hashtag_uses(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Hashtag uses of tagged original statuses, from each id's latest fetch.

    The keyword is found per landed row before the shuffle on the id, so the
    shuffle carries the hashtag list instead of the text.
    """
    narrow = statuses.select(
        "id",
        "fetched_at",
        F.col("retweeted_status").isNull().alias("__original"),
        first_keyword(status_text(), keywords).alias("keyword"),
        "entities",
    )
    latest = latest_fetch(narrow).where(F.col("__original") & F.col("keyword").isNotNull())
    return hashtag_uses(latest)


def ingest_posts(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Raw statuses to the eleven-column posts table, one row per original status.

    Latest fetch per id, reposts and bodiless rows dropped, tagged with the
    first keyword its text contains (untagged rows dropped), then cleaned.
    The posts columns are row-local, so they are computed before the shuffle
    on the id: a query that needs only counts then shuffles no text at all.
    """
    if not keywords or any(not k for k in keywords):
        raise ValueError("keywords must be a non-empty list of non-empty strings")
    rows = statuses.select(
        *posts_base_columns(keywords), F.col("retweeted_status").isNull().alias("__original"), "fetched_at"
    )
    latest = latest_fetch(rows, key="tweet_id")
    # A keyword is found only in a non-NULL text, so this also drops bodiless rows.
    posts = latest.where(F.col("__original") & F.col("keyword").isNotNull())
    return add_clean_columns(posts).select(*POSTS_COLUMNS)


def latest_statuses(statuses: DataFrame, keywords: Sequence[str], n: int) -> DataFrame:
    """The ``n`` newest original statuses matching the keywords, by event time then id.

    A top-k: each task keeps its own best ``n`` and only those reach the final merge.
    """
    candidates = search_keywords(exclude_retweets(statuses), keywords)
    latest = latest_fetch(candidates.select("id", "created_at", "fetched_at"))
    return (
        latest.select("id", parse_created_at(F.col("created_at")).alias("created_at"))
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
        .limit(n)
    )


# ---- reference SQL (DuckDB) over the tables registered as views under their names -----------

# Parsed event time of a raw status row, NULL when it is in neither accepted form.
CREATED_AT_SQL = r"""CASE
  WHEN regexp_full_match(created_at, '[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}')
    THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')::TIMESTAMP
  WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
    THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP
END"""

# Cleaning of an expression ``{x}``: lower, delete URLs and non [a-z0-9 \t], trim spaces, collapse.
CLEAN_SQL = r"""regexp_replace(trim(regexp_replace(lower({x}),
  '[a-z0-9][a-z0-9_]*://[^ \t\n\x0B\f\r]+|[^a-z0-9 \t]', '', 'g'), ' '), ' +', ' ', 'g')"""

# The default keyword list and the ingested posts table, as common table expressions.
POSTS_CTE = rf"""
kw AS (
  SELECT list(lower(term) ORDER BY term_rank) AS terms FROM watch_terms WHERE campaign_name = 'morning drinks'
),
latest AS (
  SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
),
orig AS (
  SELECT *, coalesce(extended_tweet.full_text, full_text) AS body
  FROM latest
  WHERE retweeted_status IS NULL AND coalesce(extended_tweet.full_text, full_text) IS NOT NULL
),
tagged AS (
  SELECT o.*, list_filter(kw.terms, lambda t: contains(lower(o.body), t))[1] AS keyword FROM orig o, kw
),
posts AS (
  SELECT {CREATED_AT_SQL} AS created_at,
         "user".screen_name AS screen_name,
         "user".followers_count AS followers_count,
         id AS tweet_id, retweet_count, favorite_count,
         body AS text,
         CAST(coalesce(len(entities.hashtags), 0) AS INTEGER) AS hashtag_count,
         keyword,
         {CLEAN_SQL.format(x="body")} AS cleaned_text,
         CAST(({CREATED_AT_SQL}) AS DATE) AS created_day
  FROM tagged WHERE keyword IS NOT NULL
)"""

INGEST_POSTS_SQL = f"WITH {POSTS_CTE} SELECT * FROM posts"

FLATTEN_STATUSES_SQL = """
SELECT id AS tweet_id, created_at, "user".id AS user_id, "user".screen_name AS screen_name,
       "user".followers_count AS followers_count, retweet_count, favorite_count,
       coalesce(extended_tweet.full_text, full_text) AS text,
       CAST(coalesce(len(entities.hashtags), 0) AS INTEGER) AS hashtag_count,
       retweeted_status IS NOT NULL AS is_repost, fetched_at::TIMESTAMP AS fetched_at
FROM statuses"""

CONFORM_POSTS_SQL = f"""
WITH kw AS (
  SELECT list(lower(term) ORDER BY term_rank) AS terms FROM watch_terms WHERE campaign_name = 'morning drinks'
)
SELECT {CREATED_AT_SQL} AS created_at, "user".screen_name AS screen_name,
       "user".followers_count AS followers_count, id AS tweet_id, retweet_count, favorite_count,
       coalesce(extended_tweet.full_text, full_text) AS text,
       CAST(coalesce(len(entities.hashtags), 0) AS INTEGER) AS hashtag_count,
       list_filter(kw.terms, lambda t: contains(lower(coalesce(extended_tweet.full_text, full_text)), t))[1] AS keyword
FROM statuses, kw"""

RESOLVE_TEXT_SQL = """
SELECT id, fetched_at::TIMESTAMP AS fetched_at, coalesce(extended_tweet.full_text, full_text) AS text FROM statuses"""

SEARCH_KEYWORDS_SQL = """
WITH kw AS (
  SELECT list(lower(term) ORDER BY term_rank) AS terms FROM watch_terms WHERE campaign_name = 'morning drinks'
)
SELECT id, fetched_at::TIMESTAMP AS fetched_at FROM statuses, kw
WHERE len(list_filter(kw.terms, lambda t: contains(lower(coalesce(extended_tweet.full_text, full_text)), t))) > 0"""

EXCLUDE_RETWEETS_SQL = """
SELECT id, fetched_at::TIMESTAMP AS fetched_at FROM statuses WHERE retweeted_status IS NULL"""

TAG_KEYWORD_SQL = """
WITH kw AS (
  SELECT list(lower(term) ORDER BY term_rank) AS terms FROM watch_terms WHERE campaign_name = 'morning drinks'
), t AS (
  SELECT id, fetched_at::TIMESTAMP AS fetched_at,
         list_filter(kw.terms, lambda t: contains(lower(coalesce(extended_tweet.full_text, full_text)), t))[1] AS keyword
  FROM statuses, kw
)
SELECT * FROM t WHERE keyword IS NOT NULL"""

CLEAN_TEXT_SQL = f"""
SELECT id, fetched_at::TIMESTAMP AS fetched_at,
       {CLEAN_SQL.format(x="coalesce(extended_tweet.full_text, full_text)")} AS cleaned_text
FROM statuses"""

CREATED_DAY_SQL = f"""
SELECT id, fetched_at::TIMESTAMP AS fetched_at, CAST(({CREATED_AT_SQL}) AS DATE) AS created_day FROM statuses"""

HASHTAG_COUNT_SQL = """
SELECT id, fetched_at::TIMESTAMP AS fetched_at,
       CAST(coalesce(len(entities.hashtags), 0) AS INTEGER) AS hashtag_count
FROM statuses"""

LATEST_STATUSES_SQL = f"""
WITH kw AS (
  SELECT list(lower(term) ORDER BY term_rank) AS terms FROM watch_terms WHERE campaign_name = 'morning drinks'
), cand AS (
  SELECT s.* FROM statuses s, kw
  WHERE retweeted_status IS NULL
    AND len(list_filter(kw.terms, lambda t: contains(lower(coalesce(extended_tweet.full_text, full_text)), t))) > 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)
SELECT id, {CREATED_AT_SQL} AS created_at FROM cand
ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 1000"""
