"""Tagging statuses against every tracked keyword list at once.

Keyword lists are configuration, a few dozen terms as a rule. They become literal
``contains`` tests in one projection, so every status is matched against every
campaign in a single pass with no join.
Terms match as substrings of the lower-cased text, spaces and symbols included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import clean_text, first_keyword, word_tokens
from postlens.operators.ingest import CLEAN_SQL, CREATED_AT_SQL, POSTS_CTE
from postlens.sources.sinks import checkpointed


def campaign_matches(
    originals: DataFrame,
    campaigns: Sequence[tuple[int, list[str]]],
    text: str = "text",
    key: str = "tweet_id",
) -> DataFrame:
    """Add one row per (status, campaign) with a match: ``campaign_id`` and its first ``keyword``."""
    hits = campaign_tags(campaigns, F.col(text))
    return originals.withColumn("__tag", F.explode(hits)).select(
        "*", F.col("__tag.campaign_id").alias("campaign_id"), F.col("__tag.keyword").alias("keyword")
    ).drop("__tag")


def campaign_tags(campaigns: Sequence[tuple[int, list[str]]], text: Column) -> Column:
    """Array of (campaign_id, keyword) for the campaigns whose terms occur in ``text``.

    Row-local, so it can be computed before a shuffle and carried instead of the text.
    """

    def tags(lowered: Column) -> Column:
        every = F.array(
            *[
                F.struct(F.lit(cid).cast("long").alias("campaign_id"), first_keyword(lowered, terms, is_lower=True).alias("keyword"))
                for cid, terms in campaigns
                if terms
            ]
        )
        return F.filter(every, lambda t: t.getField("keyword").isNotNull())

    # Lower-cased once per text: Spark interprets array filters and shares nothing between the terms.
    return F.transform(F.array(F.lower(text)), tags)[0]


def campaign_top_posts(tagged: DataFrame) -> DataFrame:
    """Per campaign and day, every post tied at the day's greatest engagement count.

    Posts without a day are left out, as are days on which no post has a count.
    """
    w = Window.partitionBy("campaign_id", "created_day").orderBy(F.col("engagement_count").desc())
    counted = tagged.where(F.col("created_day").isNotNull() & F.col("engagement_count").isNotNull())
    return counted.withColumn("__r", F.rank().over(w)).where(F.col("__r") == 1).drop("__r")


def suggest_keywords(originals: DataFrame, campaigns: Sequence[tuple[int, list[str]]], stop_words: Sequence[str], k: int = 20) -> DataFrame:
    """(campaign_id, token, n_posts, score, rank): the words that mark a campaign's posts but that it doesn't track.

    ``originals`` has ``tweet_id`` and ``text``. The score is the log-likelihood ratio between how often the campaign's posts
    and all others hold a word, to 4 places. Words that hold a term of the campaign, or are part of one, are left
    out, as are words that its posts don't use more than others. Words up to rank ``k`` are returned, with ties.
    """
    found = F.array_distinct(word_tokens(clean_text(F.col("text"))))
    tags = F.transform(campaign_tags(campaigns, F.col("text")), lambda t: t["campaign_id"])
    posts = checkpointed(originals.select(tags.alias("campaigns"), F.filter(found, lambda w: ~w.isin(list(stop_words))).alias("words")))
    total = posts.count()
    tagged = posts.select(F.explode("campaigns").alias("campaign_id"), "words")
    sizes = tagged.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"))
    everywhere = posts.select(F.explode("words").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    inside = tagged.select("campaign_id", F.explode("words").alias("token")).groupBy("campaign_id", "token").agg(F.count(F.lit(1)).alias("a"))
    terms = posts.sparkSession.createDataFrame(list(campaigns), "campaign_id long, terms array<string>")
    parts = F.flatten(F.transform("terms", lambda t: word_tokens(clean_text(t))))
    # A row per campaign.
    known = sizes.join(terms, "campaign_id").select("campaign_id", "n", "terms", parts.alias("parts"))
    rows = inside.join(everywhere, "token").join(F.broadcast(known), "campaign_id")
    tracked = F.exists("terms", lambda t: F.contains(F.col("token"), t)) | F.array_contains("parts", F.col("token"))
    a, b, n, rest = F.col("a"), F.col("uses") - F.col("a"), F.col("n"), F.lit(total) - F.col("n")

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * F.lit(float(total)) / (row * column))).otherwise(0.0)

    without = F.lit(total) - F.col("uses")
    score = 2 * (part(a, n, F.col("uses")) + part(b, rest, F.col("uses")) + part(n - a, n, without) + part(rest - b, rest, without))
    marked = rows.where(~tracked & (a * rest > b * n)).select("campaign_id", "token", a.alias("n_posts"), F.round(score, 4).alias("score"))
    by_score = Window.partitionBy("campaign_id").orderBy(F.col("score").desc())
    return marked.withColumn("rank", F.rank().over(by_score).cast("int")).where(F.col("rank") <= k)


def term_pairs(
    originals: DataFrame,
    terms: Sequence[str],
    text: str = "text",
    key: str = "tweet_id",
) -> DataFrame:
    """(term_a, term_b, n_statuses): statuses containing both terms, for each pair with term_a < term_b.

    Pairs are formed only among the terms one status contains, so the work per
    status is bounded by the watch list, never by other statuses.
    """
    distinct_terms = sorted(set(t for t in terms if t))
    # Lower-cased once per text, not once per term.
    present = lambda lowered: F.filter(F.array(*map(F.lit, distinct_terms)), lambda t: lowered.contains(t))
    found = F.transform(F.array(F.lower(F.col(text))), present)[0]
    matched = originals.select(F.array_sort(found).alias("m")).where(F.size("m") >= 2)
    pairs = F.flatten(
        F.transform(
            "m",
            lambda a, i: F.transform(
                F.slice("m", i + 2, F.size("m")), lambda b: F.struct(a.alias("term_a"), b.alias("term_b"))
            ),
        )
    )
    return (
        matched.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b"))
        .agg(F.count(F.lit(1)).alias("n_statuses"))
    )


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

# Original statuses (latest fetch, no reposts, with a body) and every campaign's ordered terms.
CAMPAIGN_CTE = """
latest AS (
  SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
),
orig AS (
  SELECT *, coalesce(extended_tweet.full_text, full_text) AS body FROM latest
  WHERE retweeted_status IS NULL AND coalesce(extended_tweet.full_text, full_text) IS NOT NULL
),
camp AS (
  SELECT campaign_id, list(lower(term) ORDER BY term_rank) AS terms FROM watch_terms GROUP BY campaign_id
),
tags AS (
  SELECT c.campaign_id, o.id AS tweet_id, o.*,
         list_filter(c.terms, lambda t: contains(lower(o.body), t))[1] AS keyword
  FROM orig o, camp c
)"""

TAG_CAMPAIGN_POSTS_SQL = f"""WITH {CAMPAIGN_CTE}
SELECT campaign_id, tweet_id, keyword FROM tags WHERE keyword IS NOT NULL"""

CAMPAIGN_DAILY_ENGAGEMENT_SQL = f"""WITH {CAMPAIGN_CTE}
SELECT campaign_id, keyword, CAST(({CREATED_AT_SQL}) AS DATE) AS created_day, count(*) AS n_posts,
       CAST(sum(CAST(retweet_count AS BIGINT) + favorite_count + coalesce(len(entities.hashtags), 0)) AS BIGINT)
         AS engagement_sum
FROM tags WHERE keyword IS NOT NULL GROUP BY ALL"""

KEYWORD_OVERLAP_SQL = f"""WITH {CAMPAIGN_CTE}, terms AS (
  SELECT DISTINCT lower(term) AS term FROM watch_terms
)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_statuses
FROM orig o, terms a, terms b
WHERE a.term < b.term AND contains(lower(o.body), a.term) AND contains(lower(o.body), b.term)
GROUP BY a.term, b.term"""

HASHTAG_FREQUENCY_SQL = f"""WITH {POSTS_CTE}, uses AS (
  SELECT t.keyword, t.id AS tweet_id, lower(h.text) AS tag
  FROM tagged t, unnest(t.entities.hashtags) AS u(h)
  WHERE t.keyword IS NOT NULL AND h.text IS NOT NULL
), per_post AS (
  SELECT keyword, tag, tweet_id, count(*) AS n FROM uses GROUP BY ALL
)
SELECT keyword, tag, CAST(sum(n) AS BIGINT) AS n_uses, count(*) AS n_posts FROM per_post GROUP BY keyword, tag"""

CAMPAIGN_TOP_POSTS_SQL = f"""WITH {CAMPAIGN_CTE}, counted AS (
  SELECT campaign_id, CAST(({CREATED_AT_SQL}) AS DATE) AS created_day, tweet_id, keyword,
         CAST(retweet_count AS BIGINT) + favorite_count + coalesce(len(entities.hashtags), 0) AS engagement_count, body AS text
  FROM tags WHERE keyword IS NOT NULL
)
SELECT * FROM counted WHERE created_day IS NOT NULL AND engagement_count IS NOT NULL
QUALIFY engagement_count = max(engagement_count) OVER (PARTITION BY campaign_id, created_day)"""

SUGGEST_KEYWORDS_SQL = rf"""WITH {CAMPAIGN_CTE}, words AS MATERIALIZED (
  SELECT id AS tweet_id, unnest(list_distinct(regexp_extract_all({CLEAN_SQL.format(x="body")}, '[a-z0-9]+'))) AS token FROM orig
), kept AS MATERIALIZED (SELECT * FROM words WHERE token NOT IN (SELECT word FROM stop_words)),
total AS (SELECT CAST(count(*) AS DOUBLE) AS t FROM orig),
tagged AS MATERIALIZED (SELECT campaign_id, tweet_id FROM tags WHERE keyword IS NOT NULL),
cells AS (
  SELECT campaign_id, token, a, CAST(u - a AS DOUBLE) AS b, CAST(n AS DOUBLE) AS n, t FROM
    (SELECT campaign_id, token, count(*) AS a FROM tagged JOIN kept USING (tweet_id) GROUP BY ALL)
    JOIN (SELECT token, count(*) AS u FROM kept GROUP BY ALL) USING (token)
    JOIN (SELECT campaign_id, count(*) AS n FROM tagged GROUP BY ALL) USING (campaign_id), total
), scored AS (
  SELECT campaign_id, token, a AS n_posts, round(2 * (
      a * ln(a * t / (n * (a + b))) + CASE WHEN b > 0 THEN b * ln(b * t / ((t - n) * (a + b))) ELSE 0 END
      + CASE WHEN n > a THEN (n - a) * ln((n - a) * t / (n * (t - a - b))) ELSE 0 END
      + CASE WHEN t - n > b THEN (t - n - b) * ln((t - n - b) * t / ((t - n) * (t - a - b))) ELSE 0 END), 4) AS score
  FROM cells c WHERE a * (t - n) > b * n AND NOT EXISTS (
    SELECT 1 FROM watch_terms w WHERE w.campaign_id = c.campaign_id AND (contains(c.token, lower(w.term))
      OR list_contains(regexp_extract_all({CLEAN_SQL.format(x="w.term")}, '[a-z0-9]+'), c.token)))
)
SELECT *, CAST(rank() OVER (PARTITION BY campaign_id ORDER BY score DESC) AS INTEGER) AS rank FROM scored QUALIFY rank <= 20"""
