"""Ready-to-run jobs: each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder holds ``statuses``, ``status_ratings``, ``lexicon``, ``stop_words``
and ``watch_terms`` as ``<name>.parquet``. The default two-keyword run uses the
campaign ``morning drinks`` of ``watch_terms``. Jobs whose purpose is to
maintain a table write it under the session's shared checkpoint folder and
return what they wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.engagement import hashtag_count as hashtag_count_expr
from postlens.functions.text import clean_text as clean_text_expr
from postlens.functions.time import created_day as created_day_expr
from postlens.functions.time import parse_created_at
from postlens.operators import engagement as eng
from postlens.operators import ingest as ing
from postlens.operators import summary as summ
from postlens.sources.sinks import checkpointed
from postlens.sources.statuses import read_statuses
from postlens.sources.tables import campaign_keywords, read_watch_terms

LATEST_N = 1000
FILTER_KEYWORD = "coffee"


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_statuses(spark, f"{data_dir.rstrip('/')}/statuses.parquet")


def _keywords(spark: SparkSession, data_dir: str) -> list[str]:
    return campaign_keywords(read_watch_terms(spark, data_dir))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.ingest_posts(_statuses(spark, data_dir), _keywords(spark, data_dir))


# ---- scans and per-status projections -------------------------------------------------------


def read_statuses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed statuses with the declared nested schema and the parsed event time."""
    st = _statuses(spark, data_dir)
    return st.select(
        "id",
        parse_created_at(F.col("created_at")).alias("created_ts"),
        "full_text",
        "extended_tweet",
        "user",
        "retweet_count",
        "favorite_count",
        "entities",
        "retweeted_status",
        "fetched_at",
    )


def flatten_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested status fields as flat columns, one row per landed row; created_at stays raw."""
    return ing.flatten_statuses(_statuses(spark, data_dir))


def conform_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row in the fixed nine-column posts schema, tagged with its first keyword or NULL."""
    return ing.conform_posts(_statuses(spark, data_dir), _keywords(spark, data_dir))


def resolve_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The untruncated body of every landed row, byte for byte."""
    return _statuses(spark, data_dir).select("id", "fetched_at", ing.status_text().alias("text"))


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose text mentions any keyword of the default run."""
    return ing.search_keywords(_statuses(spark, data_dir), _keywords(spark, data_dir)).select("id", "fetched_at")


def exclude_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that are not reposts."""
    return ing.exclude_retweets(_statuses(spark, data_dir)).select("id", "fetched_at")


def tag_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows labelled with the first keyword their text contains; untagged rows dropped."""
    return ing.tag_keyword(_statuses(spark, data_dir), _keywords(spark, data_dir)).select(
        "id", "fetched_at", "keyword"
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every landed row: lower case, no URLs, only [a-z0-9], single spaces and tabs."""
    return _statuses(spark, data_dir).select(
        "id", "fetched_at", clean_text_expr(ing.status_text()).alias("cleaned_text")
    )


def created_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar day of every landed row's event time."""
    return _statuses(spark, data_dir).select(
        "id", "fetched_at", created_day_expr(parse_created_at(F.col("created_at"))).alias("created_day")
    )


def hashtag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag entities attached to every landed row (0 when missing)."""
    return _statuses(spark, data_dir).select(
        "id", "fetched_at", hashtag_count_expr(F.col("entities.hashtags")).alias("hashtag_count")
    )


def latest_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 newest original statuses matching the keywords, as a capped search would return."""
    return ing.latest_statuses(_statuses(spark, data_dir), _keywords(spark, data_dir), LATEST_N)


# ---- posts table and its summaries ----------------------------------------------------------


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, keyword-tagged posts table, written partitioned by ``created_day``."""
    from postlens.plans.tables import write_posts

    return write_posts(spark, _posts(spark, data_dir), "posts")


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters in each post's raw text."""
    return summ.with_text_length(_posts(spark, data_dir)).select("tweet_id", "tweet_length")


def engagement_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reposts + likes + hashtags per post, 64-bit."""
    return eng.with_engagement(_posts(spark, data_dir)).select("tweet_id", "engagement_count")


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement per follower per post, rounded to a whole number; NULL for zero followers."""
    return eng.with_engagement(_posts(spark, data_dir)).select(
        "tweet_id", "engagement_count", "followers_count", "engagement_rate"
    )


def filter_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts tagged 'coffee'."""
    return eng.filter_keyword(_posts(spark, data_dir), FILTER_KEYWORD)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts were ingested and how many columns the posts table has."""
    return summ.table_shape(_posts(spark, data_dir))


def most_favorited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every post tied at the highest like count."""
    return summ.most_favorited(_posts(spark, data_dir))


def most_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account behind every post tied at the highest follower count."""
    return summ.most_followed(_posts(spark, data_dir))


def length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, longest and shortest raw post length."""
    return summ.length_stats(_posts(spark, data_dir))


def word_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, greatest and least number of words per post."""
    return summ.word_count_stats(_posts(spark, data_dir))


def daily_engagement_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total engagement per keyword and day."""
    return eng.daily_engagement_by_keyword(_posts(spark, data_dir))


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total engagement per day over both keywords."""
    return eng.daily_engagement(_posts(spark, data_dir))


def running_engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's within-day running mean engagement rate up to its instant."""
    return eng.running_engagement_rate(_posts(spark, data_dir))


def engagement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, every post's engagement rate numbered in time order (the rate chart's data)."""
    return eng.engagement_series(_posts(spark, data_dir))


def top_accounts_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, the ten accounts with most engagement, ties kept."""
    return eng.top_accounts_by_engagement(_posts(spark, data_dir))


def top_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most-liked posts, ties kept."""
    return eng.top_posts_per_day(_posts(spark, data_dir))


def hourly_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and engagement per keyword and UTC hour of day."""
    return eng.hourly_engagement_profile(_posts(spark, data_dir))


# ---- sentiment ------------------------------------------------------------------------------


def _model(spark: SparkSession, data_dir: str):
    from postlens.operators.sentiment import SentimentModel
    from postlens.sources.tables import configured_values, read_lexicon, read_stop_words

    return SentimentModel(configured_values(read_stop_words(spark, data_dir), "word"), read_lexicon(spark, data_dir))


def _stable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts computed once and checkpointed, for jobs that read them more than once."""
    return checkpointed(_posts(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).score_posts(_stable_posts(spark, data_dir))


def _moods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword, day and score of each post, for reports that show no text."""
    return _model(spark, data_dir).score_columns(_posts(spark, data_dir), ["tweet_id", "keyword", "created_day"])


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's content words: cleaned words without stop words, order and repeats kept."""
    return _model(spark, data_dir).tokenize(_posts(spark, data_dir)).select("tweet_id", "tokens")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct content words with their Porter stem and how many posts use them."""
    model = _model(spark, data_dir)
    return model.vocabulary(model.tokenize(_posts(spark, data_dir)))


def token_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon weight of every stem that hits the lexicon."""
    model = _model(spark, data_dir)
    vocab = model.vocabulary(model.tokenize(_posts(spark, data_dir)))
    return model.stem_weights(vocab).select("stem", F.col("weight").cast("double").alias("weight"))


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's lexicon sentiment score; NULL when it has no content words."""
    return _model(spark, data_dir).scores(_posts(spark, data_dir))


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-column scored posts table, written partitioned by ``created_day``."""
    from postlens.plans.tables import write_scored_posts

    return write_scored_posts(spark, _scored(spark, data_dir), "scored_posts")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten scored posts with the smallest ids, for display."""
    first = checkpointed(summ.preview(_posts(spark, data_dir), 10))
    return _model(spark, data_dir).score_posts(first).orderBy("tweet_id")


def drop_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts whose score is neither NULL nor zero."""
    from postlens.operators.sentiment import drop_neutral as op

    return op(_moods(spark, data_dir)).select("tweet_id", "created_day", "keyword", "sentiment_score")


def label_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored post classed positive or negative by the sign of its score."""
    from postlens.operators.sentiment import label_polarity as op

    return op(_moods(spark, data_dir))


def sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-neutral scores numbered by day then id (the sentiment chart's data)."""
    from postlens.operators.sentiment import sentiment_series as op

    return op(_moods(spark, data_dir))


def daily_sentiment_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's most positive and most negative score."""
    from postlens.operators.sentiment import daily_sentiment_range as op

    return op(_moods(spark, data_dir))


def daily_sentiment_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and day, counts of positive, negative, neutral and unscored posts."""
    from postlens.operators.sentiment import daily_sentiment_by_keyword as op

    return op(_moods(spark, data_dir))


def sentiment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, the five most positive and five most negative posts, ties kept."""
    from postlens.operators.sentiment import sentiment_extremes as op

    return op(_scored(spark, data_dir))


def token_frequency_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword, how often each content word occurs and in how many posts."""
    from postlens.operators.sentiment import token_frequency_by_keyword as op

    return op(_model(spark, data_dir).tokenize(_posts(spark, data_dir)))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent stems the lexicon misses, and whether their raw words are in it."""
    from postlens.operators.sentiment import lexicon_coverage as op

    model = _model(spark, data_dir)
    tokenized = checkpointed(model.tokenize(_posts(spark, data_dir)))
    vocab = checkpointed(model.vocabulary(tokenized))
    return op(tokenized, vocab, model.stem_weights(vocab), model.lexicon)


def keyword_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard row per keyword and day: volume, reach, engagement and mood."""
    columns = ["tweet_id", "keyword", "created_day", "screen_name", "engagement_count", "engagement_rate"]
    scored = _model(spark, data_dir).score_columns(eng.with_engagement(_posts(spark, data_dir)), columns)
    return scored.groupBy("keyword", "created_day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("screen_name").alias("n_accounts"),
        F.sum("engagement_count").alias("engagement_sum"),
        F.avg("engagement_rate").alias("mean_rate"),
        F.avg("sentiment_score").alias("mean_sentiment"),
    )


# ---- tracked campaigns ----------------------------------------------------------------------


def _campaign_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.original_statuses(_statuses(spark, data_dir)).select(
        F.col("id").alias("tweet_id"),
        ing.status_text().alias("text"),
        "created_at",
        "retweet_count",
        "favorite_count",
        "entities",
    )


def _campaign_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, campaign_id, keyword, ...) for original statuses matching any campaign.

    Tagging runs after the shuffle on the id, over original statuses only:
    measured faster than tagging every landed row first, because codegen then
    lower-cases each text once for all terms.
    """
    from postlens.operators.campaigns import campaign_matches
    from postlens.sources.tables import campaigns

    return campaign_matches(_campaign_originals(spark, data_dir), campaigns(read_watch_terms(spark, data_dir)))


def tag_campaign_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every original status tagged against every tracked campaign at once."""
    return _campaign_tags(spark, data_dir).select("campaign_id", "tweet_id", "keyword")


def campaign_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and engagement per campaign, keyword and day."""
    from postlens.functions.engagement import engagement_count as eng_expr

    tags = _campaign_tags(spark, data_dir)
    e = eng_expr(F.col("retweet_count"), F.col("favorite_count"), hashtag_count_expr(F.col("entities.hashtags")))
    day = created_day_expr(parse_created_at(F.col("created_at")))
    return tags.groupBy("campaign_id", "keyword", day.alias("created_day")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum(e).alias("engagement_sum")
    )


def campaign_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign and day, the posts with the most engagement, ties kept.

    The winners are found without their text, which is fetched for them alone.
    """
    from postlens.functions.engagement import engagement_count as eng_expr
    from postlens.operators.campaigns import campaign_top_posts as op
    from postlens.operators.lookup import broadcast_if_small

    e = eng_expr(F.col("retweet_count"), F.col("favorite_count"), hashtag_count_expr(F.col("entities.hashtags")))
    day = created_day_expr(parse_created_at(F.col("created_at")))
    tags = _campaign_tags(spark, data_dir)
    top = checkpointed(
        op(tags.select("campaign_id", day.alias("created_day"), "tweet_id", "keyword", e.alias("engagement_count")))
    )
    statuses = _statuses(spark, data_dir).select(F.col("id").alias("tweet_id"), "fetched_at", ing.status_text().alias("text"))
    wanted = statuses.join(broadcast_if_small(top.select("tweet_id").distinct()), "tweet_id", "left_semi")
    texts = ing.latest_fetch(wanted, key="tweet_id").select("tweet_id", "text")
    return top.join(texts, "tweet_id").select(*top.columns, "text")


def campaign_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per campaign, keyword and day. Each post is cleaned and scored once, with its campaigns beside it."""
    from postlens.operators.campaigns import campaign_tags
    from postlens.sources.tables import campaigns

    posts = _campaign_originals(spark, data_dir).select(
        "tweet_id",
        campaign_tags(campaigns(read_watch_terms(spark, data_dir)), F.col("text")).alias("tags"),
        created_day_expr(parse_created_at(F.col("created_at"))).alias("created_day"),
        clean_text_expr(F.col("text")).alias("cleaned_text"),
    )
    scored = _model(spark, data_dir).score_columns(posts, ["tweet_id", "tags", "created_day"])
    return (
        scored.select(F.inline("tags"), "created_day", "sentiment_score")
        .groupBy("campaign_id", "keyword", "created_day")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count("sentiment_score").alias("n_scored"),
            F.avg("sentiment_score").alias("mean_score"),
        )
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many original statuses mention each pair of tracked terms together."""
    from postlens.operators.campaigns import term_pairs
    from postlens.sources.tables import campaigns

    terms = [t for _, ts in campaigns(read_watch_terms(spark, data_dir)) for t in ts]
    return term_pairs(_campaign_originals(spark, data_dir), terms)


def _terms(spark: SparkSession, data_dir: str) -> list[str]:
    from postlens.sources.tables import campaigns

    return [t for _, terms in campaigns(read_watch_terms(spark, data_dir)) for t in terms]


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many accounts each two tracked terms have in common, from stored daily summaries."""
    from postlens.operators.audiences import audience_overlap as op
    from postlens.operators.audiences import term_audiences
    from postlens.sources.sinks import staged

    originals = ing.original_statuses(_statuses(spark, data_dir)).select(
        F.col("user.id").alias("user_id"),
        ing.status_text().alias("text"),
        created_day_expr(parse_created_at(F.col("created_at"))).alias("created_day"),
    )
    return op(staged(term_audiences(originals, _terms(spark, data_dir)), "term-audiences"))


def engagement_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a tracked keyword's daily engagement moved to a new level."""
    from postlens.operators.shifts import engagement_shifts as op

    return op(campaign_daily_engagement(spark, data_dir))


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, the words that mark its posts but that it doesn't track yet."""
    from postlens.operators.campaigns import suggest_keywords as op
    from postlens.sources.tables import campaigns, configured_values, read_stop_words

    stop_words = configured_values(read_stop_words(spark, data_dir), "word")
    return op(_campaign_originals(spark, data_dir), campaigns(read_watch_terms(spark, data_dir)), stop_words)


def hashtag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and posts of each hashtag per keyword."""
    uses = ing.keyword_hashtag_uses(_statuses(spark, data_dir), _keywords(spark, data_dir))
    per_post = uses.groupBy("keyword", "tag", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("keyword", "tag").agg(F.sum("n").alias("n_uses"), F.count(F.lit(1)).alias("n_posts"))


# ---- ratings --------------------------------------------------------------------------------


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    from postlens.sources.tables import read_ratings

    return read_ratings(spark, data_dir)


def resolve_rating_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One agreed polarity label per rated status (majority, NULL on ties)."""
    from postlens.operators.ratings import resolve_rating_labels as op

    return op(_ratings(spark, data_dir))


def rater_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater, how often their rating matches the agreed label."""
    from postlens.operators.ratings import rater_consistency as op

    return op(_ratings(spark, data_dir))


def _labeled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet_id, label, cleaned_text) for labeled statuses, from each one's latest fetch."""
    from postlens.plans.polarity import labeled_texts

    return labeled_texts(_statuses(spark, data_dir), _ratings(spark, data_dir))


def lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How lexicon predictions line up with human labels: counts per (label, prediction)."""
    from postlens.operators.ratings import predicted_class

    labeled = checkpointed(_labeled_texts(spark, data_dir))
    scores = _model(spark, data_dir).scores(labeled.select("tweet_id", "cleaned_text"))
    return (
        labeled.join(scores, "tweet_id", "left")
        .groupBy("label", predicted_class(F.col("sentiment_score")).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ---- trends, spread and influence -----------------------------------------------------------


def trending_words_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and day, the ten words whose use rose most against the week before."""
    from postlens.operators.trends import trending_words

    return trending_words(_model(spark, data_dir).tokenize(_posts(spark, data_dir)))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each word moved a keyword's mean sentiment of a day against the week before."""
    from postlens.operators.trends import sentiment_drivers as op

    model = _model(spark, data_dir)
    tokenized = checkpointed(model.tokenize(_posts(spark, data_dir)).select("keyword", "created_day", "tokens"))
    vocabulary = checkpointed(model.vocabulary(tokenized))
    return op(tokenized, vocabulary.join(model.stem_weights(vocabulary), "stem").select("token", "stem", "weight"))


def compare_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the posts of the first keyword do better than those of the second, by engagement and mood."""
    from postlens.operators.comparison import compare_keywords as op

    measures = ["engagement_count", "engagement_rate"]
    posts = eng.with_engagement(_posts(spark, data_dir))
    scored = _model(spark, data_dir).score_columns(posts, ["tweet_id", "keyword", *measures])
    first, second = _keywords(spark, data_dir)[:2]
    return op(checkpointed(scored), first, second, [*measures, "sentiment_score"])


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that post nearly the same text at nearly the same time."""
    from postlens.operators.coordination import coordinated_accounts as op
    from postlens.operators.coordination import worded_posts

    return op(worded_posts(_statuses(spark, data_dir)))


def daily_engagement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later change of a day's reported engagement, as late statuses and re-fetches landed."""
    from postlens.operators.revisions import daily_engagement_revisions as op

    return op(_statuses(spark, data_dir), _keywords(spark, data_dir))


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main theme of every post, found apart for each keyword, with the words that tell it."""
    from postlens.operators.topics import discover_topics as op

    tokenized = _model(spark, data_dir).tokenize(_posts(spark, data_dir))
    return op(tokenized, _keywords(spark, data_dir))


def rank_account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by who is reposted by accounts that are themselves reposted."""
    from postlens.operators.influence import account_influence, repost_votes

    return account_influence(repost_votes(_statuses(spark, data_dir)))


def repost_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repost with the status where it began, how far back that is and how many reposts share it."""
    from postlens.operators.cascades import repost_cascades as op

    return op(_statuses(spark, data_dir))


# ---- accounts and landing hygiene -----------------------------------------------------------


def account_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: latest name, posts, engagement and reach."""
    from postlens.operators.accounts import account_engagement_summary as op

    return op(_statuses(spark, data_dir))


def follower_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, follower count at first and last sight."""
    from postlens.operators.accounts import follower_change as op

    return op(_statuses(spark, data_dir))


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts seen under two or more names, one row per name."""
    from postlens.operators.accounts import screen_name_history as op

    return op(_statuses(spark, data_dir))


def posting_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day, original statuses and reposts."""
    from postlens.operators.accounts import posting_activity_daily as op

    return op(_statuses(spark, data_dir))


def repost_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reposted original: reposts, reposting accounts, first and last repost time."""
    from postlens.operators.accounts import repost_amplification as op

    return op(_statuses(spark, data_dir))


def dedupe_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed row content once, with how many copies landed."""
    from postlens.operators.quality import dedupe_statuses as op

    return op(_statuses(spark, data_dir))


def reconcile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every landed row, per landing day; fails if rows are unaccounted for."""
    from postlens.operators.reconcile import reconcile_ingest as op

    return op(_statuses(spark, data_dir), _posts(spark, data_dir), _keywords(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, how many statuses landed late and how late."""
    from postlens.operators.quality import late_arrival_report as op

    return op(_statuses(spark, data_dir))


def quarantine_bad_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed statuses into valid and quarantined tables; returns the quarantined rows."""
    from postlens.operators.quality import split_valid
    from postlens.sources.sinks import work_dir, write_table

    valid, bad = split_valid(_statuses(spark, data_dir))
    root = work_dir(spark, "quarantine")
    write_table(bad, f"{root}/quarantined")
    write_table(valid, f"{root}/valid")
    return spark.read.parquet(f"{root}/quarantined")


def upsert_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of the landed statuses (one row per id, latest fetch wins), from a table that only grows."""
    from postlens.plans.fetches import FetchTable
    from postlens.sources.sinks import work_dir

    table = FetchTable(spark, work_dir(spark, "statuses_fetched"))
    table.add(_statuses(spark, data_dir), "archive")
    return table.read()


# ---- approximate aggregates and sampling ----------------------------------------------------


def approx_distinct_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per keyword and day (HyperLogLog++)."""
    from postlens.operators.approximate import approx_distinct_accounts_daily as op

    return op(_posts(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile post length per keyword."""
    from postlens.operators.approximate import approx_length_quantiles as op

    return op(_posts(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter hashtags per keyword from mergeable Misra-Gries summaries."""
    from postlens.operators.approximate import approx_top_hashtags as op

    uses = ing.keyword_hashtag_uses(_statuses(spark, data_dir), _keywords(spark, data_dir))
    return op(checkpointed(uses))


def sample_posts_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded, hash-based one-percent sample of posts for manual review."""
    from postlens.operators.approximate import sample_posts

    return sample_posts(_posts(spark, data_dir)).select("tweet_id", "keyword", "text")


# ---- maintained tables: full run, incremental load, backfill --------------------------------


def analyze_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full two-keyword analysis; writes every report and returns the scored posts table."""
    from postlens.plans.analyze import analyze_keywords as run
    from postlens.sources.sinks import work_dir
    from postlens.sources.tables import configured_values, read_lexicon, read_stop_words

    result = run(
        spark,
        _statuses(spark, data_dir),
        _keywords(spark, data_dir),
        configured_values(read_stop_words(spark, data_dir), "word"),
        read_lexicon(spark, data_dir),
        work_dir(spark, "analysis"),
    )
    return result.scored


def incremental_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive day by day into the posts table, stopping half-way and restarting.

    A row's batch is the UTC day of its ``fetched_at``. The first run sees only the first half of the days; the second
    goes on with the days that aren't there yet. Each day reads only its own stretch of fetch times.
    """
    from postlens.plans.incremental import IncrementalPostsLoad
    from postlens.sources.sinks import work_dir

    root, keywords, landed = work_dir(spark, "incremental_posts"), _keywords(spark, data_dir), _statuses(spark, data_dir)
    number = F.floor(F.unix_seconds("fetched_at") / 86_400)
    days = sorted(r[0] for r in landed.select(number).distinct().collect())
    midnight = lambda day: F.timestamp_seconds(F.lit(day * 86_400))
    batches = {f"day-{d}": landed.where((F.col("fetched_at") >= midnight(d)) & (F.col("fetched_at") < midnight(d + 1))) for d in days}
    batches = batches or {"none": landed}
    IncrementalPostsLoad(spark, root, keywords).load(dict(list(batches.items())[: len(days) // 2]))
    loader = IncrementalPostsLoad(spark, root, keywords)
    loader.load(batches)
    return loader.posts()


BACKFILL_FIRST = "2025-03-10"
BACKFILL_LAST = "2025-03-16"


def backfill_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the posts of 2025-03-10..2025-03-16 in a posts table, twice, touching no other day."""
    import datetime as dt

    from postlens.plans.backfill import backfill_days
    from postlens.sources.sinks import work_dir

    from postlens.plans.tables import write_posts

    posts = _stable_posts(spark, data_dir)
    path = work_dir(spark, "posts_backfill")
    write_posts(spark, posts, "posts", path)
    first, last = dt.date.fromisoformat(BACKFILL_FIRST), dt.date.fromisoformat(BACKFILL_LAST)
    backfill_days(spark, posts, path, first, last)
    return backfill_days(spark, posts, path, first, last)


# ---- streaming ------------------------------------------------------------------------------


def _run_stream(spark: SparkSession, data_dir: str, stream, root: str):
    """Feed every landed status file of the folder (the archive is one) to a stream, then restart it from its progress."""
    from postlens.streaming import status_stream

    for _ in range(2):  # at the restart nothing new has landed, so nothing changes
        stream.run_available(status_stream(spark, f"{data_dir.rstrip('/')}/statuses*.parquet"), f"{root}/checkpoint")
    return stream


def _stream_posts(spark: SparkSession, data_dir: str, name: str, enrich=None):
    from postlens.sources.sinks import work_dir
    from postlens.streaming import PostsStream

    root = work_dir(spark, name)
    return _run_stream(spark, data_dir, PostsStream(spark, root, _keywords(spark, data_dir), enrich), root)


def _stream_totals(spark: SparkSession, data_dir: str, name: str, groups: dict, value) -> DataFrame:
    from postlens.sources.sinks import work_dir
    from postlens.streaming import StreamedTotals

    root = work_dir(spark, name)
    return _run_stream(spark, data_dir, StreamedTotals(spark, root, _keywords(spark, data_dir), groups, value), root).read()


def _post_engagement():
    from postlens.functions.engagement import engagement_count as eng_expr

    return eng_expr(F.col("retweet_count"), F.col("favorite_count"), F.col("hashtag_count"))


def stream_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table kept current from a stream of landed status files."""
    return _stream_posts(spark, data_dir, "stream_posts").posts()


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily engagement per keyword kept current over a stream; re-fetches correct totals."""
    groups = {"keyword": lambda: F.col("keyword"), "created_day": lambda: F.col("created_day")}
    totals = _stream_totals(spark, data_dir, "stream_daily_engagement", groups, _post_engagement)
    return totals.select("keyword", "created_day", F.col("total").alias("engagement_count_per_day"))


def stream_hourly_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per keyword and event hour kept current over a stream, late rows included."""
    from postlens.functions.time import utc_hour

    groups = {"keyword": lambda: F.col("keyword"), "window_start": lambda: utc_hour(F.col("created_at"))}
    totals = _stream_totals(spark, data_dir, "stream_hourly_counts", groups, lambda: F.lit(1).cast("long"))
    return totals.where(F.col("window_start").isNotNull()).select("keyword", "window_start", F.col("n_rows").alias("n_posts"))


def stream_running_engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily engagement rate kept current over a stream of out-of-order posts."""
    from postlens.functions.engagement import engagement_rate as rate_expr
    from postlens.operators.engagement import running_mean_by_instant

    rate = lambda: rate_expr(_post_engagement(), F.col("followers_count"))
    groups = {"created_day": lambda: F.col("created_day"), "created_at": lambda: F.col("created_at")}
    totals = _stream_totals(spark, data_dir, "stream_running_rate", groups, rate)
    instants = totals.select("created_day", "created_at", F.col("total").alias("__sum"), F.col("n_values").alias("__n"))
    posts = _stream_posts(spark, data_dir, "stream_rated_posts").posts()
    return running_mean_by_instant(posts.select("tweet_id", "created_day", "created_at", rate().alias("engagement_rate")), instants)


def stream_top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's ten accounts with the most engagement, kept current over a stream; re-fetches correct totals."""
    groups = {"keyword": lambda: F.col("keyword"), "screen_name": lambda: F.col("screen_name")}
    totals = _stream_totals(spark, data_dir, "stream_top_accounts", groups, _post_engagement)
    named = totals.where(F.col("screen_name").isNotNull() & F.col("total").isNotNull())
    return eng.rank_accounts(named.select("keyword", "screen_name", "total"))


def stream_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment scores of posts as they stream in."""
    model = _model(spark, data_dir)

    def enrich(rows: DataFrame) -> DataFrame:
        rows = checkpointed(rows)
        scores = model.scores(rows.select("tweet_id", "cleaned_text"))
        return rows.join(scores, "tweet_id", "left")

    stream = _stream_posts(spark, data_dir, "stream_sentiment", enrich)
    return stream.current_rows().select("tweet_id", "keyword", "created_day", "sentiment_score")


# ---- learning from ratings ------------------------------------------------------------------


def train_polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a polarity classifier on rated texts and statuses (ids divisible by 5 held out), save it,
    record held-out accuracy beside it, and label every original status."""
    from postlens.plans.polarity import train_polarity_classifier as run
    from postlens.sources.sinks import work_dir
    from postlens.sources.tables import read_table

    result = run(
        spark, _statuses(spark, data_dir), _ratings(spark, data_dir), read_table(spark, data_dir, "rated_texts"),
        _model(spark, data_dir), work_dir(spark, "polarity_classifier"),
    )
    return result.predictions


def fit_token_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valences for stems the lexicon lacks, learned from human-rated posts."""
    from postlens.operators.valences import fit_token_valences as op

    labeled = checkpointed(_labeled_texts(spark, data_dir))
    model = _model(spark, data_dir)
    tokenized = checkpointed(model.tokenize(labeled))
    vocab = checkpointed(model.vocabulary(tokenized))
    return op(tokenized, vocab, model.stem_weights(vocab))


ENGAGEMENT_CUTOFF = "2025-04-16"


def predict_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What engagement the posts from 2025-04-16 on could expect, learned from the earlier ones."""
    import datetime as dt

    from postlens.plans.expectation import predict_engagement as run
    from postlens.sources.sinks import work_dir

    cutoff = dt.date.fromisoformat(ENGAGEMENT_CUTOFF)
    return run(spark, _posts(spark, data_dir), cutoff, work_dir(spark, "engagement_model")).expected


def duplicate_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy-paste posts: cleaned texts shared by two or more statuses."""
    from postlens.operators.quality import duplicate_text_groups as op

    return op(_posts(spark, data_dir))


def keyword_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, each keyword's share of the tagged posts and of their engagement."""
    return eng.keyword_share_of_voice(_posts(spark, data_dir))
