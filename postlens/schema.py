"""Declared schemas of the status archive and of the posts tables built from it."""

from pyspark.sql import types as T

HASHTAG = T.StructType([T.StructField("text", T.StringType())])

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
    ]
)

# One landed status, in the nested shape the search service returns.
STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
        T.StructField("user", USER),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("entities", T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG))])),
        T.StructField("retweeted_status", T.StructType([T.StructField("id", T.LongType())])),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# The fixed nine-column posts schema: every column nullable, filled by name.
POSTS_BASE = T.StructType(
    [
        T.StructField("created_at", T.TimestampType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("tweet_id", T.LongType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("hashtag_count", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
    ]
)

# The ingested posts table: the nine base columns plus the cleaned text and the event day.
POSTS = T.StructType(
    POSTS_BASE.fields
    + [
        T.StructField("cleaned_text", T.StringType()),
        T.StructField("created_day", T.DateType()),
    ]
)

# The final scored posts table: posts plus the lexicon sentiment score.
SCORED_POSTS = T.StructType(POSTS.fields + [T.StructField("sentiment_score", T.DoubleType())])

POSTS_COLUMNS = [f.name for f in POSTS.fields]
SCORED_POSTS_COLUMNS = [f.name for f in SCORED_POSTS.fields]

LEXICON = T.StructType([T.StructField("word", T.StringType()), T.StructField("valence", T.DoubleType())])
STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])
WATCH_TERMS = T.StructType(
    [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("term_rank", T.IntegerType()),
        T.StructField("term", T.StringType()),
        T.StructField("campaign_name", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)
STATUS_RATINGS = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("rater_id", T.LongType()),
        T.StructField("polarity", T.StringType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)
