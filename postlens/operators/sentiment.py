"""Lexicon sentiment as a relational job.

A post's score is the sum, over its content words (stop words removed,
repeats counted), of the weight of each word's Porter stem, where a stem that
equals a lexicon word of valence ``v`` weighs ``round(v / sqrt(v*v + 15), 4)``.
Negation, capitals and punctuation play no part. The job runs in four steps:

1. tokenize each post's cleaned text (a narrow projection);
2. stem the distinct vocabulary once, inside Spark;
3. weigh stems against the lexicon; the result has at most one row per
   lexicon word, and only tokens whose stem weighs something are kept;
4. sum the weights of each post's tokens with a join on that small table.

Weights are held as DECIMAL(18,4) so sums are exact in any order; a post with
no tokens scores NULL, one whose tokens all miss the lexicon scores 0.0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.stemmer import with_porter_stem
from postlens.functions.text import word_tokens
from postlens.operators.ingest import POSTS_CTE
from postlens.operators.lookup import broadcast_if_small
from postlens.operators.ordering import with_position
from postlens.sources.sinks import checkpointed

# Fused forms a word tokenizer splits after their third letter ("can" + "not", ...).
FUSED_FORMS = ["cannot", "gonna", "gotta", "wanna"]

# Constant of the valence normalisation v / sqrt(v*v + ALPHA).
ALPHA = 15.0

WEIGHT = "decimal(18,4)"


def content_tokens(cleaned_text, stop_words: Sequence[str]):
    """Words of cleaned text without stop words, order and repeats kept (a Column)."""
    stops = [w for w in stop_words if w]
    return F.filter(word_tokens(cleaned_text), lambda t: ~t.isin(stops))


def with_content_tokens(posts: DataFrame, stop_words: Sequence[str], name: str = "tokens") -> DataFrame:
    return posts.withColumn(name, content_tokens(F.col("cleaned_text"), stop_words))


def stem_vocabulary(tokenized: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row per distinct token: its Porter stem and how many posts contain it."""
    per_post = tokenized.select(F.explode(F.array_distinct(F.col(tokens))).alias("token"))
    vocab = per_post.groupBy("token").agg(F.count(F.lit(1)).alias("n_posts"))
    return with_porter_stem(vocab, "token", "stem").select("token", "stem", "n_posts")


def valence_weight(valence):
    """Lexicon valence to a weight in (-1, 1), rounded half away from zero to 4 places."""
    return F.round(valence / F.sqrt(valence * valence + F.lit(ALPHA)), 4)


def token_sentiment(stems: DataFrame, lexicon: DataFrame, stem: str = "stem") -> DataFrame:
    """Weight of each stem that matches the lexicon, pieces of fused forms scored apart.

    At most one row per lexicon word plus the fused forms, so the result is
    always small enough to broadcast.
    """
    s = F.col(stem)
    pieces = F.when(s.isin(FUSED_FORMS), F.array(s.substr(1, 3), s.substr(F.lit(4), F.length(s) - 3))).otherwise(
        F.array(s)
    )
    exploded = (
        stems.select(s.alias("stem")).distinct()
        .select("stem", F.explode(pieces).alias("piece"))
        .where(F.length("piece") >= 2)
    )
    weights = lexicon.select(F.col("word").alias("piece"), valence_weight(F.col("valence")).cast(WEIGHT).alias("w"))
    matched = exploded.join(broadcast_if_small(weights), "piece")
    return matched.groupBy("stem").agg(F.sum("w").cast(WEIGHT).alias("weight"))


def token_weights(vocabulary: DataFrame, stem_weights: DataFrame) -> DataFrame:
    """(token, weight) for the tokens whose stem carries a weight."""
    return vocabulary.select("token", "stem").join(F.broadcast(stem_weights), "stem").select("token", "weight")


def sentiment_scores(
    tokenized: DataFrame, weights: DataFrame, columns: Sequence[str] = ("tweet_id",), tokens: str = "tokens"
) -> DataFrame:
    """``columns`` and sentiment_score: exact sum of token weights to 4 places; NULL without tokens.

    The columns together must tell the rows apart.
    """
    exploded = tokenized.select(*columns, F.explode_outer(tokens).alias("token"))
    joined = exploded.join(broadcast_if_small(weights), "token", "left")
    return joined.groupBy(*columns).agg(
        F.when(
            F.count("token") > 0, F.coalesce(F.sum("weight"), F.lit(0).cast(WEIGHT))
        ).cast("double").alias("sentiment_score")
    )


def score_features(tokenized: DataFrame, weights: DataFrame, key: str = "tweet_id", tokens: str = "tokens") -> DataFrame:
    """Per key: the lexicon score's parts, as doubles (0 when there are no tokens).

    ``score`` (sum of weights), ``pos`` and ``neg`` (sums of positive and of
    negative weights), ``n_tokens`` and ``n_hits`` (tokens that carry a weight).
    """
    exploded = tokenized.select(key, F.explode_outer(tokens).alias("token"))
    joined = exploded.join(broadcast_if_small(weights), "token", "left")
    w = F.col("weight")
    return joined.groupBy(key).agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("double").alias("score"),
        F.coalesce(F.sum(F.when(w > 0, w)), F.lit(0)).cast("double").alias("pos"),
        F.coalesce(F.sum(F.when(w < 0, w)), F.lit(0)).cast("double").alias("neg"),
        F.count("token").cast("double").alias("n_tokens"),
        F.count(w).cast("double").alias("n_hits"),
    )


class SentimentModel:
    """The lexicon pipeline bound to a stop list and a lexicon, applied to posts tables."""

    def __init__(self, stop_words: Sequence[str], lexicon: DataFrame):
        self.stop_words = list(stop_words)
        self.lexicon = lexicon

    def tokenize(self, posts: DataFrame) -> DataFrame:
        return with_content_tokens(posts, self.stop_words)

    def vocabulary(self, tokenized: DataFrame) -> DataFrame:
        return stem_vocabulary(tokenized)

    def stem_weights(self, vocabulary: DataFrame) -> DataFrame:
        return token_sentiment(vocabulary, self.lexicon)

    def scores(self, posts: DataFrame, key: str = "tweet_id") -> DataFrame:
        """(key, sentiment_score) for every row of ``posts`` (keys must be unique)."""
        return self.score_columns(posts, [key])

    def score_columns(self, posts: DataFrame, columns: Sequence[str]) -> DataFrame:
        """``columns`` of every post, its unique key among them, with its sentiment_score.

        The columns travel with the tokens, so no text is staged and nothing is joined back.
        """
        tokenized, weights = self.prepare(posts, columns)
        return sentiment_scores(tokenized, weights, columns)

    def prepare(self, posts: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Tokenized posts and the token weights they need, both materialised once.

        The vocabulary is checkpointed before it is used twice (for the stem
        weights and for the token lookup), so the stemmer runs once per word.
        """
        tokenized = checkpointed(self.tokenize(posts).select(*columns, "tokens"))
        vocab = checkpointed(self.vocabulary(tokenized))
        weights = checkpointed(token_weights(vocab, self.stem_weights(vocab)))
        return tokenized, weights

    def features(self, posts: DataFrame, key: str = "tweet_id") -> DataFrame:
        """Per key, the parts of its lexicon score (see :func:`score_features`)."""
        tokenized, weights = self.prepare(posts, [key])
        return score_features(tokenized, weights, key)

    def score_posts(self, posts: DataFrame) -> DataFrame:
        """``posts`` with ``sentiment_score`` appended; row count unchanged."""
        scores = self.scores(posts)
        return posts.join(scores, "tweet_id", "left").select(*posts.columns, "sentiment_score")


def drop_neutral(scored: DataFrame) -> DataFrame:
    """Scored posts with a non-NULL, non-zero score."""
    return scored.where(F.col("sentiment_score").isNotNull() & (F.col("sentiment_score") != 0))


def polarity(score):
    """'positive' for a score above 0, 'negative' below 0, NULL otherwise."""
    return F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))


def label_polarity(scored: DataFrame) -> DataFrame:
    return scored.select("tweet_id", "sentiment_score", polarity(F.col("sentiment_score")).alias("polarity"))


def sentiment_series(scored: DataFrame) -> DataFrame:
    """Non-neutral scores numbered by day (NULL days last), then tweet id."""
    pts = drop_neutral(scored).select(
        "tweet_id", "created_day", "sentiment_score", polarity(F.col("sentiment_score")).alias("polarity")
    )
    order = [F.col("created_day").asc_nulls_last(), F.col("tweet_id").asc_nulls_last()]
    return with_position(pts, order, "point").select("point", "tweet_id", "created_day", "sentiment_score", "polarity")


def daily_sentiment_range(scored: DataFrame) -> DataFrame:
    """Each day's most positive and most negative score among non-neutral posts."""
    s = F.col("sentiment_score")
    return drop_neutral(scored).groupBy("created_day").agg(
        F.max(F.when(s > 0, s)).alias("max_positive"), F.min(F.when(s < 0, s)).alias("min_negative")
    )


def daily_sentiment_by_keyword(scored: DataFrame) -> DataFrame:
    """Per keyword and day: counts of positive, negative, neutral and unscored posts, and the mean."""
    s = F.col("sentiment_score")
    return scored.groupBy("keyword", "created_day").agg(
        F.count_if(s > 0).alias("n_positive"),
        F.count_if(s < 0).alias("n_negative"),
        F.count_if(s == 0).alias("n_neutral"),
        F.count_if(s.isNull()).alias("n_unscored"),
        F.avg(s).alias("mean_score"),
    )


def sentiment_extremes(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per keyword, the ``k`` most positive and ``k`` most negative posts, ties kept."""
    s = F.col("sentiment_score")
    sided = drop_neutral(scored).withColumn("side", F.when(s > 0, "positive").otherwise("negative")).withColumn(
        "__extremity", F.abs(s)
    )
    w = Window.partitionBy("keyword", "side").orderBy(F.col("__extremity").desc())
    return (
        sided.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("keyword", "side", "rank", "tweet_id", "sentiment_score", "text")
    )


def token_frequency_by_keyword(tokenized: DataFrame) -> DataFrame:
    """Per keyword and token: occurrences (repeats counted) and posts containing it."""
    per_post = tokenized.select("keyword", "tweet_id", F.explode("tokens").alias("token")).groupBy(
        "keyword", "token", "tweet_id"
    ).agg(F.count(F.lit(1)).alias("__n"))
    return per_post.groupBy("keyword", "token").agg(
        F.sum("__n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_posts")
    )


def lexicon_coverage(tokenized: DataFrame, vocabulary: DataFrame, stem_weights: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Stems the lexicon misses, with how often they occur and whether a raw token hits the lexicon."""
    missed = vocabulary.join(F.broadcast(stem_weights.select("stem")), "stem", "left_anti")
    words = lexicon.select(F.col("word").alias("token"), F.lit(True).alias("__hit"))
    missed = checkpointed(missed.join(broadcast_if_small(words), "token", "left"))
    # Joined where the posts lie: by token, all posts with a frequent word would meet in one task.
    occ = tokenized.select("tweet_id", F.explode("tokens").alias("token")).join(broadcast_if_small(missed.select("token", "stem")), "token")
    by_post = occ.groupBy("stem", "tweet_id").agg(F.count(F.lit(1)).alias("__n"))
    counts = by_post.groupBy("stem").agg(F.sum("__n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_posts"))
    hits = missed.groupBy("stem").agg(F.coalesce(F.max("__hit"), F.lit(False)).alias("in_lexicon_unstemmed"))
    return counts.join(hits, "stem").select("stem", "n_occurrences", "n_posts", "in_lexicon_unstemmed")


# ---- reference SQL (DuckDB) for the stop-word step, which needs no stemmer -------------------

TOKEN_FREQUENCY_BY_KEYWORD_SQL = f"""WITH {POSTS_CTE}, occ AS (
  SELECT p.keyword, p.tweet_id, u.token
  FROM posts p, unnest(regexp_extract_all(p.cleaned_text, '[a-z0-9]+')) AS u(token)
  WHERE u.token NOT IN (SELECT word FROM stop_words)
), per_post AS (
  SELECT keyword, token, tweet_id, count(*) AS n FROM occ GROUP BY ALL
)
SELECT keyword, token, CAST(sum(n) AS BIGINT) AS n_occurrences, count(*) AS n_posts
FROM per_post GROUP BY keyword, token"""
