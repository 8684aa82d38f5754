"""Estimating valences for words the lexicon lacks, from human-rated posts.

For every stem with no lexicon weight, the rated posts containing it vote: a
positive label counts +1, negative -1, neutral 0. The mean vote is shrunk
toward 0 by a prior of ``prior`` neutral votes, so rare stems stay near
neutral, and scaled to the lexicon's valence range. The weight uses the same
normalisation as lexicon words, so the result can be appended to a lexicon.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.sentiment import valence_weight

VALENCE_RANGE = 4.0


def fit_token_valences(
    tokenized: DataFrame, vocabulary: DataFrame, stem_weights: DataFrame, prior: float = 2.0
) -> DataFrame:
    """(stem, n_posts, n_positive, n_negative, n_neutral, valence, weight) for unweighted stems."""
    vote = F.when(F.col("label") == "positive", 1).when(F.col("label") == "negative", -1).otherwise(0)
    per_post = tokenized.select("tweet_id", vote.alias("vote"), F.explode(F.array_distinct("tokens")).alias("token"))
    unweighted = vocabulary.select("token", "stem").join(F.broadcast(stem_weights.select("stem")), "stem", "left_anti")
    stem_posts = per_post.join(unweighted, "token").groupBy("stem", "tweet_id").agg(F.first("vote").alias("vote"))
    agg = stem_posts.groupBy("stem").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("vote") > 0).alias("n_positive"),
        F.count_if(F.col("vote") < 0).alias("n_negative"),
        F.count_if(F.col("vote") == 0).alias("n_neutral"),
        F.sum("vote").alias("__sum"),
    )
    valence = F.round(F.lit(VALENCE_RANGE) * F.col("__sum") / (F.col("n_posts") + F.lit(prior)), 4)
    return (
        agg.withColumn("valence", valence)
        .withColumn("weight", valence_weight(F.col("valence")))
        .drop("__sum")
    )
