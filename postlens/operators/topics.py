"""Themes in the posts of each keyword, found with Spark ML's latent Dirichlet allocation.

A theme is a distribution over words, and every post mixes a few themes. Words that a large part of a
keyword's posts share, the keyword itself above all, tell no themes apart and are left out.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.sources.sinks import checkpointed

#: Themes looked for in each keyword's posts, and words given for each.
THEMES, TELLING_WORDS = 8, 8
#: Words considered: the most frequent ones, in at least so many posts and at most this share of them.
VOCABULARY, LEAST_POSTS, COMMON_SHARE = 20_000, 3, 0.3
#: Rounds of fitting, and the share of the posts that each one looks at.
ROUNDS, ROUND_SHARE = 80, 0.2


def telling_words(model: LDAModel, vocabulary: Sequence[str], count: int = TELLING_WORDS) -> list[list[str]]:
    """For each theme the words that are frequent in it, and more so than in the other themes."""
    weights = model.topicsMatrix().toArray()
    within = weights / weights.sum(axis=0)
    telling = within * within / within.sum(axis=1, keepdims=True)
    return [[vocabulary[i] for i in (-column).argsort(kind="stable")[:count]] for column in telling.T]


def keyword_themes(posts: DataFrame, themes: int = THEMES, seed: int = 1) -> DataFrame:
    """Main theme of each of one keyword's posts, from their ``tokens``.

    Adds ``theme`` (a number from 1), ``share`` (how much of the post it makes up) and ``telling_words``. A post
    without a word that tells themes apart gets the commonest theme, with that theme's share in all posts. If the
    posts have no such words at all, the three are NULL.
    """
    counter = CountVectorizer(inputCol="tokens", outputCol="__counts", vocabSize=VOCABULARY, minDF=LEAST_POSTS, maxDF=COMMON_SHARE)
    posts = checkpointed(posts)
    words = posts.select(F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").count()
    usable = words.where((F.col("count") >= LEAST_POSTS) & (F.col("count") <= COMMON_SHARE * posts.count()))
    if usable.isEmpty():
        return posts.select("*", F.lit(None).cast("int").alias("theme"), F.lit(None).cast("double").alias("share"),
                            F.lit(None).cast("array<string>").alias("telling_words"))
    fitted = counter.fit(posts)
    counted = fitted.transform(posts)
    lda = LDA(k=themes, featuresCol="__counts", topicDistributionCol="__mix", maxIter=ROUNDS, subsamplingRate=ROUND_SHARE,
              optimizeDocConcentration=False, seed=seed)
    # Each round reads the counts anew, so they are stored first.
    model = lda.fit(checkpointed(counted.select("__counts")))
    mixed = checkpointed(model.transform(counted).withColumn("__mix", vector_to_array("__mix")).drop("__counts"))
    overall = mixed.where(F.array_max("__mix") > 0).agg(F.array(*[F.avg(F.col("__mix")[k]) for k in range(themes)])).first()[0]
    mix = F.when(F.array_max("__mix") > 0, F.col("__mix")).otherwise(F.array(*map(F.lit, overall)))
    described = F.array(*[F.array(*map(F.lit, words)) for words in telling_words(model, fitted.vocabulary)])
    return (
        mixed.withColumn("__mix", mix)
        .withColumn("share", F.array_max("__mix"))
        .withColumn("theme", F.array_position("__mix", F.col("share")).cast("int"))
        .withColumn("telling_words", F.element_at(described, F.col("theme")))
        .select(*posts.columns, "theme", "share", "telling_words")
    )


def discover_topics(tokenized: DataFrame, keywords: Sequence[str], themes: int = THEMES) -> DataFrame:
    """(keyword, tweet_id, theme, share, telling_words) for every post; themes are numbered within a keyword."""
    posts = checkpointed(tokenized.select("keyword", "tweet_id", "tokens"))
    found = [keyword_themes(posts.where(F.col("keyword") == k), themes).drop("tokens") for k in keywords]
    return reduce(DataFrame.union, found)
