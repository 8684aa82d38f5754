"""Campaign tagging on terms with symbols."""

from pyspark.sql import functions as F

from postlens.operators.campaigns import campaign_matches, campaign_tags, term_pairs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_terms_with_symbols_match_literally(spark):
    # Made-up statuses.
    df = spark.createDataFrame(
        [(1, "I write C++ daily"), (2, "an e-bike ride"), (3, "cafe or café"), (4, None)], "tweet_id long, text string"
    )
    lists = [(1, ["c++", "rust"]), (2, ["e-bike", "bike"]), (3, ["café", "cafe"])]
    got = {(r.tweet_id, r.campaign_id): r.keyword for r in campaign_matches(df, lists).collect()}
    assert got == {(1, 1): "c++", (2, 2): "e-bike", (3, 3): "café"}
    assert _rows(term_pairs(df, ["cafe", "café", "bike", "e-bike"]).where(F.col("n_statuses") > 0)) == [
        ("bike", "e-bike", 1), ("cafe", "café", 1)
    ]


def test_texts_are_lower_cased_once_however_many_terms_are_tracked(spark):
    # Made-up statuses, one of them twice.
    df = spark.createDataFrame([(1, "Tea AND Toast"), (1, "Tea AND Toast"), (2, ""), (3, None), (None, "toast")], "tweet_id long, text string")
    tagged = df.select("tweet_id", campaign_tags([(1, ["toast", "tea"]), (2, ["jam", "tea"]), (3, []), (4, ["ham"])], F.col("text")).alias("tags"))
    assert tagged._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1
    both = [(1, "toast"), (2, "tea")]
    found = [(r.tweet_id, [tuple(t) for t in r.tags]) for r in tagged.collect()]
    assert found == [(1, both), (1, both), (2, []), (3, []), (None, [(1, "toast")])]
