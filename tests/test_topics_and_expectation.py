"""Themes planted in made-up posts are found again; expected engagement never sees what comes later."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators.topics import discover_topics, keyword_themes
from postlens.plans.expectation import predict_engagement

THEMES = {
    "sport": "match goal team league referee stadium coach striker".split(),
    "kitchen": "kettle oven recipe flour butter spoon plate spice".split(),
    "travel": "train ticket airport luggage hotel beach map passport".split(),
}


def test_planted_themes_are_found(spark):
    rng = random.Random(6)
    planted, rows = {}, []
    for i in range(600):
        planted[i] = rng.choice(list(THEMES))
        words = rng.choices(THEMES[planted[i]], k=6) + rng.choices(sum(THEMES.values(), []), k=1) + ["tea"]
        rows.append(("tea", i, words))
    rows += [("tea", 1000, []), ("tea", 1001, ["tea"]), ("coffee", 1002, ["once"]), ("coffee", 1003, [])]
    table = spark.createDataFrame(rows, "keyword string, tweet_id long, tokens array<string>")
    found = discover_topics(table, ["tea", "coffee"], themes=3).collect()
    assert sorted(r.tweet_id for r in found) == sorted(r[1] for r in rows)
    groups, words = defaultdict(Counter), {}
    for r in found:
        if r.tweet_id in planted:
            groups[r.theme][planted[r.tweet_id]] += 1
            words[r.theme] = r.telling_words
    assert len(groups) == 3 and sum(max(g.values()) for g in groups.values()) >= 0.95 * 600
    assert {frozenset(w) for w in words.values()} == {frozenset(w) for w in THEMES.values()}
    other = {r.tweet_id: r for r in found if r.tweet_id >= 1000}
    assert other[1000].theme == other[1001].theme and 0 < other[1000].share < 1
    assert other[1002].theme is None and other[1003].telling_words is None
    assert keyword_themes(table.limit(0)).count() == 0


def test_posts_are_read_once_however_many_rounds_learn_from_them(spark):
    reads = spark.sparkContext.accumulator(0)

    def words(i):
        reads.add(1)
        return random.Random(i).sample(sum(THEMES.values(), []), 5)

    posts = spark.range(200).select(F.lit("tea").alias("keyword"), F.col("id").alias("tweet_id"), F.udf(words, "array<string>")("id").alias("tokens"))
    assert discover_topics(posts, ["tea"], themes=3).count() == 200 and reads.value <= 400


@pytest.fixture(scope="module")
def cutoff():
    return dt.date.fromisoformat(jobs.ENGAGEMENT_CUTOFF)


def test_expected_engagement(spark, medium_dir, scratch, cutoff):
    posts = jobs.ingest_posts(spark, medium_dir)
    run = predict_engagement(spark, posts, cutoff, scratch)
    report = run.report.first()
    assert report.error <= 0.7 * report.error_of_usual
    expected = {r.tweet_id: r for r in run.expected.collect()}
    later = posts.where(F.col("created_day") >= F.lit(cutoff))
    assert len(expected) == later.count() and report.n_posts == sum(r.engagement_count is not None for r in expected.values())
    assert all(r.expected_engagement >= 0 for r in expected.values())

    # With other counts on all later posts, nothing changes.
    is_later = F.col("created_day") >= F.lit(cutoff)
    changed = posts.withColumn("retweet_count", F.when(is_later, F.lit(10**6)).otherwise(F.col("retweet_count"))).withColumn(
        "favorite_count", F.when(is_later, F.lit(None)).otherwise(F.col("favorite_count"))
    )
    again = predict_engagement(spark, changed, cutoff, f"{scratch}/again")
    assert {r.tweet_id: r.expected_engagement for r in again.expected.collect()} == pytest.approx(
        {k: r.expected_engagement for k, r in expected.items()}
    )


def test_nothing_to_learn_from(spark, medium_dir, scratch, cutoff):
    posts = jobs.ingest_posts(spark, medium_dir).where(F.col("created_day") >= F.lit(cutoff))
    with pytest.raises(ValueError, match="no post"):
        predict_engagement(spark, posts, cutoff, scratch)
