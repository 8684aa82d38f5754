"""The hand-made statuses through every step of the two-keyword run."""

import datetime as dt

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from postlens.operators import engagement as eng
from postlens.operators import ingest as ing
from postlens.operators import summary as summ
from postlens.operators.sentiment import SentimentModel, daily_sentiment_range, sentiment_series
from postlens.sources.statuses import read_statuses
from tests import golden


@pytest.fixture(scope="module")
def statuses(spark, tmp_path_factory):
    folder = golden.write_landing(str(tmp_path_factory.mktemp("landing")))
    return read_statuses(spark, folder, fmt="json")


@pytest.fixture(scope="module")
def posts(statuses):
    return ing.ingest_posts(statuses, golden.KEYWORDS).cache()


@pytest.fixture(scope="module")
def scored(spark, posts):
    lexicon = spark.createDataFrame(golden.LEXICON, "word string, valence double")
    model = SentimentModel(StopWordsRemover.loadDefaultStopWords("english"), lexicon)
    return model.score_posts(posts).cache()


def test_posts_shape_and_columns(posts):
    assert posts.count() == 7
    assert len(posts.columns) == 11
    rows = {r.tweet_id: r for r in posts.collect()}
    assert set(rows) == set(golden.EXPECTED)
    for tid, (kw, cleaned, *_rest) in golden.EXPECTED.items():
        assert rows[tid].keyword == kw
        assert rows[tid].cleaned_text == cleaned
    assert rows[1].created_day == dt.date(2024, 3, 1)
    assert rows[4].created_day == dt.date(2024, 3, 1)
    assert rows[5].created_day == dt.date(2024, 3, 2)
    assert rows[5].text == "Hated this coffee, loved the cup #a #b"
    assert rows[5].hashtag_count == 2


def test_lengths_and_length_stats(posts):
    lengths = {r.tweet_id: r.tweet_length for r in summ.with_text_length(posts).collect()}
    assert lengths == {k: v[2] for k, v in golden.EXPECTED.items()}
    stats = summ.length_stats(posts).collect()[0]
    assert (stats.avg_tweet_length, stats.max_tweet_length, stats.min_tweet_length) == (26.0, 38, 13)


def test_engagement_count_rate_and_running_mean(posts):
    rows = {r.tweet_id: r for r in eng.with_engagement(posts).collect()}
    running = {r.tweet_id: r.daily_avg_engg_rate for r in eng.running_engagement_rate(posts).collect()}
    for tid, (_, _, _, count, rate, mean, _) in golden.EXPECTED.items():
        assert rows[tid].engagement_count == count
        assert rows[tid].engagement_rate == rate
        assert running[tid] == pytest.approx(mean)


def test_maxima_keep_ties(posts):
    assert sorted(r.tweet_id for r in summ.most_favorited(posts).collect()) == [2, 5]
    assert [r.screen_name for r in summ.most_followed(posts).collect()] == ["bob", "bob"]
    assert summ.table_shape(posts).collect()[0].asDict() == {"n_rows": 7, "n_columns": 11}


def test_maxima_of_empty_and_all_null(posts):
    assert summ.most_favorited(posts.limit(0)).count() == 0
    nulls = posts.withColumn("favorite_count", F.lit(None).cast("int"))
    assert summ.most_favorited(nulls).count() == 0
    assert summ.table_shape(posts.limit(0)).collect()[0].n_rows == 0


def test_daily_totals(posts):
    by_kw = {(r.keyword, r.created_day.day): r.engagement_count_per_day for r in eng.daily_engagement_by_keyword(posts).collect()}
    assert by_kw == {("coffee", 1): 49, ("coffee", 2): 42, ("tea", 1): 12, ("tea", 2): 7}
    daily = {r.created_day.day: r.engagement_count_per_day for r in eng.daily_engagement(posts).collect()}
    assert daily == {1: 61, 2: 49}


def test_engagement_series_order(posts):
    rows = eng.engagement_series(posts).orderBy("keyword", "point").collect()
    assert [(r.keyword, r.tweet_id) for r in rows] == [
        ("coffee", 2), ("coffee", 5), ("tea", 1), ("tea", 3), ("tea", 4), ("tea", 6), ("tea", 9)
    ]
    assert [r.point for r in rows] == [1, 2, 1, 2, 3, 4, 5]


def test_latest_statuses(statuses):
    rows = ing.latest_statuses(statuses, golden.KEYWORDS, 2).collect()
    assert [r.id for r in rows] == [9, 6]


def test_sentiment_scores(scored):
    scores = {r.tweet_id: r.sentiment_score for r in scored.collect()}
    for tid, expected in golden.EXPECTED.items():
        if expected[6] is None:
            assert scores[tid] is None
        else:
            assert scores[tid] == pytest.approx(expected[6], abs=1e-9)
    assert scored.count() == 7
    assert len(scored.columns) == 12


def test_sentiment_series_and_range(scored):
    series = sentiment_series(scored).orderBy("point").collect()
    assert [(r.tweet_id, r.polarity) for r in series] == [(1, "positive"), (2, "positive"), (3, "negative")]
    rng = daily_sentiment_range(scored).collect()
    assert len(rng) == 1
    assert rng[0].created_day == dt.date(2024, 3, 1)
    assert rng[0].max_positive == pytest.approx(0.6124)
    assert rng[0].min_negative == pytest.approx(-0.9176)


def test_keyword_priority_odd_terms(spark, statuses):
    tagged = {r.id: r.keyword for r in ing.tag_keyword(statuses, ["c++", "both", "coffee"]).collect()}
    assert tagged == {2: "coffee", 3: "coffee", 5: "coffee"}


def test_blank_keywords_refused(statuses):
    with pytest.raises(ValueError):
        ing.ingest_posts(statuses, ["tea", ""])
