"""Sentiment reports, which carry a few columns through the scoring, against the same reports over the scored posts table."""

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import engagement, sentiment


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def archive(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return folder, jobs._scored(spark, folder).checkpoint()


def _rows(df):
    return sorted(map(repr, (tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())))


@pytest.mark.parametrize("name", ["label_polarity", "sentiment_series", "daily_sentiment_range", "daily_sentiment_by_keyword"])
def test_reports_without_text(spark, archive, name):
    folder, scored = archive
    assert _rows(getattr(jobs, name)(spark, folder)) == _rows(getattr(sentiment, name)(scored))


def test_neutral_posts_are_dropped(spark, archive):
    folder, scored = archive
    want = scored.where("sentiment_score <> 0").select("tweet_id", "created_day", "keyword", "sentiment_score")
    assert _rows(jobs.drop_neutral(spark, folder)) == _rows(want)


def test_keyword_daily_summary(spark, archive):
    folder, scored = archive
    days = {}
    for r in engagement.with_engagement(scored).collect():
        days.setdefault((r.keyword, r.created_day), []).append(r)
    got = {(r.keyword, r.created_day): r for r in jobs.keyword_daily_summary(spark, folder).collect()}
    assert set(got) == set(days)
    for day, posts in days.items():
        counts = [p.engagement_count for p in posts if p.engagement_count is not None]
        scores = [p.sentiment_score for p in posts if p.sentiment_score is not None]
        assert got[day].n_posts == len(posts)
        assert got[day].n_accounts == len({p.screen_name for p in posts} - {None})
        assert got[day].engagement_sum == (sum(counts) if counts else None)
        assert got[day].mean_sentiment == (pytest.approx(sum(scores) / len(scores)) if scores else None)


def test_preview_shows_the_first_scored_posts(spark, archive):
    folder, scored = archive
    got = jobs.preview(spark, folder)
    assert got.columns == scored.columns
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in scored.orderBy("tweet_id").limit(10).collect()]


def test_extremes_rank_by_distance_from_zero(spark, archive):
    folder, scored = archive
    rows = [r for r in scored.where(F.col("sentiment_score") != 0).collect()]
    want = set()
    for r in rows:
        rivals = [o for o in rows if o.keyword == r.keyword and o.sentiment_score * r.sentiment_score > 0]
        rank = 1 + sum(abs(o.sentiment_score) > abs(r.sentiment_score) for o in rivals)
        if rank <= 5:
            want.add((r.keyword, "positive" if r.sentiment_score > 0 else "negative", rank, r.tweet_id, r.sentiment_score, r.text))
    assert {tuple(r) for r in jobs.sentiment_extremes(spark, folder).collect()} == want
