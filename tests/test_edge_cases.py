"""Odd inputs: huge counts, tabs, missing entities, another session time zone, empty input."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from postlens.operators import engagement as eng
from postlens.operators import ingest as ing
from postlens.operators import summary as summ
from postlens.schema import STATUS

FETCHED = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)


def _status(i, text, created="2025-03-01T10:00:00Z", rt=1, fav=1, followers=10, hashtags=None, entities=True, rt_of=None):
    ent = Row(hashtags=hashtags) if entities else None
    return Row(
        id=i, created_at=created, full_text=text, extended_tweet=None,
        user=Row(id=100 + i, screen_name=f"u{i}", followers_count=followers),
        retweet_count=rt, favorite_count=fav, entities=ent,
        retweeted_status=Row(id=rt_of) if rt_of else None, fetched_at=FETCHED,
    )


@pytest.fixture()
def statuses(spark):
    # Made-up statuses exercising the edges of each rule.
    rows = [
        _status(1, "tea\ttime", rt=2_147_483_000, fav=2_147_483_000, followers=1),
        _status(2, "Tea for two", hashtags=None),
        _status(3, "tea again", entities=False),
        _status(4, "tea with tags", hashtags=[Row(text="A"), Row(text=None), Row(text="a")]),
        _status(5, "tea late", created="Sat Mar 01 23:30:00 +0000 2025"),
        _status(6, "tea bad date", created="Sat Feb 30 23:30:00 +0000 2025"),
        _status(7, "RT tea", rt_of=1),
    ]
    return spark.createDataFrame(rows, STATUS)


def test_counts_near_int_max_do_not_overflow(statuses):
    posts = ing.ingest_posts(statuses, ["tea"])
    row = eng.with_engagement(posts).where("tweet_id = 1").collect()[0]
    assert row.engagement_count == 2 * 2_147_483_000
    daily = eng.daily_engagement(posts).where(F.col("created_day") == dt.date(2025, 3, 1)).collect()[0]
    assert daily.engagement_count_per_day > 2**31


def test_tabs_survive_cleaning_and_missing_entities_count_zero(statuses):
    rows = {r.tweet_id: r for r in ing.ingest_posts(statuses, ["tea"]).collect()}
    assert rows[1].cleaned_text == "tea\ttime"
    assert rows[2].hashtag_count == 0
    assert rows[3].hashtag_count == 0
    assert rows[4].hashtag_count == 3
    assert 7 not in rows
    assert rows[6].created_at is None and rows[6].created_day is None


def test_parsed_instant_ignores_session_time_zone(spark, statuses):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        posts = ing.ingest_posts(statuses, ["tea"]).where("tweet_id = 5").select(
            F.unix_timestamp("created_at").alias("s"), "created_day"
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert posts.s == int(dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    # Calendar days follow the session zone, which is why jobs pin UTC.
    assert posts.created_day == dt.date(2025, 3, 1)


def test_empty_input_gives_empty_or_null_results(spark):
    empty = spark.createDataFrame([], STATUS)
    posts = ing.ingest_posts(empty, ["tea"])
    assert posts.count() == 0
    stats = summ.length_stats(posts).collect()[0]
    assert (stats.avg_tweet_length, stats.max_tweet_length, stats.min_tweet_length) == (None, None, None)
    assert summ.table_shape(posts).collect()[0].n_rows == 0
    assert eng.engagement_series(posts).count() == 0


def test_repeated_ids_keep_latest_fetch(spark):
    early = _status(1, "tea", rt=1)
    late = early.asDict()
    late.update(retweet_count=9, fetched_at=FETCHED + dt.timedelta(days=1))
    df = spark.createDataFrame([early, Row(**late), early], STATUS)
    rows = ing.ingest_posts(df, ["tea"]).collect()
    assert [(r.tweet_id, r.retweet_count) for r in rows] == [(1, 9)]
