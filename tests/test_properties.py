"""Laws the jobs must keep whatever the data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens import jobs
from postlens.functions.text import clean_text
from postlens.operators import engagement as eng


@pytest.fixture(scope="module")
def posts(spark, odd_dir):
    return jobs._posts(spark, odd_dir).cache()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=40), min_size=1, max_size=20))
def test_cleaning_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(clean_text(F.col("t")).alias("c"))
    rows = once.select("c", clean_text(F.col("c")).alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        assert r.c == r.c.strip(" ")
        assert "  " not in r.c
        assert all(ch.isascii() and (ch.isalnum() or ch in " \t") for ch in r.c)


def test_keyword_totals_add_up_to_daily_totals(posts):
    by_kw = eng.daily_engagement_by_keyword(posts).groupBy("created_day").agg(
        F.sum("engagement_count_per_day").alias("s")
    )
    daily = eng.daily_engagement(posts)
    joined = by_kw.join(daily, by_kw["created_day"].eqNullSafe(daily["created_day"]))
    assert joined.where(~F.col("s").eqNullSafe(F.col("engagement_count_per_day"))).count() == 0
    assert joined.count() == daily.count()


def test_last_running_mean_is_plain_mean(posts):
    running = eng.running_engagement_rate(posts)
    last = running.groupBy("created_day").agg(
        F.max_by("daily_avg_engg_rate", "created_at").alias("last"), F.avg("engagement_rate").alias("mean")
    ).where(F.col("created_day").isNotNull())
    bad = last.where(F.abs(F.col("last") - F.col("mean")) > 1e-9)
    assert bad.count() == 0


def test_results_survive_repartitioning(spark, posts):
    a = eng.daily_engagement_by_keyword(posts).collect()
    b = eng.daily_engagement_by_keyword(posts.repartition(7, "tweet_id")).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


def test_series_positions_are_dense(posts):
    series = eng.engagement_series(posts)
    per_kw = series.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n"), F.min("point").alias("lo"), F.max("point").alias("hi"),
        F.count_distinct("point").alias("d"),
    ).collect()
    for r in per_kw:
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_ingest_keeps_one_row_per_id(posts):
    assert posts.count() == posts.select("tweet_id").distinct().count()


def test_scoring_keeps_rows_and_equal_texts_score_equal(spark, small_dir):
    posts = jobs._posts(spark, small_dir)
    scored = jobs._model(spark, small_dir).score_posts(posts.checkpoint())
    assert scored.count() == posts.count()
    per_text = scored.groupBy("cleaned_text").agg(F.count_distinct("sentiment_score").alias("k"))
    assert per_text.where(F.col("k") > 1).count() == 0
