"""The physical plans keep work in the JVM, push filters and columns to the scan, and cut top-k early."""

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import engagement as eng
from postlens.operators import ingest as ing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sentiment_runs_without_python_udfs(spark, small_dir):
    model = jobs._model(spark, small_dir)
    posts = jobs._posts(spark, small_dir)
    plan = _plan(model.score_posts(posts))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small_dir):
    st = jobs._statuses(spark, small_dir)
    df = ing.exclude_retweets(st).select("id", "fetched_at")
    plan = _plan(df)
    assert "PushedFilters: [IsNull(retweeted_status)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "full_text" not in read_schema


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    posts = jobs._posts(spark, small_dir)
    plan = _plan(eng.top_accounts_by_engagement(posts))
    assert "WindowGroupLimit" in plan


def test_latest_fetch_limits_per_key_before_the_shuffle(spark, small_dir):
    plan = _plan(ing.latest_fetch(jobs._statuses(spark, small_dir)))
    assert "WindowGroupLimit" in plan


def test_running_rate_windows_over_instants_not_posts(spark, small_dir):
    import re

    posts = jobs._posts(spark, small_dir)
    plan = eng.running_engagement_rate(posts)._jdf.queryExecution().optimizedPlan().toString()
    # The running window's input is an aggregate per (day, instant), not the posts themselves.
    assert re.search(r"Aggregate \[created_day#\d+, created_at#\d+\]", plan)
    assert re.search(r"Window \[.*\], \[__day#\d+\]|Window \[.*\], \[created_day#\d+\]", plan)


def test_missed_stems_are_counted_without_gathering_posts_by_word(spark, small_dir):
    df = jobs.lexicon_coverage(spark, small_dir)
    df.collect()
    assert "hashpartitioning(token" not in _plan(df)


def test_campaign_moods_score_each_post_once_and_join_no_posts(spark, small_dir):
    df = jobs.campaign_daily_sentiment(spark, small_dir)
    found = {(r.campaign_id, r.keyword, r.created_day): (r.n_posts, r.n_scored, r.mean_score) for r in df.collect()}
    assert "hashpartitioning(tweet_id" in _plan(df) and "SortMergeJoin" not in _plan(df) and _plan(df.select("n_posts")).count("Join") <= 1
    posts = jobs._campaign_originals(spark, small_dir).select("tweet_id", jobs.clean_text_expr(F.col("text")).alias("cleaned_text"), "created_at")
    scores = jobs._model(spark, small_dir).scores(posts)
    day = jobs.created_day_expr(jobs.parse_created_at(F.col("created_at"))).alias("created_day")
    tagged = jobs.tag_campaign_posts(spark, small_dir).join(posts.select("tweet_id", day), "tweet_id").join(scores, "tweet_id")
    s = F.col("sentiment_score")
    rows = tagged.groupBy("campaign_id", "keyword", "created_day").agg(F.count(F.lit(1)), F.count(s), F.avg(s)).collect()
    assert found.keys() == {tuple(r[:3]) for r in rows} and all(found[tuple(r[:3])] == pytest.approx(tuple(r[3:]), nan_ok=True) for r in rows)
