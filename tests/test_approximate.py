"""Approximate aggregates against exact counts, and the sample's properties."""

import math

import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import ingest as ing


@pytest.fixture(scope="module")
def posts(spark, medium_dir):
    return jobs._posts(spark, medium_dir).cache()


def test_distinct_accounts_within_bounds(spark, medium_dir, posts):
    est = jobs.approx_distinct_accounts_daily(spark, medium_dir)
    exact = posts.groupBy("keyword", "created_day").agg(F.count_distinct("screen_name").alias("x"))
    on = (est["keyword"] == exact["keyword"]) & est["created_day"].eqNullSafe(exact["created_day"])
    rows = est.join(exact, on).collect()
    assert len(rows) == exact.count()
    errs = [abs(r.n_accounts_est - r.x) / max(r.x, 1) for r in rows]
    assert all(e <= 0.10 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(r.n_accounts_est == 0 for r in rows if r.x == 0)


def test_length_quantiles_rank_error(spark, medium_dir, posts):
    lengths = {}
    for r in posts.select("keyword", F.length("text").alias("n")).collect():
        lengths.setdefault(r.keyword, []).append(r.n)
    for r in jobs.approx_length_quantiles(spark, medium_dir).collect():
        values = sorted(lengths[r.keyword])
        n = len(values)
        assert r.n_posts == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitter_hashtags(spark, medium_dir):
    uses = ing.hashtag_uses(ing.tagged_originals(jobs._statuses(spark, medium_dir), jobs._keywords(spark, medium_dir)))
    exact = {(r.keyword, r.tag): r.n for r in uses.groupBy("keyword", "tag").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {}
    for (kw, _), n in exact.items():
        totals[kw] = totals.get(kw, 0) + n
    got = {(r.keyword, r.tag): r.n_uses_est for r in jobs.approx_top_hashtags(spark, medium_dir).collect()}
    for (kw, tag), n in exact.items():
        if n >= 0.01 * totals[kw]:
            assert (kw, tag) in got
        if n < 0.005 * totals[kw]:
            assert (kw, tag) not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * totals[key[0]]


def test_sample_is_stable_and_about_one_percent(spark, medium_dir, posts):
    a = jobs.sample_posts_by_keyword(spark, medium_dir)
    b = jobs.sample_posts_by_keyword(spark, medium_dir).repartition(5)
    assert sorted(r.tweet_id for r in a.collect()) == sorted(r.tweet_id for r in b.collect())
    assert a.count() == a.select("tweet_id").distinct().count()
    counts = {r.keyword: r["count"] for r in posts.groupBy("keyword").count().collect()}
    got = {r.keyword: r["count"] for r in a.groupBy("keyword").count().collect()}
    for kw, n in counts.items():
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(got.get(kw, 0) - 0.01 * n) <= 4 * sd
