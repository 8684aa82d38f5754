"""Current-state merges, incremental loads, backfills and streams: restarts and replays change nothing."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens import jobs
from postlens.operators import ingest as ing
from postlens.plans.backfill import backfill_days
from postlens.plans.fetches import FetchTable
from postlens.plans.incremental import IncrementalPostsLoad
from postlens.plans.tables import read_posts, write_posts
from postlens.schema import POSTS_COLUMNS, STATUS
from postlens.streaming import PostsStream, StreamedTotals, status_stream


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=str)


def test_fetches_in_any_order_and_repeated(spark, small_dir, scratch):
    st = jobs._statuses(spark, small_dir)
    first = st.where(F.col("fetched_at") < "2025-04-01")
    second = st.where(F.col("fetched_at") >= "2025-04-01")
    a = FetchTable(spark, f"{scratch}/a")
    for name, rows in (("1", first), ("2", second), ("1", first), ("again", first)):
        a.add(rows, name)
    b = FetchTable(spark, f"{scratch}/b")
    b.add(second, "2")
    b.add(first, "1")
    assert _rows(a.read()) == _rows(b.read()) == _rows(ing.latest_fetch(st))
    assert a.has("1") and not a.has("3")


def test_no_fetches_make_an_empty_table(spark, small_dir, scratch):
    table = FetchTable(spark, f"{scratch}/a")
    table.add(jobs._statuses(spark, small_dir).limit(0), "none")
    assert table.read().count() == 0


def test_incremental_load_restarts_and_replays(spark, small_dir, scratch):
    keywords = jobs._keywords(spark, small_dir)
    landed = jobs._statuses(spark, small_dir)
    weeks = [None, "2025-03-10", "2025-03-20", "2025-04-10", None]
    batches = {}
    for k, (first, last) in enumerate(zip(weeks[:-1], weeks[1:], strict=True)):
        rows = landed if first is None else landed.where(F.col("fetched_at") >= first)
        batches[f"w{k}"] = rows if last is None else rows.where(F.col("fetched_at") < last)
    loader = IncrementalPostsLoad(spark, scratch, keywords)
    assert loader.load({k: batches[k] for k in ("w0", "w1")}) == ["w0", "w1"]
    restarted = IncrementalPostsLoad(spark, scratch, keywords)
    assert restarted.load(batches) == ["w2", "w3"]
    assert restarted.load(batches) == []
    # An early batch that lands again under another name changes nothing.
    assert restarted.load({"w1-again": batches["w1"]}) == ["w1-again"]
    assert _rows(restarted.posts()) == _rows(jobs._posts(spark, small_dir))


def test_incremental_load_keeps_text_of_posts_alone(spark, scratch):
    # Made-up statuses: a post, a copy of it, an empty, a missing and an off-topic text, a repost, and a post whose re-fetch is off topic.
    day = lambda n: dt.datetime(2025, 3, n)
    first = [(1, "Tea!", None, day(1)), (1, "Tea!", None, day(1)), (2, "", None, day(1)), (3, None, None, day(1))]
    first += [(4, "Rain", None, day(1)), (5, "tea", (1,), day(1)), (6, "tea?", None, day(1))]
    second = [(6, "Sun", None, day(2))]
    landed = lambda rows: spark.createDataFrame([(i, None, text, None, None, 1, 1, None, repost, at) for i, text, repost, at in rows], STATUS)
    loader = IncrementalPostsLoad(spark, scratch, ["tea"])
    loader.load({"late": landed(second), "early": landed(first)})
    assert [(r.tweet_id, r.text, r.cleaned_text) for r in loader.posts().collect()] == [(1, "Tea!", "tea")]
    stored = spark.read.parquet(loader.table.path)
    assert {r.tweet_id for r in stored.where("text is not null or cleaned_text is not null").collect()} == {1, 6}
    assert {r.tweet_id for r in stored.collect()} == {1, 2, 3, 4, 5, 6}


def test_backfill_replaces_only_its_days(spark, small_dir, scratch):
    posts = jobs._posts(spark, small_dir).checkpoint()
    path = f"{scratch}/posts"
    write_posts(spark, posts, "posts", path)
    before = {r[0]: r[1] for r in read_posts(spark, path).groupBy("created_day").count().collect()}
    first, last = dt.date(2025, 3, 10), dt.date(2025, 3, 16)
    # Rebuild from a source that lost one day: that day must become empty, others untouched.
    shrunk = posts.where(F.col("created_day") != F.lit(dt.date(2025, 3, 12)))
    backfill_days(spark, shrunk, path, first, last)
    backfill_days(spark, shrunk, path, first, last)
    after = {r[0]: r[1] for r in read_posts(spark, path).groupBy("created_day").count().collect()}
    assert dt.date(2025, 3, 12) not in after
    for day, n in before.items():
        if day != dt.date(2025, 3, 12):
            assert after[day] == n


def _land(source: str, folder: str, edges: list[str]) -> list[str]:
    """Split a status file into landing files by fetch day; returns their paths in order."""
    table = pq.read_table(source)
    ts = table.column("fetched_at")
    bounds = [None] + [pa.scalar(dt.datetime.fromisoformat(e).replace(tzinfo=dt.timezone.utc), type=ts.type) for e in edges] + [None]
    paths = []
    for i in range(len(bounds) - 1):
        mask = pc.is_valid(ts)
        if bounds[i] is not None:
            mask = pc.and_(mask, pc.greater_equal(ts, bounds[i]))
        if bounds[i + 1] is not None:
            mask = pc.and_(mask, pc.less(ts, bounds[i + 1]))
        path = os.path.join(folder, f"statuses_{i:02d}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def test_stream_restarts_from_saved_progress(spark, small_dir, scratch):
    keywords = jobs._keywords(spark, small_dir)
    landing = os.path.join(scratch, "landing")
    staging = os.path.join(scratch, "staging")
    os.makedirs(landing)
    os.makedirs(staging)
    files = _land(f"{small_dir}/statuses.parquet", staging, ["2025-03-20", "2025-04-10"])
    groups = {"keyword": lambda: F.col("keyword"), "created_day": lambda: F.col("created_day")}
    stream = PostsStream(spark, f"{scratch}/out", keywords)
    daily = StreamedTotals(spark, f"{scratch}/daily", keywords, groups, jobs._post_engagement)
    checkpoint = f"{scratch}/out/checkpoint"
    daily.run_available(status_stream(spark, landing), f"{scratch}/before-landing")
    assert daily.read().count() == 0
    pattern = os.path.join(landing, "statuses*.parquet")
    for i, f in enumerate(files):
        os.link(f, os.path.join(landing, os.path.basename(f)))
        # A new query object each time: the stream stops and restarts between landings.
        stream.run_available(status_stream(spark, pattern, max_files_per_trigger=1), checkpoint)
        daily.run_available(status_stream(spark, pattern), f"{scratch}/daily/checkpoint")
    stream.run_available(status_stream(spark, pattern), checkpoint)
    expected = jobs._posts(spark, small_dir)
    assert _rows(stream.posts()) == _rows(expected.select(*POSTS_COLUMNS))
    totals = daily.read().select("keyword", "created_day", F.col("total").alias("t"))
    exact = jobs.daily_engagement_by_keyword(spark, small_dir).select(
        "keyword", "created_day", F.col("engagement_count_per_day").alias("t")
    )
    assert _rows(totals) == _rows(exact)


@pytest.mark.parametrize(
    "name,exact",
    [
        ("stream_ingest_posts", "ingest_posts"),
        ("stream_daily_engagement", "daily_engagement_by_keyword"),
        ("stream_running_engagement_rate", "running_engagement_rate"),
        ("incremental_ingest_posts", "ingest_posts"),
    ],
)
def test_maintained_jobs_equal_batch_jobs(spark, odd_dir, name, exact):
    got = getattr(jobs, name)(spark, odd_dir)
    want = getattr(jobs, exact)(spark, odd_dir)
    assert _rows(got) == _rows(want.select(*got.columns))


def test_stream_sentiment_equals_batch_scores(spark, small_dir):
    got = jobs.stream_sentiment_scores(spark, small_dir)
    want = jobs.score_posts(spark, small_dir).select("tweet_id", "keyword", "created_day", "sentiment_score")
    assert _rows(got) == _rows(want)
