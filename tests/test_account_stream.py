"""Streamed totals per account equal those over the whole archive after restarts, re-fetches and copies."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postlens import jobs
from postlens.streaming import StreamedTotals, status_stream

GROUPS = {"keyword": lambda: F.col("keyword"), "screen_name": lambda: F.col("screen_name")}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _ranking(stream):
    totals = stream.read().where("screen_name is not null and total is not null")
    return _rows(jobs.eng.rank_accounts(totals.select("keyword", "screen_name", "total")))


def test_ranking_follows_landings(spark, small_dir, scratch):
    landed = pq.read_table(os.path.join(small_dir, "statuses.parquet")).sort_by("fetched_at")
    third = len(landed) // 3
    # The last landing brings rows of the second one again.
    parts = [landed[:third], landed[third : 2 * third], pa.concat_tables([landed[third + 100 : third + 300], landed[2 * third :]])]
    keywords, pattern, checkpoint = ["tea", "coffee"], f"{scratch}/landing/*.parquet", f"{scratch}/checkpoint"
    os.makedirs(f"{scratch}/landing")
    for n, part in enumerate(parts):
        pq.write_table(part, f"{scratch}/landing/{n}.parquet")
        stream = StreamedTotals(spark, f"{scratch}/out", keywords, GROUPS, jobs._post_engagement)  # a restart before each landing
        stream.run_available(status_stream(spark, pattern), checkpoint)
        folder = f"{scratch}/so-far-{n}"
        os.makedirs(folder)
        pq.write_table(pa.concat_tables(parts[: n + 1]), f"{folder}/statuses.parquet")
        so_far = jobs.eng.top_accounts_by_engagement(jobs.ing.ingest_posts(jobs._statuses(spark, folder), keywords))
        assert _ranking(stream) == _rows(so_far)
    ids = pc.value_counts(landed["id"]).to_pylist()
    assert any(x["counts"] > 1 for x in ids)


def test_repeated_batch_changes_nothing(spark, scratch):
    stream = StreamedTotals(spark, scratch, ["tea"], GROUPS, jobs._post_engagement)
    schema = "group struct<keyword: string, screen_name: string>, n_rows long, n_values long, total long"
    changes = lambda *rows: spark.createDataFrame([(("tea", name), *sums) for name, *sums in rows], schema)
    stream.add(changes(("ann", 1, 1, 5), ("bob", 1, 1, 3)), 0)
    for _ in range(2):
        stream.add(changes(("ann", -1, -1, -5), ("bob", 1, 1, 4), ("cy", 1, 0, 0)), 1)
        assert _ranking(stream) == [("tea", "bob", 7, 1)]
    stream.add(changes(("bob", -2, -2, -7), ("cy", -1, 0, 0)), 2)
    assert _ranking(stream) == []
