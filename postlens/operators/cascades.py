"""Following reposts of reposts back to the status where they began."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ingest import latest_fetch
from postlens.sources.sinks import checkpointed


def repost_cascades(statuses: DataFrame) -> DataFrame:
    """(tweet_id, root_id, depth, cascade_size) of every repost, by each id's latest fetch.

    ``root_id`` is the first status on the way back that is no repost or isn't in the archive, ``depth`` the steps
    to it, ``cascade_size`` the reposts with the same root. Reposts whose way back never ends have NULL in all three.

    Each round doubles how far every repost has looked back: it takes over what the status it has reached knows. So
    a chain of n reposts takes log2(n) rounds. A chain that ends has a member for each round to
    finish, so once a round finishes none, the open rest runs in loops.
    """
    links = latest_fetch(statuses.select("id", "fetched_at", F.col("retweeted_status.id").alias("root")))
    reposts = links.where(F.col("root").isNotNull()).select("id", "root", F.lit(1).cast("int").alias("depth"))
    reposts = checkpointed(reposts)
    on_way = reposts.select(F.col("id").alias("root")).withColumn("open", F.lit(True))
    state = checkpointed(reposts.join(on_way, "root", "left").select("id", "root", "depth", F.coalesce("open", F.lit(False)).alias("open")))
    before, left = None, state.where("open").count()
    while left and left != before:
        ahead = state.select(
            F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("open").alias("still")
        )
        moved = state.where("open").join(ahead, "root").select("id", F.col("next").alias("root"), F.col("depth") + F.col("more"), "still")
        state = checkpointed(state.where("not open").union(moved))
        before, left = left, state.where("open").count()
    sizes = state.where("not open").groupBy("root").agg(F.count(F.lit(1)).alias("cascade_size"))
    ended = state.where("not open").join(sizes, "root").select("id", "root", "depth", "cascade_size")
    endless = state.where("open").select("id", *(F.lit(None).cast(t) for t in ("long", "int", "long")))
    return ended.union(endless).toDF("tweet_id", "root_id", "depth", "cascade_size")


REPOST_CASCADES_SQL = """
WITH RECURSIVE reposts AS MATERIALIZED (
  SELECT id, retweeted_status.id AS source FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), walk AS (
  SELECT id, source AS at, 1 AS depth FROM reposts WHERE source IS NOT NULL
  UNION ALL
  SELECT w.id, r.source, w.depth + 1 FROM walk w JOIN reposts r ON r.id = w.at
  WHERE r.source IS NOT NULL AND w.depth <= (SELECT count(*) FROM reposts WHERE source IS NOT NULL AND source IN (SELECT id FROM reposts))
), ends AS (
  SELECT w.* FROM walk w WHERE w.at NOT IN (SELECT id FROM reposts WHERE source IS NOT NULL)
)
SELECT r.id AS tweet_id, e.at AS root_id, CAST(e.depth AS INTEGER) AS depth,
       CASE WHEN e.at IS NOT NULL THEN count(*) OVER (PARTITION BY e.at) END AS cascade_size
FROM reposts r LEFT JOIN ends e ON e.id = r.id WHERE r.source IS NOT NULL"""
