"""Incremental loading of landed status batches into the posts table, restartable at any point.

Each batch of landed statuses is turned into post rows carrying ``fetched_at`` and an ``is_post``
flag and appended to a table from which readers take each id's latest fetch. Rows that are not
posts (reposts, no body, no keyword) are kept too, without their text, so an older fetch that arrives late
can never bring back a post that a newer fetch removed. A batch whose folder is complete is done; one that
was stopped is written again on restart.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.ingest import add_clean_columns, latest_fetch, posts_base_columns
from postlens.plans.fetches import FetchTable
from postlens.schema import POSTS_COLUMNS


def as_post_rows(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """(id, posts columns, fetched_at, is_post) of every landed row; rows that are no posts have no text."""
    is_post = F.col("retweeted_status").isNull()
    rows = statuses.select(*posts_base_columns(keywords), "fetched_at", is_post.alias("is_post"))
    # A keyword is found only in a non-NULL text.
    flagged = rows.withColumn("is_post", F.col("is_post") & F.col("keyword").isNotNull())
    # No reader shows the other texts, so they are neither cleaned nor shuffled and stored.
    flagged = flagged.withColumn("text", F.when(F.col("is_post"), F.col("text")))
    return add_clean_columns(flagged).select(*POSTS_COLUMNS, "fetched_at", "is_post")


def post_rows(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Each id's latest fetch as a post row with ``fetched_at`` and ``is_post``."""
    return latest_fetch(as_post_rows(statuses, keywords), key="tweet_id")


class IncrementalPostsLoad:
    """Posts table maintained from batches of landed statuses under ``root``."""

    def __init__(self, spark: SparkSession, root: str, keywords: Sequence[str]):
        self.keywords = list(keywords)
        self.table = FetchTable(spark, f"{root.rstrip('/')}/posts_fetched", key="tweet_id")

    def load(self, batches: Mapping[str, DataFrame]) -> list[str]:
        """Append the landed statuses of every batch that isn't done yet, in the given order; returns those appended."""
        pending = [b for b in batches if not self.table.has(b)]
        for b in pending:
            self.table.add(post_rows(batches[b], self.keywords), b)
        return pending

    def posts(self) -> DataFrame:
        """The posts table: one row per tweet_id whose newest fetch is a tagged original."""
        return self.table.read().where(F.col("is_post")).select(*POSTS_COLUMNS)
