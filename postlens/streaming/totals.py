"""Totals over posts kept current while statuses stream in.

Spark keeps, as keyed state, what each fetch of a status adds to its group's total and in which batch it
came. The latest fetch counts, so a later one takes the share back that an earlier batch has added, and
the stream only passes on changes. Each micro-batch adds them to the totals, a table with one row per group. The
totals stand in two folders written in turn: a batch that is stopped and repeated starts from the
other one, which it never touches, and gives the same totals again.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.incremental import as_post_rows
from postlens.sources.sinks import path_exists

SUMS = ["n_rows", "n_values", "total"]


def post_shares(posts: DataFrame, groups: dict[str, Callable[[], Column]], value: Callable[[], Column]) -> DataFrame:
    """(tweet_id, fetched_at, group, n_rows, n_values, total): what each fetch adds; no group for rows that are no posts."""
    group = F.struct(*[column().alias(name) for name, column in groups.items()])
    v = value()
    return posts.select(
        "tweet_id",
        "fetched_at",
        F.when(F.col("is_post"), group).alias("group"),
        F.lit(1).cast("long").alias("n_rows"),
        v.isNotNull().cast("long").alias("n_values"),
        F.coalesce(v, F.lit(0)).alias("total"),
    )


def total_changes(shares: DataFrame) -> DataFrame:
    """What each batch of a stream of shares changes in the totals.

    Inside a stream the current time is the batch's own, also when the batch is repeated, so it tells
    the fetches of this batch from those of earlier ones.
    """
    batch_time = F.current_timestamp()
    fetch = F.struct("fetched_at", "group", *SUMS, "batch_time")
    fetches = shares.withColumn("batch_time", batch_time).groupBy("tweet_id").agg(F.collect_set(fetch).alias("fetches"))
    latest = fetches.select(
        F.array_max("fetches").alias("new"), F.array_max(F.filter("fetches", lambda f: f["batch_time"] < batch_time)).alias("old")
    ).where(F.col("old").isNull() | (F.col("new.fetched_at") > F.col("old.fetched_at")))
    signed = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(name).alias("f")) for sign, name in ((1, "new"), (-1, "old"))])
    changes = latest.select(F.explode(signed).alias("c")).where(F.col("c.f.group").isNotNull())
    return changes.select("c.f.group", *[(F.col("c.sign") * F.col(f"c.f.{s}")).alias(s) for s in SUMS])


class StreamedTotals:
    """Rows, non-NULL values and their sum per group of posts, under ``root``.

    ``groups`` and ``value`` are expressions over the posts columns.
    """

    def __init__(
        self, spark: SparkSession, root: str, keywords: Sequence[str], groups: dict[str, Callable[[], Column]], value: Callable[[], Column]
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keywords = list(keywords)
        self.groups = groups
        self.value = value

    def _folder(self, batch: int) -> str:
        return f"{self.root}/totals-{batch % 2}"

    def _changes(self, statuses: DataFrame) -> DataFrame:
        return total_changes(post_shares(as_post_rows(statuses, self.keywords), self.groups, self.value))

    def add(self, changes: DataFrame, batch: int) -> None:
        """Apply a batch's changes to the totals as of the batch before."""
        if batch:
            before = self.spark.read.parquet(self._folder(batch - 1)).where("n_rows > 0")
            changes = changes.union(before.select("group", *SUMS))
        totals = changes.groupBy("group").agg(*[F.sum(s).alias(s) for s in SUMS]).where("n_rows > 0")
        # A row without posts names the batch even where no group is left.
        marker = self.spark.range(1).select(F.lit(None).cast(totals.schema["group"].dataType), F.lit(0), F.lit(0), F.lit(0))
        totals.union(marker).withColumn("batch", F.lit(batch)).write.mode("overwrite").parquet(self._folder(batch))

    def run_available(self, source: DataFrame, checkpoint: str) -> None:
        """Take in everything landed so far, then stop. Progress is kept in ``checkpoint``, from where a restart goes on."""
        query = (
            self._changes(source)
            .writeStream.outputMode("update").foreachBatch(self.add)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        if not path_exists(self.spark, self._folder(0)):  # nothing has landed yet: start without totals
            self.add(self._changes(self.spark.createDataFrame([], source.schema)), 0)

    def read(self) -> DataFrame:
        """The group columns, ``n_rows``, ``n_values`` and ``total`` (NULL without values), as of the last batch."""
        totals = self.spark.read.parquet(f"{self.root}/totals-*")
        last = totals.agg(F.max("batch")).first()[0]
        current = totals.where((F.col("batch") == last) & (F.col("n_rows") > 0))
        total = F.when(F.col("n_values") > 0, F.col("total")).alias("total")
        return current.select(*[F.col(f"group.{g}").alias(g) for g in self.groups], "n_rows", "n_values", total)
