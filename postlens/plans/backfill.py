"""Rebuilding a range of days of a posts table partitioned by ``created_day``.

Only the day partitions in the range are replaced; every other day is left as
it is. A day in the range that now has no posts is overwritten with an empty
partition, so a rerun never leaves stale rows behind. Rerunning, or running
after a failed attempt, converges to the same table.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schema import POSTS
from postlens.sources.sinks import checkpointed
from postlens.sources.sinks import overwrite_partitions


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    if last < first:
        raise ValueError("last day precedes first day")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_days(spark: SparkSession, posts: DataFrame, table_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Replace the day partitions ``first``..``last`` of the table at ``table_path`` with ``posts`` of those days."""
    days = days_between(first, last)
    in_range = checkpointed(posts.where(F.col("created_day").between(F.lit(first), F.lit(last))))
    overwrite_partitions(in_range, table_path, ["created_day"])
    present = {r[0] for r in in_range.select("created_day").distinct().collect()}
    empty = spark.createDataFrame([], POSTS).drop("created_day")
    for day in days:
        if day not in present:
            empty.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/created_day={day.isoformat()}")
    return read_days(spark, table_path, first, last)


def read_days(spark: SparkSession, table_path: str, first: dt.date, last: dt.date) -> DataFrame:
    """Rows of the posts table in the day range, read with partition pruning."""
    table = spark.read.schema(POSTS).parquet(table_path).select(*POSTS.fieldNames())
    return table.where(F.col("created_day").between(F.lit(first), F.lit(last)))
