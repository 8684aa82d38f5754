"""Writing and reading back the posts tables."""

from pyspark.sql import DataFrame, SparkSession

from postlens.schema import POSTS, SCORED_POSTS
from postlens.sources.sinks import work_dir, write_table


def write_posts(spark: SparkSession, posts: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a posts table partitioned by ``created_day`` and return it as read back."""
    path = path or work_dir(spark, name)
    write_table(posts, path, partition_by=["created_day"])
    return read_posts(spark, path)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """A posts table written by :func:`write_posts`, columns in their declared order."""
    return spark.read.schema(POSTS).parquet(path).select(*POSTS.fieldNames())


def write_scored_posts(spark: SparkSession, scored: DataFrame, name: str, path: str | None = None) -> DataFrame:
    path = path or work_dir(spark, name)
    write_table(scored, path, partition_by=["created_day"])
    return spark.read.schema(SCORED_POSTS).parquet(path).select(*SCORED_POSTS.fieldNames())
