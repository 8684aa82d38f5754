"""Streaming ingest of statuses into a posts table.

Each micro-batch is reduced to one post row per status id and appended under the batch's number, so a batch that
Spark repeats after a failure replaces itself. Readers take each id's latest fetch. With the
query's checkpoint this gives exactly-once results across restarts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.plans.fetches import FetchTable
from postlens.plans.incremental import post_rows
from postlens.schema import POSTS_COLUMNS, STATUS


def status_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, base_path: str | None = None
) -> DataFrame:
    """Landed status files matching ``path`` as a stream, with the fixed nested schema.

    ``path`` is a folder or a glob of files; when it names files directly,
    ``base_path`` gives the folder they land in.
    """
    reader = spark.readStream.schema(STATUS)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class PostsStream:
    """A posts table under ``root``, fed by ``foreachBatch``; ``enrich`` may add columns to a batch's post rows."""

    def __init__(self, spark: SparkSession, root: str, keywords: Sequence[str], enrich: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.keywords = list(keywords)
        self.enrich = enrich or (lambda rows: rows)
        self.table = FetchTable(spark, f"{root.rstrip('/')}/posts_fetched", key="tweet_id")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(self.enrich(post_rows(batch, self.keywords)), batch_id)

    def run_available(self, source: DataFrame, checkpoint: str) -> None:
        """Process everything landed so far, then stop; progress is kept in ``checkpoint``."""
        query = (
            source.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if not self.table.exists():  # nothing has landed yet: start with an empty table
            self.process_batch(self.spark.createDataFrame([], source.schema), 0)

    def current_rows(self) -> DataFrame:
        """The latest row of each post, with what ``enrich`` added."""
        return self.table.read().where(F.col("is_post"))

    def posts(self) -> DataFrame:
        return self.current_rows().select(*POSTS_COLUMNS)
