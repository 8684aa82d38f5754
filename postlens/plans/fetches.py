"""Tables that grow by batches of fetches and show each key's latest."""

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.ingest import latest_fetch
from postlens.sources.sinks import path_exists


class FetchTable:
    """Every fetch of a keyed row, appended as plain Parquet with a folder per batch.

    Nothing that was written is ever changed. As the latest fetch is chosen when reading, batches may come in any
    order, and one that was stopped or is written again changes no result.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "id", order: str = "fetched_at"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order

    def _folder(self, batch) -> str:
        return f"{self.path}/batch={batch}"

    def has(self, batch) -> bool:
        """True if the batch was written to its end."""
        return path_exists(self.spark, f"{self._folder(batch)}/_SUCCESS")

    def add(self, rows: DataFrame, batch) -> None:
        rows.write.mode("overwrite").parquet(self._folder(batch))

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """One row per key: its latest fetch."""
        return latest_fetch(self.spark.read.parquet(self.path).drop("batch"), self.key, self.order)
