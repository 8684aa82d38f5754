"""Scan of landed statuses with the fixed nested schema.

The schema is declared, never inferred: inference over a large JSON landing
would read all of it twice, and a missing field in one file must not change
the table's shape.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.time import parse_created_at
from postlens.schema import STATUS


def read_statuses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed statuses as stored, one row per landed row (copies and re-fetches kept)."""
    reader = spark.read.schema(STATUS)
    if fmt == "json":
        return reader.json(path)
    return reader.format(fmt).load(path)


def with_created_ts(statuses: DataFrame, name: str = "created_ts") -> DataFrame:
    """Append the parsed event time of each status."""
    return statuses.withColumn(name, parse_created_at(F.col("created_at")))


def parsed_statuses(statuses: DataFrame) -> DataFrame:
    """Statuses with ``created_at`` replaced by the parsed ``created_ts``, other columns unchanged."""
    cols = [c if c != "created_at" else parse_created_at(F.col("created_at")).alias("created_ts") for c in statuses.columns]
    return statuses.select(*cols)
