"""Positions in a total order without funnelling a group through one task.

``row_number()`` over a window partitioned by a few keys sends each whole
key to one task; with two keywords that is half the archive per task. Here the
rows are range-partitioned on the full sort key, numbered locally, and each
partition's starting offset is found from per-partition counts, which are at
most (partitions + groups) rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.sources.sinks import checkpointed


def _sort_key(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "point",
    groups: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order``.

    ``order`` must be a total order (end it with a unique column). The numbered
    rows are checkpointed so that numbering and counting see the same layout.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = checkpointed(
        ranged.withColumn("__part", F.spark_partition_id()).withColumn("__idx", F.monotonically_increasing_id())
    )
    counts = numbered.groupBy("__part", *groups).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__idx").alias("__first")
    )
    before = Window.partitionBy(*groups).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    lookup = offsets.select(
        F.col("__part").alias("__o_part"), *[F.col(g).alias(f"__o_{g}") for g in groups], "__offset", "__first"
    )
    on = numbered["__part"] == lookup["__o_part"]
    for g in groups:
        on = on & numbered[g].eqNullSafe(lookup[f"__o_{g}"])
    # One row per (partition, group): adaptive execution broadcasts it when it is small.
    joined = numbered.join(lookup, on).drop("__o_part", *[f"__o_{g}" for g in groups])
    pos = F.col("__offset") + (F.col("__idx") - F.col("__first")) + F.lit(1)
    return joined.withColumn(name, pos.cast("long")).drop("__part", "__idx", "__offset", "__first")
