"""Accounting for every landed row on its way to the posts table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from postlens.functions.text import mentions_any
from postlens.functions.time import created_day
from postlens.operators.ingest import status_text
from postlens.sources.sinks import checkpointed


class UnaccountedRows(RuntimeError):
    """Outcomes don't add up to the landed rows or to the posts table."""


def landed_outcomes(statuses: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Rows per UTC landing day and outcome, each row under the first outcome that fits.

    ``copy``: landed before with the same id and fetch time; ``superseded``: fetched again later; ``repost``;
    ``no_text``; ``no_keyword``; ``posted``. What a row's text says is settled before the shuffle on the id, which
    then carries no text.
    """
    text = status_text()
    fate = (
        F.when(F.col("retweeted_status").isNotNull(), "repost")
        .when(text.isNull(), "no_text")
        .when(~mentions_any(text, keywords), "no_keyword")
        .otherwise("posted")
    )
    rows = statuses.select("id", "fetched_at", fate.alias("fate"))
    newest_first = Window.partitionBy("id").orderBy(F.col("fetched_at").desc())
    outcome = (
        F.when(F.col("fetched_at") == F.lag("fetched_at").over(newest_first), "copy")
        .when(F.row_number().over(newest_first) > 1, "superseded")
        .otherwise(F.col("fate"))
    )
    settled = rows.select(created_day(F.col("fetched_at")).alias("landed_day"), outcome.alias("outcome"))
    return settled.groupBy("landed_day", "outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def reconcile_ingest(statuses: DataFrame, posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """:func:`landed_outcomes`, checked against the landed rows and the posts table made from them.

    Raises :class:`UnaccountedRows` if the totals disagree. The landed rows are counted while they are read. As tasks
    that run again after a lost executor count twice, a difference is looked into with a count of
    its own before it fails the run.
    """
    landed = Observation("landed rows")
    counted = statuses.observe(landed, F.count(F.lit(1)).alias("n"))
    outcomes = checkpointed(landed_outcomes(counted, keywords))
    total, posted = outcomes.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("outcome") == "posted", F.col("n_rows"))), F.lit(0))
    ).first()
    # Nothing is observed where Spark finds out beforehand that there are no rows.
    agreed = total > 0 and landed.get["n"] == total
    if not agreed and total != (n := statuses.count()):
        raise UnaccountedRows(f"{n} rows landed, but {total} have an outcome")
    if posted != (n := posts.count()):
        raise UnaccountedRows(f"{posted} landed rows became posts, but the posts table has {n}")
    return outcomes


RECONCILE_INGEST_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id, fetched_at) AS copy,
         max(fetched_at) OVER (PARTITION BY id) AS newest, lower(coalesce(extended_tweet.full_text, full_text)) AS body
  FROM statuses
)
SELECT CAST(fetched_at::TIMESTAMP AS DATE) AS landed_day,
       CASE WHEN copy > 1 THEN 'copy' WHEN fetched_at < newest THEN 'superseded'
            WHEN retweeted_status IS NOT NULL THEN 'repost' WHEN body IS NULL THEN 'no_text'
            WHEN NOT contains(body, 'tea') AND NOT contains(body, 'coffee') THEN 'no_keyword' ELSE 'posted' END AS outcome,
       count(*) AS n_rows
FROM numbered GROUP BY ALL"""
