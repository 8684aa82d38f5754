"""Ranking accounts by influence: who is reposted by accounts that are themselves reposted.

A repost is a vote by its author for the author of the status it repeats. An account's influence is
what it would hold in the long run if every account kept passing most of its influence on to those it
votes for, in proportion to its votes, and the rest, as well as all that accounts without votes hold,
were spread evenly. Up to a common factor this is the sum of 1 + DAMPING * votes' shares + ...
over ever longer chains of votes, which grows towards its limit from below, so how far
it still has to go is known at each step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ingest import latest_fetch
from postlens.sources.sinks import checkpointed

#: Share of its influence that an account passes on by its votes.
DAMPING = 0.85
#: Steps between two looks at how much the values still grow.
STEPS = 5


def repost_votes(statuses: DataFrame) -> DataFrame:
    """(voter, author, n_votes): how often each account reposts each other one, by each id's latest fetch.

    Reposts of reposts count for the account reposted. Votes for oneself, for statuses outside the
    archive and with an unknown account on either side are left out.
    """
    latest = checkpointed(
        latest_fetch(
            statuses.select("id", "fetched_at", F.col("user.id").alias("user_id"), F.col("retweeted_status.id").alias("source"))
        ).where(F.col("user_id").isNotNull())
    )
    # A much reposted status is one row per voter here, whatever the number of reposts.
    reposts = latest.where(F.col("source").isNotNull()).groupBy("source", F.col("user_id").alias("voter")).count()
    authors = latest.select(F.col("id").alias("source"), F.col("user_id").alias("author"))
    return (
        reposts.join(authors, "source")
        .where(F.col("voter") != F.col("author"))
        .groupBy("voter", "author")
        .agg(F.sum("count").alias("n_votes"))
    )


def account_influence(votes: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """(user_id, n_votes, influence) of every account that casts or receives a vote.

    ``n_votes`` counts the votes received. ``influence`` adds up to 1; all values together
    are at most ``tolerance`` away from the exact solution. No votes give an empty table.
    """
    votes = checkpointed(votes)
    cast = votes.groupBy("voter").agg(F.sum("n_votes").alias("cast"))
    shares = votes.join(cast, "voter").select("voter", "author", (DAMPING * F.col("n_votes") / F.col("cast")).alias("share"))
    received = votes.groupBy(F.col("author").alias("user_id")).agg(F.sum("n_votes").alias("n_votes"))

    # Accounts that nobody votes for keep the value 1, so what they pass on is added up once.
    once = shares.join(received, shares["voter"] == received["user_id"], "left_anti")
    start = checkpointed(
        received.select("user_id", F.lit(1.0).alias("value"))
        .union(once.select("author", "share"))
        .groupBy("user_id")
        .agg(F.sum("value").alias("value"))
    )
    passed = shares.join(received, shares["voter"] == received["user_id"], "left_semi").repartition("voter").persist()
    values, total = start, start.agg(F.sum("value")).first()[0] or 0.0
    left = DAMPING**STEPS / (1 - DAMPING**STEPS)
    while True:
        for _ in range(STEPS):
            moved = passed.join(values, passed["voter"] == values["user_id"]).select("author", F.col("share") * F.col("value"))
            values = start.union(moved).groupBy("user_id").agg(F.sum("value").alias("value"))
        values = checkpointed(values)
        before, total = total, values.agg(F.sum("value")).first()[0] or 0.0
        if (total - before) * left <= tolerance * total:
            break
    passed.unpersist()

    silent = cast.select(F.col("voter").alias("user_id")).join(received, "user_id", "left_anti")
    everyone = checkpointed(
        values.join(received, "user_id").select("user_id", "n_votes", "value")
        .union(silent.select("user_id", F.lit(0).cast("long"), F.lit(1.0)))
    )
    mass = everyone.agg(F.sum("value")).first()[0] or 1.0
    return everyone.select("user_id", "n_votes", (F.col("value") / mass).alias("influence"))


#: The same ranking with 120 steps from an even start, after which it is exact to nine digits.
RANK_ACCOUNT_INFLUENCE_SQL = """
WITH RECURSIVE latest AS MATERIALIZED (
  SELECT id, "user".id AS user_id, retweeted_status.id AS source FROM statuses
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), votes AS MATERIALIZED (
  SELECT r.user_id AS voter, o.user_id AS author, count(*) AS n FROM latest r JOIN latest o ON r.source = o.id
  WHERE r.user_id <> o.user_id GROUP BY ALL
), shares AS MATERIALIZED (SELECT voter, author, n / sum(n) OVER (PARTITION BY voter) AS share FROM votes),
accounts AS MATERIALIZED (SELECT voter AS a FROM votes UNION SELECT author FROM votes),
steps AS (
  SELECT 0 AS k, a, CAST(1 AS DOUBLE) AS x FROM accounts
  UNION ALL
  SELECT k + 1, a, sum(x) FROM (
    SELECT k, a, CAST(1 AS DOUBLE) AS x FROM accounts, (SELECT max(k) AS k FROM steps)
    UNION ALL SELECT k, author, 0.85 * share * x FROM steps JOIN shares ON voter = a
  ) WHERE k < 150 GROUP BY k, a
)
SELECT a AS user_id, CAST(coalesce((SELECT sum(n) FROM votes WHERE author = a), 0) AS BIGINT) AS n_votes,
       x / sum(x) OVER () AS influence
FROM steps WHERE k = 150"""
