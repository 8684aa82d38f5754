"""How many accounts tracked terms have in common, from small stored summaries.

The accounts that mention a term on a day are kept as a theta sketch, a sample of hashed ids. Sketches of
any days and terms can be united and intersected later, without the statuses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Base-2 logarithm of the ids kept in a sketch. Up to so many accounts it is exact; beyond, the standard error of
#: an overlap is under 1 % of the two audiences together.
LOG_SIZE = 14


def term_audiences(originals: DataFrame, terms: Sequence[str]) -> DataFrame:
    """(term, created_day, accounts): a sketch of the accounts whose posts of a day contain a term.

    ``originals`` has ``user_id``, ``text`` and ``created_day``; posts without a day form a group of their own. Terms match in
    any case, inside words too.
    """
    known = F.array(*map(F.lit, sorted(set(terms))))
    rows = originals.where(F.col("user_id").isNotNull()).select("user_id", "created_day", F.lower("text").alias("__text"))
    found = rows.select("user_id", "created_day", F.explode(F.filter(known, lambda t: F.contains(F.col("__text"), t))).alias("term"))
    return found.groupBy("term", "created_day").agg(F.theta_sketch_agg("user_id", LOG_SIZE).alias("accounts"))


def audience_overlap(audiences: DataFrame) -> DataFrame:
    """(term_a, term_b, n_accounts_est) for each two terms of stored summaries, over all their days."""
    whole = audiences.groupBy("term").agg(F.theta_union_agg("accounts", LOG_SIZE).alias("accounts"))
    a, b = (whole.select(F.col("term").alias(f"term_{x}"), F.col("accounts").alias(x)) for x in "ab")
    # One row per tracked term on either side.
    pairs = a.join(F.broadcast(b), F.col("term_a") < F.col("term_b"))
    return pairs.select("term_a", "term_b", F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_accounts_est"))


EXACT_AUDIENCE_OVERLAP_SQL = """
WITH latest AS (
  SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), audience AS (
  SELECT DISTINCT t.term, o."user".id AS user_id
  FROM latest o, (SELECT DISTINCT lower(term) AS term FROM watch_terms) t
  WHERE o.retweeted_status IS NULL AND o."user".id IS NOT NULL
    AND contains(lower(coalesce(o.extended_tweet.full_text, o.full_text)), t.term)
), sizes AS (SELECT term, count(*) AS n FROM audience GROUP BY term)
SELECT a.term AS term_a, b.term AS term_b, greatest(a.n, b.n) AS larger,
       (SELECT count(*) FROM audience x JOIN audience y USING (user_id) WHERE x.term = a.term AND y.term = b.term) AS n_accounts
FROM sizes a, sizes b WHERE a.term < b.term"""
