"""Human polarity ratings: normalising, resolving one label per status, rater reliability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLARITIES = ["positive", "negative", "neutral"]


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """(status_id, rater_id, rating): each rater's latest valid rating of each status.

    Polarity is trimmed of spaces and lower-cased; anything outside the three
    classes, and NULL, is ignored before the latest rating is chosen.
    """
    norm = F.lower(F.trim(F.col("polarity")))
    valid = ratings.select("status_id", "rater_id", "rated_at", norm.alias("rating")).where(
        F.col("rating").isin(POLARITIES)
    )
    return valid.groupBy("status_id", "rater_id").agg(F.max_by("rating", "rated_at").alias("rating"))


def resolve_labels(counted: DataFrame) -> DataFrame:
    """One agreed label per status: the majority rating, NULL when the top count is tied."""
    votes = counted.groupBy("status_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    per_status = votes.groupBy("status_id").agg(
        F.sum("n").alias("n_raters"),
        F.collect_list(F.struct("n", "rating")).alias("__votes"),
    )
    top = F.array_max(F.transform("__votes", lambda v: v.getField("n")))
    winners = F.filter("__votes", lambda v: v.getField("n") == top)
    return per_status.select(
        "status_id",
        "n_raters",
        F.when(F.size(winners) == 1, winners.getItem(0).getField("rating")).alias("label"),
        top.alias("votes_for_label"),
    )


def resolve_rating_labels(ratings: DataFrame) -> DataFrame:
    return resolve_labels(counted_ratings(ratings))


def rater_consistency(ratings: DataFrame) -> DataFrame:
    """Per rater: statuses rated, how many have an agreed label, and how often the rater agrees."""
    counted = counted_ratings(ratings)
    labels = resolve_labels(counted).select("status_id", "label")
    joined = counted.join(labels, "status_id", "left")
    agg = joined.groupBy("rater_id").agg(
        F.count(F.lit(1)).alias("n_rated"),
        F.count("label").alias("n_with_label"),
        F.count_if(F.col("rating") == F.col("label")).alias("n_agree"),
    )
    return agg.withColumn("agree_rate", F.try_divide(F.col("n_agree").cast("double"), F.col("n_with_label").cast("double")))


def predicted_class(score) -> "F.Column":
    """Lexicon prediction from a score: positive, negative, neutral, or unscored when NULL."""
    return (
        F.when(score > 0, F.lit("positive"))
        .when(score < 0, F.lit("negative"))
        .when(score == 0, F.lit("neutral"))
        .otherwise(F.lit("unscored"))
    )


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

COUNTED_RATINGS_CTE = """
valid AS (
  SELECT status_id, rater_id, rated_at, lower(trim(polarity, ' ')) AS rating FROM status_ratings
  WHERE lower(trim(polarity, ' ')) IN ('positive', 'negative', 'neutral')
),
counted AS (
  SELECT status_id, rater_id, rating FROM valid
  QUALIFY row_number() OVER (PARTITION BY status_id, rater_id ORDER BY rated_at DESC) = 1
),
votes AS (
  SELECT status_id, rating, count(*) AS n FROM counted GROUP BY ALL
),
labels AS (
  SELECT status_id, CAST(sum(n) AS BIGINT) AS n_raters,
         CASE WHEN count(*) FILTER (WHERE n = top) = 1 THEN max(rating) FILTER (WHERE n = top) END AS label,
         max(top) AS votes_for_label
  FROM (SELECT *, max(n) OVER (PARTITION BY status_id) AS top FROM votes) GROUP BY status_id
)"""

RESOLVE_RATING_LABELS_SQL = f"WITH {COUNTED_RATINGS_CTE} SELECT * FROM labels"

RATER_CONSISTENCY_SQL = f"""WITH {COUNTED_RATINGS_CTE}
SELECT c.rater_id, count(*) AS n_rated, count(l.label) AS n_with_label,
       count(*) FILTER (WHERE c.rating = l.label) AS n_agree,
       (count(*) FILTER (WHERE c.rating = l.label))::DOUBLE / nullif(count(l.label), 0) AS agree_rate
FROM counted c LEFT JOIN labels l USING (status_id) GROUP BY c.rater_id"""
