"""The whole two-keyword run: ingest, summaries, engagement and sentiment reports.

The posts table is written once and every report reads it back, so nothing is
recomputed from the raw landing and each report is its own small job. The
scored posts table is written before the side reports; the returned table does
not depend on them, and a failing report is recorded without undoing the rest.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import engagement as eng
from postlens.operators import summary as summ
from postlens.operators.ingest import ingest_posts
from postlens.operators.sentiment import SentimentModel, sentiment_series
from postlens.plans.tables import write_posts, write_scored_posts
from postlens.sources.sinks import write_table

log = logging.getLogger(__name__)


@dataclass
class AnalysisRun:
    """Where a run wrote its tables and which side reports failed."""

    root: str
    scored: DataFrame
    reports: dict[str, str] = field(default_factory=dict)
    failed: dict[str, str] = field(default_factory=dict)


def analyze_keywords(
    spark: SparkSession,
    statuses: DataFrame,
    keywords: Sequence[str],
    stop_words: Sequence[str],
    lexicon: DataFrame,
    root: str,
) -> AnalysisRun:
    """Run the full analysis into ``root`` and return the scored posts table with report locations."""
    posts = write_posts(spark, ingest_posts(statuses, keywords), "posts", f"{root}/posts")
    scored = SentimentModel(stop_words, lexicon).score_posts(posts)
    scored = write_scored_posts(spark, scored, "scored_posts", f"{root}/scored_posts")
    run = AnalysisRun(root=root, scored=scored)
    reports = {
        "table_shape": lambda: summ.table_shape(posts),
        "most_favorited": lambda: summ.most_favorited(posts),
        "most_followed": lambda: summ.most_followed(posts),
        "length_stats": lambda: summ.length_stats(posts),
        "engagement_series": lambda: eng.engagement_series(posts),
        "daily_engagement_by_keyword": lambda: eng.daily_engagement_by_keyword(posts),
        "daily_engagement": lambda: eng.daily_engagement(posts),
        "sentiment_series": lambda: sentiment_series(scored),
    }
    for name, build in reports.items():
        path = f"{root}/reports/{name}"
        try:
            write_table(build(), path)
            run.reports[name] = path
        except Exception as err:  # one failed report must not lose the others or the scored table
            log.error("report %s failed: %s", name, err)
            run.failed[name] = str(err)
    if run.failed:
        raise RuntimeError(f"reports failed: {run.failed}")
    return run
