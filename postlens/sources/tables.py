"""Readers for the small side tables: lexicon, stop words, tracked keyword lists and ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlens.schema import LEXICON, STATUS, STATUS_RATINGS, STOP_WORDS, WATCH_TERMS

_SCHEMAS = {
    "statuses": STATUS,
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
    "watch_terms": WATCH_TERMS,
    "status_ratings": STATUS_RATINGS,
}

DEFAULT_CAMPAIGN = "morning drinks"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema when one is known."""
    schema = schema or _SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_watch_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_terms")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_ratings")


def configured_values(df: DataFrame, column: str) -> list:
    """Distinct non-NULL values of a configuration column, for use as literals."""
    return [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect()]


def campaign_keywords(watch_terms: DataFrame, campaign_name: str = DEFAULT_CAMPAIGN) -> list[str]:
    """A campaign's terms in ``term_rank`` order, lower-cased, without repeats."""
    rows = (
        watch_terms.where(F.col("campaign_name") == campaign_name)
        .select(F.lower("term").alias("term"), "term_rank")
        .orderBy("term_rank")
        .collect()
    )
    keywords = []
    for r in rows:
        if r.term and r.term not in keywords:
            keywords.append(r.term)
    if not keywords:
        raise ValueError(f"campaign {campaign_name!r} has no terms")
    return keywords


def campaigns(watch_terms: DataFrame) -> list[tuple[int, list[str]]]:
    """Every campaign's ordered, lower-cased keyword list."""
    rows = (
        watch_terms.select("campaign_id", "term_rank", F.lower("term").alias("term"))
        .collect()
    )
    by_campaign: dict[int, list[tuple[int, str]]] = {}
    for r in rows:
        if r.term:
            by_campaign.setdefault(r.campaign_id, []).append((r.term_rank, r.term))
    out = []
    for cid in sorted(by_campaign):
        terms = []
        for _, t in sorted(by_campaign[cid]):
            if t not in terms:
                terms.append(t)
        out.append((cid, terms))
    return out
