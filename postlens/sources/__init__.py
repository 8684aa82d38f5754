"""Readers for the landed status archive and its side tables, and the table sinks."""

from postlens.sources.statuses import read_statuses
from postlens.sources.tables import (
    campaign_keywords,
    read_lexicon,
    read_ratings,
    read_stop_words,
    read_table,
    read_watch_terms,
)

__all__ = [
    "campaign_keywords",
    "read_lexicon",
    "read_ratings",
    "read_statuses",
    "read_stop_words",
    "read_table",
    "read_watch_terms",
]
