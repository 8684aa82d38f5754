"""Column expressions. Each takes and returns a ``Column`` and runs inside Spark's codegen."""

from postlens.functions.engagement import engagement_count, engagement_rate, hashtag_count
from postlens.functions.text import (
    clean_text,
    first_keyword,
    mentions_any,
    resolve_text,
    text_length,
    word_tokens,
)
from postlens.functions.time import created_day, parse_created_at

__all__ = [
    "clean_text",
    "created_day",
    "engagement_count",
    "engagement_rate",
    "first_keyword",
    "hashtag_count",
    "mentions_any",
    "parse_created_at",
    "resolve_text",
    "text_length",
    "word_tokens",
]
