"""Text expressions: resolving the body, keyword tests, cleaning and tokenizing."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deleted by cleaning, scanning left to right on lower-cased text: a URL
# (scheme://... up to whitespace) or any single character other than ASCII
# letters, digits, space and tab. Whitespace is spelled out rather than \s. The
# characters to delete are listed, as Java takes seven times as long to find
# those outside a list.
CLEAN_PATTERN = r"[a-z0-9][a-z0-9_]*+://[^ \t\n\x0B\f\r]+|[\x00-\x08\x0A-\x1F!-/:-`{-\x{10FFFF}]"

# A word of cleaned text: a maximal run of ASCII letters and digits.
WORD_PATTERN = "[a-z0-9]+"


def resolve_text(status_extended_text: Column, status_full_text: Column) -> Column:
    """The untruncated body: the extended text when present, else the plain text."""
    return F.coalesce(status_extended_text, status_full_text)


def mentions_any(text: Column, keywords: Sequence[str]) -> Column:
    """True when the lower-cased text contains any keyword as a substring."""
    lowered = F.lower(text)
    return reduce(lambda a, b: a | b, [lowered.contains(k) for k in keywords])


def first_keyword(text: Column, keywords: Sequence[str], is_lower: bool = False) -> Column:
    """The first keyword, in list order, that is a substring of the lower-cased text; else NULL.

    ``is_lower`` says that the text is in lower case already.
    """
    lowered = text if is_lower else F.lower(text)
    expr = None
    for k in keywords:
        expr = (F if expr is None else expr).when(lowered.contains(k), F.lit(k))
    return expr


def clean_text(text: Column) -> Column:
    """Lower-case, delete URLs and every non [a-z0-9 \\t] character, trim spaces, collapse space runs."""
    deleted = F.regexp_replace(F.lower(text), CLEAN_PATTERN, "")
    return F.regexp_replace(F.trim(deleted), " +", " ")


def text_length(text: Column) -> Column:
    """Characters (Unicode code points) of the raw text."""
    return F.length(text)


def word_tokens(cleaned: Column) -> Column:
    """Words of cleaned text, left to right; an empty text gives an empty array."""
    return F.regexp_extract_all(cleaned, F.lit(WORD_PATTERN), 0)
