"""Engagement metrics of a post."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashtag_count(hashtags: Column) -> Column:
    """Hashtag entities attached by the service, repeats counted; 0 when the list is missing."""
    return F.when(hashtags.isNull(), F.lit(0)).otherwise(F.size(hashtags)).cast("int")


def engagement_count(retweets: Column, favorites: Column, hashtags: Column) -> Column:
    """Reposts + likes + hashtags as a 64-bit sum; NULL when any addend is NULL."""
    return retweets.cast("long") + favorites.cast("long") + hashtags.cast("long")


def engagement_rate(count: Column, followers: Column, scale: int = 0) -> Column:
    """Engagement count per follower rounded half up to ``scale`` places; NULL for zero followers."""
    return F.round(F.try_divide(count.cast("double"), followers.cast("double")), scale)
