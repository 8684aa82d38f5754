"""Event-time parsing for statuses.

The search service sends ``created_at`` either as ``Sat Mar 01 03:52:26 +0000 2025``
or as ISO 8601 ``2025-03-01T04:47:17Z``. Both carry their own offset, so the parsed
instant does not depend on the session time zone. Anything else, including
impossible dates such as ``Feb 30``, parses to NULL instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of the two accepted forms; the weekday word is checked for shape only.
SERVICE_FORM = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def parse_created_at(raw: Column) -> Column:
    """Parse a raw ``created_at`` string to a timestamp, NULL when it is in neither form."""
    service = F.try_to_timestamp(F.substring(raw, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy"))
    iso = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(raw.rlike(SERVICE_FORM), service).when(raw.rlike(ISO_FORM), iso)


def created_day(ts: Column) -> Column:
    """UTC calendar day of an event time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour that holds an event time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3_600) * 3_600)


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3_600), F.lit(24)).cast("int")
