"""UTC time buckets, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket(moment: Column | str, bucket_seconds: int) -> Column:
    """Return the bucket index of `moment`, counting intervals of `bucket_seconds` from the Unix epoch."""
    return floor(unix_seconds(moment) / bucket_seconds)


def utc_day(moment: Column | str) -> Column:
    return date_from_unix_date(time_bucket(moment, DAY).cast("int"))


def utc_minute(moment: Column | str) -> Column:
    return timestamp_seconds(time_bucket(moment, MINUTE) * MINUTE)
