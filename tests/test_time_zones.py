"""Days and hours are UTC whatever the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions.time import created_day, utc_hour, utc_hour_of_day


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_days_and_hours_near_midnight(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.createDataFrame([(1740794400,), (1740785400,), (None,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        t = F.col("t")
        rows = times.select(created_day(t), utc_hour_of_day(t), F.unix_seconds(utc_hour(t))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 02:00 on 1 March 2025 and 23:30 the day before.
    assert [tuple(r) for r in rows] == [
        (dt.date(2025, 3, 1), 2, 1740794400),
        (dt.date(2025, 2, 28), 23, 1740783600),
        (None, None, None),
    ]
