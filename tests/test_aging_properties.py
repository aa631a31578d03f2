"""Days overdue and buckets agree with plain-Python arithmetic on random timestamps."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from duebook.functions import aging as fn

stamps = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))


def bucket(pay, as_of):
    if pay is None:
        return None, "Not Due"
    if as_of is None:
        return None, "90+ Days"
    micros = (as_of - pay) // dt.timedelta(microseconds=1)
    days = micros // 86_400_000_000
    if days < 0:
        return days, "Not Due"
    if days <= 30:
        return days, "1-30 Days"
    if days <= 60:
        return days, "31-60 Days"
    if days <= 90:
        return days, "61-90 Days"
    return days, "90+ Days"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(stamps | st.none(), stamps | st.none()), min_size=1, max_size=60))
def test_days_and_bucket_rule(spark, pairs):
    df = spark.createDataFrame([(i, p, a) for i, (p, a) in enumerate(pairs)],
                               "i int, pay timestamp_ntz, as_of timestamp_ntz")
    days = fn.days_overdue("pay", "as_of")
    got = [(r.d, r.b) for r in df.select("i", days.alias("d"), fn.aging_bucket("pay", days, "as_of").alias("b"))
           .orderBy("i").collect()]
    assert got == [bucket(p, a) for p, a in pairs]


def test_days_ignore_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # 02:30 doesn't exist there on this day
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS pay, timestamp_ntz'2024-03-11 02:30:00' AS as_of")
        assert df.select(fn.days_overdue("pay", "as_of").alias("d")).first().d == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_utc_date_ignores_session_time_zone(spark):
    from duebook.functions.keys import utc_date

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.sql("SELECT timestamp'2024-01-01 23:30:00' AS t UNION ALL SELECT timestamp'2024-01-02 00:30:00'")
        df = df.selectExpr("unix_micros(t) AS m")
        for zone in ("Asia/Tokyo", "America/Los_Angeles", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.d for r in df.selectExpr("timestamp_micros(m) AS t").select(utc_date("t").alias("d")).orderBy("d").collect()]
            assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
