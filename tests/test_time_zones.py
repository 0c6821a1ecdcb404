import datetime as dt

from salestally.plans import daily, quality


def _run_in_zone(spark, zone, fn):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(map(tuple, fn().collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    jobs = [
        lambda: quality.late_online_sales(spark, sf001),
        lambda: daily.totals_by_run_date(
            daily.Sources.read(spark, sf001).online_sales,
            daily.Sources.read(spark, sf001).store().sales(),
            dt.date(2025, 5, 1), dt.date(2025, 5, 5)),
    ]
    for job in jobs:
        utc = _run_in_zone(spark, "UTC", job)
        assert utc
        for zone in ("America/Los_Angeles", "Asia/Kolkata"):
            assert _run_in_zone(spark, zone, job) == utc
