"""Pickups next to the weather, against a search over all reports."""

import datetime as dt
from collections import Counter

from cabflow.jobs import analytics_jobs, trips

HOUR = dt.timedelta(hours=1)


def reports_of(spark, folder):
    """The values of each report by its time of observation."""
    return {r["observed_at"]: tuple(r[1:]) for r in spark.read.parquet(f"{folder}/hourly_weather.parquet").collect()}


def pickups(spark, folder):
    rows = trips.clean_backfill_frame(spark, folder).where("pickup_location_id is not null").select("pickup_location_id", "pickup_datetime")
    return Counter((zone, at.replace(minute=0, second=0)) for zone, at in rows.collect())


def test_every_hour_has_its_own_latest_report(spark, sf0001):
    weather, counts = reports_of(spark, sf0001), pickups(spark, sf0001)
    latest = {}
    for at in sorted(weather):
        latest[at.replace(minute=0, second=0, microsecond=0)] = weather[at]
    rows = analytics_jobs.zone_hour_weather_join(spark, sf0001).toPandas().astype(object)
    rows = rows.where(rows.notna(), None)
    assert len(rows) == len({zone for zone, _ in counts}) * 183 * 24
    assert sum(rows["trips"]) == counts.total()
    for zone, hour, n, *values in rows.itertuples(index=False):
        hour = hour.to_pydatetime()
        assert n == counts[zone, hour] and tuple(values) == latest.get(hour, (None,) * 4)


def test_only_earlier_reports_are_known(spark, sf0001):
    weather, counts = reports_of(spark, sf0001), pickups(spark, sf0001)
    times = sorted(weather)
    rows = analytics_jobs.demand_by_weather(spark, sf0001).collect()
    assert {(r["pickup_location_id"], r["hour_start"]): r["trips"] for r in rows} == counts
    for r in rows:
        known = [at for at in times if at < r["hour_start"]]
        want = (known[-1], *weather[known[-1]]) if known else (None,) * 5
        assert tuple(r)[3:] == want
