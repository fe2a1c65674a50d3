"""Exact cleaning cases on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabflow.operators import cleaning, reports
from cabflow.operators.loads import warehouse_fact
from cabflow.functions import float_text
from tests.rows import FILE, SAMPLE, SAMPLE_KEYS, raw_frame, raw_row, sample_rows

MONTH = "2021-01-01"


def clean(spark, rows, **kw):
    return cleaning.clean_trips_month(raw_frame(spark, rows), MONTH, **kw)


def test_sample_keys_durations_and_labels(spark):
    out = clean(spark, sample_rows()).collect()
    assert [r.trip_key for r in out] == SAMPLE_KEYS
    assert [r.trip_duration for r in out] == [10.0, 10.0, 10.0]
    assert [r.vendor for r in out] == ["Creative Mobile Technologies", "VeriFone Inc.", "Creative Mobile Technologies"]
    assert [r.ratecode for r in out] == ["Standard rate", "Standard rate", "JFK"]
    assert [r.payment_type for r in out] == ["Credit card", "Cash", "Credit card"]
    assert all(r.source_month == dt.date(2021, 1, 1) for r in out)


def test_sample_reports(spark):
    fact = clean(spark, sample_rows())
    assert {r.payment_type: r["count"] for r in reports.payment_count_per_type(fact).collect()} == {
        "Credit card": 2,
        "Cash": 1,
    }
    assert [tuple(r) for r in reports.total_revenue_per_day(fact).collect()] == [("Friday", 57.4)]
    assert [tuple(r) for r in reports.total_tips_per_2_hours(fact).collect()] == [("0 - 2", 3)]
    assert [tuple(r) for r in reports.total_trip_per_day_and_hour(fact).collect()] == [("Friday", 0, 3)]


def test_wrong_month_drops_everything(spark):
    assert cleaning.clean_trips_month(raw_frame(spark, sample_rows()), "2024-01-01").count() == 0


def edited(**changes):
    base = list(SAMPLE[0])
    names = ["vendor", "pickup", "dropoff", "passengers", "distance", "rate", "flag", "pu", "do", "pay", "fare",
             "extra", "tip", "total", "airport"]
    extra = {}
    for k, v in changes.items():
        if k in names:
            base[names.index(k)] = v
        else:
            extra[k] = v
    return raw_row(*base, **extra)


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([edited(), edited()], 1),  # exact copy
        ([edited(), edited(flag="Y")], 2),  # differs only in the dropped flag
        ([edited(vendor=6)], 0),
        ([edited(rate=99)], 0),
        ([edited(passengers=0)], 1),
        ([edited(distance=0.0)], 1),
        ([edited(fare=-1.0)], 0),
        ([edited(congestion=None)], 0),
        ([edited(airport=None)], 0),
        ([edited(pay=0)], 1),
        ([edited(pay=7)], 1),
        ([edited(pay=None)], 1),
        ([edited(pu=None)], 1),
        ([edited(pickup="00:00:00", dropoff="00:10:00")], 1),
        ([edited(dropoff="00:00:00", dropoff_day="2021-02-01")], 0),
        ([edited(fare=float("nan"))], 1),
        ([edited(passengers=None)], 0),
    ],
)
def test_rules(spark, rows, expected):
    assert clean(spark, rows).count() == expected


def test_copies_with_other_flag_share_a_key(spark):
    out = clean(spark, [edited(), edited(flag="Y")]).collect()
    assert out[0].trip_key == out[1].trip_key == SAMPLE_KEYS[0]


def test_unknown_and_null_payment(spark):
    out = clean(spark, [edited(pay=0), edited(pay=None, pu=131)]).orderBy("pickup_location_id").collect()
    assert [r.payment_type for r in out] == ["Unknown", None]


def test_null_pickup_zone_skipped_in_key(spark):
    import hashlib

    out = clean(spark, [edited(pu=None)]).first()
    text = "Creative Mobile Technologies||2021-01-01 00:15:56||2021-01-01 00:25:56||205||1||15.3"
    assert out.trip_key == hashlib.sha256(text.encode()).hexdigest()


def test_negative_duration_kept(spark):
    out = clean(spark, [edited(pickup="00:15:56", dropoff="00:14:26")]).first()
    assert out.trip_duration == -1.5


def test_weekday_in_other_zone(spark):
    fact = clean(spark, [edited(pickup="17:00:00", dropoff="17:10:00")])
    utc = reports.total_trip_per_day_and_hour(fact).first()
    hcm = reports.total_trip_per_day_and_hour(fact, "Asia/Ho_Chi_Minh").first()
    assert (utc.day, utc.hour) == ("Friday", 17)
    assert (hcm.day, hcm.hour) == ("Saturday", 17)


def test_drop_nulls_variant_is_sub_bag(spark):
    rows = [edited(), edited(pay=None, pu=131), edited(flag=None, pu=140)]
    assert clean(spark, rows).count() == 3
    assert clean(spark, rows, drop_nulls=True).count() == 1


def test_rows_ordered_by_pickup(spark):
    rows = [edited(pickup=f"0{h}:00:00", dropoff=f"0{h}:30:00", pu=100 + h) for h in (5, 1, 3, 2, 4)]
    out = clean(spark, rows).collect()
    assert [r.pickup_datetime for r in out] == sorted(r.pickup_datetime for r in out)


def test_float_text_plain_notation(spark):
    vals = [88.34, 70.0, 0.0, 1e7, 123456792.0, 0.0001, -2.5, 15.3]
    df = spark.createDataFrame([(v,) for v in vals], "v double").select(float_text(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == ["88.34", "70.0", "0.0", "10000000.0", "123456790.0", "0.0001", "-2.5", "15.3"]


def test_late_delivery_wins_per_key(spark):
    first = edited()
    corrected = edited(tip=3.0, total=16.3, landed_at=dt.datetime(2021, 3, 1))
    repeated = edited(pu=131, landed_at=dt.datetime(2021, 3, 1))
    kept = edited(pu=131)
    fact = warehouse_fact(raw_frame(spark, [first, kept, corrected, repeated])).collect()
    assert sorted((r.pickup_location_id, r.tip_amount) for r in fact) == [(130, 2.0), (130, 3.0), (131, 2.0)]


def test_file_month_from_name(spark):
    df = spark.createDataFrame([(FILE,), ("green_tripdata_2024-02.parquet",), ("notes.txt",)], "f string")
    from cabflow.functions import file_month

    out = df.select(file_month(F.col("f")).alias("m")).collect()
    # Green files have other columns and rules, so their names give no month.
    assert [r.m for r in out] == [dt.date(2021, 1, 1), None, None]
