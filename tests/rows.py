"""Small hand-built trip rows for exact tests."""

from __future__ import annotations

import datetime as dt

from cabflow.schemas import RAW_SCHEMA

# Three trips of 2021-01-01 (made up for the tests): vendor, pickup, dropoff,
# passengers, distance, rate code, flag, pickup zone, dropoff zone, payment,
# fare, extra, tip, total, airport fee. mta_tax 0.5, tolls 0, improvement
# surcharge 0.3 and congestion surcharge 2.5 on every row.
SAMPLE = [
    (1, "00:15:56", "00:25:56", 1, 1.5, 1, "N", 130, 205, 1, 12.0, 0.5, 2.0, 15.3, 0.0),
    (2, "00:21:22", "00:31:22", 2, 2.3, 1, "Y", 132, 208, 2, 15.5, 1.0, 3.0, 20.3, 0.0),
    (1, "00:35:00", "00:45:00", 3, 3.1, 2, "N", 135, 210, 1, 18.0, 0.5, 2.5, 21.8, 1.75),
]

SAMPLE_KEYS = [
    "5c9d699ad6ed0b97428a490eb0141235b97b36b1550862348728bf5bfd73ae7d",
    "662ed3ff33bcc3b289f84b02658b13cb228daf509c66fc95d9945232d8ae3592",
    "be4d0fb469eb702706e84d47ec6596229c71757e4a13194f2cdf4c413082946b",
]

LANDED = dt.datetime(2021, 2, 20, 9, 30)
FILE = "yellow_tripdata_2021-01.parquet"


def at(day: str, clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {clock}")


def raw_row(vendor, pickup, dropoff, passengers, distance, rate, flag, pu, do, pay, fare, extra, tip, total, airport,
            *, day="2021-01-01", dropoff_day=None, source_file=FILE, landed_at=LANDED, mta=0.5, tolls=0.0,
            improvement=0.3, congestion=2.5):
    return (
        source_file,
        landed_at,
        vendor,
        at(day, pickup) if isinstance(pickup, str) else pickup,
        at(dropoff_day or day, dropoff) if isinstance(dropoff, str) else dropoff,
        passengers,
        distance,
        rate,
        flag,
        pu,
        do,
        pay,
        fare,
        extra,
        mta,
        tip,
        tolls,
        improvement,
        total,
        congestion,
        airport,
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def sample_rows():
    return [raw_row(*r) for r in SAMPLE]
