"""Column lists, types and code dictionaries of the trip data model.

The raw layer keeps the 19 columns of a monthly trip file as delivered. The clean
layer and the warehouse fact use the 20 fact columns; the clean layer adds the
``source_month`` partition column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a monthly yellow-trip file, in file order.
RAW_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
]

# The nine money columns that must be non-negative in a clean trip.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
]

# Landing metadata carried next to the raw columns.
DELIVERY_COLUMNS = ["source_file", "landed_at"]

RAW_TYPES = {
    "VendorID": T.IntegerType(),
    "tpep_pickup_datetime": T.TimestampNTZType(),
    "tpep_dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.LongType(),
    "trip_distance": T.DoubleType(),
    "RatecodeID": T.LongType(),
    "store_and_fwd_flag": T.StringType(),
    "PULocationID": T.IntegerType(),
    "DOLocationID": T.IntegerType(),
    "payment_type": T.LongType(),
    **{c: T.DoubleType() for c in MONEY_COLUMNS},
}

RAW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
    + [T.StructField(c, RAW_TYPES[c]) for c in RAW_COLUMNS]
)

# Warehouse fact columns, in stored order.
FACT_COLUMNS = [
    "trip_key",
    "vendor",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "trip_duration",
    "pickup_location_id",
    "dropoff_location_id",
    "ratecode",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]

# Clean layer: the fact columns plus the month of the file each row came from.
CLEAN_COLUMNS = FACT_COLUMNS + ["source_month"]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_key", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampType()),
        T.StructField("dropoff_datetime", T.TimestampType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.FloatType()),
        T.StructField("trip_duration", T.DoubleType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("ratecode", T.StringType()),
        T.StructField("payment_type", T.StringType()),
    ]
    + [
        T.StructField(c, T.FloatType())
        for c in [
            "fare_amount",
            "extra",
            "mta_tax",
            "improvement_surcharge",
            "tip_amount",
            "tolls_amount",
            "total_amount",
            "congestion_surcharge",
            "airport_fee",
        ]
    ]
)

CLEAN_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("source_month", T.DateType())])

# Location dimension columns.
DIM_COLUMNS = [
    "location_id",
    "borough",
    "zone",
    "shape_length",
    "shape_area",
    "longitude",
    "latitude",
]

DIM_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in zip(DIM_COLUMNS, [T.IntegerType(), *[T.StringType()] * 2, *[T.FloatType()] * 4], strict=True)]
)

# Code dictionaries: code -> label, as published with the trip record layout.
VENDOR_LABELS = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
RATECODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
# Payment codes outside the dictionary are reported as this code.
PAYMENT_UNKNOWN_CODE = 5

# Months covered by the landed trip files.
DEFAULT_FIRST_MONTH = "2023-10-01"
DEFAULT_LAST_MONTH = "2024-03-01"
