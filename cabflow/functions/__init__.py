"""Column expressions used by the trip jobs. All are built-in Spark expressions."""

from cabflow.functions.codes import decode_codes, default_out_of_range, payment_label, ratecode_label, vendor_label
from cabflow.functions.keys import float_text, surrogate_key, trip_key
from cabflow.functions.timeparts import (
    bucket_label,
    duration_minutes,
    file_month,
    hour_bucket,
    hour_of_day,
    month_end,
    round_money,
    utc_instant,
    weekday_name,
)

__all__ = [
    "bucket_label",
    "decode_codes",
    "default_out_of_range",
    "duration_minutes",
    "file_month",
    "float_text",
    "hour_bucket",
    "hour_of_day",
    "month_end",
    "payment_label",
    "ratecode_label",
    "round_money",
    "surrogate_key",
    "utc_instant",
    "trip_key",
    "vendor_label",
    "weekday_name",
]
